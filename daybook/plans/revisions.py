"""How published figures were revised, arrival day by arrival day.

A joined row of a report is there from the day its later part arrived. In the channel report it counts under the type that its channel has
on a day, so a new type takes it out of one group and puts it into another. Each value of a group thus has days on which
it comes or goes, and the state on a day is the sum of everything up to it. All days are computed at once: values are counted
per group and day of change first, so the work follows the changes, not the number of days times the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.cents import cents
from daybook.operators.keys import hot_keys
from daybook.operators.stats import STATISTICS, final_statistics
from daybook.plans.reports import CHANNEL_MEASURES, DAY, PAYMENT_MEASURES, dated_orders, delivered, paid
from daybook.sources.lake import Lake
from daybook.sources.runlog import CHANNEL_JOB, PAYMENT_JOB

KNOWN_ON = "known_on"
GROUP = ("report", *DAY, "label", "measure")
# Neighbouring values of a group that are counted together.
STRETCH = 128


def _by_measure(rows: DataFrame, keep: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``keep``, ``measure, cents`` and ``n``: how many of ``rows`` hold each value of each measure."""
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("cents")) for m in measures])
    return rows.select(*keep, F.explode(each).alias("m")).groupBy(*keep, "m.measure", "m.cents").agg(F.count("*").alias("n"))


def dated_values(
    orders: DataFrame, facts: DataFrame, key: str, order_measures: Sequence[str], fact_measures: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Values of the joined rows of orders and facts with the day from which they are known: ``DAY``, ``labels``, ``measure, cents, known_on, w``.

    NULL keys match each other. Rows of hot keys meet as counts per value and arrival day, others one by one.
    """
    hot = hot_keys(facts, key)
    order_labels = [c for c in labels if c in orders.columns]
    fact_labels = [c for c in labels if c not in order_labels]
    bigint_key = F.col(key).cast("bigint").alias(key)

    def values(measures: Sequence[str]) -> list[Column]:
        return [cents(F.col(m)).alias(m) for m in measures]

    o = dated_orders(orders, [bigint_key, *order_labels, F.col("ingest_date").alias("__o"), *values(order_measures)])
    f = facts.select(bigint_key, *fact_labels, F.col("ingest_date").alias("__f"), *values(fact_measures))
    known = F.greatest("__o", "__f").alias(KNOWN_ON)
    out = [*DAY, *labels, KNOWN_ON]

    pairs = o.where(hot.ordinary(key)).join(f.where(hot.ordinary(key)), key).select(*DAY, *labels, known, *order_measures, *fact_measures)
    found = _by_measure(pairs, out, [*order_measures, *fact_measures]).withColumnRenamed("n", "w")

    o, f = o.where(hot.hot(key)), f.where(hot.hot(key))
    order_part, fact_part = [key, *DAY, *order_labels, "__o"], [key, *fact_labels, "__f"]
    for side, part, measures, other, other_part in (
        (o, order_part, order_measures, f, fact_part), (f, fact_part, fact_measures, o, order_part)
    ):
        if measures:
            counts = other.groupBy(*other_part).agg(F.count("*").alias("m")).withColumnRenamed(key, "__key")
            valued = _by_measure(side, part, measures)
            met = valued.join(counts, valued[key].eqNullSafe(counts["__key"]))
            found = found.unionByName(met.select(*DAY, *labels, known, "measure", "cents", (F.col("n") * F.col("m")).alias("w")))
    return found.groupBy(*out, "measure", "cents").agg(F.sum("w").alias("w"))


def channel_types(channels: DataFrame) -> DataFrame:
    """``channel, label, since, until``: each type a channel had, from the day it was landed to the day another took its place (null: still valid)."""
    lists = channels.groupBy("channel_id", "ingest_date").agg(F.max(F.struct("channel_type", "channel_name"))["channel_type"].alias("label"))
    days = Window.partitionBy("channel_id").orderBy("ingest_date")
    first = F.row_number().over(days) == 1
    changed = lists.withColumn("new", first | ~F.col("label").eqNullSafe(F.lag("label").over(days))).where("new")
    spans = changed.select(
        F.col("channel_id").cast("bigint").alias("channel"), "label", F.col("ingest_date").alias("since"), F.lead("ingest_date").over(days).alias("until")
    )
    return spans.where("label is not null")


def channel_events(lake: Lake) -> DataFrame:
    """Values that come (``w`` above 0) to groups of the channel report and leave them (below 0), by day."""
    money = [m for m in CHANNEL_MEASURES if m != "delivery_distance_meters"]
    values = dated_values(lake.orders(), delivered(lake.deliveries()), "delivery_order_id", money, ["delivery_distance_meters"], ["channel_id"])
    types = channel_types(lake.channels())
    typed = values.join(types, values["channel_id"].cast("bigint").eqNullSafe(types["channel"]))
    comes = F.greatest(KNOWN_ON, "since")
    typed = typed.where(F.col("until").isNull() | (comes < F.col("until")))
    moves = F.array(F.struct(comes.alias("at"), F.col("w").alias("by")), F.struct(F.col("until").alias("at"), (-F.col("w")).alias("by")))
    moved = typed.select(F.lit(CHANNEL_JOB).alias("report"), *DAY, "label", "measure", "cents", F.explode(moves).alias("e"))
    return moved.where("e.at is not null").select(*GROUP, "cents", F.col("e.at").alias(KNOWN_ON), F.col("e.by").alias("w"))


def payment_events(lake: Lake) -> DataFrame:
    """Values that come to groups of the payment report, by day; none ever leave."""
    values = dated_values(lake.orders(), paid(lake.payments()), "payment_order_id", [], PAYMENT_MEASURES, ["payment_method"])
    return values.withColumnRenamed("payment_method", "label").select(F.lit(PAYMENT_JOB).alias("report"), *GROUP[1:], "cents", KNOWN_ON, "w")


def _value_at(events: Column, day: Column, rank: Column) -> Column:
    """The value of a rank, from 0, among those held on ``day``; ``events`` (``cents, w, known_on``) are in order.

    What leaves a value comes before what joins it, so the count never runs ahead of what is held.
    """
    start = F.struct(rank.alias("left"), F.lit(None).cast("bigint").alias("cents"))

    def step(at: Column, event: Column) -> Column:
        left = at["left"] - event["w"]
        return F.struct(left.alias("left"), F.coalesce(at["cents"], F.when(left < 0, event["cents"])).alias("cents"))

    return F.aggregate(F.filter(events, lambda event: event[KNOWN_ON] <= day), start, step)["cents"]


def revisions(events: DataFrame) -> DataFrame:
    """The days on which a group's statistics changed, with ``change`` (added, changed or removed) and the statistics from that day on.

    A group's values are cut into stretches of ``STRETCH`` neighbours. Counts and sums are carried from day to day by stretch, and only the
    stretches that hold a day's smallest, middle and largest values are opened, so no day needs a copy of all values.
    """
    net = events.groupBy(*GROUP, "cents", KNOWN_ON).agg(F.sum("w").alias("w")).where("w <> 0")
    days = net.groupBy(*GROUP).agg(F.sort_array(F.collect_set(KNOWN_ON)).alias("days"))
    number = F.dense_rank().over(Window.partitionBy(*GROUP).orderBy("cents"))
    cut = net.withColumn("stretch", F.floor((number - 1) / STRETCH))

    has, big = F.col("cents").isNotNull(), "decimal(38,0)"
    c, w = F.col("cents").cast(big), F.col("w").cast(big)
    sums = {"rows": F.col("w"), "n": F.when(has, F.col("w")).otherwise(0), "s": F.coalesce(c * w, F.lit(0).cast(big)), "q": F.coalesce(c * c * w, F.lit(0).cast(big))}
    moves = cut.groupBy(*GROUP, "stretch", F.col(KNOWN_ON).alias("since")).agg(*[F.sum(x).alias(name) for name, x in sums.items()])
    by_day = Window.partitionBy(*GROUP, "stretch").orderBy("since")
    held = moves.select(*GROUP, "stretch", "since", F.lead("since").over(by_day).alias("until"), *[F.sum(x).over(by_day).alias(x) for x in sums])
    valid = F.filter("days", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    daily = held.join(days, list(GROUP)).select(*GROUP, "stretch", *sums, F.explode(valid).alias(KNOWN_ON))

    state = Window.partitionBy(*GROUP, KNOWN_ON)
    daily = daily.withColumns({"before": F.sum("n").over(state.orderBy("stretch")) - F.col("n"), "all": F.sum("n").over(state)})
    ranks = {"min": F.lit(0).cast("bigint"), "low": F.expr("(all - 1) div 2"), "high": F.expr("all div 2"), "max": F.col("all") - 1}
    daily = daily.withColumns({name: F.when((rank >= F.col("before")) & (rank < F.col("before") + F.col("n")), rank - F.col("before")) for name, rank in ranks.items()})
    opened = cut.where(has).groupBy(*GROUP, "stretch").agg(F.sort_array(F.collect_list(F.struct("cents", "w", KNOWN_ON))).alias("events"))
    wanted = daily.where(F.coalesce(*ranks).isNotNull()).select(*GROUP, KNOWN_ON, "stretch", *ranks).join(opened, [*GROUP, "stretch"])
    found = wanted.select(*GROUP, KNOWN_ON, *[F.when(F.col(r).isNotNull(), _value_at(F.col("events"), F.col(KNOWN_ON), F.col(r))).alias(r) for r in ranks])
    none = F.lit(None)
    parts = daily.select(*GROUP, KNOWN_ON, *sums, *[none.cast("bigint").alias(r) for r in ranks]).unionByName(found, allowMissingColumns=True)
    states = parts.groupBy(*GROUP, KNOWN_ON).agg(
        F.sum("rows").alias("rows"), *[F.sum(x).alias(f"value__{x}") for x in ("n", "s", "q")], *[F.max(r).alias(f"value__{r}") for r in ranks]
    ).withColumn("value__med", F.col("value__low") * F.lit(0.5) + F.col("value__high") * F.lit(0.5))

    stats = states.select(*GROUP, KNOWN_ON, "rows", *final_statistics("value")).withColumnsRenamed({f"value_{s}": s for s in STATISTICS})
    now = stats.select(*GROUP, KNOWN_ON, F.when(F.col("rows") > 0, F.struct(*STATISTICS)).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*GROUP).orderBy(KNOWN_ON))
    differing = now.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return differing.select("report", KNOWN_ON, *GROUP[1:], change.alias("change"), "now.*")


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of both reports, from the first arrival day to the last."""
    lake = Lake(spark, root)
    return revisions(channel_events(lake).unionByName(payment_events(lake)))
