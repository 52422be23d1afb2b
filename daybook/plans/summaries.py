"""Stored daily summaries of both reports, which answer any range of dates without the orders.

A summary holds what can be added up: per date, label (channel type or payment method) and measure the number of joined rows with a value, their
sum and sum of squares in cents, the smallest and the largest, and at most ``POINTS`` values that stand for all. Everything but
the median is exact over any range.

The points of a day cut its sorted values into ``POINTS`` stretches of equal weight, each named by its largest value. Against the true
values, fewer than one stretch of a day is misplaced at any point, so the median of a range is off by less than 1 / ``POINTS`` in rank,
however many days it spans. Days of up to ``POINTS`` values are kept as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.dimension import latest_channels
from daybook.operators.stats import STATISTICS, final_statistics
from daybook.plans import incremental as inc
from daybook.plans.catchup import REPORTS
from daybook.plans.reports import channel_rows, orders_of_days, payment_rows
from daybook.session import scratch_path
from daybook.sources.lake import Lake
from daybook.sources.runlog import CHANNEL_JOB

POINTS = 128
GROUP = ("report", "date", "label", "measure")
SCHEMA = (
    "label STRING, measure STRING, value__n BIGINT, value__s DECIMAL(38,0), value__q DECIMAL(38,0), value__min BIGINT, "
    "value__max BIGINT, points ARRAY<STRUCT<cents: BIGINT, w: BIGINT>>, report STRING, date DATE"
)


def value_counts(lake: Lake, job: str, dates: DataFrame | None = None) -> DataFrame:
    """``report, date, label, measure, cents, w``: how many joined rows of a report hold each value (``cents`` is null where there is none).

    ``dates`` (one column, ``date``) limits the work to the orders of these dates.
    """
    label, measures, _ = REPORTS[job]
    orders = lake.orders() if dates is None else orders_of_days(lake.orders(), dates)
    if job == CHANNEL_JOB:
        rows = channel_rows(orders, latest_channels(lake.channels()), lake.deliveries())
    else:
        rows = payment_rows(orders, lake.payments())
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("cents")) for m in measures])
    long = rows.select(F.lit(job).alias("report"), "date", F.col(label).alias("label"), "w", F.explode(each).alias("m"))
    return long.select("report", "date", "label", "m.*", "w").groupBy(*GROUP, "cents").agg(F.sum("w").alias("w"))


def summarize(counts: DataFrame) -> DataFrame:
    """One summary per group of ``value_counts`` rows."""
    by_value = Window.partitionBy(*GROUP).orderBy("cents")
    with_value = F.when(F.col("cents").isNotNull(), F.col("w"))
    counts = counts.withColumn("n", with_value).withColumns({
        "before": F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"),
        "all": F.sum("n").over(Window.partitionBy(*GROUP)),
    })
    big = "decimal(38,0)"
    c, n = F.col("cents").cast(big), F.col("n").cast(big)
    stretch = F.floor(F.col("before").cast("double") * POINTS / F.col("all"))
    stretches = counts.groupBy(*GROUP, stretch.alias("stretch")).agg(
        F.sum("n").alias("n"), F.sum(c * n).alias("s"), F.sum(c * c * n).alias("q"), F.min("cents").alias("low"), F.max("cents").alias("high")
    )
    point = F.when(F.col("stretch").isNotNull(), F.struct(F.col("high").alias("cents"), F.col("n").alias("w")))
    return stretches.groupBy(*GROUP).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("value__n"), F.sum("s").alias("value__s"), F.sum("q").alias("value__q"),
        F.min("low").alias("value__min"), F.max("high").alias("value__max"), F.sort_array(F.collect_list(point)).alias("points"),
    )


def _write(summaries: DataFrame, path: str) -> None:
    summaries.repartition("report", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "report", "date"
    ).parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def store_summaries(lake: Lake, path: str) -> None:
    """Write the summaries of every date of both reports into a new folder."""
    for job in REPORTS:
        _write(summarize(value_counts(lake, job)), path)


def renew_summaries(lake: Lake, path: str, start: dt.date, end: dt.date) -> dict[str, list[dt.date]]:
    """Renew the summaries of dates that rows landed from ``start`` to ``end`` touch; returns these dates by report.

    ``end`` is the last day landed. Other dates are neither computed nor written. A date that has no rows left gets an empty file.
    """
    renewed = {}
    for job in REPORTS:
        touched = inc.channel_touched_days if job == CHANNEL_JOB else inc.payment_touched_days
        dates = inc.collected_days(lake.spark, touched(lake, start, end).select("date").distinct())
        held = scratch_path(lake.spark, "summaries")
        summarize(value_counts(lake, job, dates)).write.parquet(held)
        new = lake.spark.read.schema(SCHEMA).parquet(held)
        _write(new, path)
        renewed[job] = sorted(r["date"] for r in dates.collect())
        filled = {r["date"] for r in new.select("date").distinct().collect()}
        for date in set(renewed[job]) - filled:
            new.limit(0).drop("report", "date").coalesce(1).write.mode("overwrite").parquet(f"{path}/report={job}/date={date}")
    return renewed


def trailing(summaries: DataFrame, days: int) -> DataFrame:
    """Both reports' statistics over the ``days`` dates that end with each date on which a report has rows."""
    ends = summaries.select("report", F.col("date").alias("until")).distinct()
    until = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("until")
    spread = summaries.select("*", until).join(ends, ["report", "until"])
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    points = spread.select("*", F.posexplode_outer("points").alias("at", "point"))
    once = lambda name: F.when(first, F.col(name))
    merged = points.groupBy("report", "until", "label", "measure").agg(
        F.count_if(first).cast("int").alias("active_days"),
        *[F.sum(once(c)).cast(kind).alias(c) for c, kind in (("value__n", "bigint"), ("value__s", "decimal(38,0)"), ("value__q", "decimal(38,0)"))],
        F.min("value__min").alias("value__min"), F.max("value__max").alias("value__max"),
        F.percentile(F.col("point.cents"), F.lit(0.5), F.coalesce("point.w", F.lit(1))).alias("value__med"),
    )
    done = merged.select("report", F.col("until").alias("date"), "label", "measure", "active_days", *final_statistics("value"))
    return done.withColumnsRenamed({f"value_{s}": s for s in STATISTICS})


def trailing_stats(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Both reports over the trailing ``days`` dates, answered from summaries stored in a fresh folder."""
    path = scratch_path(spark, "summaries")
    store_summaries(Lake(spark, root), path)
    return trailing(read_summaries(spark, path), days)
