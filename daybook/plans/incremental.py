"""Incremental runs of the reports, driven by arrival days and the cursor log.

Three ways to bring the reports up to date:

window
    The scheduled daily run. It reads the rows that arrived from the job's
    cursor to the run date (inclusive, so consecutive runs overlap by one
    day), uses them as landed (a channel list landed twice joins twice), and
    runs only if every input has a row in the window. A business day is
    rewritten from the window alone, so late rows can replace a complete day.

restate
    Finds the business days touched by joined rows that contain a row landed
    since the cursor and recomputes those days from all landed history, with
    the current row per channel. It equals the full recompute on those days.

replay
    Rebuilds the report as the scheduled window runs would leave it after a
    restart from nothing, one run per day. Every landed row belongs to at most
    two consecutive runs, so all runs are computed in one Spark job with the
    run date as an extra join and grouping key, and the last run to write a
    day wins. No driver loop over days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.operators.dimension import latest_channels
from daybook.operators.keys import KEY, null_safe_key
from daybook.operators.stats import stat_columns
from daybook.plans.full import channel_daily_stats_full, payment_daily_stats_full
from daybook.plans.reports import (
    CHANNEL_MEASURES,
    CHANNEL_REPORT_COLUMNS,
    DAY,
    PAYMENT_MEASURES,
    PAYMENT_REPORT_COLUMNS,
    channel_rows,
    channel_stats,
    dated_orders,
    delivered,
    orders_of_days,
    orders_with_type,
    paid,
    payment_rows,
    payment_stats,
)
from daybook.sources.lake import CHANNELS, DELIVERIES, FOOD_ORDERS, PAYMENTS, Lake
from daybook.sources.runlog import (
    CHANNEL_JOB,
    KNOWN_JOBS,
    PAYMENT_JOB,
    SCHEDULE_START,
    cursor_for,
    latest_runs,
)

# The inputs each report job needs in its window.
JOB_INPUTS = {
    CHANNEL_JOB: (FOOD_ORDERS, DELIVERIES, CHANNELS),
    PAYMENT_JOB: (FOOD_ORDERS, PAYMENTS),
}

# Default replay schedule: the first scheduled run and the day after the last arrival.
REPLAY_FIRST = SCHEDULE_START
REPLAY_LAST = dt.date(2021, 12, 1)

RUN_DATE = "run_date"


def _between(start: dt.date, end: dt.date) -> Column:
    return F.col("ingest_date").between(F.lit(start), F.lit(end))


def missing_inputs(lake: Lake, tables: Sequence[str], start: dt.date, end: dt.date) -> list[str]:
    """Names of ``tables`` without any row landed in ``[start, end]``.

    Each check reads at most one row of the pruned window.
    """
    return sorted(t for t in tables if lake.table(t).where(_between(start, end)).limit(1).count() == 0)


def _empty(spark: SparkSession, like: DataFrame) -> DataFrame:
    return like.limit(0)


# ---------------------------------------------------------------- window runs


def channel_window_report(spark: SparkSession, root: str, run_date, cursor: dt.date | None = None) -> DataFrame:
    """Rows a scheduled channel run on ``run_date`` writes (empty when gated off)."""
    lake = Lake(spark, root)
    end = as_date(run_date)
    start = cursor or cursor_for(lake.job_cursors(), CHANNEL_JOB, end)
    o, d, ch = (lake.table(t).where(_between(start, end)) for t in JOB_INPUTS[CHANNEL_JOB])
    report = channel_stats(channel_rows(o, ch, d)).select(*CHANNEL_REPORT_COLUMNS)
    if missing_inputs(lake, JOB_INPUTS[CHANNEL_JOB], start, end):
        return _empty(spark, report)
    return report


def payment_window_report(spark: SparkSession, root: str, run_date, cursor: dt.date | None = None) -> DataFrame:
    """Rows a scheduled payment run on ``run_date`` writes (empty when gated off)."""
    lake = Lake(spark, root)
    end = as_date(run_date)
    start = cursor or cursor_for(lake.job_cursors(), PAYMENT_JOB, end)
    o, p = (lake.table(t).where(_between(start, end)) for t in JOB_INPUTS[PAYMENT_JOB])
    report = payment_stats(payment_rows(o, p)).select(*PAYMENT_REPORT_COLUMNS)
    if missing_inputs(lake, JOB_INPUTS[PAYMENT_JOB], start, end):
        return _empty(spark, report)
    return report


def channel_daily_stats(spark: SparkSession, root: str, run_date="2021-09-21") -> DataFrame:
    """The scheduled channel run for ``run_date`` over the window since its cursor."""
    return channel_window_report(spark, root, run_date)


def payment_daily_stats(spark: SparkSession, root: str, run_date="2021-11-30") -> DataFrame:
    """The scheduled payment run for ``run_date`` over the window since its cursor."""
    return payment_window_report(spark, root, run_date)


# ---------------------------------------------------------------- restatement


NEW = "__landed_new"


def _landed(df: DataFrame, end: dt.date) -> DataFrame:
    return df.where(F.col("ingest_date") <= F.lit(end))


def _is_new(rows: DataFrame, start: dt.date, end: dt.date) -> Column:
    """Whether a row's arrival day is in the window, or the run that landed it, where the table tells."""
    if "landed_on" not in rows.columns:
        return _between(start, end)
    return _between(start, end) | F.coalesce(F.col("landed_on").between(F.lit(start), F.lit(end)), F.lit(False))


def _row_test(start: dt.date, end: dt.date, new: Column | None) -> Callable[[DataFrame], Column]:
    return lambda rows: _is_new(rows, start, end) if new is None else new


def channel_touched_days(lake: Lake, start: dt.date, end: dt.date, new: Column | None = None) -> DataFrame:
    """Business days with joined channel-report rows that contain a row landed in ``[start, end]``, or one that ``new`` names.

    ``new_rows`` counts them. A channel without a type is in no report, but its orders' days are
    touched when its row is new: it may have had a type before.
    """
    in_question = _row_test(start, end, new)
    channels, orders, deliveries = (_landed(t, end) for t in (lake.channels(), lake.orders(), lake.deliveries()))
    latest = latest_channels(channels)
    ch = latest.select(
        F.col("channel_id").cast("bigint").alias("channel_id"), "channel_type", in_question(latest).alias("__channel_new")
    ).where(F.col("channel_type").isNotNull() | F.col("__channel_new"))
    columns = [F.col("channel_id").cast("bigint").alias("channel_id"), *null_safe_key("delivery_order_id"), in_question(orders).alias(NEW)]
    # Orders are counted per key and day first, so a key shared by many costs one row a day.
    is_new = F.col(NEW) | F.col("__channel_new")
    o = (
        orders_with_type(orders, ch, columns)
        .groupBy(*KEY, *DAY)
        .agg(F.count_if(is_new).alias("__new"), F.count_if(~is_new).alias("__old"))
    )
    d = (
        delivered(deliveries)
        .groupBy(*null_safe_key("delivery_order_id"))
        .agg(F.count(F.lit(1)).alias("__b"), F.count_if(in_question(deliveries)).alias("__b_new"))
    )
    return _days_with_new_rows(o.join(d, list(KEY)))


def payment_touched_days(lake: Lake, start: dt.date, end: dt.date, new: Column | None = None) -> DataFrame:
    """Business days with joined payment-report rows that contain a row landed in ``[start, end]``, or one that ``new`` names, and their count."""
    in_question = _row_test(start, end, new)
    orders, payments = _landed(lake.orders(), end), _landed(lake.payments(), end)
    o = (
        dated_orders(orders, [*null_safe_key("payment_order_id"), in_question(orders).alias(NEW)])
        .groupBy(*KEY, *DAY)
        .agg(F.count_if(NEW).alias("__new"), F.count_if(~F.col(NEW)).alias("__old"))
    )
    p = (
        paid(payments)
        .groupBy(*null_safe_key("payment_order_id"))
        .agg(F.count(F.lit(1)).alias("__b"), F.count_if(in_question(payments)).alias("__b_new"))
    )
    return _days_with_new_rows(o.join(p, list(KEY)))


def _days_with_new_rows(counts: DataFrame) -> DataFrame:
    pairs = F.col("__new") * F.col("__b") + F.col("__old") * F.col("__b_new")
    return counts.groupBy(*DAY).agg(F.sum(pairs).alias("new_rows")).where(F.col("new_rows") > 0)


def restated_channel_days(lake: Lake, days: DataFrame, end: dt.date) -> DataFrame:
    """The channel report of ``days`` (any of year, month, day and date) from all rows landed up to ``end``."""
    ch = latest_channels(_landed(lake.channels(), end))
    orders = orders_of_days(_landed(lake.orders(), end), days)
    return channel_stats(channel_rows(orders, ch, _landed(lake.deliveries(), end))).select(*CHANNEL_REPORT_COLUMNS)


def restated_payment_days(lake: Lake, days: DataFrame, end: dt.date) -> DataFrame:
    """The payment report of ``days`` (any of year, month, day and date) from all rows landed up to ``end``."""
    orders = orders_of_days(_landed(lake.orders(), end), days)
    return payment_stats(payment_rows(orders, _landed(lake.payments(), end))).select(*PAYMENT_REPORT_COLUMNS)


def collected_days(spark: SparkSession, days: DataFrame) -> DataFrame:
    """``days`` computed once and held as a small local table: its rows are bounded by the calendar."""
    return spark.createDataFrame(days.collect(), days.schema)


def channel_restate_report(spark: SparkSession, root: str, run_date, cursor: dt.date | None = None) -> DataFrame:
    """Channel report rows of every business day touched since the cursor, from full history."""
    lake = Lake(spark, root)
    end = as_date(run_date)
    start = cursor or cursor_for(lake.job_cursors(), CHANNEL_JOB, end)
    days = collected_days(spark, channel_touched_days(lake, start, end).select(*DAY))
    return restated_channel_days(lake, days, end)


def payment_restate_report(spark: SparkSession, root: str, run_date, cursor: dt.date | None = None) -> DataFrame:
    """Payment report rows of every business day touched since the cursor, from full history."""
    lake = Lake(spark, root)
    end = as_date(run_date)
    start = cursor or cursor_for(lake.job_cursors(), PAYMENT_JOB, end)
    days = collected_days(spark, payment_touched_days(lake, start, end).select(*DAY))
    return restated_payment_days(lake, days, end)


def channel_daily_stats_restate(spark: SparkSession, root: str, run_date="2021-11-30") -> DataFrame:
    """The restating channel run for ``run_date``: touched business days recomputed from full history."""
    return channel_restate_report(spark, root, run_date)


def payment_daily_stats_restate(spark: SparkSession, root: str, run_date="2021-11-30") -> DataFrame:
    """The restating payment run for ``run_date``: touched business days recomputed from full history."""
    return payment_restate_report(spark, root, run_date)


def restate_touched_days(spark: SparkSession, root: str, run_date="2021-11-30") -> DataFrame:
    """Per report job, the business days a restating run on ``run_date`` recomputes."""
    lake = Lake(spark, root)
    end = as_date(run_date)
    out = []
    for job, build in ((CHANNEL_JOB, channel_touched_days), (PAYMENT_JOB, payment_touched_days)):
        start = cursor_for(lake.job_cursors(), job, end)
        out.append(build(lake, start, end).select(F.lit(job).alias("dag_id"), *DAY, "new_rows"))
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------- replay


def _runs_of(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Tag each landed row with the replayed runs whose window holds it.

    Run ``r`` reads ``[r - 1, r]`` except the first run, which reads
    ``[first, first]``; a row landed on day ``i`` is read by runs ``i`` and
    ``i + 1``.
    """
    i = F.col("ingest_date")
    r = F.col(RUN_DATE)
    tagged = df.withColumn(RUN_DATE, F.explode(F.array(i, F.date_add(i, 1))))
    return tagged.where(r.between(F.lit(first), F.lit(last)) & ((r == i) | (r > F.lit(first))))


def _open_runs(tables: Sequence[DataFrame]) -> DataFrame:
    """Replayed runs whose window has a row of every input."""
    runs = tables[0].select(RUN_DATE).distinct()
    for t in tables[1:]:
        runs = runs.join(t.select(RUN_DATE).distinct(), RUN_DATE, "left_semi")
    return runs


def _last_writer_wins(report: DataFrame) -> DataFrame:
    day = Window.partitionBy("year", "month", "day")
    return (
        report.withColumn("__last", F.max(RUN_DATE).over(day))
        .where(F.col(RUN_DATE) == F.col("__last"))
        .drop("__last")
    )


def channel_replay_report(spark: SparkSession, root: str, first=REPLAY_FIRST, last=REPLAY_LAST) -> DataFrame:
    lake = Lake(spark, root)
    first, last = as_date(first), as_date(last)
    o, d, ch = (_runs_of(lake.table(t), first, last) for t in JOB_INPUTS[CHANNEL_JOB])
    rows = channel_rows(o, ch, d, scope=[RUN_DATE])
    rows = rows.join(_open_runs([o, d, ch]), RUN_DATE, "left_semi")
    report = channel_stats(rows, keys=[RUN_DATE, "year", "month", "day", "date", "channel_type"])
    return _last_writer_wins(report).select(*CHANNEL_REPORT_COLUMNS, RUN_DATE)


def payment_replay_report(spark: SparkSession, root: str, first=REPLAY_FIRST, last=REPLAY_LAST) -> DataFrame:
    lake = Lake(spark, root)
    first, last = as_date(first), as_date(last)
    o, p = (_runs_of(lake.table(t), first, last) for t in JOB_INPUTS[PAYMENT_JOB])
    rows = payment_rows(o, p, scope=[RUN_DATE])
    rows = rows.join(_open_runs([o, p]), RUN_DATE, "left_semi")
    report = payment_stats(rows, keys=[RUN_DATE, "year", "month", "day", "date", "payment_method"])
    return _last_writer_wins(report).select(*PAYMENT_REPORT_COLUMNS, RUN_DATE)


def channel_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """The channel report as the daily window runs from 2021-08-14 to 2021-12-01 leave it."""
    return channel_replay_report(spark, root)


def payment_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """The payment report as the daily window runs from 2021-08-14 to 2021-12-01 leave it."""
    return payment_replay_report(spark, root)


def _loss_audit(replay: DataFrame, full: DataFrame, keys: Sequence[str], stats: Sequence[str], total: str) -> DataFrame:
    r = replay.select(*keys, *[F.col(s).alias(f"r__{s}") for s in stats], F.lit(True).alias("in_replay"))
    f = full.select(*keys, *[F.col(s).alias(f"f__{s}") for s in stats], F.lit(True).alias("in_full"))
    j = r.join(f, list(keys), "full_outer")
    same = F.lit(True)
    for s in stats:
        same = same & F.col(f"r__{s}").eqNullSafe(F.col(f"f__{s}"))
    both = F.col("in_replay").isNotNull() & F.col("in_full").isNotNull()
    return j.where(~(both & same)).select(
        *keys,
        F.coalesce("in_replay", F.lit(False)).alias("in_replay"),
        F.coalesce("in_full", F.lit(False)).alias("in_full"),
        F.col(f"r__{total}").alias("replay_sum"),
        F.col(f"f__{total}").alias("full_sum"),
    )


def channel_window_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Report rows the replayed scheduled runs get wrong against the full recompute."""
    keys = ["year", "month", "day", "date", "channel_type"]
    return _loss_audit(
        channel_replay_report(spark, root),
        channel_daily_stats_full(spark, root),
        keys,
        stat_columns(CHANNEL_MEASURES),
        "order_amount_sum",
    )


def payment_window_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Report rows the replayed scheduled runs get wrong against the full recompute."""
    keys = ["year", "month", "day", "date", "payment_method"]
    return _loss_audit(
        payment_replay_report(spark, root),
        payment_daily_stats_full(spark, root),
        keys,
        stat_columns(PAYMENT_MEASURES),
        "payment_amount_sum",
    )


# ---------------------------------------------------------------- cursors and gates


def _job_names(spark: SparkSession, job_cursors: DataFrame) -> DataFrame:
    known = spark.createDataFrame([(j,) for j in KNOWN_JOBS], "dag_id STRING")
    return known.unionByName(job_cursors.select("dag_id")).distinct()


def cursor_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each job's current cursor: the arrival day its next run starts from."""
    cursors = Lake(spark, root).job_cursors()
    latest = latest_runs(cursors)
    return _job_names(spark, cursors).join(latest, "dag_id", "left").select(
        "dag_id",
        F.coalesce("cursor_date", F.lit(SCHEDULE_START)).alias("cursor_date"),
        "last_run_seq",
        "last_written_at",
    )


def job_run_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of days without a run, between each job's first and last run."""
    from daybook.functions.dates import lenient_date

    days = (
        Lake(spark, root)
        .job_cursors()
        .select("dag_id", lenient_date(F.col("cursor_date")).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    nxt = F.lead("d").over(Window.partitionBy("dag_id").orderBy("d"))
    return (
        days.withColumn("__next", nxt)
        .where(F.datediff("__next", "d") > 1)
        .select(
            "dag_id",
            F.date_add("d", 1).alias("gap_start"),
            F.date_sub("__next", 1).alias("gap_end"),
            (F.datediff("__next", "d") - 1).cast("int").alias("days"),
        )
    )


def landed_days(lake: Lake, tables: Sequence[str]) -> DataFrame:
    """Distinct ``(table_name, ingest_date)`` with rows; a tiny aggregate per table."""
    out = None
    for t in tables:
        part = lake.table(t).select(F.lit(t).alias("table_name"), "ingest_date").distinct()
        out = part if out is None else out.unionByName(part)
    return out


def input_gate(spark: SparkSession, root: str, run_date="2021-11-30") -> DataFrame:
    """Whether each report job runs on ``run_date`` or is skipped for an input
    with nothing landed in its window."""
    lake = Lake(spark, root)
    end = as_date(run_date)
    needs = spark.createDataFrame(
        [(job, t) for job, tables in JOB_INPUTS.items() for t in tables], "dag_id STRING, table_name STRING"
    )
    starts = latest_runs(lake.job_cursors(), before=end).select("dag_id", F.col("cursor_date").alias("__start"))
    jobs = needs.join(starts, "dag_id", "left").withColumn(
        "window_start", F.coalesce("__start", F.lit(SCHEDULE_START))
    )
    days = landed_days(lake, sorted({t for ts in JOB_INPUTS.values() for t in ts}))
    found = jobs.join(
        days.withColumnRenamed("table_name", "__t"),
        (F.col("table_name") == F.col("__t"))
        & F.col("ingest_date").between(F.col("window_start"), F.lit(end)),
        "left_semi",
    ).select("dag_id", "table_name", F.lit(True).alias("__found"))
    per_table = jobs.join(found, ["dag_id", "table_name"], "left")
    missing = F.sort_array(F.collect_list(F.when(F.col("__found").isNull(), F.col("table_name"))))
    return per_table.groupBy("dag_id").agg(
        F.first("window_start").alias("window_start"),
        F.concat_ws(",", missing).alias("missing_tables"),
    ).select(
        "dag_id",
        "window_start",
        F.lit(end).alias("window_end"),
        "missing_tables",
        (F.col("missing_tables") == "").alias("runs"),
    )
