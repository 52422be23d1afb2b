"""The single steps of the daily jobs, each applied to the whole landed tables.

The jobs in :mod:`daybook.plans.full`, :mod:`daybook.plans.incremental` and
:mod:`daybook.plans.ingest` are compositions of these steps. Exposing each
step on its own lets a user inspect what it does to the data, e.g. which
orders the status filter keeps or what a creation text parses to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.cents import cents, round_cents
from daybook.functions.dates import lenient_date
from daybook.functions.moments import moment_date, moment_timestamp
from daybook.operators.dimension import latest_channels
from daybook.plans import ingest
from daybook.plans.full import channel_daily_stats_full, full_channel_rows, full_payment_rows
from daybook.plans.incremental import JOB_INPUTS, channel_daily_stats
from daybook.plans.jobs import read_report
from daybook.plans.reports import CHANNEL_KEYS, CHANNEL_MEASURES, CHANNEL_REPORT_COLUMNS
from daybook.schemas import KNOWN_FILES
from daybook.session import scratch_path
from daybook.sources.reports import write_report
from daybook.sources.inbox import candidate_files, file_records, parsed_files, with_text
from daybook.sources.lake import FIRST_COLUMN, Lake, table_path
from daybook.sources.runlog import CHANNEL_JOB, KNOWN_JOBS, SCHEDULE_START, append_cursor, cursor_for, latest_runs

def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every inbox CSV file, as its header and field values."""
    recs = file_records(parsed_files(with_text(candidate_files(Lake(spark, root).csv_drops()))))
    return recs.select("drop_id", "table_name", "record_no", "header", "fields")


def csv_charset_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each inbox CSV file's encoding and decoded length in characters."""
    files = with_text(candidate_files(Lake(spark, root).csv_drops()))
    return files.select("drop_id", "table_name", "charset", F.length("text").alias("characters"))


def bad_file_isolation(spark: SparkSession, root: str) -> DataFrame:
    """Which inbox CSV files would land and which are held back as invalid."""
    checks = ingest.csv_file_validation(spark, root)
    return checks.select(
        "drop_id", "table_name", "valid", F.when(F.col("valid"), "LAND").otherwise("HOLD").alias("action")
    )


def consume_once(spark: SparkSession, root: str) -> DataFrame:
    """Each inbox CSV file version and whether the ledger records it as landed, or as superseded by a later version."""
    lake = Lake(spark, root)
    landed = (
        lake.ingest_ledger()
        .where(F.col("status").isin(ingest.LANDED, ingest.SUPERSEDED))
        .select("path", "modification_time", "length")
        .distinct()
        .withColumn("consumed", F.lit(True))
    )
    files = candidate_files(lake.csv_drops()).select("drop_id", "path", "modification_time", "length")
    return files.join(landed, ["path", "modification_time", "length"], "left").select(
        "drop_id", "path", "modification_time", "length", F.coalesce("consumed", F.lit(False)).alias("consumed")
    )


def landing_window_scan(spark: SparkSession, root: str, run_date: str = "2021-11-30") -> DataFrame:
    """Rows of the channel job's inputs landed from its cursor to ``run_date``."""
    lake = Lake(spark, root)
    start, end = F.lit(cursor_for(lake.job_cursors(), CHANNEL_JOB, run_date)), F.lit(run_date).cast("date")
    out = None
    for t in JOB_INPUTS[CHANNEL_JOB]:
        part = (
            lake.table(t)
            .where(F.col("ingest_date").between(start, end))
            .select(F.lit(t).alias("table_name"), "ingest_date", F.col(FIRST_COLUMN[t]).cast("bigint").alias("id"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """All landed orders, read as one table."""
    return Lake(spark, root).orders()


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Orders reduced to the columns the channel report reads."""
    return Lake(spark, root).orders().select(
        "delivery_order_id",
        "channel_id",
        "order_status",
        "order_amount",
        "order_delivery_fee",
        "order_delivery_cost",
        "order_moment_created",
        "order_created_day",
        "order_created_month",
        "order_created_year",
    )


def filter_finished_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is exactly FINISHED."""
    return Lake(spark, root).orders().where(F.col("order_status") == "FINISHED")


def filter_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose status is exactly DELIVERED."""
    return Lake(spark, root).deliveries().where(F.col("delivery_status") == "DELIVERED")


def filter_paid(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose status is exactly PAID."""
    return Lake(spark, root).payments().where(F.col("payment_status") == "PAID")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Orders without join keys, status and raw creation text."""
    return Lake(spark, root).orders().drop(
        "order_status", "channel_id", "delivery_order_id", "payment_order_id", "order_moment_created"
    )


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their calendar parts renamed to year, month and day."""
    return Lake(spark, root).orders().withColumnsRenamed(
        {"order_created_year": "year", "order_created_month": "month", "order_created_day": "day"}
    )


def join_orders_channels(spark: SparkSession, root: str) -> DataFrame:
    """Finished orders with the current type of their channel (unknown channels drop out)."""
    lake = Lake(spark, root)
    ch = latest_channels(lake.channels()).select(F.col("channel_id").alias("__cid"), "channel_type")
    o = lake.orders().where(F.col("order_status") == "FINISHED")
    return o.join(ch, o["channel_id"].eqNullSafe(ch["__cid"]), "inner").drop("__cid")


def join_orders_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The channel report's joined rows in weighted form: ``w`` joined rows per row.

    Joined rows of ordinary keys stand there once, with ``side`` "pairs". Those of hot keys stand there
    twice: as "orders" for the order measures and as "deliveries" for the distances. To count the joined
    rows, sum ``w`` where ``side`` is not "deliveries".
    """
    return full_channel_rows(Lake(spark, root))


def join_orders_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payment report's joined rows in weighted form: ``w`` joined rows per row."""
    return full_payment_rows(Lake(spark, root))


def grouped_stats(spark: SparkSession, root: str) -> DataFrame:
    """The seven statistics of the four channel measures per day and type."""
    return channel_daily_stats_full(spark, root)


def _one_stat(spark: SparkSession, root: str, stat: str) -> DataFrame:
    report = channel_daily_stats_full(spark, root)
    return report.select(*CHANNEL_KEYS, *[f"{m}_{stat}" for m in CHANNEL_MEASURES])


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Channel report sums of the four measures per day and type."""
    return _one_stat(spark, root, "sum")


def agg_mean(spark: SparkSession, root: str) -> DataFrame:
    """Channel report means of the four measures per day and type."""
    return _one_stat(spark, root, "mean")


def agg_median(spark: SparkSession, root: str) -> DataFrame:
    """Channel report exact medians of the four measures per day and type."""
    return _one_stat(spark, root, "median")


def agg_min(spark: SparkSession, root: str) -> DataFrame:
    """Channel report minimums of the four measures per day and type."""
    return _one_stat(spark, root, "min")


def agg_max(spark: SparkSession, root: str) -> DataFrame:
    """Channel report maximums of the four measures per day and type."""
    return _one_stat(spark, root, "max")


def agg_std(spark: SparkSession, root: str) -> DataFrame:
    """Channel report sample standard deviations of the four measures per day and type."""
    return _one_stat(spark, root, "std")


def agg_var(spark: SparkSession, root: str) -> DataFrame:
    """Channel report sample variances of the four measures per day and type."""
    return _one_stat(spark, root, "var")


def sort_by_group_keys(spark: SparkSession, root: str) -> DataFrame:
    """The channel report in ascending key order."""
    return channel_daily_stats_full(spark, root).orderBy(*CHANNEL_KEYS)


def union_daily_batches(spark: SparkSession, root: str) -> DataFrame:
    """The orders of all arrival days, one daily batch after the other, repeats kept."""
    return Lake(spark, root).orders()


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each order's creation text with the timestamp it names (NULL if unreadable)."""
    text = F.col("order_moment_created")
    return Lake(spark, root).orders().select("order_id", "order_moment_created", moment_timestamp(text).alias("moment"))


def truncate_to_day(spark: SparkSession, root: str) -> DataFrame:
    """Each order's creation text with the day it names."""
    text = F.col("order_moment_created")
    return Lake(spark, root).orders().select("order_id", "order_moment_created", moment_date(text).alias("date"))


def round_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Order amounts rounded to whole cents, half to even."""
    x = F.col("order_amount")
    return Lake(spark, root).orders().select(
        "order_id", "order_amount", cents(x).alias("cents"), round_cents(F.nanvl(x, F.lit(None)) * 100).alias("rounded")
    )


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Arrival days split into zero-padded year, month and day folder names."""
    d = F.col("ingest_date")
    return (
        Lake(spark, root)
        .orders()
        .select("ingest_date")
        .distinct()
        .select(
            "ingest_date",
            F.date_format(d, "yyyy").alias("year"),
            F.date_format(d, "MM").alias("month"),
            F.date_format(d, "dd").alias("day"),
        )
    )


def date_range(spark: SparkSession, root: str, run_date: str = "2021-11-30") -> DataFrame:
    """Every arrival day each job's next run on ``run_date`` reads, from its cursor.

    A job that never ran starts with its schedule.
    """
    end = F.lit(run_date).cast("date")
    jobs = spark.createDataFrame([(job,) for job in KNOWN_JOBS], "dag_id STRING")
    latest = jobs.join(latest_runs(Lake(spark, root).job_cursors(), before=run_date), "dag_id", "full")
    start = F.coalesce("cursor_date", F.lit(SCHEDULE_START))
    days = F.when(start <= end, F.sequence(start, end))
    return latest.select("dag_id", F.explode(days).alias("day"))


def iso_date_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Cursor texts read as dates and written back in ISO form."""
    c = Lake(spark, root).job_cursors()
    d = lenient_date(F.col("cursor_date"))
    return c.select("run_seq", "cursor_date", d.alias("day"), F.date_format(d, "yyyy-MM-dd").alias("iso"))


def table_from_filename(spark: SparkSession, root: str, landing_root: str = "/landing") -> DataFrame:
    """Inbox CSV paths with the table they land in and that table's folder."""
    files = candidate_files(Lake(spark, root).csv_drops())
    base = landing_root.rstrip("/")
    landing_path = F.concat(F.lit(f"{base}/unknown/"), F.col("table_name"), F.lit(".parquet"))
    for stem, (table, _) in KNOWN_FILES.items():
        landing_path = F.when(F.col("table_name") == stem, F.lit(table_path(base, table))).otherwise(landing_path)
    return files.select(
        "drop_id",
        "path",
        "table_name",
        landing_path.alias("landing_path"),
    )


def landing_write(spark: SparkSession, root: str) -> DataFrame:
    """Land the inbox files pending against the ledger into a fresh landing
    folder (with a copy of the ledger) and read the landed orders back,
    partition column included."""
    lake = Lake(spark, root)
    scratch = scratch_path(spark, "landing")
    lake.ingest_ledger().write.parquet(f"{scratch}/ledger")
    ingest.run_ingest(
        spark, lake.csv_drops(), f"{scratch}/ledger", f"{scratch}/landing", f"{scratch}/runlog", ingest.DEFAULT_RUN_DATE
    )
    return Lake(spark, f"{scratch}/landing").orders()


def report_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the channel report partitioned by business day into a fresh
    folder and read it back."""
    path = f"{scratch_path(spark, 'report')}/channel_report"
    write_report(channel_daily_stats_full(spark, root), path)
    return read_report(spark, path, CHANNEL_REPORT_COLUMNS)


def cursor_upsert(spark: SparkSession, root: str, run_date: str = "2021-11-30") -> DataFrame:
    """Copy the cursor log to a fresh folder, append a channel job run for
    ``run_date`` and return each job's cursor afterwards."""
    path = f"{scratch_path(spark, 'runlog')}/job_cursors"
    Lake(spark, root).job_cursors().write.parquet(path)
    append_cursor(spark, path, CHANNEL_JOB, run_date)
    return latest_runs(spark.read.parquet(path))


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled channel run (cursor, window, gate, statistics)."""
    return channel_daily_stats(spark, root)

