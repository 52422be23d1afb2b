"""The cursor log of the daily jobs.

Each completed run appends one row ``(run_seq, dag_id, cursor_date,
written_at)``; a job's cursor is the ``cursor_date`` of its row with the
greatest ``run_seq``. The log is append-only, so a crash between a report
write and the cursor append leaves the old cursor in place and the rerun
repeats the same window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, lenient_date

# The day the jobs' schedule starts; the cursor of a job that never ran.
SCHEDULE_START = dt.date(2021, 8, 14)

INGEST_JOB = "ingest_csvs"
CHANNEL_JOB = "channel_daily_stats"
PAYMENT_JOB = "payment_daily_stats"
KNOWN_JOBS = (INGEST_JOB, CHANNEL_JOB, PAYMENT_JOB)

RUNLOG_SCHEMA = "run_seq BIGINT, dag_id STRING, cursor_date STRING, written_at TIMESTAMP_NTZ"


def _midnight(day: dt.date) -> F.Column:
    return F.lit(day).cast("timestamp_ntz")


def latest_runs(job_cursors: DataFrame, before: dt.date | str | None = None) -> DataFrame:
    """Per ``dag_id``, the row with the greatest ``run_seq`` (optionally among
    rows written before midnight of ``before``): dag_id, cursor_date (DATE),
    last_run_seq, last_written_at."""
    rows = job_cursors
    if before is not None:
        rows = rows.where(F.col("written_at") < _midnight(as_date(before)))
    best = F.max(F.struct("run_seq", "cursor_date", "written_at")).alias("__best")
    return rows.groupBy("dag_id").agg(best).select(
        "dag_id",
        lenient_date(F.col("__best.cursor_date")).alias("cursor_date"),
        F.col("__best.run_seq").alias("last_run_seq"),
        F.col("__best.written_at").alias("last_written_at"),
    )


def cursor_for(job_cursors: DataFrame, dag_id: str, run_date: dt.date | str) -> dt.date:
    """The arrival day a run of ``dag_id`` on ``run_date`` starts from.

    One small aggregate is brought to the driver: the cursor decides which
    partitions the run reads, so it must be known before planning the scan.
    """
    row = (
        latest_runs(job_cursors.where(F.col("dag_id") == dag_id), before=run_date)
        .select("cursor_date")
        .collect()
    )
    if row and row[0]["cursor_date"] is not None:
        return row[0]["cursor_date"]
    return SCHEDULE_START


def append_cursor(
    spark: SparkSession,
    runlog_path: str,
    dag_id: str,
    run_date: dt.date | str,
    written_at: dt.datetime | None = None,
) -> None:
    """Append ``(dag_id, run_date)`` to the cursor log at ``runlog_path``.

    ``written_at`` defaults to midnight of ``run_date``: jobs take their run
    date as a parameter and never read the clock.
    """
    day = as_date(run_date)
    stamp = written_at or dt.datetime(day.year, day.month, day.day)
    try:
        last = spark.read.parquet(runlog_path).agg(F.max("run_seq")).collect()[0][0]
    except Exception as err:  # an absent log starts at run_seq 1
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        last = None
    row = [(int(last or 0) + 1, dag_id, day.isoformat(), stamp)]
    spark.createDataFrame(row, RUNLOG_SCHEMA).coalesce(1).write.mode("append").parquet(runlog_path)
