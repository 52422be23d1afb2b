"""The daily report jobs: compute, write the report partitions, advance the cursor.

A job takes its run date as a parameter and never reads the clock. The report
is written before the cursor is appended, so a crash in between leaves the
old cursor and a rerun recomputes and rewrites the same partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.plans import incremental as inc
from daybook.plans import full
from daybook.plans.reports import CHANNEL_REPORT_COLUMNS, PAYMENT_REPORT_COLUMNS, channel_stats, payment_stats
from daybook.session import scratch_path
from daybook.sources.lake import Lake, read_or_none
from daybook.sources.reports import PARTITION_COLUMNS, write_report
from daybook.sources.runlog import CHANNEL_JOB, PAYMENT_JOB, SCHEDULE_START, append_cursor, cursor_for

WINDOW, RESTATE = "window", "restate"


@dataclass
class RunOutcome:
    job: str
    run_date: dt.date
    cursor: dt.date
    mode: str
    gated: bool = False
    missing: list[str] = field(default_factory=list)
    days_written: int = 0


def read_runlog(spark: SparkSession, runlog_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(runlog_path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def job_cursor(spark: SparkSession, runlog_path: str, job: str, run_date) -> dt.date:
    log = read_runlog(spark, runlog_path)
    return SCHEDULE_START if log is None else cursor_for(log, job, run_date)


def rewrite_days(spark: SparkSession, report: DataFrame, report_path: str, days: set[tuple]) -> int:
    """Write ``report`` and clear those of ``days`` (year, month, day) it has no rows for.

    The report is computed once, into a scratch table; returns how many partitions it fills.
    """
    held = scratch_path(spark, "report")
    report.write.parquet(held)
    report = spark.read.schema(report.schema).parquet(held)
    filled = {tuple(r) for r in report.select(*PARTITION_COLUMNS).distinct().collect()}
    write_report(report, report_path, clear_days=sorted(days - filled))
    return len(filled)


def _written_days(spark: SparkSession, report_path: str) -> set[tuple]:
    """Days (year, month, day) that hold rows in a written report; none when there is no report yet."""
    found = read_or_none(spark, report_path)
    if found is None:
        return set()
    return {tuple(int(v) for v in r) for r in found.select(*PARTITION_COLUMNS).distinct().collect()}


def run_report_job(
    spark: SparkSession,
    lake_root: str,
    report_path: str,
    runlog_path: str,
    job: str,
    run_date,
    mode: str = WINDOW,
) -> RunOutcome:
    """Run ``job`` (``channel_daily_stats`` or ``payment_daily_stats``) for ``run_date``.

    ``window`` mode reproduces the scheduled run: it reads the arrival window
    since the cursor, is skipped (and says so) when an input has no row in the
    window, and still advances the cursor. ``restate`` mode recomputes every
    report partition touched by rows landed since the cursor from all history,
    clears those left without rows, and advances the cursor only after the write.
    """
    if job not in (CHANNEL_JOB, PAYMENT_JOB):
        raise ValueError(f"unknown report job {job!r}")
    lake = Lake(spark, lake_root)
    end = as_date(run_date)
    start = job_cursor(spark, runlog_path, job, end)
    outcome = RunOutcome(job, end, start, mode)
    if mode == WINDOW:
        outcome.missing = inc.missing_inputs(lake, inc.JOB_INPUTS[job], start, end)
        if outcome.missing:
            outcome.gated = True
        else:
            build = inc.channel_window_report if job == CHANNEL_JOB else inc.payment_window_report
            report = build(spark, lake_root, end, cursor=start)
            outcome.days_written = rewrite_days(spark, report, report_path, set())
    elif mode == RESTATE:
        outcome.days_written = restate(lake, report_path, job, start, end)[0]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    append_cursor(spark, runlog_path, job, end)
    return outcome


def restate(lake: Lake, report_path: str, job: str, start: dt.date, end: dt.date) -> tuple[int, DataFrame]:
    """Recompute what rows new since ``start`` touch in a written report, from all rows landed up to ``end``.

    Whole report partitions are recomputed: a partition (year, month, day) can hold rows of several creation dates, and an untouched
    date in a touched partition must survive the overwrite. Returns how many partitions were filled, and the touched days.
    """
    touched, restated = (
        (inc.channel_touched_days, inc.restated_channel_days)
        if job == CHANNEL_JOB
        else (inc.payment_touched_days, inc.restated_payment_days)
    )
    touched_days = inc.collected_days(lake.spark, touched(lake, start, end).drop("new_rows"))
    days = touched_days.select(*PARTITION_COLUMNS).distinct()
    filled = rewrite_days(lake.spark, restated(lake, days, end), report_path, {tuple(r) for r in days.collect()})
    return filled, touched_days


def write_full_report(lake: Lake, report_path: str, job: str) -> int:
    """Write a report recomputed from every row of ``lake``, clearing days that have none left; returns how many days it holds."""
    if job == CHANNEL_JOB:
        report = channel_stats(full.full_channel_rows(lake)).select(*CHANNEL_REPORT_COLUMNS)
    else:
        report = payment_stats(full.full_payment_rows(lake)).select(*PAYMENT_REPORT_COLUMNS)
    return rewrite_days(lake.spark, report, report_path, _written_days(lake.spark, report_path))


def run_replay_job(
    spark: SparkSession,
    lake_root: str,
    report_path: str,
    runlog_path: str,
    job: str,
    first=inc.REPLAY_FIRST,
    last=inc.REPLAY_LAST,
) -> int:
    """Rebuild a report as the daily window runs from ``first`` to ``last``
    would leave it, write it, clear all other days, and leave the cursor at ``last``.

    Returns how many days the report holds."""
    build = inc.channel_replay_report if job == CHANNEL_JOB else inc.payment_replay_report
    report = build(spark, lake_root, first, last).drop(inc.RUN_DATE)
    days = rewrite_days(spark, report, report_path, _written_days(spark, report_path))
    append_cursor(spark, runlog_path, job, last)
    return days


def run_full_job(spark: SparkSession, lake_root: str, report_path: str, job: str) -> tuple[int, int]:
    """Write ``job``'s report recomputed from every landed row, replacing the days it holds.

    Returns how many days were written, and how many joined rows were left out because their
    creation text does not read.
    """
    build, unreadable = (
        (full.channel_daily_stats_full, full.channel_unreadable_count)
        if job == CHANNEL_JOB
        else (full.payment_daily_stats_full, full.payment_unreadable_count)
    )
    days = rewrite_days(spark, build(spark, lake_root), report_path, set())
    return days, unreadable(spark, lake_root).first()["rows"]


def read_report(spark: SparkSession, report_path: str, columns) -> DataFrame:
    """A written report read back with its partition columns as INT."""
    df = spark.read.parquet(report_path)
    return df.select(*[F.col(c).cast("int").alias(c) if c in PARTITION_COLUMNS else F.col(c) for c in columns])
