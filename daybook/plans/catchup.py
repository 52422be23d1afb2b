"""Bring everything up to date after a stop: land the piled-up inbox, then restate both reports.

Everything a run writes lies under one ``state`` folder: landed rows and their ledger, the cursor log, and the reports. Tables landed earlier are
only read. Files land first and are recorded with the run's date; then each report's touched days are recomputed; the cursors move last. So
whatever point a run stops at, the next one finds the same days to mend and leaves the same tables and reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.operators.stats import STATISTICS
from daybook.plans import ingest
from daybook.plans.jobs import read_report, restate
from daybook.plans.reports import CHANNEL_MEASURES, CHANNEL_REPORT_COLUMNS, DAY, PAYMENT_MEASURES, PAYMENT_REPORT_COLUMNS
from daybook.schemas import KNOWN_FILES
from daybook.session import scratch_path
from daybook.sources import loads
from daybook.sources.inbox import file_records, typed_records
from daybook.sources.lake import Lake, read_or_none, table_path
from daybook.sources.runlog import CHANNEL_JOB, INGEST_JOB, PAYMENT_JOB, append_cursor, cursor_for

REPORTS = {
    CHANNEL_JOB: ("channel_type", CHANNEL_MEASURES, CHANNEL_REPORT_COLUMNS),
    PAYMENT_JOB: ("payment_method", PAYMENT_MEASURES, PAYMENT_REPORT_COLUMNS),
}


def report_path(state: str, job: str) -> str:
    return f"{state}/reports/{job}"


def runlog_path(state: str) -> str:
    return table_path(state, "job_cursors")


def by_measure(report: DataFrame, job: str) -> DataFrame:
    """A report with one row per measure: ``report``, the day, ``label`` (its channel type or payment method), ``measure`` and its seven statistics."""
    label, measures, _ = REPORTS[job]
    each = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{s}").alias(s) for s in STATISTICS]) for m in measures])
    return report.select(F.lit(job).alias("report"), *DAY, F.col(label).alias("label"), F.explode(each).alias("m")).select("report", *DAY, "label", "m.*")


def land_drops(spark: SparkSession, drops: DataFrame, consumed: DataFrame, state: str, run_date) -> None:
    """Land the inbox versions that neither ``consumed`` nor the ledger under ``state`` records.

    ``consumed`` is an earlier ledger. All files of a run show up together, once their ledger rows are written.
    """
    plan = ingest.read_plan(ingest.pending_versions(drops, all_outcomes(spark, consumed, state), run_date))
    plan = as_load(plan, run_date).persist()
    try:
        land_load(plan, state)
    finally:
        plan.unpersist()


def all_outcomes(spark: SparkSession, earlier: DataFrame, state: str) -> DataFrame:
    """Versions and their status, from an earlier ledger and the one under ``state``."""
    key = [*ingest.VERSION, "status"]
    return earlier.select(*key).unionByName(loads.ledger(spark, state).select(*key))


def as_load(plan: DataFrame, run_date) -> DataFrame:
    """``read_plan`` rows as one new load of ``run_date``."""
    return plan.withColumns({
        "load": F.lit(loads.new_load()), "file": F.xxhash64(*ingest.VERSION), "landed_on": F.lit(as_date(run_date)),
    })


def land_load(plan: DataFrame, state: str) -> None:
    """Stage the rows of a load's LANDED files, then record all its files, which shows the rows. ``plan`` is read several times."""
    if plan.isEmpty():
        return
    for stem, (table, columns) in KNOWN_FILES.items():
        files = plan.where((F.col("status") == ingest.LANDED) & (F.col("table_name") == stem))
        rows = typed_records(file_records(files), stem)
        loads.stage(rows.select(*[c for c, _ in columns], *loads.PLACE), table_path(state, table))
    ingest.land_unknown_tables(plan, state)
    loads.commit(ingest.ledger_rows(plan, "load", "file", "landed_on"), state)


def catch_up(spark: SparkSession, root: str, state: str, drops: DataFrame, run_date) -> dict[str, DataFrame]:
    """Land what is pending in ``drops`` and bring both reports under ``state`` up to ``run_date``.

    ``root`` holds the tables, the ledger and the cursor log as earlier jobs left them. Returns each report's touched days.
    """
    earlier, end = Lake(spark, root), as_date(run_date)
    if read_or_none(spark, runlog_path(state)) is None:
        earlier.job_cursors().coalesce(1).write.mode("overwrite").parquet(runlog_path(state))
    land_drops(spark, drops, earlier.ingest_ledger(), state, end)
    lake = loads.GrowingLake(spark, root, state)
    cursors = spark.read.parquet(runlog_path(state))
    touched = {job: restate(lake, report_path(state, job), job, cursor_for(cursors, job, end), end)[1] for job in REPORTS}
    for job in (INGEST_JOB, *REPORTS):
        append_cursor(spark, runlog_path(state), job, end)
    return touched


def catch_up_run(spark: SparkSession, root: str, run_date: str = ingest.DEFAULT_RUN_DATE) -> DataFrame:
    """Catch up from the tables under ``root`` into a fresh folder; returns the touched days of both reports, one row per measure."""
    state = scratch_path(spark, "catch-up")
    touched = catch_up(spark, root, state, Lake(spark, root).csv_drops(), run_date)
    parts = []
    for job, days in touched.items():
        report = read_report(spark, report_path(state, job), REPORTS[job][2])
        parts.append(by_measure(report.join(days, list(DAY), "left_semi"), job))
    return reduce(DataFrame.unionByName, parts)
