"""Taking an arrival day back out of the landing tables and of both written reports.

Withdrawn days are named in a small log beside the reports, and readers leave their rows out: one appended record hides a day in all four
tables at once, and another shows it again. The landed files of other days are not touched. The reports follow: the days
with joined rows that hold a withdrawn one are recomputed from what is left, and those without rows are cleared.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.operators.stats import STATISTICS
from daybook.plans import incremental as inc
from daybook.plans.catchup import REPORTS, by_measure, report_path
from daybook.plans.jobs import read_report, rewrite_days, write_full_report
from daybook.plans.reports import DAY
from daybook.session import scratch_path
from daybook.sources.lake import LANDING_TABLES, Lake, read_or_none, table_path
from daybook.sources.reports import PARTITION_COLUMNS
from daybook.sources.runlog import CHANNEL_JOB

LOG = "withdrawn_days"
LOG_SCHEMA = "step BIGINT, ingest_date DATE, withdrawn BOOLEAN"
BEFORE, AFTER = "before", "after"


def _log(spark: SparkSession, state: str) -> list:
    """All records, oldest first: a few rows per withdrawn day."""
    found = read_or_none(spark, table_path(state, LOG))
    return [] if found is None else found.orderBy("step").collect()


def withdrawn_days(spark: SparkSession, state: str) -> set[dt.date]:
    """Arrival days that are withdrawn now."""
    last = {r["ingest_date"]: r["withdrawn"] for r in _log(spark, state)}
    return {day for day, gone in last.items() if gone}


@dataclass(frozen=True)
class LakeWithoutDays(Lake):
    """The tables under ``root``, whose landing tables lack the rows of some arrival days."""

    without: frozenset[dt.date]

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name not in LANDING_TABLES or not self.without:
            return rows
        return rows.where(~F.col("ingest_date").isin(*sorted(self.without)))


def set_day(spark: SparkSession, root: str, state: str, day, withdrawn: bool = True) -> DataFrame:
    """Withdraw an arrival day, or put it back, and correct both reports under ``state``; returns what changed in them.

    The report days that will change are copied aside before the record is written, and rewritten after it. A run that was cut
    short is completed by the next call with the same arguments, which then returns the same changes.
    """
    day, log = as_date(day), _log(spark, state)
    last = next((r for r in reversed(log) if r["ingest_date"] == day), None)
    recorded = last is not None and last["withdrawn"] == withdrawn
    step = last["step"] if recorded else len(log)
    others = frozenset(withdrawn_days(spark, state) - {day})
    whole, less = LakeWithoutDays(spark, root, others), LakeWithoutDays(spark, root, others | {day})
    old_reports = f"{state}/{LOG}-{BEFORE}/{step}"
    days = {}
    for job, (_, _, columns) in REPORTS.items():
        touched = inc.channel_touched_days if job == CHANNEL_JOB else inc.payment_touched_days
        found = touched(whole, day, dt.date.max, new=F.col("ingest_date") == F.lit(day))
        days[job] = inc.collected_days(spark, found.select(*PARTITION_COLUMNS).distinct())
        if not recorded:
            old = read_report(spark, report_path(state, job), columns).join(F.broadcast(days[job]), list(PARTITION_COLUMNS), "left_semi")
            old.write.mode("overwrite").parquet(f"{old_reports}/{job}")
    if not recorded:
        spark.createDataFrame([(step, day, withdrawn)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(state, LOG))
    changes = []
    for job, (_, _, columns) in REPORTS.items():
        restated = inc.restated_channel_days if job == CHANNEL_JOB else inc.restated_payment_days
        report = restated(less if withdrawn else whole, days[job], dt.date.max)
        rewrite_days(spark, report, report_path(state, job), {tuple(r) for r in days[job].collect()})
        new = read_report(spark, report_path(state, job), columns).join(F.broadcast(days[job]), list(PARTITION_COLUMNS), "left_semi")
        old = spark.read.schema(new.schema).parquet(f"{old_reports}/{job}")
        changes.append(report_changes(by_measure(old, job), by_measure(new, job)))
    return reduce(DataFrame.unionByName, changes)


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two reports, one row per measure, that differ: their key, ``change`` (added, removed or changed) and the new statistics."""
    key = ["report", *DAY, "label", "measure"]
    before, after = (df.select(*key, F.struct(*STATISTICS).alias(name)) for df, name in ((old, BEFORE), (new, AFTER)))
    change = F.when(F.col(BEFORE).isNull(), "added").when(F.col(AFTER).isNull(), "removed").otherwise("changed")
    both = before.join(after, key, "full_outer").where(~F.col(BEFORE).eqNullSafe(F.col(AFTER)))
    return both.select(*key, change.alias("change"), f"{AFTER}.*")


def withdraw_landed_day(spark: SparkSession, root: str, bad_day: str = "2021-09-20") -> DataFrame:
    """Write both reports into a fresh folder, withdraw ``bad_day`` and return how that changed them."""
    state = scratch_path(spark, "withdrawal")
    for job in REPORTS:
        write_full_report(Lake(spark, root), report_path(state, job), job)
    return set_day(spark, root, state, bad_day)
