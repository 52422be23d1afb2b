"""Landing the good records of files that fail, and putting the bad ones aside with a reason.

A file with one over-long record or one unconvertible number is held back whole, night after night. Salvaging judges its records one by
one: good ones land like those of any file, bad ones go to a quarantine table, and the ledger records the file as landed.
Files that can't be decoded stay pending. Landed rows, quarantined records and the ledger belong to one load and become visible together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans import ingest
from daybook.plans.catchup import all_outcomes, as_load, land_load
from daybook.session import scratch_path
from daybook.sources import loads
from daybook.sources.inbox import first_bad_value
from daybook.sources.lake import CSV_DROPS, INGEST_LEDGER, Lake, read_or_none, table_path

QUARANTINE = "quarantine"
LONG, BAD_VALUE, UNREADABLE = "long", "bad_value", "unreadable"


def _verdict(row: Column) -> Column:
    """Why a record can't land (``problem``, null if it can), and the column and text at fault."""
    width, bad, text = F.size("header"), first_bad_value(row, F.col("table_name")), F.lit(None).cast("string")
    return (
        F.when(F.size(row) > width, F.struct(F.lit(LONG).alias("problem"), text.alias("column_name"), F.try_element_at(row, width + 1).alias("value")))
        .when(bad.isNotNull(), F.struct(F.lit(BAD_VALUE).alias("problem"), bad["column_name"].alias("column_name"), bad["value"].alias("value")))
        .otherwise(F.struct(text.alias("problem"), text.alias("column_name"), text.alias("value")))
    )


def judged_files(plan: DataFrame) -> DataFrame:
    """The FAILED files of a ``read_plan``, with a verdict beside each record, and the versions that gave way to a readable one of them."""
    failed = plan.where(F.col("status") == ingest.FAILED).withColumn("verdicts", F.when(F.col("decodable"), F.transform("rows", _verdict)))
    readable = failed.where("decodable").select("path", "ingest_date")
    gave_way = plan.where(F.col("status") == ingest.SUPERSEDED).join(readable, ["path", "ingest_date"], "left_semi")
    return failed.unionByName(gave_way, allowMissingColumns=True)


def judged_records(files: DataFrame) -> DataFrame:
    """One row per record of ``judged_files``, and one for each file that can't be read."""
    each = F.posexplode_outer(F.arrays_zip("rows", "verdicts")).alias("at", "r")
    rows = files.where((F.col("status") == ingest.FAILED) & (~F.col("decodable") | (F.size("rows") > 0)))
    rows = rows.withColumn("rows", F.when(F.col("decodable"), F.col("rows"))).select("source", "drop_id", "table_name", "decodable", "load", each)
    problem = F.when(F.col("decodable"), F.col("r.verdicts.problem")).otherwise(F.lit(UNREADABLE))
    return rows.select(
        "source", "drop_id", "table_name", (F.col("at") + 1).cast("bigint").alias("record_no"), F.when(F.col("decodable"), F.size("r.rows")).alias("fields"),
        problem.isNull().alias("landed"), problem.alias("problem"), F.col("r.verdicts.column_name").alias("column_name"), F.col("r.verdicts.value").alias("value"),
        F.col("load"),
    )


def salvage(spark: SparkSession, drops: dict[str, DataFrame], earlier: DataFrame, state: str, run_date) -> DataFrame:
    """Salvage the files that a landing run on ``run_date`` would fail; returns what became of each record.

    ``drops`` are inbox listings by name, ``earlier`` is a ledger from before, and ``state`` holds the landed rows, their ledger and the
    quarantine. Files salvaged once are not read again.
    """
    seen = all_outcomes(spark, earlier, state)
    judged = [
        judged_files(ingest.read_plan(ingest.pending_versions(listing, seen, run_date))).withColumn("source", F.lit(source))
        for source, listing in drops.items()
    ]
    held = scratch_path(spark, "salvage")
    as_load(reduce(DataFrame.unionByName, judged), run_date).write.parquet(held)
    files = spark.read.parquet(held)
    records = judged_records(files)
    bad = records.where(~F.col("landed") & (F.col("problem") != UNREADABLE)).drop("landed")
    bad.write.mode("append").parquet(table_path(state, QUARANTINE))

    good = F.transform(F.filter(F.arrays_zip("rows", "verdicts"), lambda r: r["verdicts"]["problem"].isNull()), lambda r: r["rows"])
    salvaged = files.where(F.col("decodable") & (F.col("status") == ingest.FAILED)).withColumn("rows", good)
    salvaged = salvaged.withColumns({"status": F.lit(ingest.LANDED), "records": F.size("rows").cast("bigint")})
    land_load(salvaged.unionByName(files.where(F.col("status") == ingest.SUPERSEDED)), state)
    return records.drop("load")


def quarantined(spark: SparkSession, state: str) -> DataFrame | None:
    """Bad records of the files salvaged so far, without those of runs that were cut short; None before the first one."""
    found = read_or_none(spark, table_path(state, QUARANTINE))
    return None if found is None else found.join(loads.ledger(spark, state).select("load").distinct(), "load", "left_semi").drop("load")


def salvage_failed_files(spark: SparkSession, root: str, run_date: str = ingest.DEFAULT_RUN_DATE) -> DataFrame:
    """Salvage both inboxes into a fresh folder and return what became of each record."""
    lake = Lake(spark, root)
    drops = {name: lake.table(name) for name in (CSV_DROPS, "other_drops")}
    return salvage(spark, drops, lake.table(INGEST_LEDGER), scratch_path(spark, "salvaged"), run_date)
