"""Landing inbox files continuously as they arrive.

The inbox listing (one row per file version, with its bytes) is read as a
stream. Each micro-batch lands its versions with the batch lander against the
ledger as it stands, then appends the outcomes to the ledger. A version
dropped again under an earlier path is a new row of the listing and is read
like any other. The ledger rows of a batch are written to a folder named by
the batch id in overwrite mode, so a batch replayed after a restart records
each version once; landing a version twice replaces the same partition with
the same rows.

Versions of one path for the same arrival day are resolved as in the batch
lander: the latest is read and the others are SUPERSEDED, also when the newer
version arrives in a later micro-batch (the batch records which earlier
versions it superseded). FAILED versions are not retried within the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.ingest import (
    FAILED,
    LANDED,
    LEDGER_COLUMNS,
    SUPERSEDED,
    VERSION,
    land_plan,
    ledger_rows,
    pending_versions,
    read_plan,
)
from daybook.session import scratch_path
from daybook.sources.lake import read_or_none, stream_source, table_path

# A run date later than any inbox file: the stream reads every version.
OPEN_END = dt.date(9999, 12, 31)


def effective_ledger(spark: SparkSession, state_root: str, before: int | None = None) -> DataFrame | None:
    """The ledger rows the stream appended, with versions that a later batch
    superseded shown as SUPERSEDED (charset and row_count NULL).

    Appended rows are never rewritten: each batch writes its own rows and,
    separately, the earlier versions it superseded, both keyed by batch id.
    """
    rows = read_or_none(spark, f"{state_root}/ledger")
    if rows is None:
        return None
    marks = read_or_none(spark, f"{state_root}/superseded")
    if before is not None:
        rows = rows.where(F.col("batch") < before)
        marks = None if marks is None else marks.where(F.col("batch") < before)
    rows = rows.drop("batch")
    if marks is None:
        return rows.select(*LEDGER_COLUMNS, "drop_id")
    marks = marks.select(*VERSION).distinct().withColumn("__superseded", F.lit(True))
    sup = F.col("__superseded").isNotNull()
    return rows.join(marks, VERSION, "left").select(
        *VERSION,
        "table_name",
        "ingest_date",
        F.when(~sup, F.col("charset")).alias("charset"),
        F.when(~sup, F.col("row_count")).alias("row_count"),
        F.when(sup, F.lit(SUPERSEDED)).otherwise(F.col("status")).alias("status"),
        "drop_id",
    )


def lander_batch_writer(seed_ledger: DataFrame, state_root: str, landing_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = effective_ledger(spark, state_root, before=batch_id)
        ledger = seed_ledger.select(*VERSION, "status")
        if earlier is not None:
            ledger = ledger.unionByName(earlier.select(*VERSION, "status"))
        plan = read_plan(pending_versions(batch, ledger, OPEN_END)).persist()
        try:
            land_plan(plan, landing_root)
            if earlier is not None:
                # Versions read by an earlier batch that this batch's newer
                # version of the same path and day replaces.
                read_now = plan.where(F.col("status") != SUPERSEDED).select(
                    "path", "ingest_date", F.struct("modification_time", "drop_id").alias("__newer")
                )
                replaced = (
                    earlier.where(F.col("status").isin(LANDED, FAILED))
                    .join(read_now, ["path", "ingest_date"])
                    .where(F.struct("modification_time", "drop_id") < F.col("__newer"))
                    .select(*VERSION)
                    .distinct()
                )
                replaced.coalesce(1).write.mode("overwrite").parquet(f"{state_root}/superseded/batch={batch_id}")
            ledger_rows(plan, "drop_id").coalesce(1).write.mode("overwrite").parquet(f"{state_root}/ledger/batch={batch_id}")
        finally:
            plan.unpersist()

    return handle


def start_lander_stream(
    spark: SparkSession,
    drops_path: str,
    seed_ledger: DataFrame,
    state_root: str,
    landing_root: str,
    max_files: int | None = None,
):
    """Start landing the inbox listing at ``drops_path`` as a stream."""
    schema = spark.read.parquet(drops_path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, name = stream_source(spark, drops_path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)
    handle = lander_batch_writer(seed_ledger, state_root, landing_root)
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def ingest_csvs_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the inbox listing through the lander, starting from the ledger
    under ``root``; returns the ledger rows the stream appended."""
    state = scratch_path(spark, "lander-stream")
    seed = spark.read.parquet(table_path(root, "ingest_ledger"))
    q = start_lander_stream(spark, table_path(root, "csv_drops"), seed, state, f"{state}/landing")
    q.awaitTermination()
    return effective_ledger(spark, state).select(*LEDGER_COLUMNS)
