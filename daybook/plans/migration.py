"""Move an old landing zone into typed tables.

The old zone has a folder ``<table>/YYYY/MM/DD`` per table and arrival day, and each day's files have the types that its values suggested: a column is BIGINT
on one day and DOUBLE on the next. Days that were stored alike are read together, cast to the table's own types and landed as one load, so
a migration that stops half-way shows nothing, and days already moved are skipped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators.profile import column_profile
from daybook.schemas import KNOWN_FILES
from daybook.sources import loads
from daybook.sources.lake import table_path

DAY_FOLDER = r"^(.*/([0-9]{4})/([0-9]{2})/([0-9]{2}))/[^/]+\z"
SCHEMA_READERS = 16


def day_folders(spark: SparkSession, zone: str, stem: str) -> DataFrame:
    """The day folders of an old table: ``folder, ingest_date, modification_time, length``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{zone}/{stem}")
    part = lambda i: F.regexp_extract("path", DAY_FOLDER, i)
    days = files.where(F.col("path").rlike(DAY_FOLDER)).select(
        part(1).alias("folder"), F.to_date(F.concat_ws("-", part(2), part(3), part(4))).alias("ingest_date"), "modificationTime", "length",
    )
    return days.groupBy("folder", "ingest_date").agg(F.max("modificationTime").cast("timestamp_ntz").alias("modification_time"), F.sum("length").alias("length"))


def _cast(rows: DataFrame, columns) -> DataFrame:
    """The table's columns with its types; a column that a day lacks is null, and so is NaN."""
    stored = dict(rows.dtypes)
    out = []
    for name, kind in columns:
        value = F.col(name) if name in stored else F.lit(None)
        if stored.get(name) in ("double", "float"):
            value = F.nanvl(value, F.lit(None))
        out.append(value.cast(kind).alias(name))
    return rows.select(*out, F.regexp_extract(F.col("_metadata.file_path"), r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+\z", 1).alias("day"))


def migrate(spark: SparkSession, zone: str, root: str, run_date) -> DataFrame:
    """Land every day folder of ``zone`` that the ledger under ``root`` doesn't show yet; the old folders stay as they are.

    Returns ``table_name, ingest_date, column_name, stored_type`` of the days moved now.
    """
    load, moved, committed = loads.new_load(), [], []
    seen = {r["path"] for r in loads.ledger(spark, root).where("status = 'LANDED'").select("path").collect()}
    for stem, (table, columns) in KNOWN_FILES.items():
        days = [r for r in day_folders(spark, zone, stem).collect() if r["folder"] not in seen]
        if not days:
            continue
        # One footer a day tells how it was stored.
        with ThreadPoolExecutor(SCHEMA_READERS) as pool:
            schemas = list(pool.map(lambda r: spark.read.parquet(r["folder"]).schema, days))
        alike: dict[str, tuple[StructType, list]] = {}
        for day, schema in zip(days, schemas):
            alike.setdefault(schema.json(), (schema, []))[1].append(day)
            moved += [(table, day["ingest_date"], f.name, {"long": "bigint"}.get(f.dataType.typeName(), f.dataType.typeName()).upper()) for f in schema]
        rows = reduce(DataFrame.unionByName, [_cast(spark.read.schema(schema).parquet(*[r["folder"] for r in group]), columns) for schema, group in alike.values()])
        rows = rows.withColumns({"ingest_date": F.to_date("day", "yyyy/MM/dd"), "load": F.lit(load), "file": F.xxhash64(F.lit(stem), "day")}).drop("day")
        loads.stage(rows, table_path(root, table))
        counts = spark.read.schema("ingest_date date, load string").parquet(table_path(root, table)).where(F.col("load") == load).groupBy("ingest_date").count()
        known = spark.createDataFrame(days, "folder string, ingest_date date, modification_time timestamp_ntz, length bigint")
        committed.append(known.join(counts, "ingest_date", "left").select(
            F.lit(load).alias("load"), F.xxhash64(F.lit(stem), F.date_format("ingest_date", "yyyy/MM/dd")).alias("file"), F.lit(run_date).cast("date").alias("landed_on"),
            F.col("folder").alias("path"), "modification_time", "length", F.lit(stem).alias("table_name"), "ingest_date", F.lit(None).cast("string").alias("charset"),
            F.coalesce("count", F.lit(0)).alias("row_count"), F.lit(loads.LANDED).alias("status"),
        ))
    if committed:
        loads.commit(reduce(DataFrame.unionByName, committed), root)
    return spark.createDataFrame(moved, "table_name string, ingest_date date, column_name string, stored_type string")


def migrated_columns(spark: SparkSession, root: str, moved: DataFrame) -> DataFrame:
    """How the columns of moved days were stored and what the new tables hold of them."""
    lake, parts = loads.GrowingLake(spark, "", root), []
    for table, columns in KNOWN_FILES.values():
        found = column_profile(lake.table(table), ["ingest_date"], columns)
        types = F.create_map(*[F.lit(x) for c, kind in columns for x in (c, kind.upper())])
        parts.append(found.withColumns({"table_name": F.lit(table), "landed_type": F.element_at(types, F.col("column_name"))}))
    return moved.join(reduce(DataFrame.unionByName, parts), ["table_name", "ingest_date", "column_name"]).select(
        "table_name", "ingest_date", "column_name", "stored_type", "landed_type", "rows", "non_nulls", "distinct_values",
    )
