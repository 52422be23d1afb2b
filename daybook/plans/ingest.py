"""Landing inbox CSV files into the date-partitioned landing tables.

A run on ``run_date`` considers every top-level ``.csv`` file version
modified before that day that the ledger does not record as landed. Its
arrival day (``ingest_date``) is the day after its modification. When one
path has several pending versions for the same arrival day, only the latest
is read; the others are recorded as SUPERSEDED. A version with a record
longer than its header, or with a value of a numeric column that does not
convert, FAILS and stays pending; the rest LAND, replacing what the same file
landed before for that day. Every outcome is appended to the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import charset as cs
from daybook.functions.csvtext import nullify
from daybook.functions.dates import as_date
from daybook.schemas import KNOWN_FILES
from daybook.sources.inbox import (
    candidate_files,
    file_checks,
    file_records,
    parsed_files,
    typed_records,
    with_header,
    with_text,
)
from daybook.sources.lake import Lake, read_or_none, table_path, unknown_path
from daybook.sources.runlog import INGEST_JOB, append_cursor

VERSION = ["path", "modification_time", "length"]
LEDGER_COLUMNS = ["path", "modification_time", "length", "table_name", "ingest_date", "charset", "row_count", "status"]
LANDED, FAILED, SUPERSEDED = "LANDED", "FAILED", "SUPERSEDED"
DEFAULT_RUN_DATE = "2021-12-11"


def _midnight(day: dt.date) -> F.Column:
    return F.lit(day).cast("timestamp_ntz")


def arrival_day(modified: F.Column) -> F.Column:
    return F.date_add(F.to_date(modified), 1)


def pending_versions(drops: DataFrame, ledger: DataFrame, run_date) -> DataFrame:
    """Candidate versions modified before ``run_date`` that the ledger does not
    record as consumed.

    A version is consumed once LANDED, or once SUPERSEDED by a later version
    of the same path for the same day: reading a superseded version on a
    rerun would replace the newer data it lost to.
    """
    day = as_date(run_date)
    landed = ledger.where(F.col("status").isin(LANDED, SUPERSEDED)).select(*VERSION)
    return (
        candidate_files(drops)
        .where(F.col("modification_time") < _midnight(day))
        .join(landed, VERSION, "left_anti")
        .withColumn("ingest_date", arrival_day(F.col("modification_time")))
    )


def discover_csv(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Inbox file versions the next ingest run must read."""
    lake = Lake(spark, root)
    return pending_versions(lake.csv_drops(), lake.ingest_ledger(), run_date).select(
        "drop_id", "path", "modification_time", "length", "table_name", "ingest_date"
    )


def csv_charset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Encoding of every inbox file, decided from its bytes."""
    c = F.col("content")
    return Lake(spark, root).csv_drops().select(
        "drop_id",
        cs.has_mark(c).alias("has_bom"),
        cs.valid_utf8(c).alias("valid_utf8"),
        cs.charset(c).alias("charset"),
    )


def _checked(files: DataFrame) -> DataFrame:
    """``files`` (with content) decoded, parsed and checked: one row per file."""
    return file_checks(parsed_files(with_text(files)))


def csv_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate file: record counts, malformed records and validity."""
    files = _checked(candidate_files(Lake(spark, root).csv_drops()))
    return files.select(
        "drop_id", "table_name", "charset", "records", "long_rows", "short_rows", "bad_value_rows", "valid"
    )


def csv_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Header against the landing table's columns: missing, extra, reordered."""
    files = candidate_files(Lake(spark, root).csv_drops()).where(F.col("table_name").isin(*KNOWN_FILES))
    files = with_header(with_text(files))
    expected = F.col("__expected")
    header = F.col("header")
    mapping = F.create_map(
        *[x for stem, (_, cols) in KNOWN_FILES.items() for x in (F.lit(stem), F.array(*[F.lit(n) for n, _ in cols]))]
    )
    files = files.withColumn("__expected", F.element_at(mapping, F.col("table_name")))
    in_header = F.filter(expected, lambda e: F.array_contains(header, e))
    in_expected = F.filter(header, lambda h: F.array_contains(expected, h))
    return files.select(
        "drop_id",
        "table_name",
        F.concat_ws(",", F.array_sort(F.array_except(expected, header))).alias("missing_columns"),
        F.concat_ws(",", F.array_sort(F.array_except(header, expected))).alias("extra_columns"),
        (in_header != F.array_distinct(in_expected)).alias("reordered"),
    )


def parse_table(spark: SparkSession, root: str, stem: str) -> DataFrame:
    """Typed records of every valid inbox ``<stem>.csv`` version."""
    files = candidate_files(Lake(spark, root).csv_drops()).where(F.col("table_name") == stem)
    valid = file_records(_checked(files).where(F.col("valid")))
    return typed_records(valid, stem).select("drop_id", "record_no", *[n for n, _ in KNOWN_FILES[stem][1]])


def csv_parse_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed food_orders rows of every valid inbox orders.csv version, bound by header name."""
    return parse_table(spark, root, "orders")


def csv_parse_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Typed deliveries rows of every valid inbox deliveries.csv version, bound by header name."""
    return parse_table(spark, root, "deliveries")


def csv_parse_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments rows of every valid inbox payments.csv version, bound by header name."""
    return parse_table(spark, root, "payments")


def csv_parse_channels(spark: SparkSession, root: str) -> DataFrame:
    """Typed channels rows of every valid inbox channels.csv version, bound by header name."""
    return parse_table(spark, root, "channels")


# ---------------------------------------------------------------- unknown tables

# Types inferred per file and column, narrowest first.
_INFERRED = ("bigint", "double", "boolean", "string")
_BOOLEAN_TEXT = ("True", "False", "true", "false", "TRUE", "FALSE")


def unknown_table_cells(recs: DataFrame) -> DataFrame:
    """Cells of records of tables the jobs do not know, with per-file column types.

    ``recs`` are ``file_records`` rows carrying ``ingest_date``. One row per
    (file, record, column): ``drop_id``, ``path``, ``table_name``, ``ingest_date``,
    ``record_no``, ``column_no``, ``column_name``, ``value`` (NULL for
    missing-value tokens) and ``column_type``, the narrowest of BIGINT,
    DOUBLE, BOOLEAN and STRING that holds every value of that column in that
    file (DOUBLE when all are missing, as a numeric column of gaps).
    """
    cells = recs.select(
        "drop_id",
        "path",
        "table_name",
        "ingest_date",
        "record_no",
        "fields",
        F.posexplode("header").alias("__c", "column_name"),
    ).select(
        "drop_id",
        "path",
        "table_name",
        "ingest_date",
        "record_no",
        "column_name",
        (F.col("__c") + 1).cast("int").alias("column_no"),
        nullify(F.try_element_at(F.col("fields"), F.col("__c") + 1)).alias("value"),
    )
    v = F.col("value")
    kinds = cells.groupBy("drop_id", "column_name").agg(
        F.count(v).alias("__present"),
        F.count(F.when(v.isNotNull() & v.try_cast("bigint").isNull(), 1)).alias("__not_int"),
        F.count(F.when(v.isNotNull() & v.try_cast("double").isNull(), 1)).alias("__not_num"),
        F.count(F.when(v.isNotNull() & ~v.isin(*_BOOLEAN_TEXT), 1)).alias("__not_bool"),
    )
    kinds = kinds.select(
        "drop_id",
        "column_name",
        F.when(F.col("__present") == 0, F.lit("double"))
        .when(F.col("__not_int") == 0, F.lit("bigint"))
        .when(F.col("__not_num") == 0, F.lit("double"))
        .when(F.col("__not_bool") == 0, F.lit("boolean"))
        .otherwise(F.lit("string"))
        .alias("column_type"),
    )
    return cells.join(kinds, ["drop_id", "column_name"])


def inbox_name(path: F.Column) -> F.Column:
    """The inbox folder of a file."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def _replace_files(rows: DataFrame, path: str) -> None:
    """Replace the landed rows of the files in ``rows``, which has ``ingest_date`` and ``inbox``.

    A table's rows of one day and inbox come from one file, so a new version never touches another inbox's rows.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "compression", "gzip"
    ).partitionBy("ingest_date", "inbox").parquet(path)


def _empty_files(landed: DataFrame, columns: DataFrame, path: str) -> None:
    """Leave no rows for landed files that hold a header only; ``columns`` has the table's columns."""
    empty = landed.where("records = 0").select("ingest_date", inbox_name(F.col("path")).alias("inbox")).distinct()
    for r in empty.collect():
        columns.limit(0).coalesce(1).write.mode("overwrite").parquet(
            f"{path}/ingest_date={r['ingest_date'].isoformat()}/inbox={r['inbox']}"
        )


def csv_parse_unknown_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every valid inbox CSV version of a table the jobs do not
    know, with column types inferred per file."""
    files = candidate_files(Lake(spark, root).csv_drops()).where(~F.col("table_name").isin(*KNOWN_FILES))
    files = files.withColumn("ingest_date", arrival_day(F.col("modification_time")))
    valid = file_records(_checked(files).where(F.col("valid")))
    return unknown_table_cells(valid).select(
        "drop_id", "table_name", "ingest_date", "record_no", "column_no", "column_name", "column_type", "value"
    )


# First match wins; a column without values is text.
_SHAPES = (("BIGINT", r"^-?[0-9]+\z"), ("DOUBLE", r"^-?[0-9]+(\.[0-9]+)?\z"), ("BOOLEAN", r"^(True|TRUE|true|False|FALSE|false)\z"))


def unknown_table_columns(files: DataFrame) -> DataFrame:
    """Columns of each unknown table over all its files, with one type that fits every value.

    ``files`` are landed ``read_plan`` rows. Types come from the text of all values together, so ``007``
    stays as it is once another file has text there. The second column of one name is ``<name>.1`` and so on; names
    compare exactly. Returns ``table_name, column_name, column_type, files, non_nulls, distinct_values``.
    """
    earlier = lambda name, i: F.size(F.filter(F.slice("header", 1, i), lambda other: other == name))
    unique = F.transform("header", lambda name, i: F.when(earlier(name, i) > 0, F.concat_ws(".", name, earlier(name, i))).otherwise(name))
    columns = files.select("table_name", "drop_id", "rows", F.posexplode(unique).alias("at", "column_name"))
    key = ["table_name", "column_name"]
    seen = columns.groupBy(*key).agg(F.count_distinct("drop_id").alias("files"))
    value = nullify(F.try_element_at(F.col("row"), F.col("at") + 1)).alias("value")
    values = columns.select(*key, "at", F.explode("rows").alias("row")).select(*key, value).where("value is not null")
    values = values.groupBy(*key, "value").count()
    v = F.col("value")
    fits = {kind: v.rlike(shape) for kind, shape in _SHAPES}
    fits["BIGINT"] = fits["BIGINT"] & v.try_cast("bigint").isNotNull()
    types = values.groupBy(*key).agg(F.sum("count").alias("non_nulls"), *[F.bool_and(fit).alias(kind) for kind, fit in fits.items()])
    chosen = F.coalesce(*[F.when(F.col(kind), F.lit(kind)) for kind in fits], F.lit("STRING"))
    types = types.select(*key, "non_nulls", chosen.alias("column_type"))
    same = F.when(F.col("column_type") == "STRING", v)
    for kind in fits:
        typed = v.try_cast(kind) + F.lit(0.0) if kind == "DOUBLE" else v.try_cast(kind)
        same = F.when(F.col("column_type") == kind, typed.cast("string")).otherwise(same)
    distinct = values.join(types, key).groupBy(*key).agg(F.count_distinct(same).alias("distinct_values"))
    none = F.lit(0).cast("bigint")
    return seen.join(types, key, "left").join(distinct, key, "left").select(
        *key, F.coalesce("column_type", F.lit("STRING")).alias("column_type"), "files",
        F.coalesce("non_nulls", none).alias("non_nulls"), F.coalesce("distinct_values", none).alias("distinct_values"),
    )


def unknown_tables_readback(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Columns and types of the tables that the second inbox brings, each read as one table over all days."""
    nothing = spark.createDataFrame([], "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, status STRING")
    plan = read_plan(pending_versions(Lake(spark, root).table("other_drops"), nothing, run_date))
    return unknown_table_columns(plan.where((F.col("status") == LANDED) & ~F.col("table_name").isin(*KNOWN_FILES)))


# ---------------------------------------------------------------- the run


def read_plan(pending: DataFrame) -> DataFrame:
    """Each pending version's outcome, one row per version; versions that are
    read also carry their parsed ``header`` and ``rows``."""
    version = F.struct("modification_time", "drop_id")
    latest = pending.groupBy("path", "ingest_date").agg(F.max(version).alias("__latest"))
    flagged = pending.join(latest, ["path", "ingest_date"]).withColumn("__read", version == F.col("__latest")).drop("__latest")
    read = _checked(flagged.where("__read").drop("__read"))
    read = read.withColumn("status", F.when(F.col("valid"), F.lit(LANDED)).otherwise(F.lit(FAILED)))
    skipped = flagged.where(~F.col("__read")).drop("__read", "content").withColumn("status", F.lit(SUPERSEDED))
    return read.unionByName(skipped, allowMissingColumns=True)


def _landed_records(plan: DataFrame, unknown: bool = False, stem: str | None = None) -> DataFrame:
    files = plan.where(F.col("status") == LANDED)
    if unknown:
        files = files.where(~F.col("table_name").isin(*KNOWN_FILES))
    if stem is not None:
        files = files.where(F.col("table_name") == stem)
    return file_records(files)


def ledger_rows(plan: DataFrame, *more: str) -> DataFrame:
    """One ledger row per version, with any ``more`` columns of the plan."""
    superseded = F.col("status") == SUPERSEDED
    return plan.select(
        "path",
        "modification_time",
        "length",
        "table_name",
        "ingest_date",
        F.when(~superseded, F.col("charset")).alias("charset"),
        F.when(~superseded, F.col("records")).cast("bigint").alias("row_count"),
        "status",
        *more,
    )


def ingest_csvs(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Ledger rows a landing run on ``run_date`` appends: one per pending version."""
    lake = Lake(spark, root)
    return ledger_rows(read_plan(pending_versions(lake.csv_drops(), lake.ingest_ledger(), run_date)))


def _widest(types: list[str]) -> str:
    kinds = set(types)
    if kinds <= {"bigint"}:
        return "bigint"
    if kinds <= {"bigint", "double"}:
        return "double"
    if kinds <= {"boolean"}:
        return "boolean"
    return "string"


def land_unknown_tables(plan: DataFrame, landing_root: str) -> list[str]:
    """Land files of unknown tables under ``unknown/``, away from the tables the jobs read.

    Each table's columns take the widest type inferred for them across its files. The second column of one
    name lands as ``<name>_2`` and so on. Returns the table names landed.
    """
    cells = unknown_table_cells(_landed_records(plan, unknown=True)).withColumn("inbox", inbox_name(F.col("path")))
    place = F.row_number().over(
        Window.partitionBy("drop_id", "record_no", F.lower("column_name")).orderBy("column_no")
    )
    cells = cells.withColumn("__k", place).withColumn(
        "column_name", F.when(F.col("__k") > 1, F.concat_ws("_", "column_name", "__k")).otherwise(F.col("column_name"))
    )
    # The column catalogue of unknown tables is small metadata.
    catalogue = (
        cells.select("table_name", "column_name", "column_type").distinct().collect()
    )
    names = sorted({r["table_name"] for r in catalogue})
    for name in names:
        cols: dict[str, list[str]] = {}
        for r in catalogue:
            if r["table_name"] == name:
                cols.setdefault(r["column_name"], []).append(r["column_type"])
        wide = (
            cells.where(F.col("table_name") == name)
            .groupBy("drop_id", "record_no", "ingest_date", "inbox")
            .pivot("column_name", sorted(cols))
            .agg(F.first("value"))
        )
        typed = wide.select(
            *[F.col(f"`{c}`").try_cast(_widest(t)).alias(c) for c, t in sorted(cols.items())], "ingest_date", "inbox"
        )
        _replace_files(typed, unknown_path(landing_root, name))
    landed = plan.where((F.col("status") == LANDED) & ~F.col("table_name").isin(*KNOWN_FILES))
    for r in landed.where("records = 0").select("table_name").distinct().collect():
        path = unknown_path(landing_root, r["table_name"])
        before = read_or_none(plan.sparkSession, path)
        if before is not None:
            columns = before.drop("ingest_date", "inbox")
            _empty_files(landed.where(F.col("table_name") == r["table_name"]), columns, path)
    return names


def land_plan(plan: DataFrame, landing_root: str) -> None:
    """Write the records of every LANDED version into its table, arrival day and inbox.

    Only what an earlier version of the same file landed for that day is replaced; a file
    that now holds no records leaves none.
    """
    for stem, (table, columns) in KNOWN_FILES.items():
        landed = plan.where((F.col("status") == LANDED) & (F.col("table_name") == stem))
        records = _landed_records(plan, stem=stem).withColumn("inbox", inbox_name(F.col("path")))
        rows = typed_records(records, stem).select(*[n for n, _ in columns], "ingest_date", "inbox")
        path = table_path(landing_root, table)
        _replace_files(rows, path)
        _empty_files(landed, rows.drop("ingest_date", "inbox"), path)
    land_unknown_tables(plan, landing_root)


def run_ingest(
    spark: SparkSession,
    drops: DataFrame,
    ledger_path: str,
    landing_root: str,
    runlog_path: str,
    run_date=DEFAULT_RUN_DATE,
) -> dict[str, int]:
    """Land every pending inbox file and record the outcomes.

    Reads the ledger at ``ledger_path`` (a Parquet folder; absent means empty),
    writes each LANDED file's rows into ``<landing_root>/<table>.parquet``
    replacing what that file landed before for its arrival day, appends one ledger row
    per pending version and finally appends the ``ingest_csvs`` cursor.
    Returns the number of versions per status.
    """
    ledger = read_or_none(spark, ledger_path)
    if ledger is None:
        ledger = spark.createDataFrame([], "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, status STRING")
    plan = read_plan(pending_versions(drops, ledger, run_date)).persist()
    try:
        land_plan(plan, landing_root)
        out = ledger_rows(plan)
        summary = {r["status"]: r["count"] for r in out.groupBy("status").count().collect()}
        out.coalesce(1).write.mode("append").parquet(ledger_path)
        append_cursor(spark, runlog_path, INGEST_JOB, run_date)
        return summary
    finally:
        plan.unpersist()

