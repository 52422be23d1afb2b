"""The CSV inbox as a table of file versions with their bytes.

``csv_drops`` lists every file version seen in the inbox: ``drop_id``,
``path``, ``modification_time``, ``length`` and ``content``. A file dropped
again under the same path is a new version. Inbox folders are the first
level under ``/lake``; files in deeper folders are not inbox files, and only
names ending exactly in ``.csv`` are CSV files.

A file is one row: it is decoded, split into records and checked inside the
task that read it, so the work is spread over files, a record always travels
with its file's header, and no step needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import charset as cs
from daybook.functions.csvtext import RECORD_PATTERN, field_of, fields, nullify, records
from daybook.schemas import KNOWN_FILES

# Top-level inbox CSV file: /lake/<inbox>/<name>.csv
INBOX_CSV = r"^/lake/[^/]+/[^/]+\.csv\z"

# A finite decimal number; a plain cast would also take "12.5d" and "inf".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of real inbox folders as ``csv_drops`` rows, each with its bytes.

    Files of any size are read by ``daybook.plans.folders``.
    """
    return inbox_files(spark, folder).drop("uri", "source_path")


def inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of real inbox folders, with the columns of ``csv_drops``, ``source_path`` to read them by, and ``uri``, the same as in a row's ``_metadata.file_path``.

    Every folder directly under ``folder`` is an inbox, and the files directly in it whose names end in
    ``.csv`` are listed, with paths ``/lake/<inbox>/<name>``. A folder without such a file gives no rows. Files are only opened if ``content`` is used.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(folder)
    )
    inbox, name = F.element_at(F.split("path", "/"), -2), F.element_at(F.split("path", "/"), -1)
    depth = F.size(F.split("path", "/"))
    top = F.size(F.split(F.lit(_full_path(spark, folder)), "/"))
    return files.where(depth == top + 2).select(
        F.col("path").alias("source_path"),
        F.col("_metadata.file_path").alias("uri"),
        F.xxhash64("path", "modificationTime", "length").alias("drop_id"),
        F.concat_ws("/", F.lit("/lake"), inbox, name).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def _full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` as Spark names it in file paths, with its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def table_name(path: Column) -> Column:
    """File name without ``.csv``."""
    return F.regexp_extract(path, r"([^/]*)\.csv$", 1)


def candidate_files(drops: DataFrame) -> DataFrame:
    """Top-level ``.csv`` files (case-sensitive), all versions."""
    return drops.where(F.col("path").rlike(INBOX_CSV)).withColumn("table_name", table_name(F.col("path")))


def with_text(files: DataFrame) -> DataFrame:
    """Add ``charset``, ``decodable`` and the decoded ``text`` of each file
    (empty when the bytes are not well formed in the chosen charset)."""
    content = F.col("content")
    chosen = F.col("charset")
    return (
        files.withColumn("charset", cs.charset(content))
        .withColumn("decodable", cs.decodable(content, chosen))
        .withColumn("text", F.when(F.col("decodable"), cs.decoded_text(content, chosen)).otherwise(F.lit("")))
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``: the field names of the file's first record."""
    first = F.regexp_extract(F.col("text"), r"^[\r\n]*+(" + RECORD_PATTERN + ")", 1)
    return files.withColumn("header", fields(first))


def parsed_files(files: DataFrame) -> DataFrame:
    """One row per file with ``header`` and ``rows`` (each data record as its
    fields), computed once per file.

    ``files`` needs ``text``; ``content`` and ``text`` are dropped. The parsed
    arrays are produced by a one-element generator, so later expressions that
    use them many times (per record, per column) read the arrays instead of
    re-splitting the text.
    """
    keep = [c for c in files.columns if c not in ("content", "text")]
    first = F.regexp_extract(F.col("text"), r"^[\r\n]*+(" + RECORD_PATTERN + ")", 1)
    parsed = F.struct(
        fields(first).alias("header"),
        F.transform(F.filter(records(F.col("text")), lambda r, i: i > 0), fields).alias("rows"),
    )
    return files.select(*keep, F.explode(F.array(parsed)).alias("__parsed")).select(
        *keep, "__parsed.header", "__parsed.rows"
    )


def _position(name: str) -> Column:
    return F.array_position(F.col("header"), F.lit(name)).cast("int")


def _converts(value: Column, kind: str) -> Column:
    reads = value.try_cast(kind).isNotNull()
    return reads & value.rlike(NUMBER) if kind == "double" else reads


def first_bad_value(row: Column, table_col: Column) -> Column:
    """``at, column_name, value`` of a record's first non-null value, in header order, of a typed column that does not convert; NULL if there is none."""
    found = F.lit(None)
    for stem, (_, columns) in KNOWN_FILES.items():
        bad = []
        for name, kind in columns:
            if kind != "string":
                value = nullify(field_of(row, _position(name)))
                named = F.struct(_position(name).alias("at"), F.lit(name).alias("column_name"), value.alias("value"))
                bad.append(F.when(value.isNotNull() & ~_converts(value, kind), named))
        found = F.when(table_col == stem, F.array_min(F.array(*bad))).otherwise(found)
    return found


def bad_value(row: Column, table_col: Column) -> Column:
    """TRUE when a record holds a non-null value of a typed column that does not convert."""
    cond = F.lit(False)
    for stem, (_, columns) in KNOWN_FILES.items():
        per = F.lit(False)
        for name, kind in columns:
            if kind != "string":
                v = nullify(field_of(row, _position(name)))
                per = per | (v.isNotNull() & ~_converts(v, kind))
        cond = F.when(table_col == stem, per).otherwise(cond)
    return cond


def file_checks(parsed: DataFrame) -> DataFrame:
    """Add per-file counts to ``parsed_files`` rows: records, long_rows,
    short_rows, bad_value_rows and valid (decodable, no long row and no bad
    value).

    Counted with array functions inside each file's row: no shuffle. A file
    with a header only has 0 records and is valid; one that can't be decoded has NULL counts.
    """
    width = F.size("header")
    rows = F.when(F.col("decodable"), F.col("rows"))
    t = F.col("table_name")

    def count(of: Column) -> Column:
        return F.when(F.col("decodable"), F.size(of)).cast("bigint")

    return (
        parsed.withColumn("records", count(rows))
        .withColumn("long_rows", count(F.filter(rows, lambda r: F.size(r) > width)))
        .withColumn("short_rows", count(F.filter(rows, lambda r: F.size(r) < width)))
        .withColumn("bad_value_rows", count(F.filter(rows, lambda r: bad_value(r, t))))
        .withColumn("valid", F.coalesce((F.col("long_rows") == 0) & (F.col("bad_value_rows") == 0), F.lit(False)))
    )


def file_records(parsed: DataFrame) -> DataFrame:
    """One row per data record of ``parsed_files`` rows: the file's columns,
    ``header``, ``record_no`` (1 for the first record after the header) and
    ``fields``."""
    keep = [c for c in parsed.columns if c != "rows"]
    return parsed.select(*keep, F.posexplode("rows").alias("__i", "fields")).select(
        *keep, (F.col("__i") + 1).cast("int").alias("record_no"), "fields"
    )


def typed_records(recs: DataFrame, stem: str) -> DataFrame:
    """Typed rows of table ``stem`` from ``file_records`` rows: ``drop_id``,
    ``record_no`` and the table's columns bound by header name, converted to
    their types; columns missing from the header are NULL. Other columns of
    ``recs`` are kept after them."""
    columns = KNOWN_FILES[stem][1]
    out = [F.col("drop_id"), F.col("record_no")]
    for name, kind in columns:
        v = nullify(field_of(F.col("fields"), _position(name)))
        out.append((v if kind == "string" else v.try_cast(kind)).alias(name))
    skip = {
        "drop_id", "record_no", "fields", "header", "records", "long_rows", "short_rows", "bad_value_rows", "valid",
        "decodable",
    }
    return recs.select(*out, *[F.col(c) for c in recs.columns if c not in skip])
