"""The landing zone: one Parquet table per source table, with an arrival day.

Each table lives at ``<root>/<name>.parquet``: either a single Parquet file or
a folder partitioned by ``ingest_date=YYYY-MM-DD`` (as the lander writes it).
Both read the same way; a filter on ``ingest_date`` prunes partitions of a
folder and row groups of a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import KNOWN_FILES

FOOD_ORDERS = "food_orders"
DELIVERIES = "deliveries"
PAYMENTS = "payments"
CHANNELS = "channels"
CSV_DROPS = "csv_drops"
INGEST_LEDGER = "ingest_ledger"
JOB_CURSORS = "job_cursors"

# The landing tables the reports read, and the id column each is counted by.
LANDING_TABLES = (FOOD_ORDERS, DELIVERIES, PAYMENTS, CHANNELS)
FIRST_COLUMN = {
    FOOD_ORDERS: "order_id",
    DELIVERIES: "delivery_id",
    PAYMENTS: "payment_id",
    CHANNELS: "channel_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def unknown_path(root: str, name: str) -> str:
    """Where files of a table the jobs do not know land, whatever they are called."""
    return table_path(f"{root.rstrip('/')}/unknown", name)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if not any(sign in str(err) for sign in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            raise
        return None


@dataclass(frozen=True)
class Lake:
    """Access to the tables under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        """A table; one of the landing tables is empty while no file of it has landed.

        The inbox a landed row came from is left out.
        """
        path = table_path(self.root, name)
        if name not in LANDING_TABLES:
            return self.spark.read.parquet(path)
        found = read_or_none(self.spark, path)
        return self.empty(name) if found is None else found.drop("inbox")

    def empty(self, name: str) -> DataFrame:
        """A landing table's columns, without rows."""
        columns = next(c for table, c in KNOWN_FILES.values() if table == name)
        return self.spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in (*columns, ("ingest_date", "date"))))

    def orders(self) -> DataFrame:
        return self.table(FOOD_ORDERS)

    def deliveries(self) -> DataFrame:
        return self.table(DELIVERIES)

    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)

    def channels(self) -> DataFrame:
        return self.table(CHANNELS)

    def csv_drops(self) -> DataFrame:
        return self.table(CSV_DROPS)

    def ingest_ledger(self) -> DataFrame:
        return self.table(INGEST_LEDGER)

    def job_cursors(self) -> DataFrame:
        return self.table(JOB_CURSORS)


def stream_source(spark: SparkSession, path: str):
    """A streaming reader over a table path, as (reader-configured folder, glob).

    The file stream source needs a folder: a table stored as one Parquet file
    is streamed from its folder with a file-name filter, a partitioned table
    from its own folder.
    """
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, name
    return path, None
