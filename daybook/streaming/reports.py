"""Reports kept current while landed rows arrive as streams.

The landed tables are read with the Parquet file source and merged into one
stream of tagged rows. Each micro-batch is handled by ``foreachBatch``:

1. its rows are appended to a history folder, one sub-folder per batch id,
   written in overwrite mode, so replaying a batch after a restart rewrites
   the same rows instead of adding them twice;
2. the report partitions the batch touches are found from the batch's rows
   alone: the days of its new orders, of orders sharing a key with its new
   deliveries or payments, and of orders on a channel whose list changed;
3. only those partitions are recomputed, from the orders of those days and
   the deliveries or payments sharing their keys, and rewritten.

Statistics are recomputed per touched day rather than merged, because exact
medians cannot be merged. Late rows (a delivery weeks after its order, a
channel list after its orders) land in the history and re-touch their day.
The streaming checkpoint records which files were consumed, so a restart
neither skips nor repeats input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dimension import latest_channels
from daybook.operators.keys import KEY, null_safe_key
from daybook.plans.reports import (
    CHANNEL_REPORT_COLUMNS,
    PAYMENT_REPORT_COLUMNS,
    channel_rows,
    channel_stats,
    finished_orders,
    payment_rows,
    payment_stats,
)
from daybook.session import scratch_path
from daybook.sources.lake import CHANNELS, DELIVERIES, FOOD_ORDERS, PAYMENTS, stream_source, table_path
from daybook.sources.reports import PARTITION_COLUMNS, write_report

BATCH = "batch"
NEW = "__in_batch"


def _table_schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


def tagged_stream(spark: SparkSession, sources: dict[str, str], max_files: int | None = None) -> DataFrame:
    """One stream of the rows of several Parquet tables.

    Each table's rows travel in a struct column named after the table (NULL
    in the other tables' rows), so tables of different schemas share one
    micro-batch.
    """
    schemas = {t: _table_schema(spark, p) for t, p in sources.items()}
    out = None
    for t, path in sources.items():
        reader = spark.readStream.schema(schemas[t])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        folder, name = stream_source(spark, path)
        if name:
            reader = reader.option("pathGlobFilter", name)
        s = reader.parquet(folder)
        cols = []
        for other in sources:
            if other == t:
                cols.append(F.struct(*[F.col(c) for c in s.columns]).alias(other))
            else:
                nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas[other].fields]
                cols.append(F.when(F.lit(False), F.struct(*nulls)).alias(other))
        part = s.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def _append_history(batch: DataFrame, tables: Sequence[str], history: str, batch_id: int) -> None:
    for t in tables:
        rows = batch.where(F.col(t).isNotNull()).select(f"{t}.*")
        rows.write.mode("overwrite").parquet(f"{history}/{t}/{BATCH}={batch_id}")


def _history(spark: SparkSession, history: str, table: str, batch_id: int) -> DataFrame:
    df = spark.read.parquet(f"{history}/{table}")
    df = df.where(F.col(BATCH) <= batch_id)
    return df.withColumn(NEW, F.col(BATCH) == batch_id)


def _order_days(orders: DataFrame) -> DataFrame:
    """Report partitions (year, month, day) of finished orders."""
    return (
        finished_orders(orders)
        .select(
            F.col("order_created_year").cast("int").alias("year"),
            F.col("order_created_month").cast("int").alias("month"),
            F.col("order_created_day").cast("int").alias("day"),
        )
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
    )


def _sharing_key(orders: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Orders whose ``key`` matches (NULL-safely) a key of ``facts``."""
    keys = facts.select(*null_safe_key(key)).distinct()
    return orders.select("*", *null_safe_key(key)).join(keys, list(KEY), "left_semi").drop(*KEY)


def _rebuild(
    orders: DataFrame, days: DataFrame, build, stats, columns, report_path: str
) -> None:
    """Recompute the report partitions in ``days`` and write them.

    Only the orders of those days take part, with the facts that share their
    keys, so the work per batch follows the touched days, not the history.
    A touched partition left without rows is emptied.
    """
    # Both are small (touched days, report rows) and each is used twice.
    parts = days.distinct().persist()
    dated = orders.withColumns(
        {
            "year": F.col("order_created_year").cast("int"),
            "month": F.col("order_created_month").cast("int"),
            "day": F.col("order_created_day").cast("int"),
        }
    )
    touched_orders = dated.join(parts, list(PARTITION_COLUMNS), "left_semi").drop(*PARTITION_COLUMNS)
    report = stats(build(touched_orders)).select(*columns).persist()
    try:
        write_report(report, report_path)
        # The touched partitions are few: compare them on the driver.
        kept = {tuple(r) for r in report.select(*PARTITION_COLUMNS).distinct().collect()}
        empty = [tuple(r) for r in parts.collect() if tuple(r) not in kept]
        if empty:
            write_report(report.limit(0), report_path, clear_days=empty)
    finally:
        report.unpersist()
        parts.unpersist()


def channel_batch_writer(history: str, report_path: str):
    tables = (FOOD_ORDERS, DELIVERIES, CHANNELS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _append_history(batch, tables, history, batch_id)
        o = _history(spark, history, FOOD_ORDERS, batch_id)
        d = _history(spark, history, DELIVERIES, batch_id)
        ch_all = _history(spark, history, CHANNELS, batch_id)
        changed = ch_all.where(F.col(NEW)).select("channel_id").distinct()
        new_d = d.where(F.col(NEW) & (F.col("delivery_status") == "DELIVERED"))
        days = (
            _order_days(o.where(F.col(NEW)))
            .unionByName(_order_days(_sharing_key(o, new_d, "delivery_order_id")))
            .unionByName(_order_days(o.join(changed, "channel_id", "left_semi")))
        )
        ch = latest_channels(ch_all.drop(NEW, BATCH))

        def build(orders: DataFrame) -> DataFrame:
            return channel_rows(orders, ch, _sharing_key(d, orders, "delivery_order_id"))

        _rebuild(o, days, build, channel_stats, CHANNEL_REPORT_COLUMNS, report_path)

    return handle


def payment_batch_writer(history: str, report_path: str):
    tables = (FOOD_ORDERS, PAYMENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _append_history(batch, tables, history, batch_id)
        o = _history(spark, history, FOOD_ORDERS, batch_id)
        p = _history(spark, history, PAYMENTS, batch_id)
        new_p = p.where(F.col(NEW) & (F.col("payment_status") == "PAID"))
        days = _order_days(o.where(F.col(NEW))).unionByName(
            _order_days(_sharing_key(o, new_p, "payment_order_id"))
        )

        def build(orders: DataFrame) -> DataFrame:
            return payment_rows(orders, _sharing_key(p, orders, "payment_order_id"))

        _rebuild(o, days, build, payment_stats, PAYMENT_REPORT_COLUMNS, report_path)

    return handle


def start_report_stream(
    spark: SparkSession,
    sources: dict[str, str],
    state_root: str,
    report_path: str,
    report: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the channel or payment report stream; returns the StreamingQuery.

    ``state_root`` holds the streaming checkpoint and the row history; reuse
    it to restart a stopped stream where it left off.
    """
    writer = channel_batch_writer if report == "channel" else payment_batch_writer
    stream = tagged_stream(spark, sources, max_files)
    w = stream.writeStream.foreachBatch(writer(f"{state_root}/history", report_path)).option(
        "checkpointLocation", f"{state_root}/checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _run_to_end(spark: SparkSession, root: str, report: str, tables: Sequence[str], columns) -> DataFrame:
    state = scratch_path(spark, f"{report}-stream")
    out = f"{state}/report"
    q = start_report_stream(spark, {t: table_path(root, t) for t in tables}, state, out, report)
    q.awaitTermination()
    df = spark.read.parquet(out)
    return df.select(*[F.col(c).cast("int").alias(c) if c in PARTITION_COLUMNS else F.col(c) for c in columns])


def channel_daily_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consume the landed orders, deliveries and channel lists as streams and
    return the report the stream keeps, once every row is consumed."""
    return _run_to_end(spark, root, "channel", (FOOD_ORDERS, DELIVERIES, CHANNELS), CHANNEL_REPORT_COLUMNS)


def payment_daily_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consume the landed orders and payments as streams and return the
    report the stream keeps, once every row is consumed."""
    return _run_to_end(spark, root, "payment", (FOOD_ORDERS, PAYMENTS), PAYMENT_REPORT_COLUMNS)
