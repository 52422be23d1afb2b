"""Audits of the landing tables: what the reports drop, double count or miss.

Each audit is a small set of scans, filters and aggregates over the landed
tables; they share the reports' definitions (statuses compared exactly,
creation texts read by ``moment_date``) so that their counts explain the
reports' numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.dates import date_parts
from daybook.functions.moments import moment_date
from daybook.operators.dimension import latest_channels
from daybook.sources.lake import FIRST_COLUMN, LANDING_TABLES, Lake


def _count_rows() -> F.Column:
    return F.count(F.lit(1))


def unparsed_order_moments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct creation texts that do not read as a timestamp, with how often
    and when they landed."""
    o = Lake(spark, root).orders()
    text = F.col("order_moment_created")
    bad = o.where(text.isNotNull() & moment_date(text).isNull())
    return bad.groupBy("order_moment_created").agg(
        _count_rows().alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
    )


def calendar_mismatch_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose stored calendar parts disagree with the day their
    creation text names."""
    o = Lake(spark, root).orders()
    md = moment_date(F.col("order_moment_created"))
    y, m, d = (F.col(f"order_created_{p}") for p in ("year", "month", "day"))
    rows = o.select("order_id", "ingest_date", md.alias("moment_date"), y, m, d)
    return rows.where(
        F.col("moment_date").isNotNull()
        & y.isNotNull()
        & m.isNotNull()
        & d.isNotNull()
        & ((F.year("moment_date") != y) | (F.month("moment_date") != m) | (F.dayofmonth("moment_date") != d))
    ).select(
        "order_id",
        "ingest_date",
        "moment_date",
        y.cast("int").alias("order_created_year"),
        m.cast("int").alias("order_created_month"),
        d.cast("int").alias("order_created_day"),
    )


def delivery_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Orders with several delivered rows, which the channel report counts several times."""
    lake = Lake(spark, root)
    k = F.col("delivery_order_id")
    delivered = lake.deliveries().where((F.col("delivery_status") == "DELIVERED") & k.isNotNull())
    multi = (
        delivered.groupBy("delivery_order_id")
        .agg(_count_rows().alias("delivered_rows"), F.count_distinct("delivery_id").alias("delivery_ids"))
        .where(F.col("delivered_rows") > 1)
    )
    finished = (
        lake.orders()
        .where((F.col("order_status") == "FINISHED") & k.isNotNull())
        .groupBy("delivery_order_id")
        .agg(_count_rows().alias("finished_orders"))
    )
    return multi.join(finished, "delivery_order_id", "left").select(
        "delivery_order_id",
        "delivered_rows",
        "delivery_ids",
        F.coalesce("finished_orders", F.lit(0)).cast("bigint").alias("finished_orders"),
    )


def _orphans(facts: DataFrame, orders: DataFrame, key: str, cols: list[str]) -> DataFrame:
    known = orders.select(key).where(F.col(key).isNotNull())
    return facts.where(F.col(key).isNotNull()).join(known, key, "left_anti").select(*cols)


def orphan_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rows whose order was never landed."""
    lake = Lake(spark, root)
    cols = ["delivery_id", "delivery_order_id", "delivery_status", "ingest_date"]
    return _orphans(lake.deliveries(), lake.orders(), "delivery_order_id", cols)


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows whose order was never landed."""
    lake = Lake(spark, root)
    cols = ["payment_id", "payment_order_id", "payment_status", "ingest_date"]
    return _orphans(lake.payments(), lake.orders(), "payment_order_id", cols)


def unknown_channel_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose channel no landed channel list names (NULL is one group)."""
    lake = Lake(spark, root)
    listed = lake.channels().select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
    o = lake.orders()
    unknown = o.join(listed, "channel_id", "left_anti")
    return unknown.groupBy("channel_id").agg(
        _count_rows().alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.when(F.col("order_status") == "FINISHED", 1)).alias("finished_rows"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
    )


def duplicate_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per landing table: rows, extra identical copies, and extra re-sent copies
    (identical but for the arrival day).

    One chain of aggregates per table: distinct rows over all columns, then
    those grouped again without ``ingest_date``. Grouping treats NULL as equal
    to NULL and normalizes NaN, so each group is one distinct row.
    """
    lake = Lake(spark, root)
    out = None
    for name in LANDING_TABLES:
        t = lake.table(name)
        body = [c for c in t.columns if c != "ingest_date"]
        exact = t.groupBy(*t.columns).agg(_count_rows().alias("__n"))
        resend = exact.groupBy(*body).agg(F.sum("__n").alias("__n"), _count_rows().alias("__e"))
        row = resend.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"),
            F.coalesce(F.sum("__e"), F.lit(0)).alias("__exact"),
            _count_rows().alias("__resend"),
        ).select(
            F.lit(name).alias("table_name"),
            F.col("__rows").cast("bigint").alias("rows"),
            (F.col("__rows") - F.col("__exact")).cast("bigint").alias("exact_extra"),
            (F.col("__rows") - F.col("__resend")).cast("bigint").alias("resend_extra"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def resent_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders landed more than once, with their distinct versions and statuses."""
    o = Lake(spark, root).orders()
    body = [c for c in o.columns if c != "ingest_date"]
    versions = o.groupBy(*body).agg(
        _count_rows().alias("__n"),
        F.min("ingest_date").alias("__first"),
        F.max("ingest_date").alias("__last"),
    )
    status = F.col("order_status")
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("__n").alias("landed_rows"),
            _count_rows().alias("versions"),
            (F.count_distinct(status) + F.max(status.isNull().cast("int"))).cast("bigint").alias("statuses"),
            F.min("__first").alias("first_ingest_date"),
            F.max("__last").alias("last_ingest_date"),
        )
        .where(F.col("landed_rows") > 1)
    )


def channel_type_changes(spark: SparkSession, root: str) -> DataFrame:
    """Channel type changes between consecutive drops of each channel."""
    ch = Lake(spark, root).channels()
    per_drop = ch.groupBy("channel_id", "ingest_date").agg(F.max("channel_type").alias("new_type"))
    w = Window.partitionBy("channel_id").orderBy("ingest_date")
    return (
        per_drop.withColumn("previous_date", F.lag("ingest_date").over(w))
        .withColumn("old_type", F.lag("new_type").over(w))
        .where(F.col("previous_date").isNotNull() & ~F.col("old_type").eqNullSafe(F.col("new_type")))
        .select("channel_id", "ingest_date", "previous_date", "old_type", "new_type")
    )


def latest_channels_report(spark: SparkSession, root: str) -> DataFrame:
    """The current row per channel, the dimension a restating report joins."""
    return latest_channels(Lake(spark, root).channels())


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: how late orders land relative to their business day."""
    o = Lake(spark, root).orders()
    bday = date_parts(F.col("order_created_year"), F.col("order_created_month"), F.col("order_created_day"))
    lag = F.datediff(F.col("ingest_date"), F.col("__bday"))
    return (
        o.select("ingest_date", bday.alias("__bday"))
        .groupBy("ingest_date")
        .agg(
            _count_rows().alias("landed_rows"),
            F.count(F.when(F.col("__bday").isNull(), 1)).alias("no_day_rows"),
            F.count(F.when(lag > 1, 1)).alias("late_rows"),
            F.count(F.when(lag < 0, 1)).alias("future_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids landed per table and arrival day."""
    lake = Lake(spark, root)
    out = None
    for name in LANDING_TABLES:
        part = lake.table(name).select(
            F.lit(name).alias("table_name"), "ingest_date", F.col(FIRST_COLUMN[name]).cast("bigint").alias("__id")
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name", "ingest_date").agg(
        _count_rows().alias("rows"), F.count_distinct("__id").alias("distinct_ids")
    )


def ledger_failures(spark: SparkSession, root: str) -> DataFrame:
    """Inbox file versions that failed to land and were never landed since."""
    ledger = Lake(spark, root).ingest_ledger()
    version = ["path", "modification_time", "length"]
    failed = F.col("status") == "FAILED"
    return (
        ledger.groupBy(*version)
        .agg(
            F.max("table_name").alias("table_name"),
            F.count(F.when(failed, 1)).alias("attempts"),
            F.min(F.when(failed, F.col("ingest_date"))).alias("first_attempt"),
            F.max(F.when(failed, F.col("ingest_date"))).alias("last_attempt"),
            F.count(F.when(F.col("status") == "LANDED", 1)).alias("__landed"),
        )
        .where((F.col("attempts") > 0) & (F.col("__landed") == 0))
        .drop("__landed")
    )
