"""One clean row per order, for analysis rather than for the daily reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.moments import moment_timestamp
from daybook.operators.dimension import latest_channels
from daybook.sources.lake import Lake


def current_rows(landed: DataFrame, key: str) -> DataFrame:
    """The current row per ``key``: the latest landed, then the greatest by column order, NULL lowest.

    NaN counts as NULL and comes back as NULL.
    """
    clean = landed.select(*[F.nanvl(c, F.lit(None)).alias(c) if t == "double" else F.col(c) for c, t in landed.dtypes])
    best = F.max(F.struct("ingest_date", *[c for c in clean.columns if c != "ingest_date"])).alias("row")
    return clean.groupBy(F.col(key).alias("__key")).agg(best).select("row.*")


def _total(measure: str) -> Column:
    """A sum of decimals, so it does not depend on row order."""
    return F.coalesce(F.sum(F.col(measure).try_cast("decimal(28,8)")), F.lit(0)).cast("double").alias(measure)


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each order's current version with its current deliveries and payments; rows sent again count once."""
    lake = Lake(spark, root)
    delivered = (
        current_rows(lake.deliveries(), "delivery_id")
        .where("delivery_status = 'DELIVERED'")
        .groupBy("delivery_order_id")
        .agg(F.count(F.lit(1)).alias("delivered"), _total("delivery_distance_meters"))
    )
    paid = (
        current_rows(lake.payments(), "payment_id")
        .where("payment_status = 'PAID'")
        .groupBy("payment_order_id")
        .agg(F.count(F.lit(1)).alias("paid"), _total("payment_amount"), _total("payment_fee"))
    )
    types = latest_channels(lake.channels()).select("channel_id", "channel_type")
    nothing, no_money = F.lit(0).cast("bigint"), F.lit(0.0)
    return (
        current_rows(lake.orders(), "order_id")
        .join(types, "channel_id", "left")
        .join(delivered, "delivery_order_id", "left")
        .join(paid, "payment_order_id", "left")
        .select(
            "order_id",
            "order_status",
            "channel_id",
            "channel_type",
            moment_timestamp(F.col("order_moment_created")).alias("created_at"),
            "order_amount",
            F.coalesce("delivered", nothing).alias("delivered"),
            F.coalesce("delivery_distance_meters", no_money).alias("distance_meters"),
            F.coalesce("paid", nothing).alias("paid"),
            F.coalesce("payment_amount", no_money).alias("paid_amount"),
            F.coalesce("payment_fee", no_money).alias("paid_fee"),
        )
    )
