"""Reports recomputed from every landed row, and their regroupings.

The full recompute is the answer the incremental runs are compared
against: every business day, all landed orders, deliveries and payments, and
the channel lists reduced to the current row per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dimension import latest_channels
from daybook.operators.stats import stat_columns
from daybook.plans.reports import (
    CHANNEL_KEYS,
    CHANNEL_MEASURES,
    CHANNEL_REPORT_COLUMNS,
    PAYMENT_MEASURES,
    PAYMENT_REPORT_COLUMNS,
    channel_rows,
    channel_stats,
    payment_rows,
    payment_stats,
    unreadable_channel_rows,
    unreadable_payment_rows,
)
from daybook.sources.lake import Lake


def full_channel_rows(lake: Lake, by_channel: bool = False) -> DataFrame:
    return channel_rows(lake.orders(), latest_channels(lake.channels()), lake.deliveries(), by_channel=by_channel)


def full_payment_rows(lake: Lake) -> DataFrame:
    return payment_rows(lake.orders(), lake.payments())


def channel_daily_stats_full(spark: SparkSession, root: str, median: str = "exact") -> DataFrame:
    """Channel report per business day and channel type from all landed rows."""
    rows = full_channel_rows(Lake(spark, root))
    return channel_stats(rows, median=median).select(*CHANNEL_REPORT_COLUMNS)


def payment_daily_stats_full(spark: SparkSession, root: str, median: str = "exact") -> DataFrame:
    """Payment report per business day and payment method from all landed rows."""
    rows = full_payment_rows(Lake(spark, root))
    return payment_stats(rows, median=median).select(*PAYMENT_REPORT_COLUMNS)


def channel_daily_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """The full channel report with medians allowed a 1% rank error.

    The exact weighted median meets that bound at no extra cost here, and
    unlike a sketch it needs no expansion of join weights into pairs.
    """
    return channel_daily_stats_full(spark, root, median="approx")


def payment_daily_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """The full payment report with medians allowed a 1% rank error (met exactly)."""
    return payment_daily_stats_full(spark, root, median="approx")


def channel_id_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Channel report per business day and individual channel (with its type)."""
    keys = [*CHANNEL_KEYS[:4], "channel_id", "channel_type"]
    rows = full_channel_rows(Lake(spark, root), by_channel=True)
    return channel_stats(rows, keys=keys).select(*keys, *stat_columns(CHANNEL_MEASURES))


def channel_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Channel report per business month and channel type, exact over the month's rows."""
    keys = ["year", "month", "channel_type"]
    rows = full_channel_rows(Lake(spark, root))
    return channel_stats(rows, keys=keys).select(*keys, *stat_columns(CHANNEL_MEASURES))


def payment_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Payment report per business month and payment method."""
    keys = ["year", "month", "payment_method"]
    rows = full_payment_rows(Lake(spark, root))
    return payment_stats(rows, keys=keys).select(*keys, *stat_columns(PAYMENT_MEASURES))


def _span() -> list:
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def channel_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history statistics per channel type with the span of days covered."""
    rows = full_channel_rows(Lake(spark, root))
    out = channel_stats(rows, keys=["channel_type"], extra=_span())
    return out.select("channel_type", "first_date", "last_date", *stat_columns(CHANNEL_MEASURES))


def payment_method_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history statistics per payment method with the span of days covered."""
    rows = full_payment_rows(Lake(spark, root))
    out = payment_stats(rows, keys=["payment_method"], extra=_span())
    return out.select("payment_method", "first_date", "last_date", *stat_columns(PAYMENT_MEASURES))


def channel_unreadable_count(spark: SparkSession, root: str) -> DataFrame:
    """Side output of the full channel report: joined rows left out for an unreadable date."""
    lake = Lake(spark, root)
    return unreadable_channel_rows(lake.orders(), latest_channels(lake.channels()), lake.deliveries())


def payment_unreadable_count(spark: SparkSession, root: str) -> DataFrame:
    """Side output of the full payment report: joined rows left out for an unreadable date."""
    lake = Lake(spark, root)
    return unreadable_payment_rows(lake.orders(), lake.payments())

