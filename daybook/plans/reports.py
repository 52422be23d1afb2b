"""The two daily reports, as weighted rows and as statistics.

Channel report
    Orders with status exactly ``FINISHED`` join the channel list on
    ``channel_id`` and deliveries with status exactly ``DELIVERED`` on
    ``delivery_order_id``. Statistics of ``order_amount``,
    ``order_delivery_fee``, ``order_delivery_cost`` and
    ``delivery_distance_meters`` per business day and channel type.

Payment report
    Finished orders join payments with status exactly ``PAID`` on
    ``payment_order_id``. Statistics of ``payment_amount`` and
    ``payment_fee`` per business day and payment method.

In both, NULL keys match NULL keys and every matching pair counts. A row's
business day is ``(order_created_year, _month, _day)`` together with the day
its ``order_moment_created`` text names; rows whose text does not read, or
with a NULL part or group value, drop out.

Hot keys as weights
    Ordinary keys are joined row by row. A key shared by many rows on both
    sides (NULL, say) would yield all their pairs, so the rows of hot keys are
    weighted instead: each order by the number of delivered rows of its key,
    and each distinct distance by the number of the key's orders in a group.
    The statistics over these weighted rows equal the statistics over the
    pairs, but the data grows with the inputs.

Scoping
    ``scope`` names columns present in every input that the joins must also
    match on; the replayed daily runs use it to keep each run's window apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.cents import cents
from daybook.functions.moments import moment_date
from daybook.operators.keys import KEY, SPREAD, HotKeys, hot_keys, null_safe_key
from daybook.operators.stats import cent_stats, stat_columns

CHANNEL_MEASURES = (
    "order_amount",
    "order_delivery_fee",
    "order_delivery_cost",
    "delivery_distance_meters",
)
PAYMENT_MEASURES = ("payment_amount", "payment_fee")
DAY = ("year", "month", "day", "date")
CHANNEL_KEYS = (*DAY, "channel_type")
PAYMENT_KEYS = (*DAY, "payment_method")


def _business_day(orders: DataFrame) -> list[Column]:
    return [
        F.col("order_created_year").cast("int").alias("year"),
        F.col("order_created_month").cast("int").alias("month"),
        F.col("order_created_day").cast("int").alias("day"),
        moment_date(F.col("order_moment_created")).alias("date"),
    ]


def _all_present(names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def _null_bigint(name: str) -> Column:
    return F.lit(None).cast("bigint").alias(name)


def finished_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == "FINISHED")


def dated_orders(orders: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """``columns`` of finished orders with their business day; orders without a full one are left out."""
    return finished_orders(orders).select(*columns, *_business_day(orders)).where(_all_present(DAY))


def orders_of_days(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Orders, as they are, whose business day is in ``days`` (any of the columns year, month, day and date)."""
    named = dict(zip(DAY, _business_day(orders)))
    wanted = days.select(*[F.col(c).alias(f"__{c}") for c in days.columns])
    same = [named[c].eqNullSafe(F.col(f"__{c}")) for c in days.columns]
    return orders.join(wanted, same, "left_semi")


def delivered(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("delivery_status") == "DELIVERED")


def paid(payments: DataFrame) -> DataFrame:
    return payments.where((F.col("payment_status") == "PAID") & F.col("payment_method").isNotNull())


def orders_with_type(orders: DataFrame, channels: DataFrame, columns: Sequence[Column], scope: Sequence[str] = ()) -> DataFrame:
    """``columns`` of finished orders with a readable business day, with the columns of their channel.

    ``columns`` must hold ``channel_id``. It is compared NULL-safely; the channel list is a small
    dimension and adaptive execution broadcasts it once its size is known.
    """
    o = dated_orders(orders, [*scope, *columns])
    ch = channels.withColumnRenamed("channel_id", "__cid")
    cond = [o["channel_id"].eqNullSafe(ch["__cid"])] + [o[s] == ch[s] for s in scope]
    return o.join(ch, cond, "inner").drop(*[ch[s] for s in scope]).drop("__cid")


def channel_rows(
    orders: DataFrame,
    channels: DataFrame,
    deliveries: DataFrame,
    scope: Sequence[str] = (),
    by_channel: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Weighted rows of the channel report.

    Output columns: ``side``, ``scope``, year, month, day, date, channel_id
    (with ``by_channel``), channel_type, the four measures in cents and ``w``.
    ``side`` is "pairs" for joined rows of ordinary keys. Hot keys have
    "orders" rows for the order measures and "deliveries" rows for the
    distances, each side standing for all of the key's joined rows.
    ``hot`` gives the hot keys of the deliveries where they are known already.
    """
    scope = list(scope)
    keys = [*DAY, *(["channel_id"] if by_channel else []), "channel_type"]
    money = ["order_amount", "order_delivery_fee", "order_delivery_cost"]
    distance = "delivery_distance_meters"
    key = "delivery_order_id"
    d = delivered(deliveries)
    if hot is None:
        hot = hot_keys(d, key)
    ch = channels.where(F.col("channel_type").isNotNull()).select(
        *scope, F.col("channel_id").cast("bigint").alias("channel_id"), "channel_type"
    )

    def typed_orders(some: DataFrame, *columns: Column) -> DataFrame:
        return orders_with_type(some, ch, [F.col("channel_id").cast("bigint").alias("channel_id"), *columns], scope)

    cent_money = [cents(F.col(m)).alias(m) for m in money]
    cent_distance = cents(F.col(distance)).alias(distance)
    bigint_key = F.col(key).cast("bigint").alias(key)
    pairs = typed_orders(orders.where(hot.ordinary(key)), bigint_key, *cent_money).join(
        d.where(hot.ordinary(key)).select(*scope, bigint_key, cent_distance), [*scope, key]
    )

    # Hot keys: their orders are spread over many tasks, each with a copy of the key's row count.
    jk = [*scope, *KEY]
    hot_orders, hot_d = orders.where(hot.hot(key)), d.where(hot.hot(key))
    part = F.when(hot.listed(key), F.pmod(F.xxhash64("order_moment_created", *money), F.lit(SPREAD)))
    parts = F.when(hot.listed(key), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    per_key = (
        hot_d.groupBy(*scope, F.col(key).cast("bigint").alias(key))
        .agg(F.count(F.lit(1)).alias("w"))
        .select(*scope, *null_safe_key(key), "w", F.explode(parts).alias("__part"))
    )
    order_side = typed_orders(
        hot_orders, *null_safe_key(key), F.coalesce(part, F.lit(0)).cast("int").alias("__part"), *cent_money
    ).join(per_key, [*jk, "__part"])
    group_counts = typed_orders(hot_orders, *null_safe_key(key)).groupBy(*jk, *keys).agg(F.count(F.lit(1)).alias("__a"))
    distances = (
        hot_d.select(*scope, *null_safe_key(key), cent_distance).groupBy(*jk, distance).agg(F.count(F.lit(1)).alias("__n"))
    )
    delivery_side = distances.join(group_counts, jk).withColumn("w", F.col("__n") * F.col("__a"))

    def shaped(rows: DataFrame, side: str, absent: Sequence[str], w: Column) -> DataFrame:
        measures = [_null_bigint(m) if m in absent else F.col(m) for m in CHANNEL_MEASURES]
        return rows.select(F.lit(side).alias("side"), *scope, *keys, *measures, w.alias("w"))

    return (
        shaped(pairs, "pairs", (), F.lit(1).cast("bigint"))
        .unionByName(shaped(order_side, "orders", (distance,), F.col("w")))
        .unionByName(shaped(delivery_side, "deliveries", money, F.col("w")))
    )


def payment_rows(
    orders: DataFrame, payments: DataFrame, scope: Sequence[str] = (), hot: HotKeys | None = None
) -> DataFrame:
    """Weighted rows of the payment report.

    Output columns: ``scope``, year, month, day, date, payment_method, the
    two measures in cents and ``w``, the joined rows a row stands for.
    ``hot`` gives the hot keys of the payments where they are known already.
    """
    scope = list(scope)
    key = "payment_order_id"
    p = paid(payments)
    if hot is None:
        hot = hot_keys(p, key)
    measures = ["payment_method", *[cents(F.col(m)).alias(m) for m in PAYMENT_MEASURES]]
    out = [*scope, *DAY, "payment_method", *PAYMENT_MEASURES]

    bigint_key = F.col(key).cast("bigint").alias(key)
    pairs = (
        dated_orders(orders.where(hot.ordinary(key)), [*scope, bigint_key])
        .join(p.where(hot.ordinary(key)).select(*scope, bigint_key, *measures), [*scope, key])
        .select(*out, F.lit(1).cast("bigint").alias("w"))
    )

    # Hot keys: equal payments and orders of one day are counted before they meet.
    jk = [*scope, *KEY]
    group_counts = (
        dated_orders(orders.where(hot.hot(key)), [*scope, *null_safe_key(key)])
        .groupBy(*jk, *DAY)
        .agg(F.count(F.lit(1)).alias("__a"))
    )
    values = (
        p.where(hot.hot(key))
        .select(*scope, *null_safe_key(key), *measures)
        .groupBy(*jk, "payment_method", *PAYMENT_MEASURES)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    weighted = values.join(group_counts, jk).select(*out, (F.col("__n") * F.col("__a")).alias("w"))
    return pairs.unionByName(weighted)


def _stats(rows: DataFrame, keys: Sequence[str], measures: Sequence[str], median: str, extra=()) -> DataFrame:
    return cent_stats(rows, keys, measures, median=median, extra=extra)


def channel_stats(rows: DataFrame, keys: Sequence[str] = CHANNEL_KEYS, median: str = "exact", extra=()) -> DataFrame:
    """Channel report statistics of weighted ``channel_rows`` grouped by ``keys``."""
    return _stats(rows, keys, CHANNEL_MEASURES, median, extra)


def payment_stats(rows: DataFrame, keys: Sequence[str] = PAYMENT_KEYS, median: str = "exact", extra=()) -> DataFrame:
    """Payment report statistics of weighted ``payment_rows`` grouped by ``keys``."""
    return _stats(rows, keys, PAYMENT_MEASURES, median, extra)


CHANNEL_REPORT_COLUMNS = [*CHANNEL_KEYS, *stat_columns(CHANNEL_MEASURES)]
PAYMENT_REPORT_COLUMNS = [*PAYMENT_KEYS, *stat_columns(PAYMENT_MEASURES)]


def unreadable_channel_rows(orders: DataFrame, channels: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row, ``rows``: joined channel-report rows whose creation text is
    present but does not read. These rows are left out of the report."""
    o = finished_orders(orders).where(
        F.col("order_moment_created").isNotNull() & moment_date(F.col("order_moment_created")).isNull()
    ).select(*null_safe_key("delivery_order_id"), F.col("channel_id").cast("bigint").alias("channel_id"))
    ch = channels.select(F.col("channel_id").cast("bigint").alias("__cid"))
    oc = o.join(ch, o["channel_id"].eqNullSafe(ch["__cid"]), "inner")
    db = (
        deliveries.where(F.col("delivery_status") == "DELIVERED")
        .select(*null_safe_key("delivery_order_id"))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("__b"))
    )
    return oc.join(db, list(KEY)).agg(F.coalesce(F.sum("__b"), F.lit(0)).alias("rows"))


def unreadable_payment_rows(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row, ``rows``: joined payment-report rows whose creation text is
    present but does not read."""
    o = finished_orders(orders).where(
        F.col("order_moment_created").isNotNull() & moment_date(F.col("order_moment_created")).isNull()
    ).select(*null_safe_key("payment_order_id"))
    og = o.groupBy(*KEY).agg(F.count(F.lit(1)).alias("__a"))
    p = payments.where(F.col("payment_status") == "PAID").select(*null_safe_key("payment_order_id"))
    return p.join(og, list(KEY)).agg(F.coalesce(F.sum("__a"), F.lit(0)).alias("rows"))
