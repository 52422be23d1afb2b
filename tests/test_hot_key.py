"""A hot NULL join key: statistics of every pair without materializing the pairs."""

import statistics

import pytest
from pyspark.sql import functions as F

from daybook.operators.keys import HotKeys, hot_keys
from daybook.plans.reports import channel_rows, channel_stats, payment_rows, payment_stats

ORDERS_DDL = (
    "delivery_order_id BIGINT, payment_order_id BIGINT, channel_id BIGINT, order_status STRING, "
    "order_amount DOUBLE, order_delivery_fee DOUBLE, order_delivery_cost DOUBLE, "
    "order_moment_created STRING, order_created_day INT, order_created_month INT, order_created_year INT"
)
N_ORDERS, N_DELIVERIES = 2000, 2000


def test_null_key_fanout_stays_linear(spark):
    amounts = [round(1 + (i % 97) * 0.37, 2) for i in range(N_ORDERS)]
    distances = [float(100 + (i % 13) * 50) for i in range(N_DELIVERIES)]
    orders = spark.createDataFrame(
        [(None, None, 1, "FINISHED", a, 1.0, None, "3/1/2021 1:00:00 PM", 1, 3, 2021) for a in amounts], ORDERS_DDL
    )
    channels = spark.createDataFrame([(1, "A", "MARKETPLACE")], "channel_id BIGINT, channel_name STRING, channel_type STRING")
    deliveries = spark.createDataFrame(
        [(None, "DELIVERED", d) for d in distances],
        "delivery_order_id BIGINT, delivery_status STRING, delivery_distance_meters DOUBLE",
    )
    rows = channel_rows(orders, channels, deliveries)
    assert {r["side"] for r in rows.select("side").distinct().collect()} == {"orders", "deliveries"}
    # 4,000,000 pairs, but only one weighted row per order plus one per distinct distance.
    assert rows.count() == N_ORDERS + len(set(distances))
    for side in ("orders", "deliveries"):
        assert rows.where(F.col("side") == side).agg(F.sum("w")).first()[0] == N_ORDERS * N_DELIVERIES
    r = channel_stats(rows).first()
    cents = sorted(round(a * 100) for a in amounts)
    assert r["order_amount_sum"] == pytest.approx(sum(cents) * N_DELIVERIES / 100)
    assert r["order_amount_median"] == pytest.approx(round(statistics.median(cents)) / 100)
    assert r["order_delivery_cost_sum"] == 0 and r["order_delivery_cost_mean"] is None
    assert r["delivery_distance_meters_sum"] == pytest.approx(sum(distances) * N_ORDERS)
    assert r["delivery_distance_meters_max"] == max(distances)
    # Each distance repeats N_ORDERS times among the pairs.
    pairs_n = N_ORDERS * N_DELIVERIES
    c = [d * 100 for d in distances]
    s, q = sum(c) * N_ORDERS, sum(x * x for x in c) * N_ORDERS
    s2 = (pairs_n * q - s * s) / (pairs_n * (pairs_n - 1))
    assert r["delivery_distance_meters_var"] == pytest.approx(round(s2 / 100) / 100)


@pytest.mark.parametrize("hot_values", [(7,), None])
def test_hot_keys_give_the_statistics_of_ordinary_ones(spark, hot_values):
    """The same rows joined pair by pair, and with one or all keys joined by counts."""
    orders = spark.createDataFrame(
        [(7 + i % 3, 7 + i % 3, 1, "FINISHED", i * 1.5, 2.0, None, "3/1/2021 1:00:00 PM", 1, 3, 2021) for i in range(30)],
        ORDERS_DDL,
    )
    channels = spark.createDataFrame([(1, "OWN CHANNEL")], "channel_id BIGINT, channel_type STRING")
    deliveries = spark.createDataFrame(
        [(7 + i % 4, "DELIVERED", 100.0 * (i % 5) if i % 6 else None) for i in range(40)],
        "delivery_order_id BIGINT, delivery_status STRING, delivery_distance_meters DOUBLE",
    )
    payments = spark.createDataFrame(
        [(7 + i % 4, "PAID", "ONLINE", 3.25 * (i % 5), None) for i in range(40)],
        "payment_order_id BIGINT, payment_status STRING, payment_method STRING, payment_amount DOUBLE, payment_fee DOUBLE",
    )
    plain, hot = HotKeys(()), HotKeys(hot_values)
    one, other = (channel_stats(channel_rows(orders, channels, deliveries, hot=h)).collect() for h in (plain, hot))
    assert one == other and len(one) == 1
    one, other = (payment_stats(payment_rows(orders, payments, hot=h)).collect() for h in (plain, hot))
    assert one == other and len(one) == 1


def test_keys_with_many_rows_are_found_hot(spark):
    facts = spark.range(200).selectExpr("CASE WHEN id < 100 THEN 5 WHEN id < 150 THEN id END AS k")
    assert hot_keys(facts, "k") == HotKeys((5,))
    many = spark.range(101 * 65).selectExpr("id % 101 AS k")
    assert hot_keys(many, "k") == HotKeys(None)
