"""Hand-computed report rows covering ties, missing values, fan-out and orphans."""

import pytest

from daybook.plans.reports import channel_rows, channel_stats, payment_rows, payment_stats

ORDERS = [
    # delivery_order_id, payment_order_id, channel_id, status, amount, fee, cost, moment, d, m, y
    (1, 1, 5, "FINISHED", 10.00, 0.12, None, "1/2/2021 12:01:36 AM", 2, 1, 2021),
    (2, 2, 5, "FINISHED", 20.00, 0.13, None, "1/2/2021 11:59:59 PM", 2, 1, 2021),
    (3, 3, 1, "FINISHED", 30.00, 5.00, 4.00, "1/2/2021 1:00:00 PM", 2, 1, 2021),
    (4, 4, 5, "CANCELED", 99.00, 1.00, 1.00, "1/2/2021 1:00:00 PM", 2, 1, 2021),
    (5, 5, 99, "FINISHED", 10.00, 1.00, 1.00, "1/2/2021 2:00:00 PM", 2, 1, 2021),
    (6, 6, 6, "FINISHED", 10.00, 1.00, 1.00, "1/2/2021 3:00:00 PM", 2, 1, 2021),
    (7, 7, 1, "FINISHED", 40.00, 0.00, 6.00, "1/3/2021 9:00:00 AM", 3, 1, 2021),
    (8, 8, 1, "FINISHED", 10.00, 1.00, 1.00, None, 3, 1, 2021),
    (9, 9, 1, "FINISHED", 10.00, 1.00, 1.00, "junk", 3, 1, 2021),
    (None, None, 5, "FINISHED", 7.00, 1.00, 2.00, "1/4/2021 9:00:00 AM", 4, 1, 2021),
]
ORDERS_DDL = (
    "delivery_order_id BIGINT, payment_order_id BIGINT, channel_id BIGINT, order_status STRING, "
    "order_amount DOUBLE, order_delivery_fee DOUBLE, order_delivery_cost DOUBLE, "
    "order_moment_created STRING, order_created_day INT, order_created_month INT, order_created_year INT"
)
CHANNELS = [(1, "SHOP", "OWN CHANNEL"), (5, "APP", "MARKETPLACE"), (6, "UNTYPED", None)]
DELIVERIES = [
    (1, "DELIVERED", 1000.0), (2, "DELIVERED", 3000.0), (3, "DELIVERED", None), (3, "CANCELLED", 700.0),
    (4, "DELIVERED", 100.0), (5, "DELIVERED", 100.0), (6, "DELIVERED", 100.0), (7, "DELIVERED", 500.0),
    (7, "DELIVERED", 1500.0), (8, "DELIVERED", 100.0), (None, "DELIVERED", 250.0),
]
PAYMENTS = [
    (1, 6.00, 0.10, "ONLINE", "PAID"), (1, 4.00, 0.00, "VOUCHER", "PAID"), (2, 20.00, 0.30, "ONLINE", "PAID"),
    (3, 30.00, 0.50, "ONLINE", "AWAITING"), (4, 99.00, 1.00, "ONLINE", "PAID"), (5, 10.00, None, "ONLINE", "PAID"),
    (77, 5.00, 0.10, "ONLINE", "PAID"),
]
N = None
# date, group, measure: sum, mean, median, min, max, std, var
EXPECTED = [
    ("2021-01-02", "MARKETPLACE", "order_amount", 30, 15, 15, 10, 20, 7.07, 50),
    ("2021-01-02", "MARKETPLACE", "order_delivery_fee", 0.25, 0.12, 0.12, 0.12, 0.13, 0.01, 0),
    ("2021-01-02", "MARKETPLACE", "order_delivery_cost", 0, N, N, N, N, N, N),
    ("2021-01-02", "MARKETPLACE", "delivery_distance_meters", 4000, 2000, 2000, 1000, 3000, 1414.21, 2000000),
    ("2021-01-02", "OWN CHANNEL", "order_amount", 30, 30, 30, 30, 30, N, N),
    ("2021-01-02", "OWN CHANNEL", "order_delivery_fee", 5, 5, 5, 5, 5, N, N),
    ("2021-01-02", "OWN CHANNEL", "order_delivery_cost", 4, 4, 4, 4, 4, N, N),
    ("2021-01-02", "OWN CHANNEL", "delivery_distance_meters", 0, N, N, N, N, N, N),
    ("2021-01-03", "OWN CHANNEL", "order_amount", 80, 40, 40, 40, 40, 0, 0),
    ("2021-01-03", "OWN CHANNEL", "order_delivery_fee", 0, 0, 0, 0, 0, 0, 0),
    ("2021-01-03", "OWN CHANNEL", "order_delivery_cost", 12, 6, 6, 6, 6, 0, 0),
    ("2021-01-03", "OWN CHANNEL", "delivery_distance_meters", 2000, 1000, 1000, 500, 1500, 707.11, 500000),
    ("2021-01-04", "MARKETPLACE", "order_amount", 7, 7, 7, 7, 7, N, N),
    ("2021-01-04", "MARKETPLACE", "order_delivery_fee", 1, 1, 1, 1, 1, N, N),
    ("2021-01-04", "MARKETPLACE", "order_delivery_cost", 2, 2, 2, 2, 2, N, N),
    ("2021-01-04", "MARKETPLACE", "delivery_distance_meters", 250, 250, 250, 250, 250, N, N),
    ("2021-01-02", "ONLINE", "payment_amount", 36, 12, 10, 6, 20, 7.21, 52),
    ("2021-01-02", "ONLINE", "payment_fee", 0.4, 0.2, 0.2, 0.1, 0.3, 0.14, 0.02),
    ("2021-01-02", "VOUCHER", "payment_amount", 4, 4, 4, 4, 4, N, N),
    ("2021-01-02", "VOUCHER", "payment_fee", 0, 0, 0, 0, 0, N, N),
]
STATS = ("sum", "mean", "median", "min", "max", "std", "var")


@pytest.fixture(scope="module")
def golden(spark):
    orders = spark.createDataFrame(ORDERS, ORDERS_DDL)
    channels = spark.createDataFrame(CHANNELS, "channel_id BIGINT, channel_name STRING, channel_type STRING")
    deliveries = spark.createDataFrame(
        DELIVERIES, "delivery_order_id BIGINT, delivery_status STRING, delivery_distance_meters DOUBLE"
    )
    payments = spark.createDataFrame(
        PAYMENTS,
        "payment_order_id BIGINT, payment_amount DOUBLE, payment_fee DOUBLE, payment_method STRING, payment_status STRING",
    )
    ch = channel_stats(channel_rows(orders, channels, deliveries)).collect()
    pay = payment_stats(payment_rows(orders, payments)).collect()
    got = {}
    for r in ch:
        got[(str(r["date"]), r["channel_type"])] = r
    for r in pay:
        got[(str(r["date"]), r["payment_method"])] = r
    return got


def test_report_rows_are_the_expected_groups(golden):
    assert set(golden) == {(d, g) for d, g, *_ in EXPECTED}


@pytest.mark.parametrize("row", EXPECTED, ids=lambda r: f"{r[0]}-{r[1]}-{r[2]}")
def test_golden_statistics(golden, row):
    date, group, measure, *values = row
    got = golden[(date, group)]
    for stat, want in zip(STATS, values):
        have = got[f"{measure}_{stat}"]
        assert (have is None) == (want is None), (stat, have, want)
        if want is not None:
            assert have == pytest.approx(want, abs=1e-9), (stat, have, want)


def test_date_parts_come_from_the_calendar_columns(golden):
    r = golden[("2021-01-03", "OWN CHANNEL")]
    assert (r["year"], r["month"], r["day"]) == (2021, 1, 3)
