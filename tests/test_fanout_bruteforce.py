"""Weighted rows against a brute-force join of every pair, NULL keys included."""

import random
import statistics
from fractions import Fraction

import pytest

from daybook.plans.reports import channel_rows, channel_stats, payment_rows, payment_stats

MOMENTS = ["1/2/2021 1:00:00 PM", "1/3/2021 9:00:00 AM", "2021-01-03 10:00:00", "junk", None]


def _rint(x: Fraction) -> int:
    # round half to even on an exact value
    return round(x)


def _stats(values):
    """Exact statistics of cent values as the reports define them."""
    vals = [v for v in values if v is not None]
    n = len(vals)
    if n == 0:
        return [0.0, None, None, None, None, None, None]
    s = sum(vals)
    med = Fraction(statistics.median_low(vals) + statistics.median_high(vals), 2)
    out = [s / 100, _rint(Fraction(s, n)) / 100, _rint(med) / 100, min(vals) / 100, max(vals) / 100]
    if n < 2:
        return out + [None, None]
    q = sum(v * v for v in vals)
    s2 = float(n * q - s * s) / (n * (n - 1))
    return out + [round(s2**0.5) / 100, round(s2 / 100) / 100]


def _cents(x):
    return None if x is None else round(x * 100)


def _make(seed):
    rng = random.Random(seed)
    keys = [None, 1, 2, 3, 4]
    orders = []
    for _ in range(40):
        k = rng.choice(keys)
        orders.append(
            (k, k, rng.choice([1, 2, None]), rng.choice(["FINISHED", "FINISHED", "CANCELED"]),
             rng.choice([None, 10.0, 12.5, 0.125, 99.99]), rng.choice([0.0, 1.15, None]), rng.choice([None, 2.0]),
             rng.choice(MOMENTS), rng.choice([2, 3]), 1, 2021)
        )
    deliveries = [(rng.choice(keys), rng.choice(["DELIVERED", "DELIVERED", "CANCELLED"]), rng.choice([None, 100.0, 250.0, 1000.0])) for _ in range(30)]
    payments = [(rng.choice(keys), rng.choice([5.0, 7.77, None]), rng.choice([0.1, None]), rng.choice(["ONLINE", "VOUCHER", None]), rng.choice(["PAID", "PAID", "AWAITING"])) for _ in range(30)]
    channels = [(1, "A", "MARKETPLACE"), (2, "B", "OWN CHANNEL")]
    return orders, deliveries, payments, channels


def _date(text):
    return {"1/2/2021 1:00:00 PM": "2021-01-02", "1/3/2021 9:00:00 AM": "2021-01-03", "2021-01-03 10:00:00": "2021-01-03"}.get(text)


ORDERS_DDL = (
    "delivery_order_id BIGINT, payment_order_id BIGINT, channel_id BIGINT, order_status STRING, "
    "order_amount DOUBLE, order_delivery_fee DOUBLE, order_delivery_cost DOUBLE, "
    "order_moment_created STRING, order_created_day INT, order_created_month INT, order_created_year INT"
)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_channel_weights_equal_all_pairs(spark, seed):
    orders, deliveries, _, channels = _make(seed)
    types = {c[0]: c[2] for c in channels}
    groups = {}
    for o in orders:
        if o[3] != "FINISHED" or o[2] not in types or _date(o[7]) is None:
            continue
        for d in deliveries:
            if d[1] == "DELIVERED" and d[0] == o[0]:  # None == None: NULL keys match
                g = groups.setdefault((_date(o[7]), o[8], types[o[2]]), [[], [], [], []])
                for i, v in enumerate((o[4], o[5], o[6], d[2])):
                    g[i].append(_cents(v))
    df = channel_stats(
        channel_rows(
            spark.createDataFrame(orders, ORDERS_DDL),
            spark.createDataFrame(channels, "channel_id BIGINT, channel_name STRING, channel_type STRING"),
            spark.createDataFrame(deliveries, "delivery_order_id BIGINT, delivery_status STRING, delivery_distance_meters DOUBLE"),
        )
    ).collect()
    got = {(str(r["date"]), r["day"], r["channel_type"]): r for r in df}
    assert set(got) == set(groups)
    measures = ["order_amount", "order_delivery_fee", "order_delivery_cost", "delivery_distance_meters"]
    stats = ["sum", "mean", "median", "min", "max", "std", "var"]
    for key, cols in groups.items():
        for m, values in zip(measures, cols):
            want = _stats(values)
            have = [got[key][f"{m}_{s}"] for s in stats]
            assert have == pytest.approx(want, abs=1e-9), (key, m)


@pytest.mark.parametrize("seed", [4, 5])
def test_payment_weights_equal_all_pairs(spark, seed):
    orders, _, payments, _ = _make(seed)
    groups = {}
    for o in orders:
        if o[3] != "FINISHED" or _date(o[7]) is None:
            continue
        for p in payments:
            if p[4] == "PAID" and p[3] is not None and p[0] == o[1]:
                g = groups.setdefault((_date(o[7]), o[8], p[3]), [[], []])
                g[0].append(_cents(p[1]))
                g[1].append(_cents(p[2]))
    df = payment_stats(
        payment_rows(
            spark.createDataFrame(orders, ORDERS_DDL),
            spark.createDataFrame(payments, "payment_order_id BIGINT, payment_amount DOUBLE, payment_fee DOUBLE, payment_method STRING, payment_status STRING"),
        )
    ).collect()
    got = {(str(r["date"]), r["day"], r["payment_method"]): r for r in df}
    assert set(got) == set(groups)
    for key, cols in groups.items():
        for m, values in zip(["payment_amount", "payment_fee"], cols):
            want = _stats(values)
            have = [got[key][f"{m}_{s}"] for s in ["sum", "mean", "median", "min", "max", "std", "var"]]
            assert have == pytest.approx(want, abs=1e-9), (key, m)
