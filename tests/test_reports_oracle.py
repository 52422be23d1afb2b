"""The full reports against independent DuckDB SQL that joins every pair explicitly."""

import os
from pathlib import Path

import pytest

from daybook.plans import full
from tests.helpers import differing_cells, duckdb_result

PLANS = Path(full.__file__).resolve().parent / "sql"
CHANNEL_KEYS = ["year", "month", "day", "date", "channel_type"]
PAYMENT_KEYS = ["year", "month", "day", "date", "payment_method"]


def _roots(data_dir):
    roots = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_channel_report_matches_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    if not os.path.isdir(root):
        pytest.skip(f"{which} not present")
    got = full.channel_daily_stats_full(spark, root).toPandas()
    sql = (PLANS / "channel_report_by_day.sql").read_text()
    want = duckdb_result(root, sql, ["food_orders", "deliveries", "channels"])
    assert len(got) == len(want) > 0
    assert differing_cells(got, want, CHANNEL_KEYS) == []


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_payment_report_matches_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    if not os.path.isdir(root):
        pytest.skip(f"{which} not present")
    got = full.payment_daily_stats_full(spark, root).toPandas()
    sql = (PLANS / "payment_report_by_day.sql").read_text()
    want = duckdb_result(root, sql, ["food_orders", "payments"])
    assert len(got) == len(want) > 0
    assert differing_cells(got, want, PAYMENT_KEYS) == []


def test_regroupings_add_up_to_the_daily_report(spark, sf001):
    day = full.channel_daily_stats_full(spark, sf001).toPandas()
    per_channel = full.channel_id_daily_stats(spark, sf001).toPandas()
    sums = per_channel.groupby(CHANNEL_KEYS)["order_amount_sum"].sum().round(2)
    joined = day.set_index(CHANNEL_KEYS)["order_amount_sum"].round(2)
    assert (sums.sort_index() == joined.sort_index()).all()
    totals = full.channel_type_totals(spark, sf001).toPandas().set_index("channel_type")
    by_type = day.groupby("channel_type")["order_amount_sum"].sum()
    for t, v in by_type.items():
        assert totals.loc[t, "order_amount_sum"] == pytest.approx(v, abs=0.005)


def _rank_bounds_sql(report_sql: str, keys, measures) -> str:
    """Per group and measure, the cent values at ranks ceil(0.49 n) and ceil(0.51 n)."""
    body = report_sql.split("\nSELECT ")[0]
    cols = []
    for m in measures:
        c = f"c_{m}"
        n = f"count({c})"
        lo = f"greatest(1, CAST(ceil(0.49 * {n}) AS BIGINT))"
        hi = f"least({n}, CAST(ceil(0.51 * {n}) AS BIGINT))"
        cols.append(f"list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))[{lo}] AS {m}_lo")
        cols.append(f"list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))[{hi}] AS {m}_hi")
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"{body}\nSELECT {', '.join(keys)}, {', '.join(cols)} FROM j WHERE {where} GROUP BY {', '.join(keys)}"


@pytest.mark.parametrize("kind", ["channel", "payment"])
def test_approximate_median_stays_within_rank_bounds(spark, sf001, kind):
    if kind == "channel":
        keys, query, sql = CHANNEL_KEYS, full.channel_daily_stats_approx, "channel_report_by_day.sql"
        measures = ["order_amount", "order_delivery_fee", "order_delivery_cost", "delivery_distance_meters"]
        exact = full.channel_daily_stats_full(spark, sf001)
        tables = ["food_orders", "deliveries", "channels"]
    else:
        keys, query, sql = PAYMENT_KEYS, full.payment_daily_stats_approx, "payment_report_by_day.sql"
        measures = ["payment_amount", "payment_fee"]
        exact = full.payment_daily_stats_full(spark, sf001)
        tables = ["food_orders", "payments"]
    approx = query(spark, sf001).toPandas()
    others = [c for c in approx.columns if not c.endswith("_median")]
    assert differing_cells(approx[others], exact.toPandas()[others], keys) == []
    bounds = duckdb_result(sf001, _rank_bounds_sql((PLANS / sql).read_text(), keys, measures), tables)
    merged = approx.assign(date=approx["date"].astype(str)).merge(
        bounds.assign(date=bounds["date"].astype(str).str[:10]), on=keys
    )
    assert len(merged) == len(approx)
    for m in measures:
        got = (merged[f"{m}_median"] * 100).round()
        lo, hi = merged[f"{m}_lo"], merged[f"{m}_hi"]
        assert (got.isna() == lo.isna()).all()
        ok = got.isna() | ((got >= lo - 0.5) & (got <= hi + 0.5))
        assert ok.all(), merged.loc[~ok, keys + [f"{m}_median", f"{m}_lo", f"{m}_hi"]].head()
