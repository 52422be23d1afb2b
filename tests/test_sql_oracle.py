"""Queries against independent DuckDB SQL over the same tables (sf0.01 and odd)."""

import os
from pathlib import Path

import pytest

from daybook.plans import audits, facts, full, incremental, ingest
from tests.helpers import differing_cells, duckdb_result, multiset

SQL = Path(full.__file__).resolve().parent / "sql"
ALL_TABLES = ["food_orders", "deliveries", "payments", "channels", "csv_drops", "ingest_ledger", "job_cursors"]

CASES = [
    (audits.unparsed_order_moments, "unreadable_creation_texts.sql", ["order_moment_created"]),
    (audits.calendar_mismatch_orders, "calendar_mismatches.sql", None),
    (audits.delivery_fanout, "multiply_delivered_orders.sql", ["delivery_order_id"]),
    (audits.orphan_deliveries, "deliveries_without_orders.sql", None),
    (audits.orphan_payments, "payments_without_orders.sql", None),
    (audits.unknown_channel_orders, "orders_of_unlisted_channels.sql", None),
    (audits.duplicate_landed_rows, "repeated_landed_rows.sql", ["table_name"]),
    (audits.resent_orders, "orders_landed_more_than_once.sql", ["order_id"]),
    (audits.channel_type_changes, "channel_type_changes.sql", ["channel_id", "ingest_date"]),
    (facts.order_facts, "current_orders.sql", ["order_id"]),
    (audits.latest_channels_report, "current_channel_rows.sql", ["channel_id"]),
    (audits.late_order_arrivals, "arrival_lag_per_day.sql", ["ingest_date"]),
    (audits.landing_inventory, "landed_rows_per_day.sql", ["table_name", "ingest_date"]),
    (audits.ledger_failures, "versions_never_landed.sql", ["path", "modification_time", "length"]),
    (incremental.cursor_lookup, "current_job_cursors.sql", ["dag_id"]),
    (incremental.job_run_gaps, "days_without_runs.sql", ["dag_id", "gap_start"]),
    (incremental.input_gate, "report_input_gate.sql", ["dag_id"]),
    (ingest.discover_csv, "pending_inbox_versions.sql", ["drop_id"]),
    (incremental.payment_window_loss_audit, "payment_window_losses.sql", ["year", "month", "day", "date", "payment_method"]),
    (incremental.restate_touched_days, "restated_days.sql", ["dag_id", "year", "month", "day", "date"]),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_dir, which, query, sql, keys):
    root = os.path.join(data_dir, which)
    if not os.path.isdir(root):
        pytest.skip(f"{which} not present")
    tables = [t for t in ALL_TABLES if os.path.exists(os.path.join(root, f"{t}.parquet"))]
    got = query(spark, root).toPandas()
    want = duckdb_result(root, (SQL / sql).read_text(), tables)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    if keys is None:
        assert multiset(got) == multiset(want)
    else:
        assert differing_cells(got, want, keys) == []
