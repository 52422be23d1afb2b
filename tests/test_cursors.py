"""Cursor lookup and run gaps on a small made-up cursor log."""

import datetime as dt

from daybook.plans import incremental as inc
from daybook.sources.lake import table_path

DDL = "run_seq BIGINT, dag_id STRING, cursor_date STRING, written_at TIMESTAMP_NTZ"


def test_defaults_padding_and_gaps(spark, tmp_path):
    root = str(tmp_path)
    rows = [
        (1, "ingest_csvs", "2021-09-01", dt.datetime(2021, 9, 1, 0, 5)),
        (2, "ingest_csvs", "2021-9-2", dt.datetime(2021, 9, 2, 0, 5)),
        (3, "ingest_csvs", "2021-09-02", dt.datetime(2021, 9, 2, 0, 9)),  # same day saved twice
        (4, "ingest_csvs", "2021-09-06", dt.datetime(2021, 9, 6, 0, 5)),
        (5, "other_job", "2021-09-03", dt.datetime(2021, 9, 3, 1, 0)),
    ]
    spark.createDataFrame(rows, DDL).write.parquet(table_path(root, "job_cursors"))
    got = {r["dag_id"]: r for r in inc.cursor_lookup(spark, root).collect()}
    assert set(got) == {"ingest_csvs", "channel_daily_stats", "payment_daily_stats", "other_job"}
    assert (got["ingest_csvs"]["cursor_date"], got["ingest_csvs"]["last_run_seq"]) == (dt.date(2021, 9, 6), 4)
    assert got["channel_daily_stats"]["cursor_date"] == dt.date(2021, 8, 14)
    assert got["channel_daily_stats"]["last_run_seq"] is None
    gaps = [(r["dag_id"], r["gap_start"], r["gap_end"], r["days"]) for r in inc.job_run_gaps(spark, root).collect()]
    assert gaps == [("ingest_csvs", dt.date(2021, 9, 3), dt.date(2021, 9, 5), 3)]


def test_input_gate_names_missing_inputs(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(
        [(1, "channel_daily_stats", "2021-9-10", dt.datetime(2021, 9, 10, 3))], DDL
    ).write.parquet(table_path(root, "job_cursors"))
    day = dt.date(2021, 9, 11)
    for name, ddl, row in [
        ("food_orders", "order_id BIGINT, ingest_date DATE", (1, day)),
        ("deliveries", "delivery_id BIGINT, ingest_date DATE", (1, day)),
        ("payments", "payment_id BIGINT, ingest_date DATE", (1, dt.date(2021, 8, 1))),
        ("channels", "channel_id BIGINT, ingest_date DATE", (1, dt.date(2021, 9, 1))),
    ]:
        spark.createDataFrame([row], ddl).write.parquet(table_path(root, name))
    got = {r["dag_id"]: r for r in inc.input_gate(spark, root, "2021-09-12").collect()}
    assert (got["channel_daily_stats"]["window_start"], got["channel_daily_stats"]["missing_tables"]) == (
        dt.date(2021, 9, 10),
        "channels",
    )
    assert (got["payment_daily_stats"]["window_start"], got["payment_daily_stats"]["missing_tables"]) == (
        dt.date(2021, 8, 14),
        "payments",
    )
    assert not got["channel_daily_stats"]["runs"] and not got["payment_daily_stats"]["runs"]
