"""Single steps of the daily jobs on a few rows with known results, and cases that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions.moments import moment_date, moment_timestamp
from daybook.plans import facts, ingest, steps
from daybook.schemas import KNOWN_FILES
from daybook.sources.lake import table_path

DAY = dt.date(2021, 9, 1)
DROPS = "drop_id BIGINT, path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, content BINARY"
LEDGER = (
    "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, table_name STRING, ingest_date DATE, "
    "charset STRING, row_count BIGINT, status STRING"
)
AT = dt.datetime(2021, 12, 1, 9)


def landed(spark, root, stem, rows):
    table, columns = KNOWN_FILES[stem]
    ddl = ", ".join(f"{c} {kind}" for c, kind in (*columns, ("ingest_date", "date")))
    names = [c for c, _ in columns]
    spark.createDataFrame([(*(r.get(n) for n in names), r.get("ingest_date", DAY)) for r in rows], ddl).write.parquet(table_path(root, table))


@pytest.fixture()
def root(spark, tmp_path):
    """Five orders, with repeated and missing keys, and all that belongs to them."""
    path = str(tmp_path)
    order = {"order_status": "FINISHED", "order_moment_created": "9/1/2021 1:02:03 PM", "order_created_day": 1, "order_created_month": 9, "order_created_year": 2021}
    landed(spark, path, "orders", [
        order | {"order_id": 1, "delivery_order_id": 1, "payment_order_id": 1, "channel_id": 1, "order_amount": 0.125},
        order | {"order_id": 2, "delivery_order_id": 2, "payment_order_id": 2, "channel_id": 2, "order_amount": 1.015},
        order | {"order_id": 3, "delivery_order_id": None, "payment_order_id": None, "channel_id": 1, "order_amount": None},
        order | {"order_id": 4, "delivery_order_id": 4, "payment_order_id": 4, "channel_id": 1, "order_status": "finished"},
        order | {"order_id": 5, "delivery_order_id": 5, "payment_order_id": 5, "channel_id": 9, "ingest_date": dt.date(2021, 9, 2)},
    ])
    landed(spark, path, "deliveries", [
        {"delivery_id": i, "delivery_order_id": o, "delivery_status": s, "delivery_distance_meters": d}
        for i, o, s, d in [(1, 1, "DELIVERED", 10.004), (2, 1, "DELIVERED", 20.004), (3, 2, "CANCELLED", 5.0), (4, None, "DELIVERED", 7.0), (5, 2, "delivered", 5.0)]
    ])
    landed(spark, path, "payments", [
        {"payment_id": i, "payment_order_id": o, "payment_status": s, "payment_method": m, "payment_amount": a}
        for i, o, s, m, a in [(1, 1, "PAID", "ONLINE", 3.0), (2, 2, "PAID", None, 3.0), (3, 2, "AWAITING", "ONLINE", 3.0), (4, None, "PAID", "VOUCHER", 4.0)]
    ])
    landed(spark, path, "channels", [{"channel_id": 1, "channel_name": "A", "channel_type": "MARKETPLACE"}, {"channel_id": 2, "channel_name": "B", "channel_type": "OWN CHANNEL"}])
    cursors = [(1, "ingest_csvs", "2021-11-28", AT), (2, "channel_daily_stats", "2021-9-1", AT), (3, "old_job", "2021-12-09", AT)]
    spark.createDataFrame(cursors, "run_seq BIGINT, dag_id STRING, cursor_date STRING, written_at TIMESTAMP_NTZ").write.parquet(table_path(path, "job_cursors"))
    return path


def column(df, *names):
    return sorted((r[0] if len(names) == 1 else tuple(r) for r in df.select(*names).collect()), key=str)


def test_filters_compare_exactly(spark, root):
    assert column(steps.filter_finished_orders(spark, root), "order_id") == [1, 2, 3, 5]
    assert column(steps.filter_delivered(spark, root), "delivery_id") == [1, 2, 4]
    assert column(steps.filter_paid(spark, root), "payment_id") == [1, 2, 4]


def test_joins_match_missing_keys_and_repeat_orders(spark, root):
    assert column(steps.join_orders_channels(spark, root), "channel_type") == ["MARKETPLACE", "MARKETPLACE", "OWN CHANNEL"]
    joined = steps.join_orders_deliveries(spark, root)
    assert sum(r.w for r in joined.where("side <> 'deliveries'").collect()) == 3
    assert sum(r.w for r in steps.join_orders_payments(spark, root).collect()) == 2


def test_columns_and_rounding(spark, root):
    assert not {"delivery_order_id", "order_status", "order_moment_created"} & set(steps.drop_columns(spark, root).columns)
    assert {"year", "month", "day"} <= set(steps.rename_columns(spark, root).columns)
    assert column(steps.round_half_even(spark, root).where("order_id < 4"), "rounded") == [0.12, 1.01, None]
    assert column(steps.date_parts(spark, root), "year", "month", "day") == [("2021", "09", "01"), ("2021", "09", "02")]


def test_each_job_reads_from_its_cursor_on(spark, root):
    days = steps.date_range(spark, root, "2021-12-02").groupBy("dag_id").agg(F.min("day"), F.max("day"), F.count("*"))
    last = dt.date(2021, 12, 2)
    assert {r[0]: tuple(r)[1:] for r in days.collect()} == {
        "ingest_csvs": (dt.date(2021, 11, 28), last, 5), "channel_daily_stats": (DAY, last, 93), "payment_daily_stats": (dt.date(2021, 8, 14), last, 111),
    }
    assert column(steps.iso_date_roundtrip(spark, root), "iso") == ["2021-09-01", "2021-11-28", "2021-12-09"]
    assert column(steps.landing_window_scan(spark, root, "2021-09-01"), "table_name").count("food_orders") == 4


def test_distances_are_summed_before_they_are_rounded(spark, root):
    assert [r.distance_meters for r in facts.order_facts(spark, root).where("order_id = 1").collect()] == [30.008]


def test_moments_match_the_whole_text_in_any_time_zone(spark):
    texts = ["9/3/2021 7:05:09 PM\n", "2021-08-13 17:38:14\n", "3/14/2021 2:30:00 AM"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(moment_date(F.col("t")), moment_timestamp(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert list(map(tuple, rows)) == [(None, None), (None, None), (dt.date(2021, 3, 14), dt.datetime(2021, 3, 14, 2, 30))]


def test_versions_of_equal_time_and_undecodable_files(spark, tmp_path):
    root, text = str(tmp_path), b"channel_id,channel_name,channel_type\n1,A,B\n"
    # The third file is deliberately broken: UTF-16 with an odd byte count.
    files = [("a", text), ("a", text + b"2,A,B\n"), ("b", b"\xff\xfe" + text.decode().encode("utf-16-le") + b"x")]
    drops = [(i, f"/lake/{inbox}/channels.csv", AT, len(b), bytearray(b)) for i, (inbox, b) in enumerate(files)]
    spark.createDataFrame(drops, DROPS).write.parquet(table_path(root, "csv_drops"))
    seen = [(drops[0][1], AT, len(text), "channels", DAY, None, None, "SUPERSEDED")]
    spark.createDataFrame([], LEDGER).write.parquet(table_path(root, "ingest_ledger"))
    out = {r.length: (r.status, r.row_count) for r in ingest.ingest_csvs(spark, root).collect()}
    assert out == {drops[0][3]: ("SUPERSEDED", None), drops[1][3]: ("LANDED", 2), drops[2][3]: ("FAILED", None)}
    checks = ingest.csv_file_validation(spark, root).where("drop_id = 2").first()
    assert tuple(checks)[3:] == (None, None, None, None, False)
    spark.createDataFrame(seen, LEDGER).write.mode("append").parquet(table_path(root, "ingest_ledger"))
    assert {r.drop_id: r.consumed for r in steps.consume_once(spark, root).collect()} == {0: True, 1: False, 2: False}
