"""Failed files give up their good records; the files are made up for the tests."""

import datetime as dt

import pytest

from daybook.plans import ingest, salvage
from daybook.sources.lake import table_path

DROPS = "drop_id BIGINT, path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, content BINARY"
EARLIER = "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, status STRING"
PAYMENTS = b'payment_amount,payment_id,payment_order_id,payment_method\n"12,50",x,5,ONLINE\n3.5,2,5,DEBIT\n1,3,5,DEBIT,"more, even",z\nNA,4,,\n'


def listing(spark, *files):
    return spark.createDataFrame([(i, f"/lake/in/{name}", dt.datetime(2021, 12, 1, hour), len(content), bytearray(content)) for i, name, hour, content in files], DROPS)


@pytest.fixture()
def drops(spark):
    known = listing(
        spark,
        (1, "payments.csv", 9, b"payment_id\nolder\n"),
        (2, "payments.csv", 10, PAYMENTS),
        (3, "orders.csv", 10, b"\xff\xfeo"),
        (4, "channels.csv", 10, b"channel_id,channel_name,channel_type\n1,fine,MARKETPLACE\n"),
    )
    return {"known": known, "other": listing(spark, (1, "hubs.csv", 10, b"hub,city\n1,A\n2,B,C\n"))}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_the_given_inboxes(spark, sf001):
    found = salvage.salvage_failed_files(spark, sf001)
    nothing = spark.createDataFrame([], EARLIER)
    for source, earlier in (("csv_drops", spark.read.parquet(table_path(sf001, "ingest_ledger"))), ("other_drops", nothing)):
        plan = ingest.read_plan(ingest.pending_versions(spark.read.parquet(table_path(sf001, source)), earlier, "2021-12-11"))
        failed = {r.drop_id: r.records for r in plan.where("status = 'FAILED'").collect()}
        rows = found.where(found.source == source)
        assert failed and {r.drop_id: r["count"] for r in rows.groupBy("drop_id").count().collect()} == {i: n or 1 for i, n in failed.items()}
        assert {r.drop_id for r in rows.where("problem is not null").collect()} == failed.keys()
