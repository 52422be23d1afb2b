"""The streaming lander records the same outcomes as the batch lander, once."""

import datetime as dt

from pyspark.sql import functions as F

from daybook.plans import ingest
from daybook.sources.lake import table_path
from daybook.streaming.lander import effective_ledger, start_lander_stream

DROPS_DDL = "drop_id BIGINT, path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, content BINARY"
LEDGER_DDL = (
    "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, table_name STRING, ingest_date DATE, "
    "charset STRING, row_count BIGINT, status STRING"
)


def _rows(df):
    return sorted(map(tuple, df.select(*ingest.LEDGER_COLUMNS).collect()))


def test_stream_outcomes_equal_batch_and_restart_adds_nothing(spark, sf001, tmp_path):
    state, landing = str(tmp_path / "state"), str(tmp_path / "landing")
    seed = spark.read.parquet(table_path(sf001, "ingest_ledger"))
    drops = table_path(sf001, "csv_drops")
    start_lander_stream(spark, drops, seed, state, landing).awaitTermination()
    got = effective_ledger(spark, state)
    assert _rows(got) == _rows(ingest.ingest_csvs(spark, sf001))
    assert "LANDED" in {r["status"] for r in got.collect()}
    # A restart from the checkpoint reads no file twice.
    start_lander_stream(spark, drops, seed, state, landing).awaitTermination()
    assert effective_ledger(spark, state).count() == got.count()
    orders = spark.read.parquet(table_path(landing, "food_orders"))
    assert orders.where(F.col("order_id").isNull()).count() == 0


def test_newer_version_in_a_later_batch_supersedes_the_older(spark, tmp_path):
    root, state, landing = (str(tmp_path / n) for n in ("inbox", "state", "landing"))
    header = "channel_id,channel_name,channel_type\n"
    versions = [
        (1, "/lake/in/channels.csv", dt.datetime(2021, 12, 1, 9), header + "1,A,MARKETPLACE\n2,B,OWN CHANNEL\n"),
        (2, "/lake/in/channels.csv", dt.datetime(2021, 12, 1, 18), header + "1,A,MARKETPLACE\n"),
        (3, "/lake/in/payments.csv", dt.datetime(2021, 12, 2, 8), "payment_id,payment_amount\n1,12,5\n"),
        (4, "/lake/in/channels.csv", dt.datetime(2021, 12, 3, 8), header),
    ]
    path = table_path(root, "csv_drops")
    # One file per version, written in modification order, read one per micro-batch.
    for i, p, m, text in versions:
        data = text.encode()
        spark.createDataFrame([(i, p, m, len(data), bytearray(data))], DROPS_DDL).coalesce(1).write.mode(
            "append"
        ).parquet(path)
    spark.createDataFrame([], LEDGER_DDL).write.parquet(table_path(root, "ingest_ledger"))
    seed = spark.read.parquet(table_path(root, "ingest_ledger"))
    start_lander_stream(spark, path, seed, state, landing, max_files=1).awaitTermination()
    got = effective_ledger(spark, state)
    assert _rows(got) == _rows(ingest.ingest_csvs(spark, root))
    status = {r["modification_time"].hour: r["status"] for r in got.where(F.col("table_name") == "channels").collect()}
    assert status[9] == "SUPERSEDED" and status[18] == "LANDED"
    landed = spark.read.parquet(table_path(landing, "channels"))
    assert sorted((str(r["ingest_date"]), r["channel_id"]) for r in landed.collect()) == [("2021-12-02", 1)]
