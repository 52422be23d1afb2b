"""Streams consumed in many micro-batches, with a restart, equal the full recompute."""

from pyspark.sql import functions as F

from daybook.plans import full
from daybook.plans.jobs import read_report
from daybook.plans.reports import PAYMENT_REPORT_COLUMNS, CHANNEL_REPORT_COLUMNS
from daybook.sources.lake import table_path
from daybook.streaming.reports import start_report_stream


def _partitioned_copy(spark, sf, out, tables):
    for t in tables:
        # One file per arrival day, so the stream sees the days arrive one by one.
        spark.read.parquet(table_path(sf, t)).repartition("ingest_date").write.partitionBy("ingest_date").parquet(
            table_path(out, t)
        )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payment_stream_in_small_batches_equals_full(spark, sf0001, tmp_path):
    landing, state, report = (str(tmp_path / n) for n in ("landing", "state", "report"))
    tables = ("food_orders", "payments")
    _partitioned_copy(spark, sf0001, landing, tables)
    sources = {t: table_path(landing, t) for t in tables}
    q = start_report_stream(spark, sources, state, report, "payment", max_files=25)
    q.awaitTermination()
    assert q.lastProgress is not None
    # Restarting from the same checkpoint consumes nothing new and changes nothing.
    before = _rows(read_report(spark, report, PAYMENT_REPORT_COLUMNS))
    start_report_stream(spark, sources, state, report, "payment", max_files=25).awaitTermination()
    after = _rows(read_report(spark, report, PAYMENT_REPORT_COLUMNS))
    assert before == after
    assert after == _rows(full.payment_daily_stats_full(spark, landing))


def test_channel_stream_counts_late_rows_in_their_day(spark, sf0001, tmp_path):
    landing, state, report = (str(tmp_path / n) for n in ("landing", "state", "report"))
    tables = ("food_orders", "deliveries", "channels")
    _partitioned_copy(spark, sf0001, landing, tables)
    sources = {t: table_path(landing, t) for t in tables}
    start_report_stream(spark, sources, state, report, "channel", max_files=40).awaitTermination()
    got = read_report(spark, report, CHANNEL_REPORT_COLUMNS)
    assert got.where(F.col("order_amount_sum") < 0).count() == 0
    assert _rows(got) == _rows(full.channel_daily_stats_full(spark, landing))
