"""Plan shape: filters reach the scan, columns are pruned, no Python in the plan."""

import contextlib
import datetime as dt
import io

from daybook.plans import full
from daybook.plans import incremental as inc


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reports_run_without_python(spark, sf001):
    for df in (full.channel_daily_stats_full(spark, sf001), full.payment_daily_stats_full(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_window_filter_and_projection_reach_the_scan(spark, sf001):
    df = inc.payment_window_report(spark, sf001, "2021-11-30", cursor=dt.date(2021, 11, 20))
    plan = _plan(df)
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert pushed and all("GreaterThanOrEqual(ingest_date,2021-11-20)" in p for p in pushed)
    # The payment report never reads delivery columns or order amounts.
    assert schemas and all("order_amount" not in s and "driver_id" not in s for s in schemas)


def test_window_scan_prunes_landing_partitions(spark, sf0001, tmp_path):
    from daybook.sources.lake import table_path

    landing = str(tmp_path / "landing")
    for t in ("food_orders", "payments"):
        spark.read.parquet(table_path(sf0001, t)).write.partitionBy("ingest_date").parquet(table_path(landing, t))
    df = inc.payment_window_report(spark, landing, "2021-11-30", cursor=dt.date(2021, 11, 20))
    plan = _plan(df)
    filters = [line for line in plan.split("\n") if line.startswith("PartitionFilters")]
    assert filters and all("2021-11-20" in f for f in filters)


def test_results_do_not_depend_on_partitioning_or_order(spark, sf001):
    from pyspark.sql import functions as F

    from daybook.operators.dimension import latest_channels
    from daybook.plans.reports import channel_rows, channel_stats
    from daybook.sources.lake import Lake

    lake = Lake(spark, sf001)
    base = sorted(map(tuple, full.channel_daily_stats_full(spark, sf001).collect()))
    shuffled = [lake.table(t).repartition(7, F.rand(seed=3)) for t in ("food_orders", "channels", "deliveries")]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        o, ch, d = shuffled
        other = channel_stats(channel_rows(o, latest_channels(ch), d)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(map(tuple, other)) == base
