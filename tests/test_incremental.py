"""Window runs, restatement, replay and the report jobs' writes and cursors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import full
from daybook.plans import incremental as inc
from daybook.plans.jobs import RESTATE, WINDOW, read_report, run_report_job
from daybook.plans.reports import CHANNEL_REPORT_COLUMNS, PAYMENT_REPORT_COLUMNS
from daybook.sources.lake import table_path

DAY = ["year", "month", "day", "date"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restate_equals_full_recompute_on_touched_days(spark, sf001):
    got = inc.payment_daily_stats_restate(spark, sf001)
    want = full.payment_daily_stats_full(spark, sf001).join(got.select(*DAY).distinct(), DAY, "left_semi")
    assert got.count() > 0
    assert _rows(got) == _rows(want)


def test_touched_days_carry_new_rows(spark, sf001):
    days = inc.restate_touched_days(spark, sf001)
    assert days.where(F.col("new_rows") <= 0).count() == 0
    assert {r["dag_id"] for r in days.select("dag_id").distinct().collect()} == {
        "channel_daily_stats",
        "payment_daily_stats",
    }


def test_replay_equals_a_loop_of_window_runs(spark, sf0001):
    first, last = dt.date(2021, 9, 15), dt.date(2021, 9, 24)
    kept = {}
    cursor = first
    day = first
    while day <= last:
        for r in inc.channel_window_report(spark, sf0001, day, cursor=cursor).collect():
            kept.setdefault(day, []).append(r)
        written = {(r["year"], r["month"], r["day"]) for r in kept.get(day, [])}
        for earlier in [d for d in kept if d < day]:
            kept[earlier] = [r for r in kept[earlier] if (r["year"], r["month"], r["day"]) not in written]
        cursor, day = day, day + dt.timedelta(days=1)
    want = sorted(tuple(r) + (d,) for d, rows in kept.items() for r in rows)
    got = _rows(inc.channel_replay_report(spark, sf0001, first, last))
    assert len(got) > 0
    assert got == want


def test_window_run_is_gated_when_an_input_is_missing(spark, sf001):
    # Channels landed on three days only; a one-day window without one is gated off.
    report = inc.channel_window_report(spark, sf001, "2021-09-10", cursor=dt.date(2021, 9, 10))
    assert report.count() == 0
    gate = {r["dag_id"]: r for r in inc.input_gate(spark, sf001).collect()}
    assert set(gate) == {"channel_daily_stats", "payment_daily_stats"}
    for r in gate.values():
        assert r["runs"] == (r["missing_tables"] == "")


def _seed_runlog(spark, sf, path):
    spark.read.parquet(table_path(sf, "job_cursors")).write.mode("overwrite").parquet(path)


def test_window_job_writes_days_and_appends_the_cursor(spark, sf001, tmp_path):
    report, runlog = str(tmp_path / "report"), str(tmp_path / "runlog")
    _seed_runlog(spark, sf001, runlog)
    out = run_report_job(spark, sf001, report, runlog, "payment_daily_stats", "2021-11-30", WINDOW)
    assert not out.gated and out.days_written > 0
    written = read_report(spark, report, PAYMENT_REPORT_COLUMNS)
    assert _rows(written) == _rows(inc.payment_daily_stats(spark, sf001, "2021-11-30"))
    last = spark.read.parquet(runlog).orderBy(F.desc("run_seq")).first()
    assert (last["dag_id"], last["cursor_date"]) == ("payment_daily_stats", "2021-11-30")
    # A rerun for the same day (as after a crash before the cursor write) leaves the same partitions.
    before = _rows(read_report(spark, report, PAYMENT_REPORT_COLUMNS))
    run_report_job(spark, sf001, report, runlog, "payment_daily_stats", "2021-11-30", WINDOW)
    assert _rows(read_report(spark, report, PAYMENT_REPORT_COLUMNS)) == before


def test_restate_job_matches_full_report_after_catching_up(spark, sf001, tmp_path):
    report, runlog = str(tmp_path / "report"), str(tmp_path / "runlog")
    out = run_report_job(spark, sf001, report, runlog, "channel_daily_stats", "2021-11-30", RESTATE)
    assert out.days_written > 0
    got = read_report(spark, report, CHANNEL_REPORT_COLUMNS)
    assert _rows(got) == _rows(full.channel_daily_stats_full(spark, sf001))


def test_gated_run_still_advances_the_cursor(spark, sf001, tmp_path):
    report, runlog = str(tmp_path / "report"), str(tmp_path / "runlog")
    spark.createDataFrame(
        [(1, "channel_daily_stats", "2021-9-10", dt.datetime(2021, 9, 9, 3))],
        "run_seq BIGINT, dag_id STRING, cursor_date STRING, written_at TIMESTAMP_NTZ",
    ).write.parquet(runlog)
    out = run_report_job(spark, sf001, report, runlog, "channel_daily_stats", "2021-09-10", WINDOW)
    assert out.gated and "channels" in out.missing
    assert spark.read.parquet(runlog).count() == 2


@pytest.mark.parametrize("fn", [inc.cursor_lookup, inc.job_run_gaps])
def test_cursor_queries_run(spark, sf001, fn):
    assert fn(spark, sf001).count() > 0


def test_report_write_round_trips(spark, sf001):
    from daybook.plans import steps

    assert _rows(steps.report_write(spark, sf001)) == _rows(full.channel_daily_stats_full(spark, sf001))


def test_cursor_upsert_appends_the_next_run(spark, sf001):
    from daybook.plans import steps

    before = {r["dag_id"]: r for r in inc.cursor_lookup(spark, sf001).collect()}
    after = {r["dag_id"]: r for r in steps.cursor_upsert(spark, sf001, "2021-12-01").collect()}
    top = max(r["last_run_seq"] for r in before.values() if r["last_run_seq"] is not None)
    assert after["channel_daily_stats"]["cursor_date"] == dt.date(2021, 12, 1)
    assert after["channel_daily_stats"]["last_run_seq"] == top + 1
    assert after["payment_daily_stats"]["cursor_date"] == before["payment_daily_stats"]["cursor_date"]


def test_landing_write_lands_the_valid_order_files(spark, sf001):
    from daybook.plans import ingest, steps

    landed = steps.landing_write(spark, sf001)
    outcomes = ingest.ingest_csvs(spark, sf001)
    expected = (
        outcomes.where((F.col("table_name") == "orders") & (F.col("status") == "LANDED"))
        .groupBy()
        .agg(F.sum("row_count"))
        .first()[0]
    )
    assert landed.count() == expected
    assert dict(landed.dtypes)["order_amount"] == "double"
