"""Revisions, withdrawn days and stored summaries against reports recomputed from the rows in question."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from daybook.operators.stats import STATISTICS
from daybook.plans import summaries, withdrawal
from daybook.plans.catchup import REPORTS, by_measure, report_path
from daybook.plans.full import full_channel_rows, full_payment_rows
from daybook.plans.jobs import read_report, write_full_report
from daybook.plans.reports import channel_stats, payment_stats
from daybook.plans.revisions import report_revisions
from daybook.plans.withdrawal import LakeWithoutDays
from daybook.sources.lake import LANDING_TABLES, Lake


def recomputed(lake):
    """Both reports from every row of ``lake``: (report, day, label, measure) -> statistics."""
    found = {}
    for job, (_, _, columns) in REPORTS.items():
        report = channel_stats(full_channel_rows(lake)) if "channel" in job else payment_stats(full_payment_rows(lake))
        found |= {tuple(r)[:7]: tuple(r)[7:] for r in by_measure(report.select(*columns), job).collect()}
    return found


def written(spark, state):
    return {tuple(r)[:7]: tuple(r)[7:] for job in REPORTS for r in by_measure(read_report(spark, report_path(state, job), REPORTS[job][2]), job).collect()}


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """All arrival days of the smallest tables."""
    days = [r[0] for t in LANDING_TABLES for r in Lake(spark, sf0001).table(t).select("ingest_date").distinct().collect()]
    return sorted(set(days))


def test_revisions_lead_to_the_report_of_each_day(spark, sf0001, landed):
    rows = report_revisions(spark, sf0001).orderBy("known_on").collect()
    assert {r.change for r in rows} == {"added", "changed", "removed"}
    for day in (landed[len(landed) // 3], landed[-1]):
        state = {}
        for r in rows:
            key = (r.report, r.year, r.month, r.day, r.date, r.label, r.measure)
            if r.known_on <= day:
                assert (key in state) == (r.change != "added")
                new = tuple(r[s] for s in STATISTICS)
                assert new != state.get(key)
                state.pop(key, None)
                if r.change != "removed":
                    state[key] = new
        assert state == recomputed(LakeWithoutDays(spark, sf0001, frozenset(d for d in landed if d > day)))


def test_a_day_is_withdrawn_and_put_back(spark, sf0001, tmp_path, monkeypatch):
    state, day = str(tmp_path), dt.date(2021, 9, 20)
    for job in REPORTS:
        write_full_report(Lake(spark, sf0001), report_path(state, job), job)
    before = written(spark, state)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        def stop(*_):
            raise RuntimeError("stopped")

        patched.setattr(withdrawal, "rewrite_days", stop)
        withdrawal.set_day(spark, sf0001, state, day)
    assert withdrawal.withdrawn_days(spark, state) == {day}
    changes = withdrawal.set_day(spark, sf0001, state, day).collect()
    after = written(spark, state)
    assert after == recomputed(LakeWithoutDays(spark, sf0001, frozenset({day})))
    assert {tuple(r)[:7] for r in changes} == {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    for r in changes:
        key = tuple(r)[:7]
        assert r.change == ("added" if key not in before else "removed" if key not in after else "changed")
        assert tuple(r)[8:] == after.get(key, (None,) * 7)
    withdrawal.set_day(spark, sf0001, state, day, withdrawn=False).collect()
    assert written(spark, state) == before
    assert withdrawal.set_day(spark, sf0001, state, dt.date(1999, 1, 1)).count() == 0


def test_trailing_statistics_come_from_the_summaries(spark, sf0001, tmp_path):
    path = str(tmp_path / "summaries")
    summaries.store_summaries(Lake(spark, sf0001), path)
    stored = summaries.read_summaries(spark, path)
    values = {}
    for job in REPORTS:
        for r in summaries.value_counts(Lake(spark, sf0001), job).collect():
            values.setdefault((r.report, r.label, r.measure), []).append((r.date, r.cents, r.w))
    dates = {job: {d for (report, _, _), v in values.items() if report == job for d, _, _ in v} for job in REPORTS}
    for days in (1, 28):
        got = {(r.report, r.date, r.label, r.measure): r for r in summaries.trailing(stored, days).collect()}
        seen = 0
        for (report, label, measure), found in values.items():
            for end in dates[report]:
                inside = [v for v in found if end - dt.timedelta(days) < v[0] <= end]
                if not inside:
                    continue
                seen += 1
                r = got[report, end, label, measure]
                cents = sorted(c for _, c, w in inside if c is not None for _ in range(w))
                assert r.active_days == len({d for d, _, _ in inside})
                assert math.isclose(r["sum"], sum(cents) / 100, abs_tol=1e-6)
                assert (r["min"], r["max"]) == ((cents[0] / 100, cents[-1] / 100) if cents else (None, None))
                if cents:
                    low, high = max(1, math.ceil(0.49 * len(cents))), math.ceil(0.51 * len(cents))
                    assert cents[low - 1] <= round(100 * r.median) <= cents[high - 1]
        assert seen == len(got)


def test_summaries_of_long_days_keep_the_median_near(spark):
    counts = spark.range(10_000).select(
        F.lit("r").alias("report"), (F.lit(dt.date(2021, 1, 1)) + (F.col("id") % 3).cast("int")).alias("date"), F.lit("l").alias("label"), F.lit("m").alias("measure"),
        (F.col("id") * F.col("id")).alias("cents"), F.lit(1).cast("bigint").alias("w"),
    )
    made = summaries.summarize(counts)
    assert {r.n for r in made.select(F.size("points").alias("n")).collect()} == {summaries.POINTS}
    last = summaries.trailing(made, 3).orderBy(F.desc("date")).first()
    assert 4900**2 <= 100 * last["median"] <= 5100**2 and last.active_days == 3 and last["max"] == 9999**2 / 100


def test_only_touched_dates_are_renewed(spark, sf0001, landed, tmp_path):
    last = landed[-1]
    earlier, path, lake = LakeWithoutDays(spark, sf0001, frozenset({last})), str(tmp_path / "summaries"), Lake(spark, sf0001)
    summaries.store_summaries(earlier, path)
    renewed = summaries.renew_summaries(lake, path, last, last)
    assert all(0 < len(days) < 20 for days in renewed.values())
    got = {str(r) for r in summaries.read_summaries(spark, path).collect()}
    summaries.store_summaries(lake, str(tmp_path / "anew"))
    assert got == {str(r) for r in summaries.read_summaries(spark, str(tmp_path / "anew")).collect()}
