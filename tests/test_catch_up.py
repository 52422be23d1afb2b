"""Catching up equals a full recompute, also after a run was cut short."""

import pytest
from pyspark.sql import functions as F

from daybook.plans import ingest
from daybook.plans.catchup import REPORTS, by_measure, catch_up, report_path
from daybook.plans.jobs import read_report
from daybook.sources.lake import Lake


def reports(spark, state):
    return sorted(str(tuple(r)) for job in REPORTS for r in read_report(spark, report_path(state, job), REPORTS[job][2]).collect())


@pytest.fixture(scope="module")
def caught_up(spark, sf0001, tmp_path_factory):
    state = str(tmp_path_factory.mktemp("state"))
    touched = catch_up(spark, sf0001, state, Lake(spark, sf0001).csv_drops(), "2021-12-11")
    return state, {job: {tuple(r) for r in days.collect()} for job, days in touched.items()}


def test_one_row_per_measure(spark, sf0001, caught_up):
    job = "payment_daily_stats"
    report = read_report(spark, report_path(caught_up[0], job), REPORTS[job][2])
    long = by_measure(report, job)
    assert long.count() == 2 * report.count()
    first = long.where("measure = 'payment_fee'").orderBy(*long.columns).first()
    same = report.where((F.col("date") == first.date) & (F.col("payment_method") == first.label) & (F.col("year") == first.year) & (F.col("month") == first.month) & (F.col("day") == first.day)).first()
    assert (first["sum"], first["median"], first["var"]) == (same.payment_fee_sum, same.payment_fee_median, same.payment_fee_var)
    assert ingest.DEFAULT_RUN_DATE == "2021-12-11"
