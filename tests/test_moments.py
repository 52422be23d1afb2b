"""Reading creation texts: both layouts, whole-text matches, real days only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions.dates import date_parts, lenient_date
from daybook.functions.moments import moment_date, moment_timestamp

CASES = [
    ("9/3/2021 7:05:09 PM", dt.date(2021, 9, 3)),
    ("09/03/2021 07:05:09 AM", dt.date(2021, 9, 3)),
    ("12/31/2021 12:00:00 AM", dt.date(2021, 12, 31)),
    ("2021-08-13 17:38:14", dt.date(2021, 8, 13)),
    ("2021-08-13 00:00:00", dt.date(2021, 8, 13)),
    ("9/3/2021 7:05:09 pm", None),  # lower-case marker
    ("13/31/2021 10:15:00 PM", None),  # month 13
    ("2/30/2021 10:15:00 PM", None),  # no such day
    ("9/3/2021 0:05:09 PM", None),  # hour 0 on a 12-hour clock
    ("2021-08-13 24:00:00", None),
    ("2021-08-13T17:38:14", None),
    (" 9/3/2021 7:05:09 PM", None),  # leading space
    ("0000-00-00 00:00:00", None),
    ("não informado", None),
    ("", None),
    (None, None),
]


def test_moment_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t STRING")
    got = [r["d"] for r in df.select(moment_date(F.col("t")).alias("d")).collect()]
    assert got == [d for _, d in CASES]


def test_moment_timestamp_keeps_the_clock(spark):
    df = spark.createDataFrame([("9/3/2021 7:05:09 PM",), ("2021-08-13 17:38:14",), ("x",)], "t STRING")
    got = [r["m"] for r in df.select(moment_timestamp(F.col("t")).alias("m")).collect()]
    assert got == [dt.datetime(2021, 9, 3, 19, 5, 9), dt.datetime(2021, 8, 13, 17, 38, 14), None]


@pytest.mark.parametrize(
    "text,want", [("2021-9-7", dt.date(2021, 9, 7)), ("2021-09-07", dt.date(2021, 9, 7)), ("bad", None)]
)
def test_lenient_cursor_dates(spark, text, want):
    assert spark.range(1).select(lenient_date(F.lit(text)).alias("d")).first()["d"] == want


def test_date_parts_reject_impossible_days(spark):
    df = spark.createDataFrame([(2021, 2, 28), (2021, 2, 30), (None, 1, 1)], "y INT, m INT, d INT")
    got = [r["x"] for r in df.select(date_parts(F.col("y"), F.col("m"), F.col("d")).alias("x")).collect()]
    assert got == [dt.date(2021, 2, 28), None, None]
