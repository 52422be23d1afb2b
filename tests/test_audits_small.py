"""Audits on small made-up order rows with odd calendar values."""

import datetime as dt

from daybook.plans import audits
from daybook.sources.lake import table_path

DDL = (
    "order_id BIGINT, order_status STRING, order_moment_created STRING, order_created_day INT, "
    "order_created_month INT, order_created_year INT, ingest_date DATE"
)


def test_arrival_lag_and_calendar_mismatch(spark, tmp_path):
    root = str(tmp_path)
    day = dt.date(2021, 9, 10)
    rows = [
        (1, "FINISHED", "9/9/2021 1:00:00 PM", 9, 9, 2021, day),  # lag 1
        (2, "FINISHED", "9/1/2021 1:00:00 PM", 1, 9, 2021, day),  # lag 9: late
        (3, "FINISHED", "9/12/2021 1:00:00 PM", 12, 9, 2021, day),  # lag -2: future
        (4, "FINISHED", "2/30/2021 1:00:00 PM", 30, 2, 2021, day),  # no such day
        (5, "FINISHED", "9/8/2021 1:00:00 PM", None, 9, 2021, day),  # missing part
        (6, "CANCELED", "9/8/2021 1:00:00 PM", 7, 9, 2021, day),  # text and parts disagree; lag 3: late
    ]
    spark.createDataFrame(rows, DDL).write.parquet(table_path(root, "food_orders"))
    lag = audits.late_order_arrivals(spark, root).first()
    assert (lag["landed_rows"], lag["no_day_rows"], lag["late_rows"], lag["future_rows"], lag["max_lag_days"]) == (
        6, 2, 2, 1, 9,
    )
    mismatch = [r["order_id"] for r in audits.calendar_mismatch_orders(spark, root).collect()]
    assert mismatch == [6]
    unread = {r["order_moment_created"]: r["rows"] for r in audits.unparsed_order_moments(spark, root).collect()}
    assert unread == {"2/30/2021 1:00:00 PM": 1}
