"""Report jobs from an inbox folder on, and days that lose their rows."""

import datetime as dt

from daybook.plans import ingest
from daybook.plans.jobs import RESTATE, read_report, run_full_job, run_replay_job, run_report_job
from daybook.plans.reports import CHANNEL_REPORT_COLUMNS
from daybook.schemas import KNOWN_FILES
from daybook.sources.inbox import list_inbox
from daybook.sources.lake import Lake, table_path

JOB = "channel_daily_stats"


def test_first_run_from_a_folder_with_only_channels(spark, tmp_path):
    inbox = tmp_path / "inbox"
    for name in ("a/channels.csv", "a/notes.txt", "a/old/orders.csv", "b/channels.csv"):
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_text("channel_id,channel_name,channel_type\n1,A,MARKETPLACE\n")
    drops = list_inbox(spark, str(inbox))
    assert sorted(r["path"] for r in drops.select("path").collect()) == ["/lake/a/channels.csv", "/lake/b/channels.csv"]
    lake, log, report = (str(tmp_path / n) for n in ("lake", "runlog", "report"))
    day = dt.date.today() + dt.timedelta(days=2)
    assert ingest.run_ingest(spark, drops, str(tmp_path / "ledger"), lake, log, day) == {"LANDED": 2}
    assert Lake(spark, lake).channels().count() == 2
    outcome = run_report_job(spark, lake, report, log, JOB, day)
    assert outcome.gated and outcome.missing == ["deliveries", "food_orders"]


def _land(spark, root, stem, rows):
    table, columns = KNOWN_FILES[stem]
    ddl = ", ".join(f"{c} {kind}" for c, kind in (*columns, ("ingest_date", "date")))
    names = [c for c, _ in columns] + ["ingest_date"]
    values = [tuple(r.get(n) for n in names) for r in rows]
    spark.createDataFrame(values, ddl).write.mode("append").parquet(table_path(root, table))


def test_days_left_without_rows_are_cleared(spark, tmp_path):
    lake, log, report = (str(tmp_path / n) for n in ("lake", "runlog", "report"))
    first, second = dt.date(2021, 9, 1), dt.date(2021, 9, 3)
    order = {"order_status": "FINISHED", "order_amount": 5.0, "order_created_month": 8, "order_created_year": 2021}
    _land(spark, lake, "orders", [
        order | {"order_id": i, "delivery_order_id": i, "channel_id": i, "order_created_day": 20 + i,
                 "order_moment_created": f"8/{20 + i}/2021 1:00:00 PM", "ingest_date": first}
        for i in (1, 2)
    ] + [
        order | {"order_id": 3, "delivery_order_id": 3, "channel_id": 2, "order_created_day": 23,
                 "order_moment_created": "not a date", "ingest_date": first}
    ])
    _land(spark, lake, "deliveries", [
        {"delivery_id": i, "delivery_order_id": i, "delivery_status": "DELIVERED", "ingest_date": first} for i in (1, 2, 3)
    ])
    _land(spark, lake, "channels", [{"channel_id": i, "channel_type": "MARKETPLACE", "ingest_date": first} for i in (1, 2)])

    def days():
        return sorted(r["day"] for r in read_report(spark, report, CHANNEL_REPORT_COLUMNS).collect())

    assert run_full_job(spark, lake, report, JOB) == (2, 1)
    assert days() == [21, 22]
    assert run_report_job(spark, lake, report, log, JOB, first, RESTATE).days_written == 2
    # The first channel loses its type, so its order leaves the report.
    _land(spark, lake, "channels", [{"channel_id": 1, "ingest_date": second}])
    run_report_job(spark, lake, report, log, JOB, second, RESTATE)
    assert days() == [22]
    # No window run from the third on holds orders: the replayed report is empty.
    assert run_replay_job(spark, lake, report, log, JOB, second, second) == 0
    assert days() == []
