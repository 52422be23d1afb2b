"""Inbox files: encodings, quoting, bad files, repeated names and the lander."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import ingest
from daybook.sources.lake import Lake, table_path, unknown_path

DROPS_DDL = "drop_id BIGINT, path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, content BINARY"
LEDGER_DDL = (
    "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, table_name STRING, ingest_date DATE, "
    "charset STRING, row_count BIGINT, status STRING"
)
CHANNEL_HEADER = "channel_id,channel_name,channel_type\n"


def _drop(i, path, text_bytes, day=1, hour=10):
    return (i, path, dt.datetime(2021, 12, day, hour), len(text_bytes), bytearray(text_bytes))


def _write(spark, root, drops, ledger=()):
    spark.createDataFrame(drops, DROPS_DDL).write.mode("overwrite").parquet(table_path(root, "csv_drops"))
    spark.createDataFrame(list(ledger), LEDGER_DDL).write.mode("overwrite").parquet(table_path(root, "ingest_ledger"))


@pytest.fixture()
def encodings(spark, tmp_path):
    # Made-up channel lists, one per encoding, all naming the same channel.
    body = CHANNEL_HEADER + "7,SÃO JOÃO,MARKETPLACE\n"
    drops = [
        _drop(1, "/lake/in/channels.csv", body.encode("utf-8")),
        _drop(2, "/lake/in2/channels.csv", b"\xef\xbb\xbf" + body.encode("utf-8")),
        _drop(3, "/lake/in3/channels.csv", body.encode("latin-1")),
        _drop(4, "/lake/in4/channels.csv", b"\xff\xfe" + body.encode("utf-16-le")),
        _drop(5, "/lake/in5/channels.csv", b"\xfe\xff" + body.replace("\n", "\r\n").encode("utf-16-be")),
    ]
    root = str(tmp_path)
    _write(spark, root, drops)
    return root


def test_every_encoding_lands_the_same_text(spark, encodings):
    rows = ingest.csv_parse_channels(spark, encodings).orderBy("drop_id").collect()
    assert [r["channel_name"] for r in rows] == ["SÃO JOÃO"] * 5
    audit = {r["drop_id"]: r for r in ingest.csv_charset_audit(spark, encodings).collect()}
    assert [audit[i]["charset"] for i in range(1, 6)] == ["UTF-8", "UTF-8", "ISO-8859-1", "UTF-16LE", "UTF-16BE"]
    assert [audit[i]["has_bom"] for i in range(1, 6)] == [False, True, False, True, True]
    assert [audit[i]["valid_utf8"] for i in range(1, 6)] == [True, True, False, False, False]


def test_quoting_missing_values_and_header_order(spark, tmp_path):
    root = str(tmp_path)
    text = (
        'channel_type,channel_id,"channel_name"\r\n'
        'MARKETPLACE,1,"FORNO, CENTRO"\r\n'
        'OWN CHANNEL,2,"say ""hi"""\r\n'
        'MARKETPLACE,3,"two\nlines"\r\n'
        "NA,4,N/A\r\n"
        "MARKETPLACE,5\r\n"
        "\r\n"
        " marketplace,6,null\r\n"
    )
    _write(spark, root, [_drop(1, "/lake/in/channels.csv", text.encode())])
    rows = ingest.csv_parse_channels(spark, root).orderBy("record_no").collect()
    got = [(r["record_no"], r["channel_id"], r["channel_name"], r["channel_type"]) for r in rows]
    assert got == [
        (1, 1, "FORNO, CENTRO", "MARKETPLACE"),
        (2, 2, 'say "hi"', "OWN CHANNEL"),
        (3, 3, "two\nlines", "MARKETPLACE"),
        (4, 4, None, None),
        (5, 5, None, "MARKETPLACE"),
        (6, 6, None, " marketplace"),
    ]
    check = ingest.csv_file_validation(spark, root).first()
    assert (check["records"], check["long_rows"], check["short_rows"], check["valid"]) == (6, 0, 1, True)
    header = ingest.csv_header_audit(spark, root).first()
    assert (header["missing_columns"], header["extra_columns"], header["reordered"]) == ("", "", True)


def test_bad_files_are_held_back_and_others_ignored(spark, tmp_path):
    root = str(tmp_path)
    good = CHANNEL_HEADER + "1,A,MARKETPLACE\n"
    drops = [
        _drop(1, "/lake/in/channels.csv", good.encode()),
        _drop(2, "/lake/in2/channels.csv", (CHANNEL_HEADER + "1,A,MARKETPLACE,extra\n").encode()),
        _drop(3, "/lake/in3/channels.csv", (CHANNEL_HEADER + '"12,5",A,MARKETPLACE\n').encode()),
        _drop(4, "/lake/in/notes.txt", good.encode()),
        _drop(5, "/lake/in/X.CSV", good.encode()),
        _drop(6, "/lake/in/sub/z.csv", good.encode()),
        _drop(7, "/lake/in/orders.csv.tmp", good.encode()),
    ]
    _write(spark, root, drops)
    checks = {r["drop_id"]: r for r in ingest.csv_file_validation(spark, root).collect()}
    assert set(checks) == {1, 2, 3}
    assert (checks[1]["valid"], checks[2]["long_rows"], checks[3]["bad_value_rows"]) == (True, 1, 1)
    assert not checks[2]["valid"] and not checks[3]["valid"]
    parsed = ingest.csv_parse_channels(spark, root).collect()
    assert [r["drop_id"] for r in parsed] == [1]
    assert sorted(r["drop_id"] for r in ingest.discover_csv(spark, root).collect()) == [1, 2, 3]


def _landing_rows(spark, landing, table):
    return spark.read.parquet(table_path(landing, table))


def test_lander_replaces_days_keeps_failures_pending_and_reruns_cleanly(spark, tmp_path):
    root, landing, ledger, runlog = (str(tmp_path / n) for n in ("in", "landing", "ledger", "runlog"))
    first = CHANNEL_HEADER + "1,A,MARKETPLACE\n2,B,OWN CHANNEL\n"
    second = CHANNEL_HEADER + "1,A,MARKETPLACE\n"
    drops = [
        _drop(1, "/lake/in/channels.csv", first.encode(), day=1, hour=9),
        _drop(2, "/lake/in/channels.csv", second.encode(), day=1, hour=18),  # same day: supersedes
        _drop(3, "/lake/in/channels.csv", CHANNEL_HEADER.encode(), day=2),  # header only: empties day 3
        _drop(4, "/lake/in/payments.csv", b"payment_id,payment_amount\n1,12,5\n", day=2),
        _drop(5, "/lake/in/stores_orders.csv", b"store,amount,open\n1,2.5,true\n2,,false\n", day=2),
    ]
    _write(spark, root, drops)
    drops_df = spark.read.parquet(table_path(root, "csv_drops"))
    summary = ingest.run_ingest(spark, drops_df, ledger, landing, runlog, "2021-12-11")
    assert summary == {"LANDED": 3, "SUPERSEDED": 1, "FAILED": 1}
    ch = _landing_rows(spark, landing, "channels")
    assert sorted((str(r["ingest_date"]), r["channel_id"]) for r in ch.collect()) == [("2021-12-02", 1)]
    stores = spark.read.parquet(unknown_path(landing, "stores_orders"))
    assert dict(stores.drop("inbox").dtypes) == {
        "store": "bigint", "amount": "double", "open": "boolean", "ingest_date": "date"
    }
    # Rerun with an unchanged inbox: only the failed file is tried again.
    again = ingest.run_ingest(spark, drops_df, ledger, landing, runlog, "2021-12-11")
    assert again == {"FAILED": 1}
    assert _landing_rows(spark, landing, "channels").count() == 1
    log = spark.read.parquet(runlog).orderBy("run_seq").collect()
    assert [(r["dag_id"], r["cursor_date"]) for r in log] == [("ingest_csvs", "2021-12-11")] * 2


def test_ingest_outcomes_match_discovery(spark, sf001):
    out = ingest.ingest_csvs(spark, sf001)
    disc = ingest.discover_csv(spark, sf001)
    assert out.count() == disc.count()
    assert out.where(F.col("status") == "SUPERSEDED").where(F.col("charset").isNotNull()).count() == 0


def test_malformed_bytes_fail_the_file_not_the_run(spark, tmp_path):
    root = str(tmp_path)
    good = CHANNEL_HEADER + "1,A,MARKETPLACE\n"
    drops = [
        _drop(1, "/lake/in/channels.csv", good.encode()),
        # Deliberately broken files made up for the test: an odd byte count and a lone surrogate in UTF-16.
        _drop(2, "/lake/in2/channels.csv", b"\xff\xfe" + good.encode("utf-16-le") + b"\x41"),
        _drop(3, "/lake/in3/channels.csv", b"\xfe\xff" + good.encode("utf-16-be") + b"\xd8\x00\x00\x41"),
        # A UTF-8 mark in front of bytes that are not UTF-8.
        _drop(4, "/lake/in4/channels.csv", b"\xef\xbb\xbf" + good.encode("latin-1") + b"\xe9\n"),
    ]
    _write(spark, root, drops)
    checks = {r["drop_id"]: r["valid"] for r in ingest.csv_file_validation(spark, root).collect()}
    assert checks == {1: True, 2: False, 3: False, 4: False}
    assert [r["drop_id"] for r in ingest.csv_parse_channels(spark, root).collect()] == [1]
    status = {r["path"]: r["status"] for r in ingest.ingest_csvs(spark, root).collect()}
    assert status["/lake/in/channels.csv"] == "LANDED"
    assert {status[f"/lake/in{i}/channels.csv"] for i in (2, 3, 4)} == {"FAILED"}


def _run(spark, root, drops, landing, ledger, runlog):
    _write(spark, root, drops)
    return ingest.run_ingest(spark, spark.read.parquet(table_path(root, "csv_drops")), ledger, landing, runlog, "2021-12-11")


def test_a_file_replaces_only_its_own_rows(spark, tmp_path):
    root, landing, ledger, runlog = (str(tmp_path / n) for n in ("in", "landing", "ledger", "runlog"))
    one, two = (CHANNEL_HEADER + f"{i},A,MARKETPLACE\n" for i in (1, 2))
    orders = b"order_id,order_amount\n7,1.5\n"
    _run(spark, root, [
        _drop(1, "/lake/north/channels.csv", one.encode(), day=1),
        _drop(2, "/lake/north/orders.csv", orders, day=1),
        _drop(3, "/lake/north/couriers.csv", b"zone,Zone,x\n1,2,a\n", day=1),
    ], landing, ledger, runlog)
    lake = Lake(spark, landing)
    couriers = spark.read.parquet(unknown_path(landing, "couriers"))
    assert {c: couriers.first()[c] for c in ("zone", "Zone_2", "x")} == {"zone": 1, "Zone_2": 2, "x": "a"}
    _run(spark, root, [
        _drop(4, "/lake/south/channels.csv", two.encode(), day=1),
        _drop(5, "/lake/south/food_orders.csv", b"x,y\n1,2\n", day=1),
        _drop(6, "/lake/north/couriers.csv", b"zone,Zone,x\n", day=1, hour=20),
    ], landing, ledger, runlog)
    assert sorted(r.channel_id for r in lake.channels().collect()) == [1, 2]
    assert [r.order_id for r in lake.orders().collect()] == [7]
    assert spark.read.parquet(unknown_path(landing, "food_orders")).count() == 1
    assert spark.read.parquet(unknown_path(landing, "couriers")).count() == 0
    assert lake.payments().count() == 0 and "payment_method" in lake.payments().columns


def test_numbers_must_be_finite_and_plain(spark, tmp_path):
    root = str(tmp_path / "in")
    texts = ["12.5", "-3", ".5", "1e3", "12.5d", "inf", "-Infinity", "0x1p3"]
    _write(spark, root, [_drop(i, f"/lake/a{i}/payments.csv", f"payment_id,payment_amount\n1,{t}\n".encode(), day=1) for i, t in enumerate(texts)])
    assert [r.valid for r in ingest.csv_file_validation(spark, root).orderBy("drop_id").collect()] == [True] * 4 + [False] * 4


def test_infinite_amounts_count_as_missing(spark):
    from daybook.functions.cents import cents

    rows = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (1.005,)], "x double")
    assert [r[0] for r in rows.select(cents(rows.x)).collect()] == [None, None, None, None, 100]


def test_variance_of_a_group_of_very_many_joined_rows(spark):
    from daybook.operators.stats import cent_stats

    rows = spark.createDataFrame([("g", 100_000, 5 * 10**14), ("g", 300_000, 5 * 10**14), ("one", 5, 1), ("two", -3, 1), ("two", 4, 1)], "k string, c bigint, w bigint")
    got = {r.k: (r.c_var, r.c_std) for r in cent_stats(rows, ["k"], ["c"]).collect()}
    assert got == {"g": (1_000_000.0, 1000.0), "one": (None, None), "two": (0.0, 0.05)}


def test_unknown_tables_get_one_type_per_column_over_all_files(spark, tmp_path):
    root = str(tmp_path / "in")
    drops = [
        _drop(1, "/lake/a/hubs.csv", b"zone,n,n,open,none\n007,1,1.50,true,\n8,2,1.5,False,NA\n", day=1),
        _drop(2, "/lake/b/hubs.csv", b"zone,n,N\nA1,01,x\n", day=2),
        _drop(3, "/lake/b/hubs.csv", b"zone,late\n", day=3),
        _drop(4, "/lake/b/hubs.csv", b"zone\n1,2\n", day=4),
        _drop(5, "/lake/b/food_orders.csv", b"x\n1\n", day=4),
    ]
    spark.createDataFrame(drops, DROPS_DDL).write.parquet(table_path(root, "other_drops"))
    got = {tuple(r) for r in ingest.unknown_tables_readback(spark, root).collect()}
    assert got == {
        ("hubs", "zone", "STRING", 3, 3, 3), ("hubs", "n", "BIGINT", 2, 3, 2), ("hubs", "n.1", "DOUBLE", 1, 2, 1),
        ("hubs", "N", "STRING", 1, 1, 1), ("hubs", "open", "BOOLEAN", 1, 2, 2), ("hubs", "none", "STRING", 1, 0, 0),
        ("hubs", "late", "STRING", 1, 0, 0), ("food_orders", "x", "BIGINT", 1, 1, 1),
    }
