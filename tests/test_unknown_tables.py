"""Files of tables the reports do not know land with per-file inferred types."""

import datetime as dt

from daybook.plans import ingest
from daybook.sources.lake import table_path

DROPS_DDL = "drop_id BIGINT, path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, content BINARY"


def test_unknown_table_cells_and_types(spark, tmp_path):
    root = str(tmp_path)
    # Made-up store orders with an integer, a decimal with a gap, a flag and a label.
    text = b"store,amount,open,label\n1,2.5,true,a\n2,,false,NA\n3,4,true,x y\n"
    drops = [(1, "/lake/in/stores_orders.csv", dt.datetime(2021, 12, 1, 8), len(text), bytearray(text))]
    spark.createDataFrame(drops, DROPS_DDL).write.parquet(table_path(root, "csv_drops"))
    cells = ingest.csv_parse_unknown_tables(spark, root).collect()
    types = {r["column_name"]: r["column_type"] for r in cells}
    assert types == {"store": "bigint", "amount": "double", "open": "boolean", "label": "string"}
    values = {(r["record_no"], r["column_name"]): r["value"] for r in cells}
    assert values[(2, "amount")] is None and values[(2, "label")] is None
    assert values[(3, "label")] == "x y"
    assert {r["ingest_date"] for r in cells} == {dt.date(2021, 12, 2)}
