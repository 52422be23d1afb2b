"""CSV text split into records and fields, stray quotes included."""

import pytest
from pyspark.sql import functions as F

from daybook.functions.csvtext import fields, records

# Made-up texts, some of them deliberately malformed.
CASES = [
    ("a,b\r\n1,2\n\n3,\n", [["a", "b"], ["1", "2"], ["3", ""]]),
    ('"x, y","say ""hi""","two\nlines"\nz', [["x, y", 'say "hi"', "two\nlines"], ["z"]]),
    ('BAR 5" GRILL,1\nB,2', [['BAR 5" GRILL', "1"], ["B", "2"]]),
    ('"A"B,1\n"",2', [["AB", "1"], ["", "2"]]),
    ('"never closed,1\nB,2', [['"never closed', "1"], ["B", "2"]]),
    (",\n,,x", [["", ""], ["", "", "x"]]),
    ("", []),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_records_and_fields(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(F.transform(records(F.col("t")), fields)).first()[0] == expected


def test_long_quoted_value(spark):
    df = spark.createDataFrame([('"' + "x,\n" * 200_000 + '",2',)], "t STRING")
    assert df.select(F.transform(records(F.col("t")), lambda r: F.size(fields(r)))).first()[0] == [2]
