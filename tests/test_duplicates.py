"""Repeated rows are counted exactly, by keys that stay short for any text."""

from __future__ import annotations

from pyspark.sql import functions as F

from crosswalker.plans.reports import duplicate_report, short_row_keys

SCHEMA = "id long, day date, value double, text string, raw binary"


def test_repeated_rows_with_long_text_and_missing_values(spark):
    long = "word " * 2000
    rows = [(1, None, 0.0, long, b"a"), (1, None, -0.0, long, b"a"), (1, None, 0.0, long + " ", b"a"),
            (2, None, None, None, b"a"), (2, None, None, "null", b"a"), (2, None, None, None, b"a"),
            (None, None, None, "a", None), (None, None, None, None, b"a"), (None, None, None, "", b"a")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = duplicate_report({"made_up": df, "empty": df.limit(0)}).collect()
    assert sorted(map(tuple, got)) == [("empty", 0, 0, 0), ("made_up", 9, 7, 2)]
    keys = short_row_keys(df)
    assert keys.columns == ["value", "_rest"]
    assert keys.agg(F.max(F.length("_rest"))).first()[0] == 32
