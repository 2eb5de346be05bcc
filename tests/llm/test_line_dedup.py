"""Kept lines against the SQL statement and hand-made cases."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from crosswalker.llm import jobs
from crosswalker.llm.line_dedup import KEPT_LINES_SQL, drop_common_lines


@pytest.mark.parametrize("part", ["odd", "sf0.001"])
def test_digests_match_sql(spark, data_root, part):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{part}/documents.parquet'")
    expected = con.execute(KEPT_LINES_SQL).df().sort_values("doc_id", ignore_index=True)
    got = jobs.shared_lines(spark, f"{data_root}/{part}").toPandas()
    pd.testing.assert_frame_equal(got.sort_values("doc_id", ignore_index=True), expected,
                                  check_dtype=False)


def test_hand_made_rows(spark):
    line = "A line that Many pages share"
    rows = [
        (1, f" {line}\t\nmine\n{line.upper()}", "a"),  # blanks and case do not matter
        (2, f"{line}\nyours\n", "b"),
        (3, f"first\n{line}\n{line}", "c"),  # the largest id keeps both
        (4, None, "d"), (5, "", "e"), (6, "short\nshort", "f"), (7, "short", "g"), (8, "short", "h"),
        (9, "Ünïcode letters keep their case here", "i"), (10, "ünïcode letters keep their case here", "i"),
        (11, "ünïcode letters keep their case here", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    got = {r.doc_id: r for r in drop_common_lines(docs, counts=True).collect()}
    assert {k: v.text for k, v in got.items()} == {
        **{r[0]: r[1] for r in rows}, 1: "mine", 2: "yours\n"}
    assert [v.gone for _, v in sorted(got.items())] == [r[2] for r in rows]
    assert (got[1].n_lines, got[1].n_dropped, got[4].n_lines, got[5].n_lines) == (3, 2, 1, 1)
    assert drop_common_lines(docs.limit(0)).collect() == []


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "x" * 30), (1, "x" * 30), (2, "x" * 30)],
                                 "doc_id long, text string")
    assert [r.text for r in drop_common_lines(docs).collect()] == ["x" * 30] * 3


def test_rows_of_one_id_lose_their_own_lines_only(spark):
    line = "a line that many pages share"
    docs = spark.createDataFrame([(1, f"{line}\nmine"), (1, f"other first line\n{line}"), (2, line), (3, line)],
                                 "doc_id long, text string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = sorted((r.doc_id, r.text, r.n_dropped) for r in drop_common_lines(docs, counts=True).collect())
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [(1, "mine", 1), (1, "other first line", 1), (2, "", 1), (3, line, 0)]
