"""Snapshots, hand-off CSV files, extract decoding and the resumable refresh."""

from __future__ import annotations

import datetime
import glob
import os
import shutil

import pytest
from pyspark.sql import types as T

from crosswalker.plans import refresh as rf
from crosswalker.sources import extracts as ex
from crosswalker.sources.handoff import FORECAST_HANDOFF_SCHEMA
from crosswalker.sources.snapshots import read_snapshot, write_snapshot
from crosswalker.sources.tables import PIPELINE_TABLES, read_tables


def test_rewriting_a_date_replaces_only_that_date(spark, tmp_path):
    path = str(tmp_path / "snap")
    one = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    two = spark.createDataFrame([(3, "c")], "id int, v string")
    write_snapshot(one, path, "2024-01-01")
    write_snapshot(two, path, "2024-01-02")
    write_snapshot(one, path, "2024-01-01")
    assert sorted(r.id for r in read_snapshot(spark, path, "2024-01-01").collect()) == [1, 2]
    assert [r.id for r in read_snapshot(spark, path, "2024-01-02").collect()] == [3]
    assert read_snapshot(spark, path).count() == 3


def test_results_stay_readable_when_their_date_is_published_again(spark, tmp_path):
    path = str(tmp_path / "snap")
    one = spark.createDataFrame([(1, "a")], "id int, v string")
    write_snapshot(one, path, "2024-01-01")
    held = read_snapshot(spark, path, "2024-01-01")
    write_snapshot(one.limit(0), path, "2024-01-01")
    assert [r.id for r in held.collect()] == [1]
    assert read_snapshot(spark, path).collect() == []
    with pytest.raises(ValueError):
        read_snapshot(spark, path, "2024-01-02")


# Made-up extract rows: one UTF-8 file, one Latin-1 file, a copied row, blank text.
RAW_EXTRACT = [
    ("a.csv", 1, 10.0, "José Núñez".encode("utf-8"), b"Banco  "),
    ("a.csv", 2, 11.0, b"Ann Lee", b"   "),
    ("a.csv", 2, 11.0, b"Ann Lee", b"   "),
    ("b.csv", 1, 12.0, "Zoë".encode("latin-1"), "Société".encode("utf-8")),
    ("b.csv", 2, 13.0, None, b"Plain"),
]
RAW_SCHEMA = ("FILE_NAME string, ROW_NO bigint, TRANSCRIPTPERSONID double, "
              "TRANSCRIPTPERSONNAME binary, COMPANYNAME binary")


def test_extract_files_decode_with_one_encoding_each(spark):
    raw = spark.createDataFrame(RAW_EXTRACT, RAW_SCHEMA)
    got = sorted(tuple(r) for r in ex.decode_extract_rows(raw).select(*ex.OUTPUT_COLUMNS).collect())
    assert got == [
        ("a.csv", 1, 10, "José Núñez", "Banco", "utf-8"),
        ("a.csv", 2, 11, "Ann Lee", None, "utf-8"),
        ("b.csv", 1, 12, "Zoë", "SociÃ©tÃ©", "latin-1"),
        ("b.csv", 2, 13, None, "Plain", "latin-1"),
    ]


def test_refresh_after_a_stop_equals_one_uninterrupted_run(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    date = datetime.date(2024, 5, 1)
    full = sorted(tuple(r) for r in rf.refresh(read_tables(spark, root, PIPELINE_TABLES),
                                               str(tmp_path / "full"), date).collect())
    # A run stopped after five products, with the sixth half written.
    stopped = tmp_path / "stopped"
    shutil.copytree(tmp_path / "full", stopped)
    for product in rf.PRODUCTS[5:]:
        for part in glob.glob(str(stopped / rf.LOG / "run_date=*" / f"product={product}")):
            shutil.rmtree(part)
    broken = stopped / rf.PRODUCTS[5] / f"run_date={date}"
    for f in sorted(broken.glob("part-*"))[1:]:
        f.unlink()
    again = sorted(tuple(r) for r in rf.refresh(read_tables(spark, root, PIPELINE_TABLES),
                                                str(stopped), date).collect())
    assert again == full
    for product in rf.PRODUCTS:
        a = read_snapshot(spark, str(tmp_path / "full" / product), date)
        b = read_snapshot(spark, str(stopped / product), date)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, product
