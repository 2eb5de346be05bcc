"""What jobs write beside the rows that they return: snapshots, lists, hand-off files, quarantine."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crosswalker import jobs
from crosswalker.plans.refresh import today
from crosswalker.plans.reports import column_widths
from crosswalker.session import dataset_key, job_dir
from crosswalker.sources.snapshots import read_snapshot
from crosswalker.sources.tables import PIPELINE_TABLES, read_table


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    return Counter(map(tuple, df.collect()))


def saved(spark, root, product):
    path = job_dir(spark, "snapshots", dataset_key(root), product)
    return read_snapshot(spark, path, today()).drop("run_date")


def test_transcript_panel_saves_its_lists_and_stage_counts(spark, root):
    side = jobs.call_side(spark, root)
    panel = rows(jobs.transcript_panel(spark, root))
    assert panel == rows(side.panel) == rows(saved(spark, root, "transcript_panel"))
    assert rows(saved(spark, root, "transcript_analysts")) == rows(side.analysts)
    assert rows(saved(spark, root, "transcript_brokers")) == rows(side.brokers)
    counts = {r.stage: r.rows for r in saved(spark, root, "transcript_panel_stages").collect()}
    assert counts["transcript_panel"] == panel.total()
    assert counts["analyst_questions"] == side.questions.count()


@pytest.mark.parametrize("job, suffix, us_only",
                         [(jobs.forecast_panel, "", False), (jobs.forecast_panel_us, "_us", True)])
def test_forecast_panels_save_their_lists(spark, root, job, suffix, us_only):
    side = jobs.forecast_side(spark, root, us_only)
    assert rows(job(spark, root)) == rows(side.panel)
    for product in ("panel", "analysts", "brokers"):
        assert rows(saved(spark, root, f"forecast_{product}{suffix}")) == rows(getattr(side, product))


def test_quarantine_and_clean_rows_make_up_every_input(spark, root):
    counts = {(r.table_name, r.rule): r.n_rows for r in jobs.input_validation(spark, root).collect()}
    quarantine = saved(spark, root, "quarantine")
    for name in PIPELINE_TABLES:
        raw, held = read_table(spark, root, name, clean=False), quarantine.where(F.col("table_name") == name)
        assert saved(spark, root, f"clean_{name}").count() + held.count() == raw.count()
        assert saved(spark, root, f"clean_{name}").exceptAll(raw).isEmpty()
        for row in held.limit(3).collect():
            assert set(json.loads(row.row)) == set(raw.columns)
    unnamed = read_table(spark, root, "persons").where("transcriptpersonname is null").count()
    assert counts["persons", "name_null"] == unnamed


def test_match_inputs_hand_off_whole_panels(spark, root):
    for side, job, panel, encoding in (
            ("transcript", jobs.transcript_match_input, jobs.call_side(spark, root).panel, "UTF-8"),
            ("forecast", jobs.forecast_match_input, jobs.forecast_side(spark, root).panel, "ISO-8859-1")):
        folder = job_dir(spark, "handoff", dataset_key(root), side)
        local = folder.removeprefix("file:")
        earlier = set(os.listdir(local)) if os.path.isdir(local) else set()
        job(spark, root)
        (new,) = set(os.listdir(local)) - earlier
        files = f"{folder}/{new}"
        back = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
                .option("recursiveFileLookup", True).csv(files))
        assert back.count() == panel.count()


def test_stage_row_counts_equal_counts_of_the_stages(spark, root):
    stages = jobs.stage_frames(jobs.Pipeline(spark, root))
    counts = {r.stage: r.rows for r in jobs.stage_row_counts(spark, root).collect()}
    assert counts == {name: df.count() for name, df in stages.items()}


def test_column_widths_of_hand_made_rows(spark):
    df = spark.createDataFrame([(7, "é😀x", None), (-1234, "", None), (None, None, None)], "a long, b string, c string")
    assert [tuple(r) for r in column_widths(df, "f").collect()] == [("f", "a", 5), ("f", "b", 3), ("f", "c", None)]
