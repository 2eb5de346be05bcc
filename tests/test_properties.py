"""Results do not depend on row order or partitioning; declared keys are unique; shares add up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crosswalker import jobs
from crosswalker.plans.call_side import PANEL_KEY
from crosswalker.sources.tables import PIPELINE_TABLES, read_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "odd"), PIPELINE_TABLES)


@pytest.mark.parametrize("partitions, seed", [(1, 0), (7, 1), (23, 2)])
def test_products_ignore_partitioning_and_order(spark, tables, partitions, seed):
    base = jobs.Pipeline.from_tables(tables)
    shuffled = jobs.Pipeline.from_tables(
        {k: v.repartition(partitions).orderBy(F.rand(seed)) for k, v in tables.items()})
    assert rows(shuffled.call.panel) == rows(base.call.panel)
    assert rows(shuffled.forecast.panel) == rows(base.forecast.panel)
    assert rows(shuffled.matching.broker_crosswalk) == rows(base.matching.broker_crosswalk)
    assert rows(shuffled.matching.analyst_crosswalk) == rows(base.matching.analyst_crosswalk)


def test_declared_keys_are_unique(tables):
    p = jobs.Pipeline.from_tables(tables)
    checks = [(p.call.panel, PANEL_KEY), (p.matching.broker_crosswalk, ["companyofperson"]),
              (p.matching.analyst_crosswalk, ["transcriptpersonid"]),
              (p.call.events, ["companyid", "keydevid"])]
    for df, key in checks:
        assert df.groupBy(*key).count().where("count > 1").count() == 0, key


def test_alias_shares_sum_to_one_per_broker_code(tables):
    crosswalk = jobs.Pipeline.from_tables(tables).matching.broker_crosswalk
    sums = (crosswalk.where(F.col("estimid").isNotNull()).groupBy("estimid")
            .agg(F.sum("pct_total").alias("s")).collect())
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
