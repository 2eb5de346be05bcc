"""The search against sorting all inner products."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from crosswalker.llm import nearest_vectors as nv


def _brute(rows, is_query, k, scale):
    points = {}
    for i, vector in rows:
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        point = [math.floor(x * scale) for x in vector]
        points[i] = min(points.get(i, point), point)
    return {(q, rank + 1, i, score) for q, own in points.items() if is_query(q)
            for rank, (score, i) in enumerate(sorted(
                ((sum(a * b for a, b in zip(own, other)), i) for i, other in points.items() if i != q),
                key=lambda pair: (-pair[0], pair[1]))[:k])}


@pytest.mark.parametrize("shard, block, lanes", [(4096, 1024, 4), (150, 20, 2)])
def test_matches_all_pairs(spark, shard, block, lanes):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 1) + (i % 3) for _ in range(6)]) for i in range(700)]
    rows += [(i, [0.5] * 6) for i in range(1000, 1200)]  # many ties
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan] * 6), (2030, [math.inf] * 6),
             (2040, []), (2050, [2.0]), (10, [9.0] * 6), rows[20]]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").select(
        "id", nv.scaled(F.col("vector"), 256).alias("point"))
    got = nv.top_k(vectors, vectors.where("id % 10 = 0"), 5, shard, block, lanes).collect()
    assert {tuple(r) for r in got} == _brute(rows, lambda i: i % 10 == 0, 5, 256)
    assert len(got) == len({tuple(r) for r in got})


def test_large_components(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) * 10 ** rng.choice([0, 3, 4, 6]) for _ in range(6)]) for i in range(300)]
    rows += [(i, [1e6 + i % 3 / 256, 1.0, -1e6]) for i in range(300, 320)]  # differ in the last digits
    rows += [(400, [1e30, -5.0]), (410, [-1e200, 2.0]), (420, [1e200])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").select(
        "id", nv.scaled(F.col("vector"), 256).alias("point"))
    got = nv.top_k(vectors, vectors.where("id % 10 = 0"), 5, 70, 20, 2).collect()
    padded = [(i, vector + [0.0] * (6 - len(vector))) for i, vector in rows]
    assert {tuple(r) for r in got} == {
        (*found, score if abs(score) < 1 << 63 else None)
        for *found, score in _brute(padded, lambda i: i % 10 == 0, 5, 256)}


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "id long, point array<int>")
    assert [tuple(r) for r in nv.top_k(one, one.where("id = 0"), 5).collect()] == [(0, 1, 1, 11)]
    assert nv.top_k(one.where("id = 0"), one.where("id = 0"), 5).collect() == []
    assert nv.top_k(one.limit(0), one, 5).collect() == []
