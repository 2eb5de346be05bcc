"""Clusters, estimates and learned scores against exact answers and held-out labels."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crosswalker import jobs


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find, parent


def test_identity_clusters_match_union_find(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    matches = jobs.panel_matches(spark, root).select("transcriptpersonid", "amaskcd").distinct()
    edges = [(("person", r.transcriptpersonid), ("analyst", r.amaskcd)) for r in matches.collect()]
    find, parent = union_find(edges)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {}
    for group in members.values():
        people = [i for kind, i in group if kind == "person"]
        for node in group:
            expected[node] = (min(people), len(group))
    got = {(r.node_type, r.node_id): (r.cluster_id, r.cluster_size)
           for r in jobs.analyst_identity_clusters(spark, root).collect()}
    assert got == expected


def test_broker_estimates_are_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = {r.year: r for r in jobs.broker_coverage_by_year(spark, root).collect()}
    est = {r.year: r for r in jobs.approx_brokers_per_year(spark, root).collect()}
    assert set(est) == set(exact)
    for year, row in exact.items():
        for truth, guess in ((row.forecast_nbrokers, est[year].forecast_est),
                             (row.call_nbrokers, est[year].call_est)):
            if not truth:
                assert guess is None or guess <= 1
                continue
            bound = 1 if truth < 20 else 0.05 * truth
            assert abs(guess - truth) <= bound, (year, truth, guess)


def auc(pairs):
    """Area under the ROC curve of (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_pair_classifier_ranks_held_out_pairs(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    p = jobs.Pipeline(spark, root)
    reviewed = jobs.read_tables(spark, root, ("reviewed_pairs",))["reviewed_pairs"]
    held_out = F.pmod(F.col("transcriptpersonid"), F.lit(5)) == 0
    scores = jobs.pair_scores(p, reviewed, train_filter=~held_out)
    test = reviewed.where(held_out).join(scores, ["transcriptpersonid", "amaskcd"])
    pairs = [(r.score, r.is_match) for r in test.select("score", "is_match").collect()]
    assert pairs and 0 < sum(y for _, y in pairs) < len(pairs)
    assert auc(pairs) >= 0.85


def test_match_weights_favour_agreement(spark, data_root):
    result = jobs.match_weight_estimation(spark, os.path.join(data_root, "sf0.01"))
    rows = result.select("surname_exact", "match_weight").collect()
    agree = [r.match_weight for r in rows if r.surname_exact == 1]
    disagree = [r.match_weight for r in rows if r.surname_exact == 0]
    assert agree and disagree
    assert sum(agree) / len(agree) > sum(disagree) / len(disagree)
    assert all(0.0 <= x.match_probability <= 1.0
               for x in result.select("match_probability").collect())
