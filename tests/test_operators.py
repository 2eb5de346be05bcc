"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime
import itertools
import random
from crosswalker.operators.dedupe import asc, desc, first_by
from crosswalker.operators.graph import connected_components
from crosswalker.operators.intervals import link_by_year
from crosswalker.operators.match import match_any_key
from crosswalker.operators.votes import count_votes, share_of_group, top_vote, vote_ties


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_first_by_matches_sorting_each_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2, 3, None]),
             rng.choice([datetime.date(2020, 1, d) for d in (1, 2, 3)] + [None]), i)
            for i in range(300)]
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "k string, n int, d date, id int")
    got = {r.k: (r.n, r.d, r.id) for r in
           first_by(df, ["k"], [desc("n"), desc("d"), asc("id")]).collect()}

    def sort_key(r):
        n, d, i = r[1], r[2], r[3]
        return (n is None, -(n or 0), d is None, -(d.toordinal() if d else 0), i)

    expected = {}
    for k, group in itertools.groupby(sorted(rows, key=lambda r: (r[0] is None, r[0] or "")),
                                      key=lambda r: r[0]):
        best = min(group, key=sort_key)
        expected[k] = (best[1], best[2], best[3])
    assert got == expected


def test_connected_components_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    edges += [(100 + i, 101 + i) for i in range(40)]  # a long chain
    edges += [(5, 5), (7, None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: min(m for m in parent if find(m) == find(n)) for n in parent}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_match_any_key_matches_or_condition(spark):
    left = [(1, "SMITH", 1), (1, "PRICE", 2), (2, "PRICE", 3), (1, None, 4), (1, "LEE", 5)]
    right = [(1, "SMITH", None, 10), (1, "PRICE", "PRICE", 11), (1, "LEE", "SMITH", 12),
             (2, None, "PRICE", 13), (1, None, None, 14)]
    ldf = spark.createDataFrame(left, "blk int, k string, lid int")
    rdf = spark.createDataFrame(right, "blk int, k1 string, k2 string, rid int")
    got = sorted((r.lid, r.r_rid) for r in match_any_key(ldf, rdf, ["blk"], "k", ["k1", "k2"]).collect())
    expected = sorted((lid, rid) for lb, lk, lid in left for rb, k1, k2, rid in right
                      if lb == rb and lk is not None and lk in (k1, k2))
    assert got == expected


def test_link_by_year_uses_inclusive_years_and_open_ends(spark):
    d = datetime.date
    facts = spark.createDataFrame([(1, 2010), (1, 2015), (2, 2012), (3, None)],
                                  "key int, year int")
    links = spark.createDataFrame([
        (1, "A", d(2005, 3, 1), d(2010, 6, 30)),
        (1, "B", d(2010, 7, 1), None),
        (2, "C", None, d(2011, 12, 31)),
        (3, "D", None, d(2020, 1, 1)),
        (3, "E", d(2001, 1, 1), None),
    ], "key int, val string, start date, stop date")
    got = sorted((r.key, r.year, r.val) for r in link_by_year(
        facts, links, [("key", "key")], "year", "start", "stop", ["val"]).collect())
    assert got == [(1, 2010, "A"), (1, 2010, "B"), (1, 2015, "B"), (3, None, "D")]


def test_votes_winner_ties_and_shares(spark):
    matches = spark.createDataFrame(
        [("x", "B"), ("x", "A"), ("x", "B"), ("x", "A"), ("y", "C"), ("y", "C"), ("z", "D")],
        "src string, dst string")
    votes = count_votes(matches, "src", "dst")
    top = {r.src: (r.dst, r.n_matches) for r in top_vote(votes, "src", "dst").collect()}
    assert top == {"x": ("A", 2), "y": ("C", 2), "z": ("D", 1)}
    ties = [(r.src, r.top_votes, list(r.tied), r.chosen)
            for r in vote_ties(votes, "src", "dst").collect()]
    assert ties == [("x", 2, ["A", "B"], "A")]
    shares = {(r.src, r.dst): r.share for r in
              share_of_group(votes, "src", "n_matches", "total", "share").collect()}
    assert shares[("x", "A")] == 0.5 and shares[("y", "C")] == 1.0


def test_components_of_a_long_chain_with_shuffled_ids(spark):
    ids = list(range(10_000))
    random.Random(5).shuffle(ids)
    df = spark.createDataFrame(list(itertools.pairwise(ids)), "src long, dst long")
    got = connected_components(df)
    assert got.where("component = 0").count() == 10_000
    assert got.count() == 10_000


def test_components_of_text_ids_with_a_hub(spark):
    edges = [("hub", f"leaf{i}") for i in range(500)] + [("x", "y"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert {got[f"leaf{i}"] for i in range(500)} == {"hub"} == {got["hub"]}
    assert (got["x"], got["y"], got["z"]) == ("x", "x", "z")


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).isEmpty()


def test_shared_dir_stays_the_same(spark):
    from crosswalker.session import shared_dir

    assert shared_dir(spark) == shared_dir(spark)
