"""Suffix order against sorting, and removed bytes against a set of all earlier strings."""

from __future__ import annotations

import random

from crosswalker.llm.repeated_passages import LENGTH, drop_repeats
from crosswalker.llm.suffix_order import suffix_order


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(2000):
        letters = rng.choice([b"a", b"ab", b"abc", bytes(range(256))])
        text = bytes(rng.choice(letters) for _ in range(rng.randrange(40)))
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def _brute(docs):
    seen, result = set(), {}
    for i, text in sorted(docs, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - LENGTH + 1):
            part = data[start:start + LENGTH]
            if part in seen:
                gone[start:start + LENGTH] = [True] * LENGTH
            seen.add(part)
        n_spans = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(data)))
        result[i] = (len(data), sum(gone), n_spans, bytes(b for b, g in zip(data, gone) if not g))
    return result


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choice(["ab", "é ", "the ", "x", "日本"]) for _ in range(n))

    parts = [text(rng.randrange(20, 150)) for _ in range(12)]
    rows = [(rng.randrange(10 ** 6), "".join(rng.choice([rng.choice(parts), text(20)])[rng.randrange(4):]
                                             for _ in range(rng.randrange(6)))) for _ in range(150)]
    rows += [(-5, None), (-4, ""), (-3, "a" * 1000), (-2, "a" * 99), (-1, "ab" * 300), (-6, "b" + "ab" * 90),
             (10 ** 7, parts[0] * 3), (10 ** 7 + 1, parts[0] * 3), (-7, "x" * 100), (-8, "x" * 100)]
    rows = list(dict(rows).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeats(docs).collect()}
    assert got == _brute(rows)
    assert drop_repeats(docs.limit(0)).collect() == []


def test_one_of_repeated_rows_stays_whole(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=300))
    rows = [(5, text), (5, text), (None, "x" + text[:120]), (None, None), (7, "other"), (7, text + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.id or 0, r.n_bytes, r.n_removed) for r in drop_repeats(docs).collect())
    assert got == [(0, 0, 0), (0, 121, 0), (5, 300, 120), (5, 300, 300), (7, 5, 0), (7, 301, 300)]
