"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crosswalker.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while forms[root] is not None:
            root = forms[root]
        form = forms[word]
        rows[word] = (form, root, counts[word], len(near[word]), counts[form] if form else None)
    return rows


def found(spark, counts, **kwargs):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    return {r.word: tuple(r)[1:] for r in sv.spelling_variants(words, **kwargs).collect()}


def test_variants_of_dense_random_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(500)}
    counts = {w: rng.choice([2, 3, 30, 400, 5000]) for w in words}
    assert found(spark, counts) == expected(counts)


def test_words_of_any_length(spark):
    rng = random.Random(4)
    counts = {}
    for size in (sv.LONG - 2, sv.LONG - 1, sv.LONG, sv.LONG + 1, 90):
        word = "".join(rng.choices("abc", k=size))
        for _ in range(12):
            at = rng.randrange(size)
            counts[word[:at] + rng.choice(["", "a", "bb"]) + word[at + 1:]] = rng.choice([2, 50])
            counts[word] = 700
    counts |= {"a" * size: size for size in range(sv.LONG - 3, sv.LONG + 4)}
    assert found(spark, counts) == expected(counts)


def test_very_long_runs(spark):
    word = "ab" * 500_000
    counts = {word: 30, word[:700_000] + word[700_001:]: 3, word[:10] + "x" + word[11:]: 2, "plain": 9}
    got = found(spark, counts)
    assert [got[w][3] for w in counts] == [2, 1, 1, 0]
    assert [got[w][1] == word for w in counts] == [True, True, True, False]


def test_words_of_texts(spark):
    texts = ["Spelling SPELLING spellinG speling ÄRGERLICH ärgerlich", None, "", "x-ray's ÉCOLIERS\nécoliers 9spelling9",
             "naïveté×÷ÿ ĀĀĀĀĀĀĀĀ"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(F.explode(sv.letter_runs(F.col("text"))).alias("word"))
    direct = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts if t
                     for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert Counter(r.word for r in words.collect()) == direct
    kept = {r.word: r.n for r in sv.vocabulary(words).collect()}
    assert kept == {w: n for w, n in direct.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert sv.spelling_variants(none).collect() == []
