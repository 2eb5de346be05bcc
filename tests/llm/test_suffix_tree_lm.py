"""Token counts and base scores against a direct count; the tree against held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from crosswalker.llm import suffix_tree_lm as lm


def _words(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def test_counts_and_base_scores(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["A", "b", "été", "cc", f"r{rng.randrange(90)}"])
                      for _ in range(rng.randrange(30))) + rng.choice(["", "\n", " \t"])
             for _ in range(60)] + [None, "", " \n", "unseen words", "x " * 4000,
                            "a\x01b c", "\x1b[0m b\x1f \x00", "\x02"]
    rows = [(i, t, i % 3 == 0, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, n_known string")
    taught = Counter()
    for _, text, held_out, _ in rows:
        if not held_out:
            taught.update([*_words(text), None])
    total = sum(taught.values())
    monkeypatch.setattr(lm, "HOT_WORDS", 30)  # some words are looked up in tasks, others joined
    model = lm.fit(docs.where("not held_out"))
    assert (model.n_tokens, model.n_different) == (total, len(taught))
    got = {r.doc_id: r for r in lm.score(docs, model).collect()}
    for i, text, _, _ in rows:
        tokens = [*_words(text), None]
        base = sum(math.log10((taught[t] + 0.5) / (total + 0.5 * (len(taught) + 1))) for t in tokens)
        assert (i, got[i].n_tokens, got[i].n_known) == (i, len(tokens), sum(taught[t] > 0 for t in tokens))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0


def _reference(bodies):
    """A function that scores a text by the definition, after a check that distributions sum to one."""
    seen = {}
    for data in bodies:
        for place in range(lm.MAX_CONTEXT, len(data)):
            for length in range(lm.MAX_CONTEXT + 1):
                seen.setdefault(data[place - length:place], Counter())[data[place]] += 1
    n = seen[b""].total()
    smooth = {b"": (np.array([seen[b""][i] for i in range(256)]) + 0.5) / (n + 128)}
    kept = {b""}
    for context in sorted(seen, key=len)[1:]:
        total = seen[context].total()
        if total >= lm.MIN_COUNT:
            above = smooth[context[1:]]
            own = np.array([seen[context][i] for i in range(256)])
            smooth[context] = (own + lm.PRIOR * above) / (total + lm.PRIOR)
            assert math.isclose(smooth[context].sum(), 1)
            if sum(x / total * math.log(x / total / y) for x, y in zip(own, above) if x) >= lm.MIN_DIVERGENCE:
                kept.update(context[i:] for i in range(len(context)))

    def score(data):
        total = 0.0
        for place in range(lm.MAX_CONTEXT, len(data)):
            length = max(i for i in range(lm.MAX_CONTEXT + 1) if data[place - i:place] in kept)
            total += math.log10(smooth[data[place - length:place]][data[place]])
        return total

    return score


@pytest.mark.parametrize("hot_steps", [1 << 23, 100, 0])
def test_scores_in_the_longest_kept_context(spark, monkeypatch, hot_steps):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["abra", "cadabra", "a", "ba", "zebra"]) for _ in range(40))
             for _ in range(100)]
    docs = spark.createDataFrame([*enumerate([*texts, "zebu abraca", "ü"])], "doc_id int, text string")
    monkeypatch.setattr(lm, "HOT_STEPS", hot_steps)  # the rest is looked up by joins
    model = lm.fit(docs.where("doc_id < 100"))
    assert len(model.tree.steps) <= hot_steps and (model.rare_steps is None) == (hot_steps > 100)
    data = [b"\n" * lm.MAX_CONTEXT + b" ".join([*r.text.encode().split(), b"\n"]) for r in docs.collect()]
    expected = _reference(data[:100])
    for row in lm.score(docs, model).collect():
        assert math.isclose(row.score, expected(data[row.doc_id]), rel_tol=1e-5)


def test_contexts_stay_however_large_the_corpus(spark):
    common = [(i, "the same words over and over " * 3000) for i in range(60)]
    rare = [(100 + i, "qxzj") for i in range(40)]
    docs = spark.createDataFrame(common + rare, "doc_id int, text string")
    model = lm.fit(docs)
    number = lm.MAX_CONTEXT << 48 | int.from_bytes(b"\n\n\nqxz")
    assert 40 < 1e-5 * 60 * 29 * 3000
    assert number in model.tree.contexts


def test_held_out_texts_are_likelier_than_their_words_backwards(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    teaches = lm.learnable(docs["doc_id"])
    model = lm.fit(docs.where(teaches))
    held_out = docs.where(~teaches).where("length(text) > 500")
    backwards = held_out.selectExpr("doc_id", "reverse(text) AS text")
    real = {r.doc_id: r.score for r in lm.score(held_out, model).collect()}
    wrong = {r.doc_id: r.score for r in lm.score(backwards, model).collect()}
    assert sum(real[i] > wrong[i] for i in real) > 0.95 * len(real) > 50


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.score(docs, lm.fit(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score < 0
    assert lm.score(docs.limit(0), lm.fit(docs)).collect() == []
