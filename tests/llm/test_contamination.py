"""Passages found by the automaton against a search over every window of every item."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from crosswalker.llm.contamination import find_passages, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _fold(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items, window):
    words, hit, found = _fold(text), set(), set()
    for item_id, item in items:
        row = _fold(item)
        for pattern in ({tuple(row[i:i + window]) for i in range(max(1, len(row) - window + 1))}
                        if row else ()):
            for start in range(len(words) - len(pattern) + 1):
                if tuple(words[start:start + len(pattern)]) == pattern:
                    hit |= set(range(start, start + len(pattern)))
                    found.add("" if item_id is None else str(item_id))
    return len(words), len(hit), sorted(found)


def test_hits_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["a", "B", "été", "ÉTÉ", "x1", "you", "I", "the"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(rng.randrange(1, 9))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "?!"), (None, "the the you"), (53, items[0][1])]
    docs = [(i, text(rng.randrange(0, 60)), "kept") for i in range(80)]
    docs += [(100, None, None), (101, "", "x"), (102, " ".join(["a B x1"] * 3000), "long")]
    docs += [docs[0]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((d[0], d[2], *_brute(d[1], items, 4)) for d in docs if d[2])
    for block_bytes in (1 << 20, 60):
        found = find_passages(frame, bench, window=4, block_bytes=block_bytes)
        assert found.columns == ["doc_id", "text", "item_id", "passages"]
        got = found.select("doc_id", "item_id", "passages.n_words", hit_words(F.col("passages")),
                           "passages.item_ids").where("item_id is not null")
        assert sorted(tuple(row) for row in got.collect()) == expected


def test_offsets_point_into_the_original(spark):
    docs = spark.createDataFrame([("--É ONE, two\nThree four é",)], "text string")
    bench = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    row = find_passages(docs, bench).first()
    (span,) = row.passages.spans
    assert row.text[span.start:span.end] == "ONE, two\nThree"
    assert (row.passages.n_words, span.first_word, span.last_word) == (6, 1, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([("some words",)], "text string")
    bench = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    assert find_passages(docs, bench.limit(0)).first().passages.n_words == 2
    assert find_passages(docs.limit(0), bench).collect() == []
