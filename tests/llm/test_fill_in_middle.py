"""Fill-in-the-middle outputs against plain Python string cuts, and exact restoration."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crosswalker.llm.fill_in_middle import cuts, fill_in_middle, restored


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_fall_on_characters():
    rng = random.Random(5)
    texts = ["".join(rng.choices("aé€😀\n", k=rng.randrange(40))) for _ in range(300)]
    first, second = (np.array([rng.randrange(1 << 32) for _ in texts]) for _ in range(2))
    found = zip(*cuts(pa.array(texts), first, second))
    for text, x, y, (n, a, middle, a_bytes, middle_bytes) in zip(texts, first, second, found):
        low, high = sorted((x % (len(text) + 1), y % (len(text) + 1)))
        assert (n, a, middle) == (len(text), low, high - low)
        assert a_bytes == len(text[:low].encode()) and middle_bytes == len(text[low:high].encode())


def test_outputs_and_restoration(spark):
    rng = random.Random(6)
    # Made up for the test: texts with marks and parts of marks.
    texts = [None, "", "x", "é", "a <P> b", "<M>", "<P", "<<S<M", "😀" * 100_000, "\x00\r\n", "same", "same"]
    texts += ["".join(rng.choices("ab<>PSM é€😀\n", k=rng.randrange(60))) for _ in range(300)]
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(None, "no id", "kept"), (3, "é", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "form", "fim"]
    got = made.withColumn("back", restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(got) == len(rows)
    assert {r.fim.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r.fim) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.form == "kept"
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_output_column_replaces_one_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "some text", 5)], "doc_id long, text string, fim int")
    row = fill_in_middle(docs).first()
    assert tuple(row.fim) == expected(1, "some text")
