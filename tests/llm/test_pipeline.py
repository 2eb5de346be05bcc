"""The pipeline's stages on documents that the test makes up, and on a whole small table."""

from __future__ import annotations

import random

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choice(["ka", "lo", "mi", "ter", "son"]) for _ in range(3)) for _ in range(300)]

    def text(n=80):
        return " ".join(rng.choice(words) for _ in range(n))

    footer = "Please read our terms before you go on"
    item = text(15)
    rows = {i: text() + f"\n{footer}" for i in range(60)}
    labels = [(i, 0) for i in range(60)]
    for i in range(60, 90):  # made-up insults mark toxic texts
        rows[i] = text() + " you grumblewort " + text(20) + " snollygoster"
        labels.append((i, int(i < 80)))
    rows[100] = rows[1]
    rows[101] = f"{text()} {item.upper()} {text(5)}"
    rows[102], rows[103] = None, text()
    rows[104] = f"{text()}\n{footer}"  # the last document with the footer keeps it
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, None, y) for i, y in labels if i < 80],
                          "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(60)) | {102, 103, 104}
    coder = corpus_pipeline.byte_bpe.encoding(corpus_pipeline.byte_bpe.rank_file_bytes())

    def back(i):
        return coder.decode(np.frombuffer(got[i].token_ids, "<u4").tolist())

    assert back(0) == rows[0].partition("\n")[0] and back(103) == rows[103] and back(102) == ""
    assert back(104) == rows[104]


def test_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    kept = corpus_pipeline.run(spark, f"{data_root}/odd").select("doc_id", "n_tokens")
    assert 0.5 * docs.count() < kept.count() < docs.count()
