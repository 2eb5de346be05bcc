"""Token ids against the library's own on whole texts, and exact round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswalker.llm import byte_bpe, token_counts

ODD_TEXTS = [None, "", " ", "a", "\n\n  \n", "it's  two  spaces ", "x  y  z\u0085 w  v",
             "<|endoftext|> is plain text", "café été\tnaïve", "你好 世界!!", "a\x1c b \x1f c",
             "word " * 5000, "z" * 3000, " " * 3000 + "end", "\U0001f600 \U0001f600"]


def _plain(coder, text):
    return coder.encode_ordinary(text or "")


def test_ids_equal_whole_text_encoding():
    coder = byte_bpe.encoding(byte_bpe.rank_file_bytes())
    ids, ends = byte_bpe.encode(pa.array(ODD_TEXTS), coder)
    for text, a, b in zip(ODD_TEXTS, ends, ends[1:]):
        assert ids[a:b].tolist() == _plain(coder, text)


def test_very_long_runs_of_blanks():
    coder = byte_bpe.encoding(byte_bpe.rank_file_bytes())
    texts = ["a" + run + end for run in (" " * 150_000, "\n" * 150_000, " \t\u2003" * 50_000) for end in ("", "b", "\n", "!")]
    ids, ends = byte_bpe.encode(pa.array(texts), coder)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [_plain(coder, t) for t in texts]
    longer = " " * 2_000_000 + "end"  # more than the library takes
    ids, _ = byte_bpe.encode(pa.array([longer]), coder)
    assert coder.decode(ids.tolist()) == longer and ids[-1] == _plain(coder, " end")[0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(
    st.sampled_from(" \n\t\r  \u0085é'ds1,ab"), st.characters(codec="utf-8"))), max_size=4))
def test_ids_of_any_text(texts):
    coder = byte_bpe.encoding(byte_bpe.rank_file_bytes())
    ids, ends = byte_bpe.encode(pa.array(texts, pa.string()), coder)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [_plain(coder, t) for t in texts]


def test_round_trip_and_counts_in_spark(spark):
    ranks = byte_bpe.rank_file_bytes()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "n int, text string")
    rows = (df.withColumn("ids", byte_bpe.token_ids(ranks)("text"))
            .withColumn("back", byte_bpe.decoded_bytes(ranks)("ids"))
            .withColumn("n_tokens", byte_bpe.token_count(ranks)("text")).collect())
    for row in rows:
        assert bytes(row.back).decode() == (row.text or "")
        assert row.n_tokens == len(np.frombuffer(row.ids, "<u4"))
    assert df.limit(0).select(byte_bpe.token_ids(ranks)("text")).collect() == []


def test_context_limits_match_a_direct_count(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1023, 1024, 1025, 1025, 5000, None]
    df = spark.createDataFrame([(n,) for n in lengths], "tokens long")
    known = [n or 0 for n in lengths]
    got = token_counts.context_limits(token_counts.length_histogram(df, df["tokens"])).collect()
    assert {r.n_tokens for r in got} == set(known)
    for r in got:
        limit = r.n_tokens
        assert r.n_docs == known.count(limit)
        assert r.docs_over == sum(n > limit for n in known)
        assert r.tokens_within == sum(min(n, limit) for n in known)
        assert r.tokens_cut == sum(known) - r.tokens_within
        assert abs(r.share_within - sum(n <= limit for n in known) / len(known)) < 1e-12
    empty = token_counts.length_histogram(df.limit(0), df["tokens"])
    assert token_counts.context_limits(empty).collect() == []
