"""Byte-level BPE: texts to token ids and back, with the tiktoken library.

A rank file (one base64 token and its rank per line) and the split pattern define the encoding. The
driver reads the rank file, which is about a megabyte whatever the data, and ships it to the tasks;
executors need no copy of their own. Ids travel packed as little-endian unsigned 32-bit integers in
one binary column, a quarter of the size of an array column and ready for hashing.

Texts are cut beforehand where the split pattern always starts a new match: before a blank that
follows a non-blank. The ids of the cuts in a row are therefore those of the whole text, however
long it is, and a cut that occurs many times in a batch (most words do) is encoded once. A run
without such a place is never cut, as its merges depend on all of it. Only very long runs of blanks go
around the pattern search, which has no room for them; they are one match each.

A missing text counts as empty: no ids, and no bytes when decoded.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswalker.llm.flat_text import flat, runs, slices, spread

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the rank file was made with.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
_BLANK = np.isin(np.arange(256), [0x09, 0x0A, 0x0D, 0x20])
_PRINTED = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
# First bytes of two-byte characters; the two-byte blanks, U+0085 and U+00A0, start with 0xC2.
_LETTER_LEAD = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)


def rank_file_bytes(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per Python process."""
    table = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                             special_tokens={})


# Blanks in the split pattern's sense. Its search fails at about a million in a row.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def _ids(text: str, coder: tiktoken.Encoding) -> list[int]:
    """The ids of a text, runs of blanks of any length included."""
    ids, done = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) >= 100000 else ():
        # Before other text, the last blank of a run belongs to the next match.
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[done:run.start()])
        ids += coder._encode_single_piece(text[run.start():end])
        done = end
    return ids + coder.encode_ordinary(text[done:])


def _cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pieces that are encoded on their own start, and the end of the data."""
    starts = np.zeros(len(data) + 1, bool)
    if len(data):
        after = _PRINTED[data[:-1]]
        after[1:] |= _LETTER_LEAD[data[:-2]]
        starts[1:-1] = after & _BLANK[data[1:]]
    starts[ends] = True
    return np.flatnonzero(starts)


def encode(texts: pa.Array, coder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ends): the ids of all texts in order, and len(texts) + 1 offsets into them.

    Strings that look like special tokens are ordinary text.
    """
    data, ends = flat(texts)
    cuts = _cuts(data, ends)
    pieces = slices(data, cuts).dictionary_encode()
    coded = [_ids(piece.decode(), coder) for piece in pieces.dictionary.to_pylist()]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    which = pieces.indices.to_numpy()
    sizes = lengths[which]
    ids = np.fromiter(itertools.chain.from_iterable(coded), np.uint32)[
        spread((np.cumsum(lengths) - lengths)[which], sizes)]
    return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(cuts, ends)]


def token_ids(ranks: bytes) -> Callable[[Column], Column]:
    """A column function: text to packed ids."""

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = (encode(part, encoding(ranks)) for part in runs(texts))
            yield pa.concat_arrays([slices(ids.astype("<u4").view(np.uint8), ends * 4, pa.binary())
                                    for ids, ends in parts])

    return packed_ids


def token_count(ranks: bytes) -> Callable[[Column], Column]:
    """A column function: text to its number of tokens."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.diff(encode(part, encoding(ranks))[1])
                                           for part in runs(texts)]))

    return counts


def decoded_bytes(ranks: bytes) -> Callable[[Column], Column]:
    """A column function: packed ids to the raw bytes they stand for.

    The result is binary, as ids cut at an arbitrary place may end within a character.
    """

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoding(ranks)
        for packed in batches:
            yield pa.array([coder.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist())
                            for ids in packed], pa.binary())

    return raw
