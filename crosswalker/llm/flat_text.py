"""Texts of an Arrow batch as one run of bytes, for work on all of them at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, ends): the UTF-8 bytes of all texts in order, and len(texts) + 1 offsets into them.

    A missing text is empty. Neither array owns its memory; copy before writing.
    """
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def runs(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """The texts in order, in parts of about ``size`` bytes, so that work on a part stays small.

    A longer text is a part with the few texts before it. An empty array is one part.
    """
    _, ends = flat(texts)
    starts = np.flatnonzero(np.diff(ends[:-1] // size)) + 1
    for start, end in zip([0, *starts], [*starts, len(texts)]):
        yield texts.slice(start, end - start)


def slices(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array of the byte strings that ``offsets`` cut ``data`` into."""
    wide = len(data) > np.iinfo(np.int32).max
    kind = kind or (pa.large_binary() if wide else pa.binary())
    return pa.Array.from_buffers(kind, len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64 if wide else np.int32)),
        pa.py_buffer(np.ascontiguousarray(data))])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run (start, length), one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
