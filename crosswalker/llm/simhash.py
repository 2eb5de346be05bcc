"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority among the hashes of its word shingles.
Documents whose fingerprints differ in few bits are linked, and links are followed to any length.

Equal fingerprints are merged first, so a text copied a million times is one entry. To find the
links among the rest, the 64 bits are cut into blocks, more than the allowed differences. Two linked
fingerprints agree on all bits of some choice of blocks, so each choice deals them into buckets by
those bits. A bucket is a hierarchical index in Gray order: its fingerprints are sorted by their rank
in the Gray code, which puts similar bit patterns side by side; runs of neighbours form nodes that
keep the bits all members share, and upper nodes factor out what their children share. Groups are
compared by adding up differences from the top down, and a pair of groups goes as soon as the sum
exceeds the limit. Of the links found, a bucket passes on only one per fingerprint, enough to keep
everything together that the links connect.

The number of blocks follows from the number of different fingerprints and keeps buckets small; no
bucket is cut short and no pair is left out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalker.operators.graph import connected_components
from crosswalker.sources.scratch import landed

BITS = 64
SEED = 42
BUCKET_SIZE = 1024  # aimed at, on average
LEAF, FANOUT = 32, 8
PAIRS_AT_ONCE = 1 << 13


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The majority bits of the XXH64 hashes of all shingles, repeats included.

    Words are what ASCII blanks separate, with A-Z in lower case. Fewer words than a shingle has are
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = np.frombuffer(b" ".join(words), np.uint8)
    blanks = np.flatnonzero(line == 0x20).tolist()
    starts = [0, *(blank + 1 for blank in blanks)]
    ends = [*blanks, len(line)][min(words_per_shingle, len(words)) - 1:]
    raw, digest = line.tobytes(), xxhash.xxh64_digest
    hashes = b"".join([digest(raw[start:end], SEED) for start, end in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(texts: Column, words_per_shingle: int) -> Column:
    """The fingerprints as signed 64-bit integers of the same bits."""

    @F.arrow_udf("long")
    def prints(batch: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text.as_py(), words_per_shingle) for text in batch],
                                 np.uint64).view(np.int64))

    return prints(texts)


def _block_masks(n_prints: int, max_bits: int, bucket_size: int) -> list[int]:
    """Masks of bits such that two fingerprints within ``max_bits`` agree on all bits of one."""
    for n_blocks in range(max_bits + 1, BITS + 1):
        kept = n_blocks - max_bits
        if n_prints >> (BITS * kept // n_blocks) <= bucket_size:
            break
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, kept)]


def _gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in the Gray code, as a signed integer of the same bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(shared bits, their values) of the nodes of each level, the leaves' level first."""
    starts = np.arange(0, len(prints), LEAF)
    ones, zeros = np.bitwise_and.reduceat(prints, starts), np.bitwise_and.reduceat(~prints, starts)
    levels = [(ones | zeros, ones)]
    while len(ones) > FANOUT:
        starts = np.arange(0, len(ones), FANOUT)
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        levels.append((ones | zeros, ones))
    return levels


def _near_leaves(levels: list[tuple[np.ndarray, np.ndarray]], max_bits: int,
                 level: int, a: np.ndarray, b: np.ndarray, above: np.ndarray,
                 sums: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves below the node pairs (a, b) that may hold a link.

    ``above`` has the bits that the nodes over a pair have compared already, ``sums`` the
    differences found there.
    """
    for start in range(0, len(a), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        i, j = a[part], b[part]
        shared, values = levels[level]
        common = shared[i] & shared[j]
        total = sums[part] + np.bitwise_count((values[i] ^ values[j]) & common & ~above[part])
        near = total <= max_bits
        i, j, common, total = i[near], j[near], common[near], total[near]
        if level == 0:
            yield i, j
            continue
        n_below = len(levels[level - 1][0])
        child = np.arange(FANOUT)
        left = np.repeat((i[:, None] * FANOUT + child), FANOUT, axis=1).ravel()
        right = np.tile((j[:, None] * FANOUT + child), (1, FANOUT)).ravel()
        real = (left < n_below) & (right < n_below) & (left <= right)
        yield from _near_leaves(levels, max_bits, level - 1, left[real], right[real],
                                np.repeat(common, FANOUT ** 2)[real],
                                np.repeat(total, FANOUT ** 2)[real])


def _roots(parent: np.ndarray) -> np.ndarray:
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints in Gray order, the first place in the group that links connect each with."""
    parent = np.arange(len(prints))
    levels = _levels(prints)
    top = np.arange(len(levels[-1][0]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    a, b = a[a <= b], b[a <= b]
    padded = np.arange(LEAF)
    for i, j in _near_leaves(levels, max_bits, len(levels) - 1, a, b, np.zeros(len(a), np.uint64),
                             np.zeros(len(a), np.int64)):
        left, right = i[:, None] * LEAF + padded, j[:, None] * LEAF + padded
        last = len(prints) - 1
        near = np.bitwise_count(prints[np.minimum(left, last)][:, :, None]
                                ^ prints[np.minimum(right, last)][:, None, :]) <= max_bits
        pair, x, y = np.nonzero(near)
        x, y = left[pair, x], right[pair, y]
        real = (x <= last) & (y <= last) & (x < y)
        x, y = x[real], y[real]
        while len(x):
            x, y = parent[x], parent[y]
            apart = x != y
            x, y = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
            np.minimum.at(parent, y, x)
            parent = _roots(parent)
    return parent


def _links(max_bits: int):
    """For rows in order of bucket and Gray rank: one link per fingerprint that has any."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
            out = []
            for bucket in np.split(rows, starts):
                if len(bucket) > 1:
                    parent = groups(bucket[:, 2].view(np.uint64), max_bits)
                    linked = parent != np.arange(len(parent))
                    out.append(bucket[:, 2][np.stack([np.flatnonzero(linked), parent[linked]])])
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side) for side in np.concatenate(out, axis=1)], ["src", "dst"])

        open_rows: list[np.ndarray] = []  # of the last bucket, which may go on in the next batch
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], 1)
            if not len(rows):
                continue
            other = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))
            cut = other[-1] + 1 if len(other) else 0
            same = open_rows and (open_rows[-1][-1, :2] == rows[-1, :2]).all()
            if cut or (open_rows and not same):
                yield from found(np.concatenate([*open_rows, rows[:cut]]))
                open_rows = []
            open_rows.append(rows[cut:])
        if open_rows:
            yield from found(np.concatenate(open_rows))

    return links


def near_duplicates(docs: DataFrame, words_per_shingle: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text", bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """(id, fingerprint, component): component is the smallest id that links lead to.

    One row per row of ``docs``; rows that share an id count as separate texts. Missing and empty
    texts have fingerprint 0 and are linked like any other. Ids must be integers.
    """
    prints = landed(docs.select(F.col(id_col).cast("long").alias("id"),
                                fingerprints(F.col(text_col), words_per_shingle)
                                .alias("fingerprint")), "fingerprints")
    different = landed(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "different")
    masks = _block_masks(different.count(), max_bits, bucket_size)
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    buckets = different.select(
        "fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask"))
    links = (buckets.select(F.col("choice").cast("long").alias("choice"),
                            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"),
                            "fingerprint")
             .repartition("choice", "bits")
             .sortWithinPartitions("choice", "bits", _gray_rank(F.col("fingerprint")))
             .mapInArrow(_links(max_bits), "src long, dst long"))
    parts = connected_components(links)
    found = different.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("part"))
    found = landed(found, "parts")
    smallest = landed(found.groupBy("part").agg(F.min("id").alias("component")), "smallest")
    classes = landed(found.join(smallest, "part").select("fingerprint", "component"), "classes")
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component")
