"""Removes bytes that lie in a string of ``LENGTH`` bytes which occurs earlier in the corpus.

Suffix sorting finds repeats, but only texts in one place can be sorted together. So every string of
LENGTH bytes is given to an anchor: the first of its ``GRAM``-byte grams with the smallest hash. Equal
strings have equal anchors, and neighbouring strings mostly share one, so a text falls into
segments: the bytes of all strings with one anchor. Strings can repeat only between segments whose
anchors are equal.

Most repeats are whole segments: of equal segments all but the first lose their strings without
looking at a byte. That is settled first among texts read together, so a passage that a million
documents hold is sent on only once for every few megabytes of text. Where one anchor has segments
that differ (at the edges of a repeated passage), they are cut into zones: strings that hold the
anchor at about the same place, and so share most of their bytes. Zones that share these bytes but
differ beside them have their suffixes sorted by the linear grouping construction, and strings that
start equal suffixes are repeats of the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalker.llm.flat_text import flat, runs
from crosswalker.llm.suffix_order import suffix_order
from crosswalker.sources.scratch import landed

LENGTH = 100
GRAM = 32
ZONE = 23  # places of the anchor in a string that count as one zone
SORTED_AT_ONCE = 1 << 16  # bytes, or one group of zones if they are more
_BASE = 0x9E3779B97F4A7C15
_NO_ID = -(1 << 63)
_SEGMENT = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("offset", pa.int32()),
                      ("anchor", pa.int64()), ("content", pa.int64())])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ x >> np.uint64(29)


def segments(texts: pa.Array) -> pa.Array:
    """The segments of each text: start and size in bytes, the anchor's offset, and hashes of the
    anchor and of all bytes.

    Segments that repeat one further left in ``texts`` have no hashes; neighbours among them are one.
    The texts must come in order of their ids.
    """
    data, ends = flat(texts)
    n = len(data)
    if n < LENGTH:
        return pa.array([[] for _ in range(len(texts))], pa.list_(_SEGMENT))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (data + np.uint64(1)) * _powers(_BASE, n), dtype=np.uint64)])
    inverse = _powers(pow(_BASE, -1, 1 << 64), n)
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1])
    places = np.arange(len(grams), dtype=np.uint64)
    least, width, wanted = grams & ~np.uint64(0xFFFFFFFF) | places, 1, LENGTH - GRAM + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whose = np.repeat(np.arange(len(texts)), np.diff(ends))
    inside = whose[:n - LENGTH + 1] == whose[LENGTH - 1:]
    # A segment starts where the anchor changes or the first string of a text starts.
    starts = np.flatnonzero(inside & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~inside[:-1]
                                                     | (whose[1:len(anchor)] != whose[:len(anchor) - 1])]))
    last = np.searchsorted(np.flatnonzero(inside), [*starts[1:], n]) - 1
    stops = np.flatnonzero(inside)[last] + LENGTH if len(starts) else starts
    offset = (anchor[starts] - starts).astype(np.uint64)
    content = _mixed((sums[stops] - sums[starts]) * inverse[starts]
                     + _mixed(offset << np.uint64(32) | (stops - starts).astype(np.uint64)))
    own = whose[starts]
    copy = np.ones(len(starts), bool)
    copy[np.unique(content, return_index=True)[1]] = False
    joined = np.concatenate([[False], copy[1:] & copy[:-1] & (own[1:] == own[:-1])])[:len(starts)]
    heads = np.flatnonzero(~joined)
    stops = stops[np.concatenate([heads[1:], [len(starts)]]) - 1] if len(heads) else stops
    starts, own, copy = starts[heads], own[heads], copy[heads]
    rows = pa.StructArray.from_arrays(
        [pa.array((starts - ends[own]).astype(np.int32)), pa.array((stops - starts).astype(np.int32)),
         pa.array(offset[heads].astype(np.int32)),
         pa.array(grams[anchor[starts]].view(np.int64), mask=copy),
         pa.array(content[heads].view(np.int64), mask=copy)], fields=list(_SEGMENT))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(len(texts) + 1))
                                             .astype(np.int32)), rows)


def repeats(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """(id, start, end) of bytes in strings that start earlier, among (id, start, bytes) segments."""
    text = b"".join(part for _, _, part in rows)
    sizes = np.array([len(part) for _, _, part in rows])
    firsts = np.cumsum(sizes) - sizes
    whose = np.repeat(np.arange(len(rows)), sizes)
    order = np.array(suffix_order(text))
    order = order[order - firsts[whose[order]] + LENGTH <= sizes[whose[order]]].tolist()
    where = [(rows[w][0], rows[w][1] + s - int(firsts[w])) for s, w in zip(order, whose[order].tolist())]
    start = 0
    for end in range(1, len(order) + 1):
        if end < len(order) and (text[order[end]:order[end] + LENGTH]
                                 == text[order[start]:order[start] + LENGTH]):
            continue
        if end - start > 1:
            first = min(where[start:end])
            yield from ((i, place, place + LENGTH) for i, place in where[start:end]
                        if (i, place) != first)
        start = end


def _zone_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among rows (core, id, start, bytes) in order of the first three; only rows with one core can
    share strings."""
    def found(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([span[i] for span in spans], pa.int64())
                                           for i in range(3)], ["id", "start", "end"])

    differ, size = [], 0  # zones to sort, of whole groups
    group: dict[bytes, tuple[int, int]] = {}  # the first place of each zone with the core at hand
    last = None
    for batch in batches:
        copies = []
        for core, i, start, part in zip(*(column.to_pylist() for column in batch.columns)):
            if core != last:
                if len(group) > 1:
                    differ += [(*place, zone) for zone, place in group.items()]
                    size += sum(map(len, group))
                group, last = {}, core
                if size >= SORTED_AT_ONCE:
                    copies += repeats(differ)
                    differ, size = [], 0
            if part in group:
                copies.append((i, start, start + len(part)))
            else:
                group[part] = (i, start)
        yield found(copies)
    if len(group) > 1:
        differ += [(*place, zone) for zone, place in group.items()]
    if differ:
        yield found(list(repeats(differ)))


def _zones(parts: DataFrame) -> DataFrame:
    """Rows (id, text, part) as (core, id, start, bytes), one for each zone of the part.

    A string whose anchor is ``depth`` bytes from its start lies in zone ``depth / ZONE``. All strings
    of a zone share its core, the bytes from the last one's start to the first one's end.
    """
    deepest = F.col("part.offset")
    lowest = deepest - F.col("part.size") + LENGTH
    zones = F.sequence(F.floor(lowest / ZONE).cast("int"), F.floor(deepest / ZONE).cast("int"))
    anchor = F.col("part.start") + deepest
    high = F.least(deepest, F.col("zone") * ZONE + ZONE - 1)
    low = F.greatest(lowest, F.col("zone") * ZONE)
    raw = F.col("text").cast("binary")
    core = F.substring(raw, anchor - F.col("zone") * ZONE + 1, F.lit(LENGTH - ZONE + 1))
    return parts.select("id", "text", "part", F.explode(zones).alias("zone")).select(
        F.xxhash64("part.anchor", "zone", core).alias("core"), "id", (anchor - high).alias("start"),
        F.substring(raw, anchor - high + 1, high - low + LENGTH).alias("bytes"))


def _kept(text: str | None, starts: list[int], ends: list[int]) -> dict:
    data = np.frombuffer((text or "").encode(), np.uint8)
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends, -1)
    gone = np.cumsum(marks)[:-1] > 0
    n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return {"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": n_spans,
            "kept": data[~gone].tobytes()}


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every text; kept is binary, as a cut may fall
    within a character.

    Earlier means in a text with a smaller id, or further left in the same text; the bytes are judged
    on the input, not on what is left of it. Ids must be integers. Of rows with the same id, the one whose
    text sorts first is the earlier one; rows without an id come before all others. Missing texts are empty.
    """
    # Ids that can't be missing let both joins below share one shuffle of the texts.
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    texts = docs.select(number.alias("own_id"), number.alias("id"), F.col(text_col).alias("text"))
    if not texts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        # Rows of one id need numbers of their own, in the order of all ids.
        texts = landed(texts.orderBy("id", "text").withColumn("id", F.monotonically_increasing_id()), "numbered")

    @F.arrow_udf("array<struct<start: int, size: int, offset: int, anchor: long, content: long>>")
    def cut(ids: pa.Array, batch: pa.Array) -> pa.Array:
        order = pc.sort_indices(ids)
        found = pa.concat_arrays([segments(part) for part in runs(batch.take(order))])
        return found.take(pc.sort_indices(order))

    pieces = texts.select("id", F.inline(cut("id", "text"))).withColumn(
        "anchor", F.coalesce("anchor", F.xxhash64("id", "start")))
    same_anchor = Window.partitionBy("anchor").orderBy("content", "id", "start")
    whole = same_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = landed(
        pieces.withColumn("copy", F.col("content").isNull()
                          | F.coalesce(F.lag("content").over(same_anchor) == F.col("content"), F.lit(False)))
        .withColumn("differ", F.first("content", True).over(whole) != F.last("content", True).over(whole))
        .where("copy or differ").drop("content", "differ"), "repeated_segments")
    copies = found.where("copy").select("id", "start", (F.col("start") + F.col("size")).alias("end"))
    differ = found.where("not copy").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "start", "size", "offset")).alias("parts"))
    edges = (_zones(texts.join(differ, "id").select("id", "text", F.explode("parts").alias("part")))
             .repartition("core").sortWithinPartitions("core", "id", "start")
             .mapInArrow(_zone_repeats, "id long, start long, end long"))
    spans = copies.unionByName(edges).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def kept(batch: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([_kept(text.as_py(), a.as_py() or [], b.as_py() or [])
                         for text, a, b in zip(batch, starts, ends)],
                        pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                   ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return texts.join(spans, "id", "left").select(
        F.nullif("own_id", F.lit(_NO_ID)).alias("id"), kept("text", "starts", "ends").alias("k")).select("id", "k.*")
