"""Finds passages of benchmark questions and answers inside documents.

Texts are compared as sequences of words: maximal runs of ASCII letters, digits and non-ASCII
characters, with A-Z in lower case. Every run of ``WINDOW`` words of an item is a pattern; an item
with fewer words is one pattern as a whole, and an item without words is none. One Aho-Corasick
automaton over word numbers holds all patterns and reads every document once, however many patterns
there are. Hits come as word numbers and as character offsets in the original text.

The driver ships the items' texts and each Python worker builds the automaton from them. A block of
at most about ``BLOCK_BYTES`` is shipped at a time, so that the automaton's memory is bounded: a
benchmark beyond that takes one more pass over the documents for each further block.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalker.sources.scratch import landed

WINDOW = 10
BLOCK_BYTES = 1 << 22
# ASCII letters and digits and all other characters' bytes stay, A-Z become a-z, the rest blanks.
_FOLD = bytes(byte + 32 if 0x41 <= byte <= 0x5A
              else byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A
              else 0x20 for byte in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PASSAGES = pa.struct([
    ("n_words", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([(name, pa.int64()) for name in
                                  ("first_word", "last_word", "start", "end")])))])
_SQL_TYPE = ("struct<n_words: long, item_ids: array<string>, "
             "spans: array<struct<first_word: long, last_word: long, start: long, end: long>>>")


def words(text: str | None) -> list[bytes]:
    """The folded words of a text as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


@functools.lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int):
    """(automaton over word numbers, word numbers from 1); built once per Python process."""
    numbers: dict[bytes, int] = {}
    patterns: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        row = tuple(numbers.setdefault(word, len(numbers) + 1) for word in words(text))
        for start in range(max(1, len(row) - window + 1) if row else 0):
            patterns.setdefault(row[start:start + window], set()).add(item_id)
    machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, item_ids in patterns.items():
        machine.add_word(pattern, (len(pattern), item_ids))
    if patterns:
        machine.make_automaton()
    return machine if patterns else None, numbers


def _found(text: str | None, machine, numbers: dict[bytes, int]) -> dict:
    row = tuple([numbers.get(word, 0) for word in words(text)])
    runs: list[list[int]] = []
    item_ids: set[str] = set()
    hits = sorted((last - size + 1, last, ids)
                  for last, (size, ids) in machine.iter(row)) if machine and row else []
    for first, last, ids in hits:
        item_ids |= ids
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    places = [match.span() for match in _WORD.finditer(text)] if runs else []
    return {"n_words": len(row), "item_ids": sorted(item_ids), "spans": [
        {"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]}
        for a, b in runs]}


def _scan(items: list[tuple[str, str]], window: int) -> Callable[[Column], Column]:
    shipped = tuple(items)

    @F.arrow_udf(_SQL_TYPE)
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine, numbers = _automaton(shipped, window)
        for texts in batches:
            yield pa.array([_found(text.as_py(), machine, numbers) for text in texts], PASSAGES)

    return passages


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  out_col: str = "passages", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``out_col`` of the passages shared with ``items``.

    The column holds n_words, the ids of the items found (as strings, sorted) and the spans of
    document words that lie in any hit, with character offsets (end exclusive). Missing texts have
    no words. Items without an id are found under the empty id. An existing column named
    ``out_col`` is replaced; all others are kept as they are. With several blocks of items, spans
    of different blocks may overlap.
    """
    known = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"),
                         F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    for number in range(n_blocks):
        rows = known.where(block == number).distinct().orderBy("id", "text").collect()
        new = _scan([(row.id, row.text) for row in rows], window)(F.col(text_col))
        if number == 0:
            docs = docs.withColumn(out_col, new)
            continue
        docs = landed(docs, "passages").withColumn("_more", new)
        old, more = F.col(out_col), F.col("_more")
        docs = docs.withColumn(out_col, F.struct(
            old["n_words"].alias("n_words"),
            F.array_sort(F.array_union(old["item_ids"], more["item_ids"])).alias("item_ids"),
            F.concat(old["spans"], more["spans"]).alias("spans"))).drop("_more")
    return docs


def hit_words(passages: Column) -> Column:
    """The number of document words that lie in any hit."""
    numbers = F.transform(passages["spans"], lambda s: F.sequence(s["first_word"], s["last_word"]))
    return F.size(F.array_distinct(F.flatten(numbers))).cast("long")
