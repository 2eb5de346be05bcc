"""Fill-in-the-middle: cuts a text into prefix, middle and suffix and moves the middle to the end.

A model trained on such texts learns to complete a gap from both sides. Cuts are counted in
characters, while a task holds a batch of texts as one run of UTF-8 bytes. That run is read as 64-bit
words. In each word, arithmetic marks the bytes that end a character; the set bits are counted per
word, and their running total leads a search for the n-th character to its word, where a second bit
count finds the byte. No text is decoded, and the work is the same for one long text and many short
ones. Python returns numbers only; Spark cuts and joins the bytes.

All choices come from a hash of the document's id, so a lost task repeats them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalker.llm.flat_text import flat, runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
CUT_FIELDS = ["n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes"]

ONES = np.uint64(0x0101010101010101)   # the lowest bit of every byte
HIGHS = np.uint64(0x8080808080808080)  # the highest bit of every byte


class Characters:
    """Finds characters in a run of UTF-8 bytes by their number."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        inner = (words >> 7) & ~(words >> 6) & ONES  # bytes 10xxxxxx go on with a character
        following = np.append(inner[1:], np.uint64(0))
        # A byte ends a character when the byte after it doesn't go on with one.
        self.ends = ~((inner >> 8) | (following << 56)) & ONES
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def ended(self, position: np.ndarray) -> np.ndarray:
        """How many characters end before each byte position."""
        word, byte = position >> 3, (position & 7).astype(np.uint64)
        inside = self.ends[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The byte position after each character, characters being numbered from 1."""
        word = np.searchsorted(self.before, number, side="left") - 1
        wanted = (number - self.before[word]).astype(np.uint64)
        counted = self.ends[word] * ONES  # byte j: characters that end in the bytes 0 to j
        reached = ((counted | HIGHS) - wanted * ONES) & HIGHS
        return word * 8 + 9 - np.bitwise_count(reached)


def cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """The CUT_FIELDS of every text, from two random numbers for each."""
    data, ends = flat(texts)
    characters = Characters(data)
    seen = characters.ended(ends)
    n = np.diff(seen)
    a, b = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    starts = ends[:-1]
    a_end, b_end = (np.where(cut > 0, characters.end_of(np.maximum(seen[:-1] + cut, 1)), starts)
                    for cut in (a, b))
    return [n, a, b - a, a_end - starts, b_end - a_end]


@F.arrow_udf(T.StructType([T.StructField(field, T.LongType()) for field in CUT_FIELDS]))
def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, first, second in batches:
        found, done = [], 0
        for part in runs(texts):
            rows = slice(done, done + len(part))
            found.append(cuts(part, first.to_numpy()[rows], second.to_numpy()[rows]))
            done += len(part)
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate(values)) for values in zip(*found)], CUT_FIELDS)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   out_col: str = "fim", seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """``docs`` with the struct ``out_col``: n (characters), form, prefix_chars, middle_chars, output.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain'. Plain texts
    stay as they are: empty ones, those that hold one of the marks, and ``plain_percent`` of the
    rest; their prefix_chars and middle_chars are null. ``spm_percent`` of the others are spm.

    A missing text is empty. Rows with the same id and text get the same output; a missing id
    counts as an id of no characters. A column already named ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
                    .cast("binary"), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.array(*drawn).alias("drawn"))
    rows = rows.withColumn("cut", _cut("text", F.get("drawn", F.lit(0)), F.get("drawn", F.lit(1))))

    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.get("drawn", F.lit(2)) % 100 >= 100 - plain_percent)
    form = (F.when(plain, "plain").when(F.get("drawn", F.lit(3)) % 100 < spm_percent, "spm")
            .otherwise("psm"))
    data, start, length = F.col("text").cast("binary"), F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    prefix = F.concat(F.lit(PREFIX).cast("binary"), F.substring(data, F.lit(1), start.cast("int")))
    middle = F.concat(F.lit(MIDDLE).cast("binary"),
                      F.substring(data, (start + 1).cast("int"), length.cast("int")))
    suffix = F.concat(F.lit(SUFFIX).cast("binary"),
                      F.substring(data, (start + length + 1).cast("int"), F.octet_length(data)))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle).cast("string"))
              .otherwise(F.concat(prefix, suffix, middle).cast("string")))
    cut_only = F.col("form") != "plain"
    made = F.struct(F.col("cut.n").alias("n"), "form",
                    F.when(cut_only, F.col("cut.prefix_chars")).alias("prefix_chars"),
                    F.when(cut_only, F.col("cut.middle_chars")).alias("middle_chars"),
                    output.alias("output"))
    return (rows.withColumn("form", form)
            .select(F.col("row").withField(f"`{out_col}`", made).alias("row")).select("row.*"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. Cut texts hold no marks, so the marks show the parts."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "spm", F.concat(second, middle, first))
            .otherwise(F.concat(first, middle, second)))
