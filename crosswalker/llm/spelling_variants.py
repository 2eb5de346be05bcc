"""Groups spelling variants: words one edit apart, the rare ones pointing to a far more common one.

All words form a trie, kept as a table: one row per start of a word with the letters that go on from
it. A search for neighbours is a frontier of states (start of one word, start of another, one edit
made), which a join with that table takes one letter further at a time. Words with the same start
would go the same way, so they share a state, and no row of the table meets more states than the
alphabet and the depth of the trie allow, however many words there are. The search begins at all
edits at once: two letters that follow the same start (a replaced letter), and a start beside itself
with one letter more (an inserted one, which is a deleted one seen from the other side). A state that
ends in two words makes them neighbours. States die out within a few letters unless the words agree.

Starts are held as text, so the trie is exact. That suits words; runs of ``LONG`` letters and more are
no words but junk of any length, and their starts would grow with the square of it. These are compared
by the hashes of what is left when one letter is taken out, which takes one row per letter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalker.sources.scratch import landed

MIN_CHARS = 7
MIN_COUNT = 2
MIN_RATIO = 10
LONG = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def letter_runs(text: Column, min_chars: int = 1) -> Column:
    """The runs of at least ``min_chars`` letters of a text as an array, with A-Z in lower case.

    Letters are A-Z, a-z and the characters U+00C0 to U+00FF. A missing text gives null.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.when(F.octet_length(run) == F.char_length(run), F.lower(run))
                       .otherwise(F.translate(run, string.ascii_uppercase, string.ascii_lowercase)))


def vocabulary(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of at least ``min_chars`` characters that occur ``min_count`` times."""
    return (words.where(F.char_length("word") >= min_chars).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _trie(words: DataFrame) -> DataFrame:
    """(node, letters, ends, is_word): what can follow each start of a word, and what ends one."""
    size = F.char_length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), size)).alias("depth"))
    letter = F.when(F.col("depth") < size, F.substring("word", F.col("depth") + 1, F.lit(1)))
    return (starts.select(F.substring("word", F.lit(1), F.col("depth")).alias("node"),
                          letter.alias("letter"), (F.col("depth") == size - 1).alias("last"))
            .groupBy("node").agg(F.collect_set("letter").alias("letters"),
                                 F.collect_set(F.when(F.col("last"), F.col("letter"))).alias("ends"),
                                 F.bool_or(F.col("letter").isNull()).alias("is_word")))


def _first_states(trie: DataFrame) -> DataFrame:
    """States just after the edit: (left, right, skip, met); ``met`` if both are whole words.

    ``skip`` is an inserted letter. The other word may not go on with it, as the same two words are
    found by inserting it one place later.
    """
    none = F.lit(None).cast("string")
    replaced = F.flatten(F.transform("letters", lambda a: F.transform(
        F.filter("letters", lambda b: a < b), lambda b: F.struct(
            F.concat("node", a).alias("left"), F.concat("node", b).alias("right"), none.alias("skip"),
            (F.array_contains("ends", a) & F.array_contains("ends", b)).alias("met")))))
    inserted = F.transform("letters", lambda c: F.struct(
        F.col("node").alias("left"), F.concat("node", c).alias("right"), c.alias("skip"),
        (F.col("is_word") & F.array_contains("ends", c)).alias("met")))
    return trie.select(F.explode(F.concat(replaced, inserted)).alias("state")).select("state.*")


def _next_states(states: DataFrame, trie: DataFrame) -> DataFrame:
    """The states one letter further on; those whose words don't go on alike are gone."""
    left = trie.select(F.col("node").alias("left"), F.col("letters").alias("l"), F.col("ends").alias("l_ends"))
    right = trie.select(F.col("node").alias("right"), F.col("letters").alias("r"), F.col("ends").alias("r_ends"))
    both = states.join(left, "left").join(right, "right")
    shared = F.filter(F.array_intersect("l", "r"), lambda x: F.col("skip").isNull() | (x != F.col("skip")))
    return (both.select("left", "right", "l_ends", "r_ends", F.explode(shared).alias("x"))
            .select(F.concat("left", "x").alias("left"), F.concat("right", "x").alias("right"),
                    F.lit(None).cast("string").alias("skip"),
                    (F.array_contains("l_ends", F.col("x")) & F.array_contains("r_ends", F.col("x")))
                    .alias("met")))


def _word_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each once, found by the frontier."""
    trie = landed(_trie(words), "trie")
    states = landed(_first_states(trie), "states")
    found = []
    while not states.isEmpty():
        found.append(states.where("met").select("left", "right"))
        states = landed(_next_states(states, trie), "states")
    pairs = states.select("left", "right")
    for more in found:
        pairs = pairs.unionByName(more)
    return pairs


def _rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of a word without the letter at each place, and at -1 the hash of the whole word.

    ``last`` marks the last letter of every run of equal letters, as taking out any other letter of
    the run leaves the same. Sums wrap around at 64 bits.
    """
    for batch in batches:
        for word_id, word in zip(batch["id"], batch["word"].to_pylist()):
            codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
            sums = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(np.full(len(codes), BASE))))
            rest = np.append(sums[:-1] + (sums[-1] - sums[1:]) * BASE_INVERSE, sums[-1])
            yield pa.RecordBatch.from_pydict({
                "id": pa.repeat(word_id, len(rest)), "size": pa.repeat(pa.scalar(len(codes)), len(rest)),
                "at": np.append(np.arange(len(codes)), -1), "rest": rest.view(np.int64),
                "last": np.append(codes[1:] != codes[:-1], [True, False])})


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of long words one edit apart, each once. Hashes find them, the words confirm them."""
    hashed = words.select(F.sha2(F.col("word").cast("binary"), 256).alias("id"), "word")
    rests = landed(hashed.mapInArrow(_rests, "id string, size long, at long, rest long, last boolean"),
                   "rests")
    a, b = rests.withColumnRenamed("id", "a"), rests.where("at >= 0").withColumnRenamed("id", "b")
    replaced = a.join(b.drop("last"), ["rest", "at", "size"]).where(F.col("a") < F.col("b"))
    longer = b.where("last").select("b", "rest", "at", (F.col("size") - 1).alias("size"))
    inserted = a.where("at = -1").drop("at").join(longer, ["rest", "size"])
    pairs = (replaced.select("a", "b", "at", F.lit(True).alias("both"))
             .unionByName(inserted.select("a", "b", "at", F.lit(False).alias("both"))))
    for side, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(hashed.toDF(side, name), side)

    def without(word: str) -> Column:
        at = F.col("at").cast("int")
        return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))

    left = F.when(F.col("both"), without("left")).otherwise(F.col("left"))
    return pairs.where(left == without("right")).select("left", "right").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all words of the column ``word`` that differ by one inserted, deleted or replaced
    character, in both directions. Missing and repeated words change nothing."""
    words = words.where(F.col("word").isNotNull()).select("word").distinct()
    pairs = _word_pairs(words.where(F.char_length("word") <= LONG)).unionByName(
        _long_pairs(words.where(F.char_length("word") >= LONG)))
    # Two words of just LONG letters are found both ways.
    pairs = pairs.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")
                         ).distinct()
    return (pairs.select(F.explode(F.array(F.struct(F.col("left").alias("word"), F.col("right").alias("near")),
                                           F.struct(F.col("right").alias("word"), F.col("left").alias("near"))))
                         .alias("pair")).select("pair.*"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): for every (word, form), the last word reached by going from form to form.

    Each round doubles the steps taken. A form is always more common than its word, so no chain is a
    circle, and with a ratio of ten none is longer than the count has digits.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = landed(roots.join(onward, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The variants among ``words`` (word, n), one row per word.

    Columns: word; form, the most common near word, if it is at least ``min_ratio`` times as common
    (ties: the first in character order), else null; root, the end of the chain of forms, or the word
    itself; n; n_near, the number of near words; form_n. ``words`` holds each word once, as
    ``vocabulary`` returns it. ``min_ratio`` must be over 1.
    """
    words = landed(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = (near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    accepted = -F.col("best.rank") >= min_ratio * F.col("n")
    judged = landed(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, F.col("best.near")).alias("form"),
        F.when(accepted, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(judged.where(F.col("form").isNotNull()).select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
