"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. Terms are four-byte grams of the
text with A-Z in lower case, so that parts of words count in any language. A bounded sample of
labelled rows (``MAX_EXAMPLES``) teaches which grams go with a label; the ``MAX_TERMS`` most telling
ones are kept, and their document frequencies come from all documents.

The examples form an inverted index: each term's weights lie in blocks of ``BLOCK`` examples with
the largest weight of every block beside them. For a text, the sum of these maxima bounds what any
example of a block can reach; blocks are opened from the highest bound down, until no bound beats
the nearest examples found. Their votes, weighted by similarity, give a raw score; a monotone
function fitted on the examples' own scores (each without its own vote) turns it into the share of
toxic texts observed there. The nearest examples are returned as evidence.

The index takes at most 4 * MAX_TERMS * MAX_EXAMPLES bytes whatever the data, so it is shipped to
every task. Texts are scored independently of each other, by their text alone.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalker.llm.flat_text import flat, runs

MAX_EXAMPLES = 4096
MAX_TERMS = 512
BLOCK = 64
NEIGHBOURS = 15
MIN_STRENGTH = 4.0  # standard errors between a term's shares in toxic and in other texts
THRESHOLD = 0.7
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[0x41:0x5B] += 0x20
_FOLD[0x09:0x0E] = 0x20
_SLOTS = 20  # bits of a slot number in the term table
RESULT = pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.struct(
    [("example", pa.string()), ("similarity", pa.float64()), ("label", pa.int64())])))])
_SQL_TYPE = ("struct<score: double, neighbours: "
             "array<struct<example: string, similarity: double, label: long>>>")


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(codes, text numbers) of all four-byte grams, in order."""
    data, ends = flat(texts)
    folded = _FOLD[data]
    codes = (folded[:-3] << 24 | folded[1:-2] << 16 | folded[2:-1] << 8 | folded[3:]
             if len(data) > 3 else np.zeros(0, np.uint32))
    sizes = np.diff(ends)
    whose = np.repeat(np.arange(len(sizes)), sizes)
    inside = whose[:-3] == whose[3:] if len(data) > 3 else np.zeros(0, bool)
    return codes[inside], whose[:len(codes)][inside]


def distinct_grams(texts: pa.Array) -> pa.Array:
    """The different grams of each text."""
    return pa.concat_arrays([_distinct_grams(part) for part in runs(texts)])


def _distinct_grams(texts: pa.Array) -> pa.Array:
    codes, whose = _grams(texts)
    keys = np.unique(whose.astype(np.uint64) << np.uint64(32) | codes)
    ends = np.searchsorted(keys >> np.uint64(32), np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                    pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)))


class Terms:
    """A fixed set of grams with a table that finds them in one look."""

    def __init__(self, codes: list[int]):
        self.codes = np.array(sorted(codes), np.uint32)
        self.factor = np.uint32(2654435761)
        while len(set(self._slots(self.codes).tolist())) < len(self.codes):
            self.factor += np.uint32(2)
        self.table = np.full(1 << _SLOTS, -1, np.int16)
        self.table[self._slots(self.codes)] = np.arange(len(self.codes))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes * self.factor) >> np.uint32(32 - _SLOTS)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, term number, occurrences), ordered by text and term."""
        found, before = [], 0
        for part in runs(texts):
            text, term, n = self._counts(part)
            found.append((text + before, term, n))
            before += len(part)
        return tuple(np.concatenate(column) for column in zip(*found))

    def _counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, whose = _grams(texts)
        term = self.table[self._slots(codes)]
        maybe = np.flatnonzero(term >= 0)
        maybe = maybe[self.codes[term[maybe]] == codes[maybe]]
        keys, n = np.unique(whose[maybe] * len(self.codes) + term[maybe], return_counts=True)
        return (*np.divmod(keys, max(1, len(self.codes))), n)

    def vectors(self, texts: pa.Array, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(terms, weights) of each text; weights have length 1 (or are none)."""
        text, term, n = self.counts(texts)
        weight = (1 + np.log(n)) * idf[term]
        norm = np.sqrt(np.bincount(text, weight ** 2, len(texts)))
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        weight = weight / norm[text]
        return [(term[a:b], weight[a:b]) for a, b in zip(ends, ends[1:])]


@dataclasses.dataclass
class Model:
    terms: Terms
    idf: np.ndarray
    ids: list[str]
    labels: np.ndarray
    weights: np.ndarray  # how many labelled rows an example stands for
    postings: np.ndarray  # [term, block, place in block]
    block_max: np.ndarray  # [term, block]
    blank_vote: float  # of texts without any term
    steps: tuple[np.ndarray, np.ndarray]  # raw votes and the shares of toxic texts observed there

    def nearest(self, terms: np.ndarray, weights: np.ndarray, besides: int = -1,
                k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(examples, similarities) of the k nearest examples that share a term, nearest first.

        Equally near examples come in the order of the index; ``besides`` is left out.
        """
        bounds = weights @ self.block_max[terms]
        best, found = np.zeros(0), np.zeros(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            kth = best[-1] if len(best) == k else 0.0
            if bounds[block] < kth - 1e-9 or bounds[block] <= 0:
                break
            scores = weights @ self.postings[terms, block]
            places = np.flatnonzero((scores > 0) & (scores >= kth - 1e-9))
            places = places[places + block * BLOCK != besides]
            best = np.concatenate([best, scores[places]])
            found = np.concatenate([found, places + block * BLOCK])
            order = np.lexsort((found, -np.round(best, 9)))[:k]
            best, found = best[order], found[order]
        return found, best

    def vote(self, found: np.ndarray, similarity: np.ndarray) -> float:
        if not len(found):
            return self.blank_vote
        power = similarity * self.weights[found]
        return round(float(power @ self.labels[found] / power.sum()), 9)

    def calibrated(self, vote: float) -> float:
        return float(np.interp(vote, *self.steps))


def _steps(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray):
    """Points of the non-decreasing function of the vote that is closest to the labels."""
    if not len(votes):
        return np.zeros(1), np.zeros(1)
    runs: list[list[float]] = []  # mean vote, weight, share
    values, place = np.unique(votes, return_inverse=True)
    total = np.bincount(place, weights)
    for start, weight, toxic in zip(values, total, np.bincount(place, weights * labels)):
        runs.append([start, weight, toxic / weight])
        while len(runs) > 1 and runs[-2][2] >= runs[-1][2]:
            (v, w, share), (low, below, rate) = runs.pop(), runs.pop()
            runs.append([(low * below + v * w) / (below + w), below + w,
                         (rate * below + share * w) / (below + w)])
    return np.array([run[0] for run in runs]), np.array([run[2] for run in runs])


def _telling_terms(examples: DataFrame, n_toxic: int, n_other: int, max_terms: int) -> list[int]:
    """The grams whose shares in toxic and in other examples differ most surely."""
    if not n_toxic or not n_other:
        return []
    grams = F.arrow_udf(distinct_grams, "array<long>")
    seen = (examples.select("label", F.explode(grams("text")).alias("gram"))
            .groupBy("gram").agg(F.sum("label").alias("a"), F.count(F.lit(1)).alias("n")))
    share = F.col("n") / (n_toxic + n_other)
    spread = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other))
    strength = F.abs(F.col("a") / n_toxic - (F.col("n") - F.col("a")) / n_other) / spread
    rows = (seen.where((F.col("n") >= 3) & (share < 1)).withColumn("strength", strength)
            .where(F.col("strength") >= MIN_STRENGTH)
            .orderBy(F.desc("strength"), "gram").limit(max_terms).collect())
    return [row.gram for row in rows]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS) -> Model:
    """An index of labelled texts. Labels are 0 or 1; rows without one are not used.

    Up to a quarter of ``max_examples`` are toxic texts, the rest others, chosen by a hash of their
    id. Without labels of both kinds there are no terms, and every text gets the labels' mean (0
    without any label).
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("label in (0, 1) and id is not null")
             .groupBy("id").agg(F.max("label").alias("label")))
    order = [F.xxhash64("id"), F.col("id")]
    sample = (known.where("label = 1").orderBy(*order).limit(max_examples // 4).unionByName(
        known.where("label = 0").orderBy(*order).limit(max_examples - max_examples // 4)))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # The sample's size is bounded by max_examples, so it may go to every task.
    examples = texts.join(F.broadcast(sample), "id").checkpoint()
    totals = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    held = {row.label: row["count"] for row in examples.groupBy("label").count().collect()}
    terms = Terms(_telling_terms(examples, held.get(1, 0), held.get(0, 0), max_terms))

    @F.arrow_udf("array<int>")
    def term_numbers(batch: pa.Array) -> pa.Array:
        text, term, _ = terms.counts(batch)
        ends = np.searchsorted(text, np.arange(len(batch) + 1))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                        pa.array(term.astype(np.int32)))

    n_docs, found = 0, np.zeros(len(terms.codes))
    if len(terms.codes):
        per_term = (texts.select(F.explode(F.concat(F.array(F.lit(-1)), term_numbers("text")))
                                 .alias("term")).groupBy("term").count().collect())
        for row in per_term:
            if row.term < 0:
                n_docs = row["count"]
            else:
                found[row.term] = row["count"]
    idf = np.log((1 + n_docs) / (1 + found)) + 1

    @F.arrow_udf("struct<terms: array<int>, weights: array<double>>")
    def vectors(batch: pa.Array) -> pa.Array:
        return pa.array([{"terms": t.tolist(), "weights": w.tolist()}
                         for t, w in terms.vectors(batch, idf)],
                        pa.struct([("terms", pa.list_(pa.int32())),
                                   ("weights", pa.list_(pa.float64()))]))

    # Neighbours in this order share their strongest term, which keeps the blocks' maxima apart.
    rows = sorted(examples.select(F.col("id").cast("string"), "label", vectors("text").alias("v"))
                  .collect(), key=lambda r: (
                      r.v.terms[int(np.argmax(r.v.weights))] if r.v.terms else -1, r.id))
    y = np.array([row.label for row in rows], float)
    weight = np.array([totals[row.label] / held[row.label] for row in rows])
    postings = np.zeros((len(terms.codes), -(-len(rows) // BLOCK), BLOCK), np.float32)
    for place, row in enumerate(rows):
        postings[row.v.terms, place // BLOCK, place % BLOCK] = row.v.weights
    blank = np.array([not row.v.terms for row in rows], bool)
    blank = blank if blank.any() else np.ones(len(rows), bool)
    blank_vote = float(weight[blank] @ y[blank] / weight[blank].sum()) if len(rows) else 0.0
    model = Model(terms, idf, [row.id for row in rows], y, weight, postings,
                  postings.max(axis=2, initial=0), blank_vote, (np.zeros(1), np.zeros(1)))
    votes = np.array([model.vote(*model.nearest(np.array(row.v.terms, int), np.array(row.v.weights),
                                                place)) for place, row in enumerate(rows)])
    model.steps = _steps(votes, y, weight)
    return model


def toxicity(model: Model) -> Callable[[Column], Column]:
    """A column function: text to its score (0 to 1) and its nearest labelled examples.

    Missing and empty texts are scored as texts without any term.
    """

    @F.arrow_udf(_SQL_TYPE)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            seen: dict[bytes, dict] = {}
            rows = []
            for terms, weights in model.terms.vectors(texts, model.idf):
                key = terms.tobytes() + weights.tobytes()
                if key not in seen:
                    found, similarity = model.nearest(terms, weights)
                    seen[key] = {"score": model.calibrated(model.vote(found, similarity)),
                                 "neighbours": [{"example": model.ids[i], "similarity": float(s),
                                                 "label": int(model.labels[i])}
                                                for i, s in zip(found, similarity)]}
                rows.append(seen[key])
            yield pa.array(rows, RESULT)

    return scored


def learnable(id_col: Column) -> Column:
    """Whether a labelled row may teach; the rest, a third, is held out to measure the scores."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 != 1
