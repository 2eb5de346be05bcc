"""A language model over bytes: a probabilistic suffix tree learnt from the corpus.

A text is its words (what ASCII blanks separate, A-Z in lower case), each with one blank behind it,
and an end mark, so its probability is that of its tokens in their order. The tree holds contexts of
up to ``MAX_CONTEXT`` preceding bytes, also across words. A context is kept if it was seen
``MIN_COUNT`` times and the distribution of the next byte diverges from that of the context one byte
shorter (or if a longer kept context needs it). Distributions are smoothed towards the shorter
context, and every byte is scored in the longest kept context that ends before it.

Counts cover all training texts, and the tree grows with them, so it is built and kept as a table.
Every context adds a step to the log probability that the shorter one gives, so a byte's score is a
sum over its contexts. Tasks get the most frequent contexts, with up to ``HOT_STEPS`` steps; bytes
that may have a longer context in the table get the rest of their sum by a join. So it is with words:
tasks get those that make up at least one in ``HOT_WORDS`` of all tokens, and all others are looked
up by a join.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalker.llm.flat_text import slices
from crosswalker.sources.scratch import landed

MAX_CONTEXT = 6
MIN_COUNT = 10
MIN_DIVERGENCE = 0.01  # nats per position
PRIOR = 50.0  # positions that the shorter context's distribution counts for
HOT_WORDS = 1 << 20
HOT_STEPS = 1 << 23
_END, _BLANK = 0x0A, 0x20
_PIECE = 1 << 20  # bytes handled at once
_SYMBOLS = 256


class Lines:
    """A run of texts as bytes: each is MAX_CONTEXT end marks, words with blanks, and an end mark."""

    def __init__(self, texts: list[list[bytes]]):
        pad = b"\n" * MAX_CONTEXT
        rows = [pad + b" ".join([*words, b"\n"]) for words in texts]
        self.data = np.frombuffer(b"".join(rows), np.uint8)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        self.starts = np.cumsum(sizes) - sizes
        self.n_words = np.fromiter(map(len, texts), np.int64, len(texts))

    def words(self) -> pa.Array:
        """All words in order, each with its blank."""
        mark = (self.data == _BLANK) | (self.data == _END)
        begins = np.flatnonzero(mark[:-1] & ~mark[1:]) + 1
        ends = np.flatnonzero(self.data == _BLANK) + 1
        every = slices(self.data, np.concatenate([[0], np.stack([begins, ends], 1).ravel()]),
                       pa.string())
        return every.take(pa.array(np.arange(1, len(every), 2)))


def _lines(texts: pa.Array) -> Iterator[Lines]:
    """The texts of a batch in order, in runs of about _PIECE bytes."""
    words, size = [], 0
    for text in texts:
        raw = (text.as_py() or "").encode().lower()
        words.append(raw.split())
        size += len(raw)
        if size >= _PIECE:
            yield Lines(words)
            words, size = [], 0
    if words:
        yield Lines(words)


def _grams(lines: Lines) -> np.ndarray:
    """Every byte of the texts with the MAX_CONTEXT bytes before it, as one number each."""
    n = len(lines.data) - MAX_CONTEXT
    codes = np.zeros(n, np.uint64)
    for place in range(MAX_CONTEXT + 1):
        codes = codes << np.uint64(8) | lines.data[place:place + n]
    own = np.ones(n, bool)  # a text's leading marks are context only
    later = lines.starts[1:, None] - MAX_CONTEXT + np.arange(MAX_CONTEXT)
    own[later.ravel()] = False
    return codes[own]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([part[1] for part in parts])).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of bytes in context, summed up over a task as far as memory allows."""
    def rows(words: pa.Array | None, grams: np.ndarray | None, n: pa.Array) -> pa.RecordBatch:
        size = len(n)
        return pa.RecordBatch.from_arrays([
            pa.nulls(size, pa.string()) if words is None else words,
            pa.nulls(size, pa.int64()) if grams is None else pa.array(grams.astype(np.int64)), n],
            ["word", "gram", "n"])

    grams: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        counted = []
        for lines in _lines(batch.column(0)):
            found = lines.words().value_counts()
            counted.append(pa.table([found.field("values"), found.field("counts")], ["word", "n"]))
            grams.append(np.unique(_grams(lines), return_counts=True))
            if sum(len(part[0]) for part in grams) > _PIECE:
                grams = [_merged(grams)]
                if len(grams[0][0]) > _PIECE // 2:
                    yield rows(None, grams[0][0], pa.array(grams[0][1]))
                    grams = []
        if counted:
            total = pa.concat_tables(counted).group_by("word").aggregate([("n", "sum")])
            for part in total.to_batches():
                yield rows(pc.ascii_rtrim(part["word"], " "), None, part["n_sum"])
    if grams:
        codes, n = _merged(grams)
        yield rows(None, codes, pa.array(n))


@dataclasses.dataclass
class Tree:
    """The most frequent contexts. A context's number is its length and then its bytes, the nearest
    one lowest; a step's number has the next byte below that. Both are in order.
    """

    first: np.ndarray  # log10 probability of each byte without context
    contexts: np.ndarray
    backs: np.ndarray  # what a context adds for bytes that never followed it
    goes_on: np.ndarray  # whether a longer context is in the table only; first without context
    steps: np.ndarray
    adds: np.ndarray  # what a context adds for a byte that followed it
    owners: np.ndarray  # the place of the step's context

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each gram's last byte, and whether the table may add to it."""
        scores = self.first[grams & 0xFF]
        more = np.full(len(grams), self.goes_on[0])
        left = np.arange(len(grams))
        for length in range(1, MAX_CONTEXT + 1):
            if not len(self.steps):
                break
            number = grams[left] & ((1 << 8 * (length + 1)) - 1) | length << 56
            place = np.minimum(np.searchsorted(self.steps, number), len(self.steps) - 1)
            followed = self.steps[place] == number
            owner, add = self.owners[place], self.adds[place]
            new = np.flatnonzero(~followed)
            context = number[new] >> 8
            place = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
            owner[new], add[new] = place, self.backs[place]
            followed[new] = self.contexts[place] == context
            left = left[followed]
            scores[left] += add[followed]
            more[left] = self.goes_on[1:][owner[followed]]
        return scores, more

    def score(self, lines: Lines) -> tuple[np.ndarray, pa.Array]:
        """The log10 probability of each text without the bytes that the table may add to, and
        these: their grams with the number of times and the score so far."""
        grams, place = np.unique(_grams(lines).astype(np.int64), return_inverse=True)
        scores, more = self.look_up(grams)
        starts = lines.starts - MAX_CONTEXT * np.arange(len(lines.starts))
        totals = np.add.reduceat(np.where(more, 0, scores)[place], starts)
        open_places = np.flatnonzero(more[place])
        text = np.searchsorted(starts, open_places, "right") - 1
        pairs, n = np.unique(text * len(grams) + place[open_places], return_counts=True)
        text, gram = np.divmod(pairs, len(grams))
        ends = np.searchsorted(text, np.arange(len(starts) + 1)).astype(np.int32)
        rest = pa.StructArray.from_arrays(
            [pa.array(grams[gram]), pa.array(n), pa.array(scores[gram])], fields=list(_REST))
        return totals, pa.ListArray.from_arrays(pa.array(ends), rest)


_REST = pa.struct([("gram", pa.int64()), ("n", pa.int64()), ("score", pa.float64())])


def _number(length: Column, gram: Column) -> Column:
    """The number of a gram's last ``length`` bytes of context and the byte behind them."""
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (length + 1) * 8) - 1
    return gram.bitwiseAND(mask).bitwiseOR(F.call_function("shiftleft", length.cast("long"), F.lit(56)))


def _steps(grams: DataFrame, n_positions: int) -> tuple[np.ndarray, DataFrame]:
    """The scores without context, and the steps of all kept contexts.

    ``grams`` has the bytes with MAX_CONTEXT bytes before them and their counts. Steps have their
    number, what they and their context's back add, and how often the context and the one a byte
    shorter were seen.
    """
    levels = []
    for length in range(MAX_CONTEXT, -1, -1):  # each length sums up what the longer one has left
        gram = F.col("gram").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1))
        grams = landed(grams.groupBy(gram.alias("gram")).agg(F.sum("n").alias("n")), "grams")
        levels.append(grams)
    seen = np.zeros(_SYMBOLS)
    for row in levels.pop().collect():
        seen[row.gram] = row.n
    first = (seen + 0.5) / (n_positions + 0.5 * _SYMBOLS)
    shorter = grams.sparkSession.createDataFrame(
        [(i, float(p), n_positions) for i, p in enumerate(first)], "above long, p_above double, n_above long")
    found = []
    same = Window.partitionBy("context")
    for length in range(1, MAX_CONTEXT + 1):
        share = F.col("n") / F.col("total")
        level = landed(
            levels.pop().withColumn("context", F.shiftright("gram", 8))
            .withColumn("total", F.sum("n").over(same)).where(F.col("total") >= MIN_COUNT)
            .withColumn("above", F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1)))
            .join(shorter, "above")
            .withColumn("p", (F.col("n") + PRIOR * F.col("p_above")) / (F.col("total") + PRIOR))
            .withColumn("gain", F.sum(share * F.log(share / F.col("p_above"))).over(same))
            .select(F.lit(length).alias("length"), "gram", "total", "n_above", "p", "p_above", "gain"),
            "level")
        shorter = level.select(F.col("gram").alias("above"), F.col("p").alias("p_above"),
                               F.col("total").alias("n_above"))
        found.append(level)
    every = found[0]
    for level in found[1:]:
        every = every.unionByName(level)
    every = every.withColumn("number", _number(F.col("length"), F.col("gram"))).withColumn(
        "context", F.shiftright("number", 8))
    kept = (every.where(F.col("gain") >= MIN_DIVERGENCE).select("length", "context").distinct()
            .select("context", F.explode(F.sequence(F.lit(1), "length")).alias("length"))
            .select(F.shiftright(_number(F.col("length"), F.shiftleft("context", 8)), 8)
                    .alias("context")).distinct())
    steps = every.join(kept, "context", "left_semi").select(
        "number", F.log10(F.col("p") / F.col("p_above")).alias("add"),
        F.log10(PRIOR / (F.col("total") + PRIOR)).alias("back"), "total", "n_above")
    return np.log10(first), landed(steps, "steps")


def _hot_tree(first: np.ndarray, steps: DataFrame) -> tuple[Tree, DataFrame | None]:
    """The tree for the tasks, and the steps that it has no room for."""
    sizes = (steps.groupBy(F.floor(F.log2("total") * 8).alias("size"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("total").alias("least")).collect())
    room, least = HOT_STEPS, None
    for row in sorted(sizes, key=lambda row: -row.size):
        room -= row.n
        if room < 0:
            break
        least = row.least
    # A context is seen at least as often as any longer one, so none is hot without its shorter ones.
    hot = F.lit(False) if least is None else F.col("total") >= least
    rows = steps.where(hot).select("number", F.col("add").cast("float"), F.col("back").cast("float"))
    number, add, back = (column.to_numpy() for column in rows.toArrow().columns)
    order = np.argsort(number)
    number, add = number[order], add[order]
    new = np.diff(number >> 8, prepend=-1) != 0
    begins, owners = np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - np.int32(1)
    contexts, backs = number[begins] >> 8, back[order[begins]]
    del rows, order, back, new  # the driver holds no more than the tree
    goes_on = np.zeros(len(contexts) + 1, bool)
    cold = steps.where(~hot) if room < 0 else None
    if cold is not None:
        above_hot = F.lit(False) if least is None else F.col("n_above") >= least
        length = F.shiftright("number", 56).cast("int")
        edge = (cold.where(above_hot & (length > 1))
                .select(F.shiftright(_number(length - 1, F.shiftleft(F.shiftright("number", 8), 8)), 8)
                        .alias("context")).distinct().toArrow()["context"].to_numpy())
        goes_on[1 + np.searchsorted(contexts, edge)] = True
        goes_on[0] = not cold.where(length == 1).isEmpty()
    return Tree(first, contexts, backs, goes_on, number, add, owners), cold


@dataclasses.dataclass
class Model:
    tree: Tree
    rare_steps: DataFrame | None  # those that are not in the tree
    words: DataFrame  # word, n: the tokens of all training texts but the end marks
    n_tokens: int
    n_different: int
    n_texts: int


def fit(texts: DataFrame, text_col: str = "text") -> Model:
    """A model of all rows of ``texts``; missing texts are empty. Any table may be empty."""
    counted = landed(texts.select(text_col).mapInArrow(_count, "word string, gram long, n long")
                     .groupBy("word", "gram").agg(F.sum("n").alias("n")), "counts")
    words = counted.where(F.col("word").isNotNull()).select("word", "n")
    n_words, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    grams = counted.where(F.col("gram").isNotNull())
    n_positions, ends = grams.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("gram").bitwiseAND(0xFF) == _END, F.col("n"))), F.lit(0))).first()
    tree, rare_steps = _hot_tree(*_steps(grams.select("gram", "n"), n_positions))
    return Model(tree, rare_steps, words, n_words + ends, different + (ends > 0), ends)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with the scores of each text in place of the text and of columns of their names.

    n_tokens counts the words and the end; n_known those of them that the training texts have;
    base_score is the log10 probability by token frequencies alone, with half a count added to every
    token and to one unknown token; score is the model's. Missing texts are empty.
    """
    hot = model.words.where(F.col("n") * HOT_WORDS >= model.n_tokens).select(
        F.concat("word", F.lit(" ")).alias("word"), "n").toArrow().combine_chunks()
    hot_words = pa.concat_arrays([pa.array([], pa.string()), *hot["word"].cast(pa.string()).chunks])
    hot_logs = np.log10(np.append(hot["n"].to_numpy(), 1) + 0.5)
    tree = model.tree
    kind = pa.struct([("n_words", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                      ("score", pa.float64()), ("rare", pa.list_(pa.string())),
                      ("rest", pa.list_(_REST))])

    def parts_of(lines: Lines) -> pa.Array:
        words, size = lines.words(), len(lines.n_words)
        place = pc.index_in(words, hot_words).fill_null(-1).to_numpy()
        here = place >= 0  # else the word's count comes by a join
        whose = np.repeat(np.arange(size), lines.n_words)
        ends = np.concatenate([[0], np.cumsum(np.bincount(whose, ~here, size))]).astype(np.int32)
        scores, rest = tree.score(lines)
        return pa.StructArray.from_arrays(
            [pa.array(lines.n_words), pa.array(np.bincount(whose, here, size).astype(np.int64)),
             pa.array(np.bincount(whose, hot_logs[place] * here, size)), pa.array(scores),
             pa.ListArray.from_arrays(pa.array(ends), pc.ascii_rtrim(words.filter(pa.array(~here)), " "),
                                      type=kind.field("rare").type), rest], fields=list(kind))

    @F.arrow_udf("struct<n_words: long, n_known: long, base: double, score: double, "
                 "rare: array<string>, rest: array<struct<gram: long, n: long, score: double>>>")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([pa.array([], kind), *map(parts_of, _lines(texts))])

    # Texts go no further than here; the landed row number ties a row to its rare words.
    rest = [F.col(f"`{name}`") for name in docs.columns if name != text_col]
    rows = landed(docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("doc"),
                              parts(F.col(text_col)).alias("part"))
                  .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (rows.select("row", F.explode("part.rare").alias("word"))
            .join(model.words, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base"),
                 F.count("n").alias("n_known")))
    rows = rows.join(rare, "row", "left")
    total = F.col("part.score")
    if model.rare_steps is not None:
        rows = rows.join(_rest_scores(rows, model.rare_steps), "row", "left")
        total += F.coalesce("rest_score", F.lit(0.0))
    n_tokens = F.col("part.n_words") + 1
    known = F.col("part.n_known") + F.coalesce("n_known", F.lit(0)) + int(model.n_texts > 0)
    base = (F.col("part.base") + F.coalesce("base", F.lit(0.0)) + float(np.log10(model.n_texts + 0.5))
            - n_tokens * float(np.log10(model.n_tokens + 0.5 * (model.n_different + 1))))
    results = F.struct(n_tokens.alias("n_tokens"), known.alias("n_known"), base.alias("base_score"),
                       total.alias("score"))
    kept = [F.col(f"doc.`{name}`") for name in docs.columns
            if name not in (text_col, "n_tokens", "n_known", "base_score", "score")]
    return rows.select(*kept, results.alias("_")).select(
        *(F.col(f"`{name}`") for name in docs.columns
          if name not in (text_col, "n_tokens", "n_known", "base_score", "score")), "_.*")


def _rest_scores(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """(row, rest_score): the scores of the bytes that the tree in the tasks has left open."""
    rest = rows.select("row", F.explode("part.rest").alias("_")).select("row", "_.*")
    number = _number(F.col("length"), F.col("gram"))
    # Contexts have negative numbers here. Every kept context adds its back, and a step the difference.
    asked = (rest.select("gram").distinct()
             .select("gram", F.explode(F.sequence(F.lit(1), F.lit(MAX_CONTEXT))).alias("length"))
             .select("gram", F.explode(F.array(number, -F.shiftright(number, 8))).alias("number")))
    values = steps.select("number", (F.col("add") - F.col("back")).alias("value")).unionByName(
        steps.select((-F.shiftright("number", 8)).alias("number"), F.col("back").alias("value")).distinct())
    added = asked.join(values, "number").groupBy("gram").agg(F.sum("value").alias("value"))
    return (rest.join(added, "gram", "left").groupBy("row").agg(
        F.sum(F.col("n") * (F.col("score") + F.coalesce("value", F.lit(0.0)))).alias("rest_score")))


def learnable(id_col: Column) -> Column:
    """Whether a document may teach; the rest, a fifth, is held out to measure the model."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 != 1
