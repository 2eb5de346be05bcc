"""One function per result: (spark, input_folder) -> DataFrame, over whole tables.

Each function applies an operator of this subpackage and reduces its output to counts and digests
per document, conversation or vector, so that results can be stored and compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalker.llm import (byte_bpe, chat_format, chat_layouts, contamination, fill_in_middle,
                             line_dedup, nearest_vectors, repeated_passages, secret_scan, simhash,
                             spelling_variants, suffix_tree_lm, token_counts, toxicity)
from crosswalker.sources.scratch import landed

# Near-duplicates: words per shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 4
MAX_BITS = 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _hash(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit, from one length histogram."""
    docs = _table(spark, folder, "documents")
    count = byte_bpe.token_count(byte_bpe.rank_file_bytes())
    # Written, as its sums read it several times and every text is to be encoded once.
    histogram = landed(token_counts.length_histogram(docs, count(docs["text"])), "token_lengths")
    return token_counts.context_limits(histogram)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.rank_file_bytes()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (docs.select("doc_id", byte_bpe.token_ids(ranks)("text").alias("ids"))
            .withColumn("decoded", byte_bpe.decoded_bytes(ranks)("ids"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    _hash(F.col("ids")).alias("ids_sha256"),
                    _hash(F.col("decoded")).alias("decoded_sha256")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, _table(spark, folder, "benchmark"))
    n_hit = contamination.hit_words(F.col("passages"))
    return found.select("doc_id", "passages.n_words", n_hit.alias("n_hit"),
                        F.size("passages.item_ids").cast("long").alias("n_items"),
                        _hash(F.array_join("passages.item_ids", ",")).alias("items_sha256"),
                        (F.size("passages.spans") > 0).alias("contaminated"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs, counts=True).select(
        "doc_id", "n_lines", "n_dropped", _hash(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out to measure it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    teaches = toxicity.learnable(F.col("doc_id"))
    model = toxicity.fit(docs, labels.where(teaches))
    score = toxicity.toxicity(model)("text")["score"]
    return (docs.select("doc_id", (~teaches).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    docs = _table(spark, folder, "documents")
    return simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its training text.

    ``conversations`` has one row per turn: conv_id, turn, role and text. Turns come in order of
    their number, missing numbers first; turns with the same number in order of role and text.
    """
    records = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    made = (chat_layouts.canonical_turns(records)
            .select("conv_id", chat_format.formatted(F.col("canonical")).alias("made"))
            .withColumn("back", chat_format.read_back(F.col("made"))))
    turns = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (made.withColumn("learned", F.array_join("back.learned", ""))
            .select("conv_id", F.size("back.turns").cast("long").alias("n_turns"),
                    _hash(F.array_join(turns, "")).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    _hash(F.col("learned")).alias("loss_sha256"),
                    F.char_length("made.text").cast("long").alias("formatted_chars")))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's tokens are, by their frequencies and by the suffix tree."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    teaches = suffix_tree_lm.learnable(F.col("doc_id"))
    model = suffix_tree_lm.fit(docs.where(teaches))
    return suffix_tree_lm.score(docs, model).select(
        "doc_id", (~teaches).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For one in fifty vectors, the five others with the highest inner product."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), nearest_vectors.scaled(F.col("embedding"), 256).alias("point"))
    return nearest_vectors.top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings that occur earlier in the corpus."""
    found = repeated_passages.drop_repeats(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        _hash(F.col("kept")).alias("kept_sha256"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and digests of that and of the way back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    made = fill_in_middle.fill_in_middle(docs)
    back = fill_in_middle.restored(F.col("fim.output"), F.col("fim.form"))
    return made.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       _hash(F.col("fim.output")).alias("output_sha256"), _hash(back).alias("restored_sha256"))


def word_variants(words: DataFrame) -> DataFrame:
    """The spelling variants among all words, from one row per occurrence in the column ``word``."""
    return spelling_variants.spelling_variants(spelling_variants.vocabulary(words))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens, as kind:start:end."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_scan.secret_spans("text").alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), _hash(joined(by_form)).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
