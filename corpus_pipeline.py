"""From raw documents to token ids: the stages that a training corpus goes through.

Each stage takes the documents that the one before has kept and returns a table with the same
columns; the last one returns token ids. ``run`` writes every stage's result to the shared folder
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalker.llm import byte_bpe, contamination, line_dedup, simhash, toxicity
from crosswalker.llm.jobs import MAX_BITS, SHINGLE_WORDS
from crosswalker.sources.scratch import landed


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples nearest to them don't mark as toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels)
    return docs.where(toxicity.toxicity(model)(F.col("text"))["score"] < toxicity.THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share. Character counts follow the text."""
    kept = line_dedup.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Of rows with the same id one stays. Rows without an id can't be told apart by it and all stay.
    """
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    first = landed(groups.where(F.col("id") == F.col("component")).groupBy(F.col("id").alias("doc_id"))
                   .agg(F.count(F.lit(1)).alias("n_rows")), "first_of_groups")
    # Nearly all ids stay, too many to broadcast in a large corpus; the plan is the same at every size.
    single = docs.join(first.where("n_rows = 1").hint("merge"), "doc_id", "left_semi")
    repeated = docs.join(first.where("n_rows > 1"), "doc_id", "left_semi")
    return (single.unionByName(repeated.dropDuplicates(["doc_id"]))
            .unionByName(docs.where(F.col("doc_id").isNull())))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.find_passages(docs, items, out_col="_passages")
    return found.where(F.size("_passages.spans") == 0).drop("_passages")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, packed as little-endian unsigned 32-bit integers, with their number."""
    ids = byte_bpe.token_ids(byte_bpe.rank_file_bytes())
    return (docs.select("doc_id", "lang", "source", ids(F.col("text")).alias("token_ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents that every stage keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
