"""Token statistics of a corpus from one exact histogram of document lengths.

Documents are encoded and counted by length. Sums over all lengths from the longest down then tell,
for every context limit at once, how many documents are longer, how many tokens a cut at that limit
keeps, and which share of documents fits (the quantile). No document is looked at again.

The histogram holds one row per distinct length, far fewer than there are documents. Its suffix
sums run in two levels: within ranges of ``RANGE`` lengths in parallel, and over the totals of the
ranges, of which there are only as many as the longest document has multiples of ``RANGE`` tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1024


def length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """(n_tokens, n_docs) of all documents; missing texts count as documents of no tokens."""
    return (docs.select(F.coalesce(n_tokens, F.lit(0)).cast("long").alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """The totals for a context limit of every length that occurs.

    Columns: n_tokens (the length, read as limit), n_docs (documents of just that length),
    docs_over (longer documents), tokens_within (tokens left when every document is cut at the
    limit), tokens_cut (tokens lost by that), share_within (share of documents that fit whole: the
    smallest n_tokens with share_within >= q is the q-quantile). The row of the longest document
    therefore has all tokens in tokens_within. An empty histogram gives no rows.
    """
    part = F.floor(F.col("n_tokens") / RANGE)
    rows = histogram.select("n_tokens", "n_docs", part.alias("part"),
                            (F.col("n_tokens") * F.col("n_docs")).alias("tokens"))
    totals = rows.groupBy("part").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
    later = Window.orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.col("part").desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = totals.select(
        "part", F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_later"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("tokens_later"),
        F.sum("docs").over(every).alias("all_docs"), F.sum("tokens").over(every).alias("all_tokens"))
    longer = (Window.partitionBy("part").orderBy(F.col("n_tokens").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = rows.join(ranges, "part").select(
        "n_tokens", "n_docs", "all_docs", "all_tokens",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_later")).alias("docs_over"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_later"))
        .alias("tokens_over"))
    cut = F.col("tokens_over") - F.col("docs_over") * F.col("n_tokens")
    return sums.select("n_tokens", "n_docs", "docs_over", (F.col("all_tokens") - cut)
                       .alias("tokens_within"), cut.alias("tokens_cut"),
                       (1 - F.col("docs_over") / F.col("all_docs")).alias("share_within"))
