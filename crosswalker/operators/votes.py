"""Voting: every match is one vote for a (source, target) identifier pair.

Counting is a grouped aggregation with map-side partial counts. The winner per source is the
target with the most votes, ties going to the smallest target; ties are also reported, because a
choice resting only on the tie-break deserves review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalker.operators.dedupe import asc, desc, first_by


def count_votes(matches: DataFrame, source: str, target: str, out: str = "n_matches",
                extra_aggs: list | None = None) -> DataFrame:
    """Rows per (source, target)."""
    return matches.groupBy(source, target).agg(F.count(F.lit(1)).alias(out), *(extra_aggs or []))


def top_vote(votes: DataFrame, source: str, target: str, count: str = "n_matches",
             by: list[str] | None = None) -> DataFrame:
    """Per source, the target with the largest count; ties to the smallest target.

    With the columns ``by``, every value of these is a vote of its own.
    """
    return first_by(votes, [*(by or []), source], [desc(count), asc(target)])


def vote_ties(votes: DataFrame, source: str, target: str, count: str = "n_matches") -> DataFrame:
    """Sources whose largest count is shared by two or more targets.

    Columns: source, top_votes, tied (ascending array), chosen (smallest tied target).
    """
    # A source's votes (one row per target it voted for) are few, so a window over the source
    # finds its top count without a second pass over the votes.
    top = F.max(count).over(Window.partitionBy(source))
    at_top = votes.select("*", top.alias("top_votes")).where(F.col(count) == F.col("top_votes"))
    ties = (at_top.groupBy(source, "top_votes")
            .agg(F.sort_array(F.collect_list(target)).alias("tied"))
            .where(F.size("tied") >= 2))
    return ties.select(source, "top_votes", "tied", F.element_at("tied", 1).alias("chosen"))


def share_of_group(df: DataFrame, group: str | list[str], value: str, total: str, share: str) -> DataFrame:
    """Adds the group total of ``value`` and each row's share of it (0 to 1).

    Used on winners (one row per source), where a group holds the sources that chose one target;
    a window sum reads the rows once instead of joining them with their own totals.
    """
    totals = F.sum(value).over(Window.partitionBy(group))
    with_total = df.select("*", totals.alias(total))
    return with_total.withColumn(share, F.try_divide(F.col(value).cast("double"),
                                                     F.col(total).cast("double")))
