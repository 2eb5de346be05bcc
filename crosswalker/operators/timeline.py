"""Results after every one of a series of deliveries, computed for all of them at once.

Deliveries are numbered from 1. A row holds from delivery ``since`` up to, but not including, delivery
``until``; rows that still hold end at ``FOREVER``. Work then follows the number of changes, not the
number of deliveries times the rows that were there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalker.operators.dedupe import By, ranked

SPAN = ["since", "until"]
FOREVER = 2**31 - 1


def span_columns(df: DataFrame) -> list[str]:
    """The columns of the span, if the rows of ``df`` have one."""
    return [c for c in SPAN if c in df.columns]


def first_over_time(df: DataFrame, keys: list[str], order: list[By | str],
                    columns: list[str] | None = None) -> DataFrame:
    """``first_by`` for every delivery: the row first under ``order`` among those that hold then.

    Returns ``columns`` and the span for which the row is first. Rows are first reduced to one per key and
    span, so a key brings as many together as it has different spans, however many rows it has.
    """
    columns = columns or [c for c in df.columns if c not in SPAN]
    packed = ranked(df, order, [c for c in columns if c not in keys])
    spans = df.groupBy(*keys, *SPAN).agg(F.min(packed).alias("_first"))
    spans = spans.groupBy(*keys).agg(F.collect_list(F.struct(*SPAN, "_first")).alias("_spans"))
    times = spans.withColumn("_times", F.array_sort(F.array_distinct(F.concat("_spans.since", "_spans.until"))))

    def first_at(time):
        holding = F.filter("_spans", lambda s: (s["since"] <= time) & (time < s["until"]))
        return F.array_min(F.transform(holding, lambda s: s["_first"]))

    steps = F.transform("_times", lambda time, i: F.struct(
        time.alias("since"), F.get("_times", i + 1).alias("until"), first_at(time).alias("_first")))
    found = times.select(*keys, F.explode(steps).alias("_step")).where("_step._first IS NOT NULL")
    return found.select(*[F.col(c) if c in keys else F.col(f"_step._first.{c}").alias(c) for c in columns],
                        *[F.col(f"_step.{c}").alias(c) for c in SPAN])


def span_changes(df: DataFrame) -> DataFrame:
    """A row with ``change`` 1 at the delivery ``v`` that brings it, and one with -1 where it ends."""
    ends = [F.struct(F.col(at).alias("v"), F.lit(change).cast("long").alias("change"))
            for at, change in zip(SPAN, (1, -1))]
    return (df.withColumn("_end", F.explode(F.array(*ends))).where(F.col("_end.v") < FOREVER)
            .select(*[c for c in df.columns if c not in SPAN], "_end.*"))


def counts_over_time(changes: DataFrame, keys: list[str], last: int, out: str) -> DataFrame:
    """The sum of ``change`` so far, per ``keys`` and delivery ``v`` up to ``last``; zeros are left out."""
    steps = Window.partitionBy(*keys).orderBy("v")
    totals = changes.groupBy(*keys, "v").agg(F.sum("change").alias("change")).select(
        *keys, F.sum("change").over(steps).alias(out), "v", F.lead("v", 1, last + 1).over(steps).alias("_next"))
    return totals.where(F.col(out) != 0).select(*keys, out, F.explode(F.sequence("v", F.col("_next") - 1)).alias("v"))
