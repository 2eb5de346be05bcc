"""Fast estimates for monitoring very large panels.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which merge map-side and
never hold a full set of values; quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``), which return actual observed values. Frequent surnames are counted with a
grouped count: the number of distinct surnames is small, and partial aggregation keeps the
shuffle to one row per surname and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalker.functions.names import add_roster_keys
from crosswalker.plans.call_side import question_rows

# Relative standard deviation of the distinct-count sketches; 1% keeps estimates well inside a
# 5% error bound.
DISTINCT_RSD = 0.01
# Sketches that are saved and merged hold 2^14 counters: a standard error of 0.8%.
SKETCH_SIZE = 14
# Rank accuracy of the quantile summaries (error about 1 / accuracy of the row count).
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TOP_SURNAMES = 20


def approx_brokers_per_year(call_panel: DataFrame, forecast_panel: DataFrame,
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    call = call_panel.select("year", F.col("companyofperson").alias("broker"), F.lit("c").alias("side"))
    fc = forecast_panel.select("year", F.col("estimid").alias("broker"), F.lit("f").alias("side"))
    est = call.unionByName(fc).groupBy("year").agg(
        F.approx_count_distinct(F.when(F.col("side") == "f", F.col("broker")), rsd).alias("_f"),
        F.approx_count_distinct(F.when(F.col("side") == "c", F.col("broker")), rsd).alias("_c"),
        F.max((F.col("side") == "f").cast("int")).alias("_has_f"),
        F.max((F.col("side") == "c").cast("int")).alias("_has_c"))
    return est.select("year",
                      F.when(F.col("_has_f") == 1, F.col("_f").cast("double")).alias("forecast_est"),
                      F.when(F.col("_has_c") == 1, F.col("_c").cast("double")).alias("call_est"))


def coverage_sketches(call_panel: DataFrame, forecast_panel: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(side, year, brokers, analysts): a sketch of who is in each panel in each year, a few KB apiece."""
    call = call_panel.select(F.lit("call").alias("side"), "year", F.col("companyofperson").alias("broker"),
                             F.col("transcriptpersonid").alias("analyst"))
    forecast = forecast_panel.select(F.lit("forecast").alias("side"), "year", F.col("estimid").alias("broker"),
                                     F.col("amaskcd").alias("analyst"))
    return (call.unionByName(forecast).where(F.col("year").isNotNull()).groupBy("side", "year")
            .agg(F.hll_sketch_agg("broker", size).alias("brokers"),
                 F.hll_sketch_agg("analyst", size).alias("analysts")))


def coverage_over_periods(sketches: DataFrame) -> DataFrame:
    """Different brokers and analysts of both sides over every period of years, from saved sketches.

    The sketches of a period's years are merged, so whoever is present in several years counts once. The
    years are collected; there are no more than the calendar has. A side without rows in a period has 0.
    """
    years = sorted(row.year for row in sketches.select("year").distinct().collect())
    present = F.array(*map(F.lit, years)).cast("array<int>")
    periods = (sketches.withColumn("first_year", F.explode(F.filter(present, lambda y: y <= F.col("year"))))
               .withColumn("last_year", F.explode(F.filter(present, lambda y: y >= F.col("year")))))

    def estimate(side: str, who: str):
        merged = F.hll_union_agg(F.when(F.col("side") == side, F.col(who)))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias(f"{side}_{who}")

    return periods.groupBy("first_year", "last_year").agg(
        *[estimate(side, who) for side in ("call", "forecast") for who in ("brokers", "analysts")])


def approx_distinct_speakers_per_firm(speaker_links: DataFrame,
                                      rsd: float = DISTINCT_RSD) -> DataFrame:
    return speaker_links.groupBy("gvkey").agg(
        F.approx_count_distinct("transcriptpersonid", rsd).cast("double").alias("n_est"))


def questions_per_call(components: DataFrame, linked_events: DataFrame) -> DataFrame:
    """Per transcript of the linked events, the number of distinct analyst questions (0 if none)."""
    calls = linked_events.select("transcriptid").distinct()
    asked = (question_rows(components).groupBy("transcriptid")
             .agg(F.count_distinct("transcriptcomponentid").alias("q")))
    return calls.join(asked, "transcriptid", "left").select(
        "transcriptid", F.coalesce("q", F.lit(0)).alias("q"))


def approx_questions_per_call_quantiles(components: DataFrame, linked_events: DataFrame,
                                        probs=QUANTILES,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = questions_per_call(components, linked_events)
    est = q.agg(F.percentile_approx("q", list(probs), accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("v"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").cast("double").alias("v"))


def top_roster_surnames(price_targets: DataFrame, top: int = TOP_SURNAMES) -> DataFrame:
    """The most frequent first roster surnames over all price-target rows, ranked."""
    keyed = add_roster_keys(price_targets.select("alysnam"), "alysnam")
    counts = (keyed.where(F.col("lname1").isNotNull())
              .groupBy("lname1").agg(F.count(F.lit(1)).cast("double").alias("est_rows")))
    best = counts.orderBy(F.desc("est_rows"), "lname1").limit(top)
    # The ranking window runs over the ``top`` rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("est_rows"), "lname1"))
    return best.select(rank.cast("int").alias("rank"), "lname1", "est_rows")
