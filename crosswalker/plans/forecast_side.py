"""Forecast side: from price targets and recommendations to the analyst panel.

The panel has one row per ticker, broker code (estimid), analyst name, analyst id (amaskcd), year,
security id (permno) and accounting firm key (gvkey):

    price_targets ───▶ feed years ─┐
                                   ├─▶ reconciled_forecasts ─▶ ticker_year_links ─▶ permno_year_links
    recommendations ─▶ feed years ─┘       (price-target spelling wins)               ─▶ forecast_panel

Inputs are expected as read by ``crosswalker.sources.tables.read_table``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from crosswalker.operators.dedupe import first_by
from crosswalker.operators.intervals import link_by_year

FEED_KEYS = ["ticker", "amaskcd", "estimid", "year"]
# Security-to-firm link types that identify a usable link.
VALID_LINK_TYPES = ("LU", "LC", "LD", "LF", "LN", "LO", "LS", "LX")
# Roster entry that stands for a broker's research department rather than an analyst.
RESEARCH_DEPARTMENT = "RESEARCH DEPARTMEN"
PANEL_COLUMNS = ["ticker", "estimid", "analyst", "amaskcd", "year", "permno", "gvkey"]
FEEDS = {"price_targets": "alysnam", "recommendations": "analyst"}


def us_firms(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("usfirm") == 1)


def feed_rows(feed: DataFrame, name_col: str) -> DataFrame:
    """(ticker, estimid, amaskcd, analyst, year) of every row of one feed."""
    return feed.select("ticker", "estimid", "amaskcd", F.col(name_col).alias("analyst"),
                       F.year("anndats").alias("year"))


def feed_years(feed: DataFrame, name_col: str) -> DataFrame:
    """Distinct (ticker, estimid, amaskcd, analyst, year) of one feed; NULLs equal each other."""
    return feed_rows(feed, name_col).distinct()


def both_feed_years(price_targets: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Both feeds' distinct rows, labelled by feed."""
    pt = feed_years(price_targets, "alysnam").withColumn("feed", F.lit("price_targets"))
    rec = feed_years(recommendations, "analyst").withColumn("feed", F.lit("recommendations"))
    cols = ["feed", "ticker", "estimid", "amaskcd", "analyst", "year"]
    return pt.select(cols).unionByName(rec.select(cols))


def reconcile(pt_years: DataFrame, rec_years: DataFrame) -> DataFrame:
    """Merge the two feeds on (ticker, amaskcd, estimid, year), NULL equal to NULL.

    A key present in the price-target feed keeps only the price-target names; a key present only
    in recommendations keeps the recommendation names. Expressed as one grouped pass over the union
    of both feeds instead of a full outer join: per key, rows of the preferred feed survive.
    """
    tagged = (pt_years.select(*FEED_KEYS, "analyst", F.lit(1).alias("_pt"))
              .unionByName(rec_years.select(*FEED_KEYS, "analyst", F.lit(0).alias("_pt"))))
    per_name = tagged.groupBy(*FEED_KEYS, "analyst").agg(F.max("_pt").alias("_pt"))
    key_has_pt = F.max("_pt").over(Window.partitionBy(*FEED_KEYS))
    kept = per_name.withColumn("_key_pt", key_has_pt).where(F.col("_pt") == F.col("_key_pt"))
    return (kept.where(F.col("analyst").isNotNull())
            .select("ticker", "estimid", "analyst", "amaskcd", "year"))


def reconciled_forecasts(price_targets: DataFrame, recommendations: DataFrame) -> DataFrame:
    return reconcile(feed_years(price_targets, "alysnam"), feed_years(recommendations, "analyst"))


def ticker_year_links(reconciled: DataFrame, ticker_links: DataFrame) -> DataFrame:
    """Each distinct (ticker, year) with every permno valid that year; NULL permno if none."""
    pairs = reconciled.select("ticker", "year").distinct()
    links = ticker_links.select("ticker", "permno", "sdate", "edate")
    return link_by_year(pairs, links, [("ticker", "ticker")], "year", "sdate", "edate",
                        ["permno"], how="left").distinct()


def usable_security_links(security_links: DataFrame) -> DataFrame:
    return (security_links
            .where(F.col("linktype").isin(list(VALID_LINK_TYPES)) & F.col("gvkey").isNotNull())
            .select("lpermno", "gvkey", "linkdt", "linkenddt"))


def permno_year_links(ticker_years: DataFrame, security_links: DataFrame) -> DataFrame:
    """Each distinct (permno, year) with every gvkey of a usable link valid that year."""
    pairs = ticker_years.where(F.col("permno").isNotNull()).select("permno", "year").distinct()
    return link_by_year(pairs, usable_security_links(security_links), [("permno", "lpermno")],
                        "year", "linkdt", "linkenddt", ["gvkey"], how="left").distinct()


def link_panel(reconciled: DataFrame, ticker_links: DataFrame,
               security_links: DataFrame) -> DataFrame:
    """Attach permno and every applicable gvkey; rows with any NULL column drop.

    The dated link tables are dimension-sized; both joins are equi-joins on the link key with the
    year test as a residual, which adaptive execution turns into broadcast joins when the link
    side is measured small, and sort-merge joins otherwise.
    """
    with_permno = link_by_year(reconciled, ticker_links.select("ticker", "permno", "sdate", "edate"),
                               [("ticker", "ticker")], "year", "sdate", "edate", ["permno"])
    with_gvkey = link_by_year(with_permno, usable_security_links(security_links),
                              [("permno", "lpermno")], "year", "linkdt", "linkenddt", ["gvkey"])
    return with_gvkey.select(PANEL_COLUMNS).dropna().distinct()


def forecast_analysts(unfiltered_panel: DataFrame) -> DataFrame:
    """One name per amaskcd: its first row by ticker, permno, gvkey, estimid, analyst."""
    chosen = first_by(unfiltered_panel, ["amaskcd"],
                      ["ticker", "permno", "gvkey", "estimid", "analyst"], ["amaskcd", "analyst"])
    return chosen.where(F.col("analyst") != RESEARCH_DEPARTMENT)


def forecast_brokers(unfiltered_panel: DataFrame) -> DataFrame:
    return unfiltered_panel.select("estimid").distinct()


def name_conflicts(pt_years: DataFrame, rec_years: DataFrame) -> DataFrame:
    """Keys in both feeds whose names differ; the reconciled panel keeps the price-target one."""
    p, r = pt_years.alias("p"), rec_years.alias("r")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"r.{k}")) for k in FEED_KEYS]
    pairs = p.join(r, cond).where(F.col("p.analyst").isNotNull() & F.col("r.analyst").isNotNull()
                                  & (F.col("p.analyst") != F.col("r.analyst")))
    return pairs.select(*[F.col(f"p.{k}").alias(k) for k in ["ticker", "estimid", "amaskcd", "year"]],
                        F.col("p.analyst").alias("pt_analyst"),
                        F.col("r.analyst").alias("rec_analyst")).distinct()


class ForecastSide:
    """All forecast-side stages over one set of inputs, built on first use."""

    def __init__(self, t: dict[str, DataFrame], us_only: bool = False, materialize: bool = False):
        """``materialize`` writes the unfiltered panel once when first used (see CallSide)."""
        self.t = t
        self.us_only = us_only
        self.materialize = materialize

    def _feed(self, name: str) -> DataFrame:
        feed = self.t[name]
        return us_firms(feed) if self.us_only else feed

    @cached_property
    def pt_years(self) -> DataFrame:
        return feed_years(self._feed("price_targets"), "alysnam")

    @cached_property
    def rec_years(self) -> DataFrame:
        return feed_years(self._feed("recommendations"), "analyst")

    @cached_property
    def reconciled(self) -> DataFrame:
        # The grouped reconciliation de-duplicates, so it reads the feeds without a distinct.
        return reconcile(feed_rows(self._feed("price_targets"), "alysnam"),
                         feed_rows(self._feed("recommendations"), "analyst"))

    @cached_property
    def ticker_years(self) -> DataFrame:
        return ticker_year_links(self.reconciled, self.t["ticker_links"])

    @cached_property
    def permno_years(self) -> DataFrame:
        return permno_year_links(self.ticker_years, self.t["security_links"])

    @cached_property
    def unfiltered_panel(self) -> DataFrame:
        panel = link_panel(self.reconciled, self.t["ticker_links"], self.t["security_links"])
        return panel.checkpoint() if self.materialize else panel

    @cached_property
    def panel(self) -> DataFrame:
        return self.unfiltered_panel.where(F.col("analyst") != RESEARCH_DEPARTMENT)

    @cached_property
    def analysts(self) -> DataFrame:
        return forecast_analysts(self.unfiltered_panel)

    @cached_property
    def brokers(self) -> DataFrame:
        return forecast_brokers(self.unfiltered_panel)
