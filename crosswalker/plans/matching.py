"""Matching the two panels and voting on identifiers.

    transcript_panel ─▶ + speaker name keys ─▶ transcript_match_input ─┐
                                                                        ├─▶ panel_matches
    forecast_panel ───▶ + roster name keys ──▶ forecast_match_input ───┘        │
                                                       broker_votes ◀───────────┤
        broker_crosswalk (every employer name) ◀── top vote + share             │
                                         analyst_crosswalk ◀── top vote ────────┘

A match is exact on (gvkey, year, surname), where the forecast side offers up to two surnames.

Panels whose rows hold for a span of deliveries (``operators.timeline``) are matched for all deliveries at
once: ``pick`` is then ``first_over_time``, and a pair holds while both of its rows do.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalker.functions.names import PARSE_ERROR, add_roster_keys, add_speaker_keys
from crosswalker.operators.dedupe import asc, first_by
from crosswalker.operators.match import match_any_key
from crosswalker.operators.similarity import one_edit_pairs
from crosswalker.operators.timeline import span_columns
from crosswalker.operators.votes import count_votes, share_of_group, top_vote, vote_ties

CALL_INPUT_COLUMNS = ["transcriptpersonid", "proid", "companyofperson", "year", "gvkey",
                      "fname", "lname"]
FORECAST_INPUT_COLUMNS = ["ticker", "estimid", "amaskcd", "year", "permno", "gvkey", "analyst",
                          "lname1", "lname2"]
MATCH_COLUMNS = ["transcriptpersonid", "proid", "companyofperson", "year", "gvkey", "fname",
                 "lname", "ticker", "estimid", "amaskcd", "permno", "roster_lname1",
                 "roster_lname2", "analyst"]
MATCH_KEY = ["transcriptpersonid", "amaskcd", "companyofperson", "estimid", "gvkey", "year"]
CROSSWALK_COLUMNS = ["companyofperson", "estimid", "n_matches", "total_estimid", "pct_total"]
# Aliases carrying at most this share of their broker code's winning votes are dropped by the
# filtered broker crosswalk.
MIN_ALIAS_SHARE = 0.01


def speaker_name_keys(persons: DataFrame) -> DataFrame:
    """One row per distinct non-NULL speaker name, with its given-name and surname keys."""
    names = (persons.where(F.col("transcriptpersonname").isNotNull())
             .select("transcriptpersonname").distinct())
    return add_speaker_keys(names)


def roster_name_keys(price_targets: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One row per distinct non-NULL roster name across both feeds, with one or two surnames."""
    names = (price_targets.select(F.col("alysnam").alias("name"))
             .unionByName(recommendations.select(F.col("analyst").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return add_roster_keys(names, "name")


def with_speaker_keys(panel: DataFrame) -> DataFrame:
    """Panel rows with fname and lname; NULL names get NULL keys.

    Keys are computed per row: each is a handful of JVM regular expressions, cheaper than
    shuffling the panel to join a separate name table.
    """
    return add_speaker_keys(panel)


def with_roster_keys(panel: DataFrame) -> DataFrame:
    return add_roster_keys(panel)


def transcript_match_input(panel: DataFrame, pick=first_by) -> DataFrame:
    """One row per (speaker, employer, firm, year, surname), smallest proid first."""
    keyed = with_speaker_keys(panel).where(
        F.col("lname").isNotNull() & F.col("gvkey").isNotNull() & F.col("year").isNotNull())
    return pick(keyed, ["transcriptpersonid", "companyofperson", "gvkey", "year", "lname"],
                [asc("proid", nulls_last=True), "fname"], CALL_INPUT_COLUMNS)


def forecast_match_input(panel: DataFrame, pick=first_by) -> DataFrame:
    """One row per (analyst id, broker, firm, year, first surname), first by ticker, permno, name."""
    keyed = with_roster_keys(panel).where(
        F.col("lname1").isNotNull() & F.col("gvkey").isNotNull() & F.col("year").isNotNull())
    return pick(keyed, ["amaskcd", "estimid", "gvkey", "year", "lname1"],
                ["ticker", "permno", "analyst", "lname2"], FORECAST_INPUT_COLUMNS)


def matchable_calls(call_input: DataFrame) -> DataFrame:
    return call_input.where(F.col("lname") != PARSE_ERROR)


def candidate_pairs(call_input: DataFrame, forecast_input: DataFrame) -> DataFrame:
    """Every (call row, forecast row) pair with equal gvkey and year and a shared surname."""
    pairs = match_any_key(matchable_calls(call_input), forecast_input, ["gvkey", "year"], "lname",
                          ["lname1", "lname2"])
    columns = [*CALL_INPUT_COLUMNS, "r_ticker", "r_estimid", "r_amaskcd", "r_permno", "r_lname1", "r_lname2",
               "r_analyst"]
    if not span_columns(call_input):
        return pairs.select(columns)
    return pairs.select(*columns, F.greatest("since", "r_since").alias("since"),
                        F.least("until", "r_until").alias("until")).where("since < until")


def panel_matches(call_input: DataFrame, forecast_input: DataFrame, pick=first_by) -> DataFrame:
    """One row per (speaker, analyst, employer, broker, firm, year)."""
    pairs = candidate_pairs(call_input, forecast_input).select(
        *CALL_INPUT_COLUMNS,
        F.col("r_ticker").alias("ticker"), F.col("r_estimid").alias("estimid"),
        F.col("r_amaskcd").alias("amaskcd"), F.col("r_permno").alias("permno"),
        F.col("r_lname1").alias("roster_lname1"), F.col("r_lname2").alias("roster_lname2"),
        F.col("r_analyst").alias("analyst"), *span_columns(call_input))
    return pick(pairs, MATCH_KEY,
                ["ticker", "permno", "analyst", "lname", "roster_lname1", "roster_lname2",
                 "proid", "fname"], MATCH_COLUMNS)


def unmatched_calls(call_input: DataFrame, forecast_input: DataFrame) -> DataFrame:
    """Call rows without any forecast partner ('Error' surnames never have one)."""
    return match_any_key(call_input, forecast_input, ["gvkey", "year"], "lname",
                         ["lname1", "lname2"], how="left_anti")


def unmatched_forecasts(call_input: DataFrame, forecast_input: DataFrame) -> DataFrame:
    """Forecast rows without any call partner."""
    calls = matchable_calls(call_input).select(
        F.col("gvkey").alias("_g"), F.col("year").alias("_y"), F.col("lname").alias("_l")
    ).distinct()
    # Two equi anti-joins, one per surname slot, instead of one join with an OR condition.
    by_first = forecast_input.join(
        calls, (F.col("gvkey") == F.col("_g")) & (F.col("year") == F.col("_y"))
        & (F.col("lname1") == F.col("_l")), "left_anti")
    return by_first.join(
        calls, (F.col("gvkey") == F.col("_g")) & (F.col("year") == F.col("_y"))
        & (F.col("lname2") == F.col("_l")), "left_anti")


def near_surname_pairs(call_input: DataFrame, forecast_input: DataFrame) -> DataFrame:
    """Same-block (call row, forecast row) pairs, not matched exactly, whose surname is one edit
    from the first or second roster surname. Forecast columns are prefixed with ``r_``."""
    calls = call_input.where(F.col("lname") != PARSE_ERROR)
    found = one_edit_pairs(calls, forecast_input, ["gvkey", "year"], "lname", "lname1").unionByName(
        one_edit_pairs(calls, forecast_input, ["gvkey", "year"], "lname", "lname2")).distinct()
    return found.where((F.col("lname") != F.col("r_lname1"))
                       & (F.col("r_lname2").isNull() | (F.col("lname") != F.col("r_lname2"))))


def near_surname_matches(call_input: DataFrame, forecast_input: DataFrame) -> DataFrame:
    """Same-block pairs the exact rule misses whose surnames are one edit apart."""
    missed = near_surname_pairs(call_input, forecast_input)
    via = F.when(F.levenshtein("lname", "r_lname1") == 1, "lname1").otherwise("lname2")
    return missed.select("transcriptpersonid", "companyofperson",
                         F.col("r_amaskcd").alias("amaskcd"), F.col("r_estimid").alias("estimid"),
                         "gvkey", "year", "lname", F.col("r_lname1").alias("lname1"),
                         via.alias("matched_to"))


def broker_votes(matches: DataFrame) -> DataFrame:
    return count_votes(matches.where(F.col("companyofperson").isNotNull()),
                       "companyofperson", "estimid")


def broker_winners(votes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Winning estimid per name with the name's share of that code's winning votes."""
    winners = top_vote(votes, "companyofperson", "estimid", by=by)
    return share_of_group(winners, [*(by or []), "estimid"], "n_matches", "total_estimid", "pct_total")


def broker_crosswalk(votes: DataFrame, brokers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every employer name of ``brokers``, with its winning estimid or NULLs if it never matched.

    With the columns ``by``, which both sides have, there is one crosswalk for each of their values.
    """
    by = by or []
    shared = broker_winners(votes, by)
    return brokers.join(shared, [*by, "companyofperson"], "left").select(*by, *CROSSWALK_COLUMNS)


def min_share(crosswalk: DataFrame, threshold: float = MIN_ALIAS_SHARE) -> DataFrame:
    return crosswalk.where(F.col("pct_total") > threshold)


def analyst_votes(matches: DataFrame) -> DataFrame:
    return count_votes(matches.where(F.col("transcriptpersonid").isNotNull()),
                       "transcriptpersonid", "amaskcd", extra_aggs=[F.min("proid").alias("proid")])


def analyst_winners(votes: DataFrame) -> DataFrame:
    best = top_vote(votes, "transcriptpersonid", "amaskcd")
    return best.select("proid", "transcriptpersonid", "amaskcd", "n_matches")


def analyst_crosswalk(matches: DataFrame) -> DataFrame:
    return analyst_winners(analyst_votes(matches))


def broker_vote_ties(votes: DataFrame) -> DataFrame:
    return vote_ties(votes, "companyofperson", "estimid")


def analyst_vote_ties(matches: DataFrame) -> DataFrame:
    return vote_ties(analyst_votes(matches), "transcriptpersonid", "amaskcd")


class Matching:
    """Match inputs, matches and crosswalks over a call side and a forecast side."""

    def __init__(self, call, forecast):
        self.call = call
        self.forecast = forecast

    @cached_property
    def call_input(self) -> DataFrame:
        return transcript_match_input(self.call.panel)

    @cached_property
    def forecast_input(self) -> DataFrame:
        return forecast_match_input(self.forecast.panel)

    @cached_property
    def matches(self) -> DataFrame:
        matches = panel_matches(self.call_input, self.forecast_input)
        # Matches feed both crosswalks and most reports; write them once when the sides do.
        return matches.checkpoint() if getattr(self.call, "materialize", False) else matches

    @cached_property
    def broker_votes(self) -> DataFrame:
        return broker_votes(self.matches)

    @cached_property
    def broker_crosswalk(self) -> DataFrame:
        return broker_crosswalk(self.broker_votes, self.call.brokers)

    @cached_property
    def analyst_crosswalk(self) -> DataFrame:
        return analyst_crosswalk(self.matches)
