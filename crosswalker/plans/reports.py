"""Coverage, match-rate, audit and data-quality reports over the pipeline's stages.

Reports are aggregations over stage DataFrames; the few that return arrays collect only small,
naturally bounded sets (the tied winners of one vote, the firm keys of one fact in one year).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalker.functions.names import PARSE_ERROR, add_roster_keys, add_speaker_keys
from crosswalker.operators.dedupe import first_by
from crosswalker.operators.match import explode_keys, match_any_key
from crosswalker.plans.call_side import VERSION_ORDER, is_final
from crosswalker.plans.forecast_side import VALID_LINK_TYPES


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---- broker coverage -------------------------------------------------------------------------

def broker_match_rate(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.agg(F.count(F.lit(1)).alias("total_companyofperson"),
                         F.count("estimid").alias("total_matched"))


def broker_coverage_by_year(call_panel: DataFrame, forecast_panel: DataFrame) -> DataFrame:
    """Distinct brokers per year on each side; a year missing on one side has NULL there.

    Both counts come from one grouped pass over the tagged union of the two sides, which groups a
    NULL year as its own year, instead of a full outer join on a nullable key.
    """
    call = call_panel.select("year", F.col("companyofperson").alias("broker"), F.lit("c").alias("side"))
    fc = forecast_panel.select("year", F.col("estimid").alias("broker"), F.lit("f").alias("side"))
    both = call.unionByName(fc)
    counts = both.groupBy("year").agg(
        F.count_distinct(F.when(F.col("side") == "f", F.col("broker"))).alias("forecast_nbrokers"),
        F.count_distinct(F.when(F.col("side") == "c", F.col("broker"))).alias("call_nbrokers"),
        F.max((F.col("side") == "f").cast("int")).alias("_has_f"),
        F.max((F.col("side") == "c").cast("int")).alias("_has_c"))
    return counts.select(
        "year",
        F.when(F.col("_has_f") == 1, F.col("forecast_nbrokers")).alias("forecast_nbrokers"),
        F.when(F.col("_has_c") == 1, F.col("call_nbrokers")).alias("call_nbrokers"),
    ).orderBy("year")


def broker_year_class_counts(call_panel: DataFrame, forecast_panel: DataFrame) -> DataFrame:
    """Rows of each side's distinct (broker, year) table per year; a NULL broker is a class."""
    call = call_panel.select(F.lit("call").alias("side"), "year",
                             F.col("companyofperson").alias("broker"))
    fc = forecast_panel.select(F.lit("forecast").alias("side"), "year",
                               F.col("estimid").alias("broker"))
    pairs = call.unionByName(fc).where(F.col("year").isNotNull()).distinct()
    return pairs.groupBy("side", "year").agg(F.count(F.lit(1)).alias("n"))


# ---- matching quality ------------------------------------------------------------------------

def match_rate_by_year(call_input: DataFrame, forecast_input: DataFrame) -> DataFrame:
    matched = match_any_key(call_input, forecast_input, ["gvkey", "year"], "lname",
                            ["lname1", "lname2"], how="left_semi").select(
        "year", F.lit(1).alias("_m"))
    calls = call_input.select("year", F.lit(0).alias("_m"))
    rows = calls.unionByName(matched)
    out = rows.groupBy("year").agg(F.sum(1 - F.col("_m")).alias("call_rows"),
                                   F.sum("_m").alias("matched_rows"))
    return out.select("year", F.col("call_rows").cast("long"), F.col("matched_rows").cast("long"),
                      (F.col("matched_rows") / F.col("call_rows")).alias("rate"))


def match_block_sizes(call_input: DataFrame, forecast_input: DataFrame) -> DataFrame:
    """Rows per side and candidate pairs per (gvkey, year) block; pairs are counted, not built."""
    left = call_input.groupBy("gvkey", "year").agg(F.count(F.lit(1)).alias("left_rows"))
    right = forecast_input.groupBy("gvkey", "year").agg(F.count(F.lit(1)).alias("right_rows"))
    # Matched pairs per block = sum over surnames of (left rows) x (right rows offering it), so
    # a block holding a large share of all rows is counted without building its pairs.
    by_key = ["gvkey", "year", "_key"]
    left_keys = (call_input.where(F.col("lname").isNotNull())
                 .groupBy("gvkey", "year", F.col("lname").alias("_key"))
                 .agg(F.count(F.lit(1)).alias("_l")))
    right_keys = (explode_keys(forecast_input, ["lname1", "lname2"], "_key")
                  .groupBy(*by_key).agg(F.count(F.lit(1)).alias("_r")))
    matched = left_keys.join(right_keys, by_key).groupBy("gvkey", "year").agg(
        F.sum(F.col("_l") * F.col("_r")).alias("matched_pairs"))
    blocks = left.join(right, ["gvkey", "year"]).join(matched, ["gvkey", "year"], "left")
    return blocks.select("gvkey", "year", "left_rows", "right_rows",
                         (F.col("left_rows") * F.col("right_rows")).alias("all_pairs"),
                         F.coalesce("matched_pairs", F.lit(0)).cast("long").alias("matched_pairs"))


def name_parse_failures(call_panel: DataFrame) -> DataFrame:
    keyed = add_speaker_keys(call_panel)
    return keyed.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(F.col("lname") == PARSE_ERROR).alias("n_error"),
                     F.count_if(F.col("lname").isNull()).alias("n_null"))


def encoding_audit(call_panel: DataFrame) -> DataFrame:
    """Employer names with non-ASCII characters, right single quotes or mis-decoded sequences."""
    name = F.col("companyofperson")
    flagged = call_panel.where(name.rlike(r"[^\x00-\x7F]"))
    return flagged.groupBy("companyofperson").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "companyofperson", "n_rows",
        name.contains("’").alias("has_right_quote"),
        (name.contains("Ã") | name.contains("â€")).alias("has_mojibake"))


def transcript_handoff(call_panel: DataFrame) -> DataFrame:
    """The call-side hand-off table: the panel with its name keys, before any key filter."""
    return add_speaker_keys(call_panel).select(
        "transcriptpersonid", "proid", "companyofperson", "year", "gvkey", "fname", "lname")


def forecast_handoff(forecast_panel: DataFrame) -> DataFrame:
    """The forecast-side hand-off table: the panel with its name keys, before any key filter."""
    return add_roster_keys(forecast_panel).select(
        "ticker", "estimid", "amaskcd", "year", "permno", "gvkey", "analyst", "lname1", "lname2")


def handoff_frames(call_panel: DataFrame, forecast_panel: DataFrame) -> dict[str, DataFrame]:
    return {"transcript": transcript_handoff(call_panel), "forecast": forecast_handoff(forecast_panel)}


def column_widths(df: DataFrame, file: str) -> DataFrame:
    """Longest text form (in characters) of every column; NULLs skipped."""
    widths = df.agg(*[F.max(F.char_length(F.col(c).cast("string"))).alias(c) for c in df.columns])
    stacked = widths.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("max_width"))
        for c in df.columns])).alias("w"))
    return stacked.select(F.lit(file).alias("file"), "w.column", "w.max_width")


def handoff_column_widths(call_panel: DataFrame, forecast_panel: DataFrame) -> DataFrame:
    frames = handoff_frames(call_panel, forecast_panel)
    return union_all([column_widths(df, name) for name, df in frames.items()])


def stage_row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named stage; one row per stage."""
    return union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("stage"), "rows") for name, df in stages.items()])


def crosswalk_accuracy(analyst_crosswalk: DataFrame, reviewed: DataFrame) -> DataFrame:
    """How right and how complete the links with at least ``min_votes`` votes are, for every vote count.

    A pair counts as its reviews say in the majority; equal rows are one review, and pairs with as many
    verdicts either way are left out. Links are counted per number of votes first. The running totals
    then go over these counts, of which there are few, and not over the links.
    """
    for_it = F.sum(F.when(F.col("is_match") == 1, 1).otherwise(-1))
    pairs = (reviewed.where(F.col("is_match").isNotNull()).distinct().groupBy("transcriptpersonid", "amaskcd")
             .agg(for_it.alias("balance")).where("balance <> 0"))
    # Pairs without a link are counted too, in a row of their own without votes.
    judged = analyst_crosswalk.join(pairs, ["transcriptpersonid", "amaskcd"], "full")
    by_votes = judged.groupBy("n_matches").agg(
        F.count(F.lit(1)).alias("links"), F.count_if(F.col("balance") > 0).alias("correct"),
        F.count_if(F.col("balance") < 0).alias("wrong"))
    or_more = Window.orderBy(F.desc_nulls_last("n_matches")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy(F.desc_nulls_last("n_matches")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    totals = by_votes.select(
        F.col("n_matches").alias("min_votes"), F.sum("links").over(or_more).alias("n_links"),
        F.sum("correct").over(or_more).alias("n_correct"), F.sum("wrong").over(or_more).alias("n_wrong"),
        F.sum("correct").over(every).alias("same")).where(F.col("min_votes").isNotNull())
    return totals.select(
        "min_votes", "n_links", "n_correct", "n_wrong", (F.col("same") - F.col("n_correct")).alias("n_missed"),
        F.try_divide("n_correct", F.col("n_correct") + F.col("n_wrong")).alias("precision"),
        F.try_divide("n_correct", "same").alias("recall"))


# ---- inputs ----------------------------------------------------------------------------------

def short_row_keys(df: DataFrame) -> DataFrame:
    """Rows that are equal exactly if those of ``df`` are: a SHA-256 digest in place of all but fractions.

    Grouping by whole rows would hold every utterance in memory; a digest has 32 bytes for any text.
    Fractional numbers stay columns, as equal ones may be written differently (0.0 and -0.0).
    """
    kept = [f.name for f in df.schema.fields if isinstance(f.dataType, T.FractionalType)]
    values = []
    for f in df.schema.fields:
        if f.name not in kept:
            text = isinstance(f.dataType, (T.StringType, T.BinaryType))
            value = F.sha2(F.col(f.name).cast("binary"), 256) if text else F.col(f.name).cast("string")
            values.append(F.coalesce(value, F.lit("null")))
    return df.select(*kept, F.unhex(F.sha2(F.concat_ws(",", *values), 256)).alias("_rest"))


def duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL, text exact) and repeats of each raw table."""
    frames = []
    for name, df in tables.items():
        keys = short_row_keys(df)
        groups = keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("_copies"))
        counts = groups.agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        frames.append(counts.select(
            F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            "n_distinct",
            (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("long").alias("n_repeated")))
    return union_all(frames)


def _end_before_start(start: str, end: str) -> Column:
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) < F.col(start))


def validation_rules() -> dict[str, dict[str, Column]]:
    """Presence rules per input table: rule name -> condition under which the row breaks it."""
    return {
        "transcripts": {"companyid_null": F.col("companyid").isNull(),
                        "date_null": F.col("mostimportantdateutc").isNull()},
        "components": {"speakertype_null": F.col("speakertypeid").isNull()},
        "persons": {"name_null": F.col("transcriptpersonname").isNull()},
        "professionals": {"company_null": F.col("companyname").isNull()},
        "company_links": {"end_before_start": _end_before_start("startdate", "enddate")},
        "ticker_links": {"end_before_start": _end_before_start("sdate", "edate")},
        "security_links": {"permno_null": F.col("lpermno").isNull(),
                           "end_before_start": _end_before_start("linkdt", "linkenddt")},
        "price_targets": {"estimid_null": F.col("estimid").isNull(),
                          "amaskcd_null": F.col("amaskcd").isNull(),
                          "name_null": F.col("alysnam").isNull()},
        "recommendations": {"estimid_null": F.col("estimid").isNull(),
                            "amaskcd_null": F.col("amaskcd").isNull(),
                            "name_null": F.col("analyst").isNull()},
    }


def with_broken_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Adds ``rules_broken``: the names of the rules the row breaks (empty when clean)."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda r: r.isNotNull())
    return df.withColumn("rules_broken", broken)


def quarantined(checked: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rules_broken, row) of all rows that break a rule; the row is JSON, NULLs included."""
    return union_all([
        df.where(F.size("rules_broken") > 0).select(
            F.lit(name).alias("table_name"), "rules_broken",
            F.to_json(F.struct(*[c for c in df.columns if c != "rules_broken"]),
                      {"ignoreNullFields": "false"}).alias("row"))
        for name, df in checked.items()])


def validation_counts(quarantine: DataFrame) -> DataFrame:
    """Rows in quarantine for every table and rule, 0 where none broke it."""
    rules = quarantine.sparkSession.createDataFrame(
        [(name, rule) for name, rules in validation_rules().items() for rule in rules],
        "table_name string, rule string")
    broken = (quarantine.select("table_name", F.explode("rules_broken").alias("rule"))
              .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n")))
    return rules.join(broken, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))


# ---- versions and links ----------------------------------------------------------------------

def transcript_version_audit(transcripts: DataFrame, chosen: DataFrame) -> DataFrame:
    events = transcripts.where(F.col("companyid").isNotNull())
    newest = first_by(events.withColumn("_final", is_final()), ["companyid", "keydevid"],
                      VERSION_ORDER, ["companyid", "keydevid", "_final"])
    counts = events.groupBy("companyid", "keydevid").agg(
        F.count(F.lit(1)).alias("n_versions"), F.count_if(is_final()).alias("n_final"))
    picked = chosen.select("companyid", "keydevid", F.col("transcriptid").alias("chosen_transcriptid"))
    return (counts.join(newest, ["companyid", "keydevid"])
            .join(picked, ["companyid", "keydevid"], "left")
            .select("companyid", "keydevid", "n_versions", "n_final",
                    F.col("_final").alias("newest_is_final"), "chosen_transcriptid"))


LATE_VERSION_DAYS = 180


def late_transcript_versions(transcripts: DataFrame, chosen: DataFrame,
                             days: int = LATE_VERSION_DAYS) -> DataFrame:
    late = transcripts.where(F.col("mostimportantdateutc").isNotNull()).withColumn(
        "days_late", F.datediff("transcriptcreationdate_utc", "mostimportantdateutc")
    ).where(F.col("days_late") > days)
    picked = chosen.select("transcriptid", F.lit(True).alias("_picked"))
    return late.join(picked, "transcriptid", "left").select(
        "transcriptid", "companyid", "keydevid", F.col("days_late").cast("int"),
        F.coalesce("_picked", F.lit(False)).alias("replaces_choice"))


def relink_fanout_audit(linked_events: DataFrame, ticker_years: DataFrame,
                        permno_years: DataFrame) -> DataFrame:
    call = (linked_events.groupBy("transcriptid", "year")
            .agg(F.sort_array(F.collect_set("gvkey")).alias("gvkeys"))
            .select(F.lit("call").alias("side"), F.col("transcriptid").cast("string").alias("fact_id"),
                    "year", "gvkeys"))
    fc = (ticker_years.join(permno_years, ["permno", "year"])
          .where(F.col("gvkey").isNotNull())
          .groupBy("ticker", "year").agg(F.sort_array(F.collect_set("gvkey")).alias("gvkeys"))
          .select(F.lit("forecast").alias("side"), F.col("ticker").alias("fact_id"), "year", "gvkeys"))
    both = call.unionByName(fc).withColumn("n_gvkey", F.size("gvkeys").cast("long"))
    return both.where(F.col("n_gvkey") >= 2).select("side", "fact_id", "year", "n_gvkey", "gvkeys")


FIRST_MAP_YEAR, LAST_MAP_YEAR = 2003, 2023


def _valid_years(df: DataFrame, start: str, end: str, first: int, last: int) -> DataFrame:
    """One row per link row and year in [first, last] in which the link is valid."""
    lo = F.greatest(F.coalesce(F.year(start), F.lit(first)), F.lit(first))
    hi = F.least(F.coalesce(F.year(end), F.lit(last)), F.lit(last))
    return df.withColumn("year", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(
        F.array().cast("array<int>"))))


def firm_identifier_map(company_links: DataFrame, ticker_links: DataFrame,
                        security_links: DataFrame, first: int = FIRST_MAP_YEAR,
                        last: int = LAST_MAP_YEAR) -> DataFrame:
    comp = _valid_years(company_links.where(F.col("gvkey").isNotNull()), "startdate", "enddate",
                        first, last).select("gvkey", "year", "companyid")
    sec = _valid_years(security_links.where(F.col("linktype").isin(list(VALID_LINK_TYPES))
                                            & F.col("lpermno").isNotNull()),
                       "linkdt", "linkenddt", first, last).select("gvkey", "year", "lpermno")
    tick = _valid_years(ticker_links.where(F.col("permno").isNotNull()), "sdate", "edate",
                        first, last).select("ticker", "year", F.col("permno").alias("lpermno"))
    tickers = (sec.distinct().join(tick, ["lpermno", "year"])
               .groupBy("gvkey", "year").agg(F.sort_array(F.collect_set("ticker")).alias("tickers")))
    companies = comp.groupBy("gvkey", "year").agg(
        F.sort_array(F.collect_set("companyid")).alias("companyids"))
    permnos = sec.groupBy("gvkey", "year").agg(F.sort_array(F.collect_set("lpermno")).alias("permnos"))
    empty_l, empty_s = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    out = (companies.join(permnos, ["gvkey", "year"], "full")
           .join(tickers, ["gvkey", "year"], "left"))
    return out.select("gvkey", F.col("year").cast("int"),
                      F.coalesce("companyids", empty_l).alias("companyids"),
                      F.coalesce("permnos", empty_l).alias("permnos"),
                      F.coalesce("tickers", empty_s).alias("tickers"))
