"""The job catalog: each function takes a session and the folder holding the input tables, reads
what it needs with declared schemas, and returns the result DataFrame.

Panels, lists and crosswalks are saved as snapshots under the run date, and what is returned reads
the snapshot. Running such a job again on the same day publishes a new one; earlier results stay readable.

Jobs share plan objects (``CallSide``, ``ForecastSide``, ``Matching``) so a product built from
several stages is one Spark plan; Catalyst prunes the columns and stages a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalker.functions.text import clean_text_columns
from crosswalker.plans import analytics as an
from crosswalker.plans import approx as ap
from crosswalker.plans import call_side as cs
from crosswalker.plans import clusters as cl
from crosswalker.plans import forecast_side as fs
from crosswalker.plans import learning as lr
from crosswalker.plans import matching as mt
from crosswalker.plans import refresh as rf
from crosswalker.plans import reports as rp
from crosswalker.session import dataset_key, fresh_dir, job_dir
from crosswalker.sources import extracts as ex
from crosswalker.sources.csv import write_csv
from crosswalker.sources.scratch import landed
from crosswalker.sources.snapshots import as_date, read_snapshot, write_snapshot
from crosswalker.sources.tables import CALL_TABLES, FORECAST_TABLES, PIPELINE_TABLES, read_tables


def call_side(spark: SparkSession, root: str, event_types=None) -> cs.CallSide:
    return cs.CallSide(read_tables(spark, root, CALL_TABLES), event_types)


def forecast_side(spark: SparkSession, root: str, us_only: bool = False) -> fs.ForecastSide:
    return fs.ForecastSide(read_tables(spark, root, FORECAST_TABLES), us_only)


class Pipeline:
    """Both sides and the matching over one input folder."""

    def __init__(self, spark: SparkSession | None, root: str | None,
                 tables: dict[str, DataFrame] | None = None):
        self.tables = tables if tables is not None else read_tables(spark, root, PIPELINE_TABLES)
        # Products of the whole pipeline read the panels and matches along several paths; each
        # is written once on first use and read back from the shared folder.
        self.call = cs.CallSide(self.tables, materialize=True)
        self.forecast = fs.ForecastSide(self.tables, materialize=True)
        self.matching = mt.Matching(self.call, self.forecast)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Pipeline":
        return cls(None, None, tables)


def write_stages(side, *names: str) -> None:
    """Write stages of a side, or of the matching, once each; what builds on them reads them from there."""
    for name in names:
        setattr(side, name, landed(getattr(side, name), name))


def published(df: DataFrame, root: str, product: str, run_date=None) -> DataFrame:
    """``df``, saved as the snapshot of ``product`` for the run date (today) and read back from it."""
    date = as_date(run_date or rf.today())
    path = job_dir(df.sparkSession, "snapshots", dataset_key(root), product)
    write_snapshot(df, path, date, rf.written_order(product))
    return read_snapshot(df.sparkSession, path, date).drop("run_date")


# ---- call side -------------------------------------------------------------------------------

def analyst_questions(spark, root) -> DataFrame:
    return call_side(spark, root).questions


def latest_final_transcripts(spark, root) -> DataFrame:
    return call_side(spark, root).events


def event_firm_links(spark, root) -> DataFrame:
    return call_side(spark, root).linked_events


def speaker_event_links(spark, root) -> DataFrame:
    return call_side(spark, root).speaker_links


def speaker_enrichment(spark, root) -> DataFrame:
    return call_side(spark, root).enriched


def transcript_panel(spark, root) -> DataFrame:
    """The call-side panel, saved with its analyst and broker lists and the rows of each stage."""
    side = cs.CallSide(read_tables(spark, root, CALL_TABLES), materialize=True)
    # The stages that are counted are written once, and the panel reads them from there.
    write_stages(side, "questions", "events", "linked_events")
    panel = published(side.panel, root, "transcript_panel")
    published(side.analysts, root, "transcript_analysts")
    published(side.brokers, root, "transcript_brokers")
    published(rp.stage_row_counts({
        "analyst_questions": side.questions, "latest_final_transcripts": side.events,
        "event_firm_links": side.linked_events, "unfiltered_panel": side.unfiltered_panel,
        "transcript_panel": panel}), root, "transcript_panel_stages")
    return panel


def transcript_panel_core_events(spark, root) -> DataFrame:
    return call_side(spark, root, cs.CORE_EVENT_TYPES).panel


def transcript_analysts(spark, root) -> DataFrame:
    return published(call_side(spark, root).analysts, root, "transcript_analysts")


def transcript_brokers(spark, root) -> DataFrame:
    return published(call_side(spark, root).brokers, root, "transcript_brokers")


# ---- forecast side ---------------------------------------------------------------------------

def forecast_feed_years(spark, root) -> DataFrame:
    t = read_tables(spark, root, ("price_targets", "recommendations"))
    return fs.both_feed_years(t["price_targets"], t["recommendations"])


def reconciled_forecasts(spark, root) -> DataFrame:
    return forecast_side(spark, root).reconciled


def ticker_year_links(spark, root) -> DataFrame:
    return forecast_side(spark, root).ticker_years


def permno_year_links(spark, root) -> DataFrame:
    return forecast_side(spark, root).permno_years


def _published_forecasts(spark, root, us_only: bool, suffix: str) -> DataFrame:
    side = fs.ForecastSide(read_tables(spark, root, FORECAST_TABLES), us_only, materialize=True)
    published(side.analysts, root, "forecast_analysts" + suffix)
    published(side.brokers, root, "forecast_brokers" + suffix)
    return published(side.panel, root, "forecast_panel" + suffix)


def forecast_panel(spark, root) -> DataFrame:
    """The forecast-side panel, saved with its analyst and broker lists."""
    return _published_forecasts(spark, root, False, "")


def forecast_panel_us(spark, root) -> DataFrame:
    """The panel of US firms only, saved with lists of its own."""
    return _published_forecasts(spark, root, True, "_us")


def forecast_analysts(spark, root) -> DataFrame:
    return published(forecast_side(spark, root).analysts, root, "forecast_analysts")


def forecast_brokers(spark, root) -> DataFrame:
    return published(forecast_side(spark, root).brokers, root, "forecast_brokers")


def forecast_name_conflicts(spark, root) -> DataFrame:
    f = forecast_side(spark, root)
    return fs.name_conflicts(f.pt_years, f.rec_years)


# ---- names and matching ----------------------------------------------------------------------

def speaker_name_keys(spark, root) -> DataFrame:
    return mt.speaker_name_keys(read_tables(spark, root, ("persons",))["persons"])


def roster_name_keys(spark, root) -> DataFrame:
    t = read_tables(spark, root, ("price_targets", "recommendations"))
    return mt.roster_name_keys(t["price_targets"], t["recommendations"])


def transcript_match_input(spark, root) -> DataFrame:
    """The call-side match input; the panel with all its name keys is handed off as UTF-8 CSV."""
    panel = landed(call_side(spark, root).panel, "transcript_panel")
    write_csv(rp.transcript_handoff(panel),
              fresh_dir(spark, "handoff", dataset_key(root), "transcript"), "utf-8")
    return mt.transcript_match_input(panel)


def forecast_match_input(spark, root) -> DataFrame:
    """The forecast-side match input; the panel with all its name keys is handed off as Latin-1 CSV."""
    panel = landed(forecast_side(spark, root).panel, "forecast_panel")
    write_csv(rp.forecast_handoff(panel),
              fresh_dir(spark, "handoff", dataset_key(root), "forecast"), "latin-1")
    return mt.forecast_match_input(panel)


def panel_matches(spark, root) -> DataFrame:
    return Pipeline(spark, root).matching.matches


def broker_votes(spark, root) -> DataFrame:
    return Pipeline(spark, root).matching.broker_votes


def broker_crosswalk(spark, root) -> DataFrame:
    return published(Pipeline(spark, root).matching.broker_crosswalk, root, "broker_crosswalk")


def broker_crosswalk_min_share(spark, root) -> DataFrame:
    return mt.min_share(Pipeline(spark, root).matching.broker_crosswalk)


def analyst_crosswalk(spark, root) -> DataFrame:
    return published(Pipeline(spark, root).matching.analyst_crosswalk, root, "analyst_crosswalk")


def broker_vote_ties(spark, root) -> DataFrame:
    return mt.broker_vote_ties(Pipeline(spark, root).matching.broker_votes)


def analyst_vote_ties(spark, root) -> DataFrame:
    return mt.analyst_vote_ties(Pipeline(spark, root).matching.matches)


def unmatched_transcript_analysts(spark, root) -> DataFrame:
    m = Pipeline(spark, root).matching
    return mt.unmatched_calls(m.call_input, m.forecast_input).select(
        "transcriptpersonid", "companyofperson", "gvkey", "year", "lname")


def unmatched_forecast_analysts(spark, root) -> DataFrame:
    m = Pipeline(spark, root).matching
    return mt.unmatched_forecasts(m.call_input, m.forecast_input).select(
        "amaskcd", "estimid", "gvkey", "year", "lname1", "lname2")


def analyst_crosswalk_conflicts(spark, root) -> DataFrame:
    xw = Pipeline(spark, root).matching.analyst_crosswalk
    return (xw.groupBy("amaskcd")
            .agg(F.count(F.lit(1)).alias("n_persons"),
                 F.sort_array(F.collect_list("transcriptpersonid")).alias("persons"),
                 F.sum("n_matches").alias("total_votes"))
            .where(F.col("n_persons") >= 2))


# ---- reports ---------------------------------------------------------------------------------

def broker_match_rate(spark, root) -> DataFrame:
    return rp.broker_match_rate(Pipeline(spark, root).matching.broker_crosswalk)


def broker_coverage_by_year(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return published(rp.broker_coverage_by_year(p.call.panel, p.forecast.panel), root,
                     "broker_coverage_by_year")


def broker_year_class_counts(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return rp.broker_year_class_counts(p.call.panel, p.forecast.panel)


def match_rate_by_year(spark, root) -> DataFrame:
    m = Pipeline(spark, root).matching
    return rp.match_rate_by_year(m.call_input, m.forecast_input)


def match_block_sizes(spark, root) -> DataFrame:
    m = Pipeline(spark, root).matching
    return rp.match_block_sizes(m.call_input, m.forecast_input)


def name_parse_failures(spark, root) -> DataFrame:
    return rp.name_parse_failures(call_side(spark, root).panel)


def encoding_audit(spark, root) -> DataFrame:
    return rp.encoding_audit(call_side(spark, root).panel)


def handoff_column_widths(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return rp.handoff_column_widths(p.call.panel, p.forecast.panel)


def stage_frames(p: Pipeline) -> dict[str, DataFrame]:
    """Every input and every stage of both panel builds and the matching, by name."""
    stages = dict(p.tables)
    stages.update({
        "analyst_questions": p.call.questions, "latest_final_transcripts": p.call.events,
        "event_firm_links": p.call.linked_events, "speaker_event_links": p.call.speaker_links,
        "transcript_panel": p.call.panel, "transcript_analysts": p.call.analysts,
        "transcript_brokers": p.call.brokers, "reconciled_forecasts": p.forecast.reconciled,
        "forecast_panel": p.forecast.panel, "forecast_analysts": p.forecast.analysts,
        "forecast_brokers": p.forecast.brokers,
        "transcript_match_input": p.matching.call_input,
        "forecast_match_input": p.matching.forecast_input,
        "panel_matches": p.matching.matches, "broker_crosswalk": p.matching.broker_crosswalk,
        "analyst_crosswalk": p.matching.analyst_crosswalk})
    return stages


def stage_row_counts(spark, root) -> DataFrame:
    """Rows of every input and stage. Stages that others build on are written, and none runs twice.

    Written stages are counted from the row numbers in their Parquet files, which stay right when a lost
    executor makes tasks run again.
    """
    p = Pipeline(spark, root)
    write_stages(p.call, "questions", "events", "linked_events", "speaker_links")
    write_stages(p.forecast, "reconciled")
    write_stages(p.matching, "call_input", "forecast_input")
    return rp.stage_row_counts(stage_frames(p))


INPUT_TABLES_WITH_EXTRACTS = PIPELINE_TABLES + ("speaker_extract", "reviewed_pairs")


def input_duplicate_report(spark, root) -> DataFrame:
    return rp.duplicate_report(read_tables(spark, root, INPUT_TABLES_WITH_EXTRACTS, clean=False))


def input_validation(spark, root) -> DataFrame:
    """Rows that break each presence rule.

    They are saved as the snapshot ``quarantine`` with the rules broken; the other rows of each input
    are saved as ``clean_<table>``. Rules see text trimmed, as every job does; rows are saved as read.
    """
    checked = {}
    for name, df in read_tables(spark, root, PIPELINE_TABLES, clean=False).items():
        trimmed = clean_text_columns(df.select("*", F.struct("*").alias("as_read")))
        checked[name] = rp.with_broken_rules(trimmed, rp.validation_rules()[name]).select("as_read.*", "rules_broken")
    for name, df in checked.items():
        published(df.where(F.size("rules_broken") == 0).drop("rules_broken"), root, f"clean_{name}")
    return rp.validation_counts(published(rp.quarantined(checked), root, "quarantine"))


def crosswalk_accuracy(spark, root) -> DataFrame:
    reviewed = read_tables(spark, root, ("reviewed_pairs",), clean=False)["reviewed_pairs"]
    return rp.crosswalk_accuracy(Pipeline(spark, root).matching.analyst_crosswalk, reviewed)


def transcript_version_audit(spark, root) -> DataFrame:
    c = call_side(spark, root)
    return rp.transcript_version_audit(read_tables(spark, root, ("transcripts",))["transcripts"],
                                       c.events)


def late_transcript_versions(spark, root) -> DataFrame:
    c = call_side(spark, root)
    return rp.late_transcript_versions(read_tables(spark, root, ("transcripts",))["transcripts"],
                                       c.events)


def relink_fanout_audit(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return rp.relink_fanout_audit(p.call.linked_events, p.forecast.ticker_years,
                                  p.forecast.permno_years)


def firm_identifier_map(spark, root) -> DataFrame:
    t = read_tables(spark, root, ("company_links", "ticker_links", "security_links"))
    return rp.firm_identifier_map(t["company_links"], t["ticker_links"], t["security_links"])


# ---- analytics -------------------------------------------------------------------------------

def call_participation_panel(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return an.call_participation_panel(p.forecast.panel, p.call.speaker_links,
                                       p.matching.analyst_crosswalk)


def analyst_question_counts(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return an.analyst_question_counts(p.tables["components"], p.call.speaker_links,
                                      p.matching.analyst_crosswalk)


def broker_question_share(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return an.broker_question_share(p.call.enriched, p.matching.broker_crosswalk)


def targets_after_calls(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return an.targets_after_calls(p.call.speaker_links, p.matching.analyst_crosswalk,
                                  p.tables["transcripts"], p.forecast.panel,
                                  p.tables["price_targets"])


def attributed_questions(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    write_stages(p.call, "speaker_links")
    return an.attributed_questions(p.tables["components"], p.call.speaker_links, p.call.enriched,
                                   p.matching.analyst_crosswalk, p.matching.broker_crosswalk, p.forecast.panel)


def questioner_opinions(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return an.questioner_opinions(p.call.speaker_links, p.matching.analyst_crosswalk, p.tables["components"],
                                  p.tables["transcripts"], p.forecast.panel, p.tables["price_targets"],
                                  p.tables["recommendations"])


def analyst_broker_moves(spark, root) -> DataFrame:
    return an.analyst_broker_moves(forecast_side(spark, root).panel)


def speaker_employer_moves(spark, root) -> DataFrame:
    return an.speaker_employer_moves(call_side(spark, root).panel)


def analyst_tenure(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return an.analyst_tenure(p.forecast.panel, p.call.panel, p.matching.analyst_crosswalk,
                             p.matching.broker_crosswalk)


def crosswalk_change_report(spark, root) -> DataFrame:
    tables = read_tables(spark, root, PIPELINE_TABLES)
    new = Pipeline.from_tables(tables).matching.broker_crosswalk
    old = Pipeline.from_tables(an.earlier_cut(tables)).matching.broker_crosswalk
    return an.crosswalk_changes(old, new)


def near_surname_matches(spark, root) -> DataFrame:
    m = Pipeline(spark, root).matching
    return mt.near_surname_matches(m.call_input, m.forecast_input)


# ---- estimates -------------------------------------------------------------------------------

def approx_brokers_per_year(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return ap.approx_brokers_per_year(p.call.panel, p.forecast.panel)


def coverage_over_periods(spark, root) -> DataFrame:
    """Estimated coverage of every period of years, from the sketches that are saved with the panels."""
    p = Pipeline(spark, root)
    sketches = published(ap.coverage_sketches(p.call.panel, p.forecast.panel), root, "coverage_sketches")
    return ap.coverage_over_periods(sketches)


def approx_distinct_speakers_per_firm(spark, root) -> DataFrame:
    return ap.approx_distinct_speakers_per_firm(call_side(spark, root).speaker_links)


def approx_questions_per_call_quantiles(spark, root) -> DataFrame:
    c = call_side(spark, root)
    return ap.approx_questions_per_call_quantiles(c.t["components"], c.linked_events)


def approx_top_surnames(spark, root) -> DataFrame:
    return ap.top_roster_surnames(read_tables(spark, root, ("price_targets",))["price_targets"])


# ---- clusters --------------------------------------------------------------------------------

def analyst_identity_clusters(spark, root) -> DataFrame:
    return cl.analyst_identity_clusters(Pipeline(spark, root).matching.matches)


def broker_alias_clusters(spark, root) -> DataFrame:
    return cl.broker_alias_clusters(Pipeline(spark, root).matching.broker_votes)


def transitive_person_links(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    return cl.transitive_person_links(p.matching.analyst_crosswalk, p.tables["persons"])


# ---- learned scores --------------------------------------------------------------------------

def pair_scores(p: Pipeline, reviewed: DataFrame, train_filter=None) -> DataFrame:
    """Classifier scores for every matched or reviewed (speaker, analyst) pair.

    ``train_filter`` optionally restricts the labelled rows used for fitting (for held-out checks).
    """
    candidates = p.matching.matches.select("transcriptpersonid", "amaskcd").unionByName(
        reviewed.select("transcriptpersonid", "amaskcd"))
    features = lr.pair_features(p.matching.matches, candidates, p.tables["persons"],
                                p.forecast.panel, p.call.panel, p.matching.broker_crosswalk
                                ).checkpoint()
    labels = reviewed if train_filter is None else reviewed.where(train_filter)
    model = lr.fit_pair_model(features, labels)
    return lr.score_pairs(model, features, reviewed)


def pair_match_classifier(spark, root) -> DataFrame:
    reviewed = read_tables(spark, root, ("reviewed_pairs",))["reviewed_pairs"]
    return pair_scores(Pipeline(spark, root), reviewed)


def scored_analyst_crosswalk(spark, root) -> DataFrame:
    return lr.scored_crosswalk(pair_match_classifier(spark, root))


def broker_name_classifier(spark, root) -> DataFrame:
    return lr.broker_name_classifier(Pipeline(spark, root).matching.broker_crosswalk)


def match_weight_estimation(spark, root) -> DataFrame:
    p = Pipeline(spark, root)
    m = p.matching
    exact = mt.candidate_pairs(m.call_input, m.forecast_input).select(
        "transcriptpersonid", "companyofperson", "year", F.col("r_amaskcd").alias("amaskcd"),
        F.col("r_estimid").alias("estimid"), F.col("r_analyst").alias("analyst"))
    near = mt.near_surname_pairs(m.call_input, m.forecast_input).select(
        "transcriptpersonid", "companyofperson", "year", F.col("r_amaskcd").alias("amaskcd"),
        F.col("r_estimid").alias("estimid"), F.col("r_analyst").alias("analyst"))
    comparisons = lr.candidate_comparisons(exact, near, p.tables["persons"], m.broker_crosswalk)
    comparisons = comparisons.checkpoint()
    return lr.pair_match_weights(comparisons, lr.estimate_weights(comparisons))


# ---- snapshots, hand-off files and extracts --------------------------------------------------

def crosswalk_snapshot_write(spark, root, run_date=None) -> DataFrame:
    """Write the broker crosswalk under its run date and return that date's snapshot."""
    date = as_date(run_date or rf.today())
    path = job_dir(spark, "snapshots", dataset_key(root), "broker_crosswalk")
    write_snapshot(Pipeline(spark, root).matching.broker_crosswalk, path, date,
                   rf.written_order("broker_crosswalk"))
    return read_snapshot(spark, path, date)


def crosswalk_refresh(spark, root, run_date=None) -> DataFrame:
    """The whole run with dated snapshots under the shared folder; resumable by run date."""
    tables = read_tables(spark, root, PIPELINE_TABLES)
    key = dataset_key(root)
    return rf.refresh(tables, job_dir(spark, "snapshots", key), run_date,
                      handoff_root=job_dir(spark, "handoff", key))


def speaker_extract_ingest(spark, root) -> DataFrame:
    """Decode the raw speaker extract rows, write the speaker table, and return it."""
    raw = read_tables(spark, root, ("speaker_extract",), clean=False)["speaker_extract"]
    path = fresh_dir(spark, "tables", "speakers")
    ex.decode_extract_rows(raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ex.OUTPUT_COLUMNS)


def extract_transcode(spark, root) -> DataFrame:
    """One CSV per extract file, in that file's detected encoding; returns rows per file."""
    raw = read_tables(spark, root, ("speaker_extract",), clean=False)["speaker_extract"]
    decoded = ex.decode_extract_rows(raw).checkpoint()
    return ex.transcode_files(decoded, fresh_dir(spark, "transcoded"))
