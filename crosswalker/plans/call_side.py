"""Call side: from utterances on conference-call transcripts to the speaker panel.

The panel has one row per accounting firm key (gvkey), speaker, employer name and year, built from
analyst questions on the newest Final transcript of each firm event:

    components ──▶ analyst_questions ─────────────┐
    transcripts ─▶ latest_final_transcripts        ├─▶ speaker_event_links ─▶ speaker_enrichment
    company_links ─▶ event_firm_links ────────────┘        (persons, professionals)     │
                                                                  transcript_panel ◀────┘

All inputs are expected as read by ``crosswalker.sources.tables.read_table`` (text right-trimmed,
blank text NULL). Each function returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalker.operators.dedupe import desc, first_by
from crosswalker.operators.intervals import link_by_year
from crosswalker.operators.timeline import span_columns

QUESTION_TYPE = 3          # transcript component type: question
ANALYST_SPEAKER = 3        # speaker type: analyst
FINAL = "Final"
# Event types the method names: earnings calls (48) and the guidance, shareholder, conference,
# M&A and investor-day call types 49, 50, 51, 52 and 192.
CORE_EVENT_TYPES = (48, 49, 50, 51, 52, 192)
# Speaker names that stand for no identifiable person; the panel drops them.
PANEL_PLACEHOLDERS = ("Unknown Analyst", "Unkown Analyst", "Unidentified Audience Member")
# The analyst list drops only these two, keeping the misspelt 'Unkown Analyst'.
ANALYST_LIST_PLACEHOLDERS = ("Unknown Analyst", "Unidentified Audience Member")


def question_rows(components: DataFrame) -> DataFrame:
    """Utterances that are questions asked by analysts."""
    return components.where((F.col("transcriptcomponenttypeid") == QUESTION_TYPE)
                            & (F.col("speakertypeid") == ANALYST_SPEAKER))


def analyst_questions(components: DataFrame) -> DataFrame:
    """One row per analyst asking questions in a transcript version; proid is the smallest seen."""
    return (question_rows(components)
            .groupBy("transcriptid", "transcriptpersonid")
            .agg(F.min("proid").alias("proid")))


def keep_event_types(transcripts: DataFrame, types=CORE_EVENT_TYPES) -> DataFrame:
    return transcripts.where(F.col("keydeveventtypeid").isin(list(types)))


def is_final(col: str = "transcriptpresentationtypename"):
    return F.coalesce(F.rtrim(F.col(col)) == FINAL, F.lit(False))


VERSION_ORDER = [desc("transcriptcreationdate_utc"), desc("transcriptcreationtime_utc"),
                 desc("transcriptid")]


def latest_final_transcripts(transcripts: DataFrame) -> DataFrame:
    """Newest Final version per (companyid, keydevid), with the calendar year of the event date.

    Newest means latest creation date, then latest creation time (unknown time is oldest), then
    largest transcriptid. Newer versions that are not Final are ignored.
    """
    finals = transcripts.where(F.col("companyid").isNotNull() & is_final())
    chosen = first_by(finals, ["companyid", "keydevid"], VERSION_ORDER,
                      ["companyid", "keydevid", "transcriptid", "mostimportantdateutc"])
    return chosen.withColumn("year", F.year("mostimportantdateutc"))


def event_link_rows(events: DataFrame, company_links: DataFrame) -> DataFrame:
    """Every (event, valid link) pair; repeated link rows repeat the pair."""
    links = company_links.where(F.col("gvkey").isNotNull()).select(
        "companyid", "gvkey", "startdate", "enddate")
    facts = events.select("transcriptid", "companyid", "keydevid", "year", *span_columns(events))
    return link_by_year(facts, links,
                        [("companyid", "companyid")], "year", "startdate", "enddate", ["gvkey"])


def event_firm_links(events: DataFrame, company_links: DataFrame) -> DataFrame:
    """Attach every gvkey valid in the event year; events without one drop."""
    return event_link_rows(events, company_links).distinct()


def speaker_event_links(questions: DataFrame, linked_events: DataFrame, pick=first_by) -> DataFrame:
    """Questions on linked events; a relinked firm keeps its smallest (companyid, gvkey, year).

    ``pick`` is ``first_over_time`` for events with a span.
    """
    joined = questions.join(linked_events, "transcriptid")
    return pick(joined, ["transcriptid", "transcriptpersonid"],
                ["companyid", "gvkey", "year"],
                ["transcriptid", "transcriptpersonid", "proid", "companyid", "gvkey", "year"])


def enrichment_rows(links: DataFrame, persons: DataFrame, professionals: DataFrame) -> DataFrame:
    """Speaker links with name and employer, before removing repeated rows.

    The employer is the speaker record's company name, else each company name of the
    professional records with the same (non-NULL) proid.
    """
    people = persons.select("transcriptpersonid", "transcriptpersonname",
                            F.col("companyname").alias("_person_company"))
    with_person = links.join(people, "transcriptpersonid", "left")
    # One left join does the fallback: only rows without an employer of their own and with a
    # proid look up professional records. Every other row gets a key that matches nothing and is
    # spread by a hash, so rows without a lookup never pile into one shuffle partition.
    lookup = F.col("_person_company").isNull() & F.col("proid").isNotNull()
    spread = F.xxhash64("transcriptid", "transcriptpersonid", "gvkey", "year")
    keyed = with_person.select(
        "*", lookup.alias("_lookup"),
        F.when(lookup, F.col("proid")).otherwise(spread).alias("_lookup_key"))
    jobs = professionals.where(F.col("proid").isNotNull()).select(
        F.lit(True).alias("_job_lookup"), F.col("proid").alias("_job_key"),
        F.col("companyname").alias("_pro_company"))
    joined = keyed.join(jobs, (F.col("_lookup") == F.col("_job_lookup"))
                        & (F.col("_lookup_key") == F.col("_job_key")), "left")
    return joined.select("transcriptid", "transcriptpersonid", "proid", "companyid", "gvkey",
                         "year", "transcriptpersonname",
                         F.coalesce(F.col("_person_company"), F.col("_pro_company"))
                         .alias("companyofperson"), *span_columns(links))


def speaker_enrichment(links: DataFrame, persons: DataFrame, professionals: DataFrame) -> DataFrame:
    """Add the speaker's name and employer; one row per distinct result."""
    return enrichment_rows(links, persons, professionals).distinct()


PANEL_COLUMNS = ["transcriptpersonid", "proid", "companyid", "gvkey", "year",
                 "transcriptpersonname", "companyofperson"]
PANEL_KEY = ["gvkey", "transcriptpersonid", "companyofperson", "year"]


def drop_names(df: DataFrame, names, col: str = "transcriptpersonname") -> DataFrame:
    """Drop rows whose name is one of ``names`` (exact); NULL names stay."""
    return df.where(F.col(col).isNull() | ~F.col(col).isin(list(names)))


def panel_before_filter(enriched: DataFrame) -> DataFrame:
    """One row per panel key, proid and companyid taken from its smallest transcriptid."""
    return first_by(enriched, PANEL_KEY, ["transcriptid"], PANEL_COLUMNS)


def transcript_panel_from(enriched: DataFrame) -> DataFrame:
    return drop_names(panel_before_filter(enriched), PANEL_PLACEHOLDERS)


def transcript_analysts(unfiltered_panel: DataFrame) -> DataFrame:
    """One row per (speaker, employer) seen in the panel before the placeholder filter."""
    listed = unfiltered_panel.select("transcriptpersonid", "transcriptpersonname",
                                     "companyofperson").distinct()
    return drop_names(listed, ANALYST_LIST_PLACEHOLDERS)


def transcript_brokers(unfiltered_panel: DataFrame) -> DataFrame:
    """Every distinct non-NULL employer name: the universe the broker crosswalk covers."""
    return (unfiltered_panel.where(F.col("companyofperson").isNotNull())
            .select("companyofperson").distinct())


class CallSide:
    """All call-side stages over one set of inputs, built on first use and shared by products."""

    def __init__(self, t: dict[str, DataFrame], event_types=None, materialize: bool = False):
        """``materialize`` writes the unfiltered panel once (reliable checkpoint to the shared
        folder) when it is first used, so products that read the panel along several paths (the
        match and the broker universe) do not scan and shuffle the utterances again per path."""
        self.t = t
        self.event_types = event_types
        self.materialize = materialize

    @cached_property
    def questions(self) -> DataFrame:
        return analyst_questions(self.t["components"])

    @cached_property
    def events(self) -> DataFrame:
        transcripts = self.t["transcripts"]
        if self.event_types is not None:
            transcripts = keep_event_types(transcripts, self.event_types)
        return latest_final_transcripts(transcripts)

    @cached_property
    def _event_link_rows(self) -> DataFrame:
        return event_link_rows(self.events, self.t["company_links"])

    @cached_property
    def linked_events(self) -> DataFrame:
        return self._event_link_rows.distinct()

    @cached_property
    def speaker_links(self) -> DataFrame:
        # The top-1 choice de-duplicates, so it reads the link rows before their distinct, unless the
        # distinct ones are there already.
        written = "linked_events" in self.__dict__
        return speaker_event_links(self.questions, self.linked_events if written else self._event_link_rows)

    @cached_property
    def _enriched_rows(self) -> DataFrame:
        return enrichment_rows(self.speaker_links, self.t["persons"], self.t["professionals"])

    @cached_property
    def enriched(self) -> DataFrame:
        return self._enriched_rows.distinct()

    @cached_property
    def unfiltered_panel(self) -> DataFrame:
        panel = panel_before_filter(self._enriched_rows)
        return panel.checkpoint() if self.materialize else panel

    @cached_property
    def panel(self) -> DataFrame:
        return drop_names(self.unfiltered_panel, PANEL_PLACEHOLDERS)

    @cached_property
    def analysts(self) -> DataFrame:
        return transcript_analysts(self.unfiltered_panel)

    @cached_property
    def brokers(self) -> DataFrame:
        return transcript_brokers(self.unfiltered_panel)
