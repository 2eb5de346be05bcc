"""Structured Streaming versions of the panel stages, for inputs that arrive continuously.

Every query keeps its progress in a checkpoint folder and writes through ``foreachBatch`` into a
versioned table (``crosswalker.sources.versions``). A micro-batch is committed under the label
``batch=<id>``; when a restarted query replays a batch whose commit is already logged, the batch is
skipped, so restarts neither lose nor duplicate rows. No watermark is used: a transcript version may
be re-issued years later, so state per key is kept for as long as the key exists.

* ``latest_versions``: a streaming aggregation keeps, per firm event, the newest Final version
  (the maximum of an ordering struct); each batch appends its updated events, and readers take the
  newest row of each.
* ``reconciled_feeds``: a streaming aggregation keeps, per feed key, the set of names each feed
  has sent and whether a price target was seen; a key's rows are re-derived when it changes.
* ``question_counts``: a streaming de-duplication on the utterance id keeps every seen id in
  state, then counts questions per (speaker, transcript); speaker totals are read from that table.
* ``call_panel``: transcripts and components arrive in one tagged stream and each batch is
  merged into the panel with ``CallPanelMerge``, which handles either side arriving first.
* ``speaker_files``: each landed extract file is decoded on its own and appended once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalker.plans import call_side as cs
from crosswalker.plans import forecast_side as fs
from crosswalker.plans.incremental import CallPanelMerge
from crosswalker.sources import extracts as ex
from crosswalker.sources.versions import VersionedTables

EVENT_KEY = ["companyid", "keydevid"]
LATEST_SCHEMA = ("companyid bigint, keydevid bigint, transcriptid bigint, "
                 "mostimportantdateutc date, year int")


def _committed_batch(store: VersionedTables, batch_id: int) -> tuple[int, bool]:
    version, merged = store.state()
    return version, f"batch={batch_id}" in merged


def _replace_rows(store: VersionedTables, table: str, rows: DataFrame, batch_id: int) -> None:
    """Commit ``rows`` as all that their keys have from now on; other keys keep their rows."""
    version, done = _committed_batch(store, batch_id)
    if done:
        return
    store.write(table, rows, version + 1)
    store.commit(version + 1, f"batch={batch_id}")


def start(df: DataFrame, handler, checkpoint: str, output_mode: str = "update",
          available_now: bool = True):
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(handler).start()


def latest_versions(transcripts: DataFrame, store: VersionedTables, checkpoint: str, **kw):
    """Keep the newest Final version per event in ``store``'s table ``latest``."""
    finals = transcripts.where(F.col("companyid").isNotNull() & cs.is_final())
    newest = F.max(F.struct(
        F.col("transcriptcreationdate_utc").isNotNull().alias("has_date"),
        F.col("transcriptcreationdate_utc").alias("date"),
        F.col("transcriptcreationtime_utc").isNotNull().alias("has_time"),
        F.col("transcriptcreationtime_utc").alias("time"),
        F.col("transcriptid").alias("transcriptid"),
        F.col("mostimportantdateutc").alias("mostimportantdateutc")))
    chosen = finals.groupBy(*EVENT_KEY).agg(newest.alias("v")).select(
        *EVENT_KEY, "v.transcriptid", "v.mostimportantdateutc",
        F.year("v.mostimportantdateutc").alias("year"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace_rows(store, "latest", batch, batch_id)

    return start(chosen, handle, checkpoint, **kw)


def latest_table(store: VersionedTables) -> DataFrame:
    return store.read_newest("latest", store.state()[0], LATEST_SCHEMA, EVENT_KEY)


RECONCILED_SCHEMA = "ticker string, estimid string, analyst string, amaskcd bigint, year int"


def reconciled_feeds(price_targets: DataFrame, recommendations: DataFrame, store: VersionedTables,
                     checkpoint: str, **kw):
    """Keep the reconciled feed rows in ``store``'s table ``reconciled``."""
    pt = fs.feed_rows(price_targets, "alysnam").withColumn("_pt", F.lit(1))
    rec = fs.feed_rows(recommendations, "analyst").withColumn("_pt", F.lit(0))
    per_key = pt.unionByName(rec).groupBy(*fs.FEED_KEYS).agg(
        F.max("_pt").alias("has_pt"),
        F.collect_set(F.when(F.col("_pt") == 1, F.col("analyst"))).alias("pt_names"),
        F.collect_set(F.when(F.col("_pt") == 0, F.col("analyst"))).alias("rec_names"))
    rows = per_key.select(*fs.FEED_KEYS, F.explode_outer(
        F.when(F.col("has_pt") == 1, F.col("pt_names")).otherwise(F.col("rec_names"))).alias("analyst"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace_rows(store, "reconciled", batch, batch_id)

    return start(rows, handle, checkpoint, **kw)


def reconciled_table(store: VersionedTables) -> DataFrame:
    # A key whose chosen feed sent only missing names keeps a NULL-name marker row.
    return (store.read_newest("reconciled", store.state()[0], RECONCILED_SCHEMA, fs.FEED_KEYS)
            .where(F.col("analyst").isNotNull()))


PAIR_KEY = ["transcriptpersonid", "transcriptid"]
PAIR_COUNTS_SCHEMA = "transcriptpersonid bigint, transcriptid bigint, n_questions bigint"


def question_counts(components: DataFrame, store: VersionedTables, checkpoint: str, **kw):
    """Keep per (speaker, transcript) the number of distinct questions in table ``pair_counts``."""
    unique = cs.question_rows(components).dropDuplicates(["transcriptcomponentid"])
    counts = unique.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("n_questions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace_rows(store, "pair_counts", batch, batch_id)

    return start(counts, handle, checkpoint, **kw)


def speaker_question_counts(store: VersionedTables) -> DataFrame:
    pairs = store.read_newest("pair_counts", store.state()[0], PAIR_COUNTS_SCHEMA, PAIR_KEY)
    return pairs.groupBy("transcriptpersonid").agg(
        F.sum("n_questions").alias("n_questions"), F.count(F.lit(1)).alias("n_transcripts"))


TRANSCRIPT_FIELDS = ["transcriptid", "companyid", "keydevid", "transcriptpresentationtypename",
                     "transcriptcreationdate_utc", "transcriptcreationtime_utc",
                     "mostimportantdateutc"]
COMPONENT_FIELDS = ["transcriptid", "transcriptpersonid", "proid", "transcriptcomponenttypeid",
                    "speakertypeid"]


def call_panel(transcripts: DataFrame, components: DataFrame, merge: CallPanelMerge,
               checkpoint: str, **kw):
    """Maintain the call-side panel from both streams, merged per micro-batch."""
    t_row = F.struct(*TRANSCRIPT_FIELDS)
    c_row = F.struct(*COMPONENT_FIELDS)
    t_type = transcripts.select(t_row).schema[0].dataType
    c_type = components.select(c_row).schema[0].dataType
    both = (transcripts.select(F.lit("t").alias("kind"), t_row.alias("t"),
                               F.lit(None).cast(c_type).alias("c"))
            .unionByName(components.select(F.lit("c").alias("kind"),
                                           F.lit(None).cast(t_type).alias("t"), c_row.alias("c"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        version, done = _committed_batch(merge.store, batch_id)
        if done:
            return
        batch = batch.checkpoint()
        merge.write_merge(version, batch.where("kind = 't'").select("t.*"),
                          batch.where("kind = 'c'").select("c.*"))
        merge.store.commit(version + 1, f"batch={batch_id}")

    return start(both, handle, checkpoint, output_mode="append", **kw)


def speaker_files(landed: DataFrame, store: VersionedTables, checkpoint: str, **kw):
    """Decode each landed extract file on its own and append its rows once to table ``speakers``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        version, done = _committed_batch(store, batch_id)
        if done:
            return
        decoded = ex.decode_extract_rows(batch)
        seen = store.read_log("speakers", version, SPEAKERS_SCHEMA).select("file_name").distinct()
        fresh = decoded.join(seen, "file_name", "left_anti").select(*ex.OUTPUT_COLUMNS)
        store.write("speakers", fresh, version + 1)
        store.commit(version + 1, f"batch={batch_id}")

    return start(landed, handle, checkpoint, output_mode="append", **kw)


SPEAKERS_SCHEMA = ("file_name string, row_no bigint, transcriptpersonid bigint, "
                   "transcriptpersonname string, companyname string, encoding string")


def speakers_table(store: VersionedTables) -> DataFrame:
    return store.read_log("speakers", store.state()[0], SPEAKERS_SCHEMA)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
