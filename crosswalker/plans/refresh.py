"""The whole run, from raw inputs to dated snapshots of every product, resumable after a stop.

Products are written in dependency order, each under ``<out>/<product>/run_date=<date>``. Later
products read the snapshots of earlier ones instead of recomputing them, which also cuts the plan
lineage at each product. A small log table records each finished product with its row count; a
restarted run with the same date skips logged products, and because every write replaces only its
own date partition, a product interrupted half-way is simply written again.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalker.plans import call_side as cs
from crosswalker.plans import forecast_side as fs
from crosswalker.plans import matching as mt
from crosswalker.plans import reports as rp
from crosswalker.sources.csv import write_csv
from crosswalker.sources.snapshots import as_date, read_snapshot, snapshot_exists, write_snapshot

LOG = "_refresh_log"
PRODUCTS = ["transcript_panel", "transcript_analysts", "transcript_brokers", "forecast_panel",
            "forecast_analysts", "forecast_brokers", "panel_matches", "broker_crosswalk",
            "analyst_crosswalk", "broker_coverage_by_year"]


def written_order(product: str):
    """Row order in which a product is written, for the products whose readers expect one."""
    orders = {
        "broker_crosswalk": [F.col("estimid").asc_nulls_first(), F.col("pct_total").desc_nulls_last()],
        "analyst_crosswalk": [F.col("transcriptpersonid")],
        "broker_coverage_by_year": [F.col("year").asc_nulls_first()],
    }
    return orders.get(product)


def today() -> datetime.date:
    return datetime.datetime.now(datetime.timezone.utc).date()


@dataclass
class SnapshotStore:
    spark: SparkSession
    root: str
    run_date: datetime.date

    def path(self, product: str) -> str:
        return f"{self.root}/{product}"

    def read(self, product: str) -> DataFrame:
        return read_snapshot(self.spark, self.path(product), self.run_date).drop("run_date")

    def done(self) -> dict[str, int]:
        if not snapshot_exists(self.spark, self.path(LOG)):
            return {}
        rows = self.spark.read.parquet(self.path(LOG)).where(F.col("run_date") == F.lit(self.run_date)).collect()
        return {r["product"]: r["row_count"] for r in rows}

    def write(self, product: str, df: DataFrame) -> int:
        write_snapshot(df, self.path(product), self.run_date, written_order(product))
        count = self.read(product).count()
        entry = self.spark.createDataFrame([(product, count)], "product string, row_count bigint")
        (entry.withColumn("run_date", F.lit(self.run_date)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "product")
         .parquet(self.path(LOG)))
        return count


def refresh(tables: dict[str, DataFrame], out_root: str, run_date=None,
            handoff_root: str | None = None) -> DataFrame:
    """Build and snapshot every product for ``run_date``; returns (product, run_date, row_count)."""
    spark = tables["transcripts"].sparkSession
    store = SnapshotStore(spark, out_root.rstrip("/"), as_date(run_date or today()))
    call = cs.CallSide(tables)
    forecast = fs.ForecastSide(tables)

    def call_view():
        return SimpleNamespace(panel=store.read("transcript_panel"),
                               brokers=store.read("transcript_brokers"))

    def forecast_view():
        return SimpleNamespace(panel=store.read("forecast_panel"))

    def matching_view():
        return mt.Matching(call_view(), forecast_view())

    builders = {
        "transcript_panel": lambda: call.panel,
        "transcript_analysts": lambda: call.analysts,
        "transcript_brokers": lambda: call.brokers,
        "forecast_panel": lambda: forecast.panel,
        "forecast_analysts": lambda: forecast.analysts,
        "forecast_brokers": lambda: forecast.brokers,
        "panel_matches": lambda: matching_view().matches,
        "broker_crosswalk": lambda: mt.broker_crosswalk(mt.broker_votes(store.read("panel_matches")),
                                                        store.read("transcript_brokers")),
        "analyst_crosswalk": lambda: mt.analyst_crosswalk(store.read("panel_matches")),
        "broker_coverage_by_year": lambda: rp.broker_coverage_by_year(
            store.read("transcript_panel"), store.read("forecast_panel")),
    }
    finished = store.done()
    for product in PRODUCTS:
        if product not in finished:
            finished[product] = store.write(product, builders[product]())
    # The broker match rate, reported next to the products.
    write_snapshot(rp.broker_match_rate(store.read("broker_crosswalk")),
                   store.path("broker_match_rate"), store.run_date)
    if handoff_root:
        write_handoff_files(call_view().panel, forecast_view().panel, handoff_root)
    rows = [(p, store.run_date, finished[p]) for p in PRODUCTS]
    return spark.createDataFrame(rows, "product string, run_date date, row_count bigint")


def write_handoff_files(call_panel: DataFrame, forecast_panel: DataFrame, root: str) -> None:
    """The two panels with their name keys, before any key filter: the call side as UTF-8 CSV,
    the forecast side as Latin-1 CSV (failing on characters Latin-1 cannot hold)."""
    frames = rp.handoff_frames(call_panel, forecast_panel)
    write_csv(frames["transcript"], f"{root}/transcript_handoff", "utf-8")
    write_csv(frames["forecast"], f"{root}/forecast_handoff", "latin-1")
