"""Dated snapshots: each product is saved under the run date that produced it.

A snapshot is never changed once it is published. Every run writes a new folder under its date, and
readers take the newest complete one, so a rerun replaces exactly its own date, a stopped run is never
seen, and a result that is in use stays readable. Older runs of a date can be deleted once nobody reads
them; the library leaves that to whoever keeps the folder.
"""

from __future__ import annotations

import datetime
import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def as_date(run_date) -> datetime.date:
    if isinstance(run_date, datetime.date):
        return run_date
    return datetime.date.fromisoformat(str(run_date))


def write_snapshot(df: DataFrame, path: str, run_date, order: list[Column] | None = None) -> None:
    """Publish ``df`` as the snapshot of ``run_date`` at ``path``, in place of an earlier one.

    ``order`` sorts the written rows (the snapshot is then read back in that order per file).
    """
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (df.orderBy(*order) if order else df).write.parquet(f"{path}/run_date={as_date(run_date)}/run={run}")


def _newest_runs(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of the newest run of every date. The names of the files tell, so none is opened."""
    runs = {re.match(r"(.*/run_date=([0-9-]+)/run=[^/]+)/", file).groups()
            for file in spark.read.parquet(path).inputFiles()}
    return {date: folder for folder, date in sorted(runs)}


def snapshot_dates(spark: SparkSession, path: str) -> list[str]:
    """The dates published at ``path``, in order."""
    return sorted(_newest_runs(spark, path)) if snapshot_exists(spark, path) else []


def read_snapshot(spark: SparkSession, path: str, run_date=None) -> DataFrame:
    """The snapshot of ``run_date``, or those of all dates, with the column ``run_date``.

    What is returned stays readable when the date is published again.
    """
    runs = _newest_runs(spark, path)
    dates = sorted(runs) if run_date is None else [str(as_date(run_date))]
    if not set(dates) <= runs.keys():
        raise ValueError(f"no snapshot of {dates[0]} at {path}")
    df = spark.read.option("basePath", path).parquet(*(runs[date] for date in dates))
    return df.drop("run").withColumn("run_date", F.col("run_date").cast("date"))


def snapshot_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
