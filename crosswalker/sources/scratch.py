"""Intermediate tables written to the shared folder.

A job that reads one intermediate result along several paths, or repeats a step until nothing
changes, writes that result once as Parquet and reads it back. The plan stays short, later reads
keep column pruning, and a lost executor never forces the earlier steps to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crosswalker.session import fresh_dir


def landed(df: DataFrame, label: str) -> DataFrame:
    """``df``, written once under the shared folder and read back from there."""
    path = fresh_dir(df.sparkSession, "scratch", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
