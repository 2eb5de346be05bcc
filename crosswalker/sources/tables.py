"""The raw input tables: declared schemas and a reader that cleans text on ingest.

Each table is one Parquet dataset under a root folder, ``<root>/<name>.parquet``. Reading with a
declared schema keeps types stable across deliveries and lets Spark prune columns and push filters
into the scan; text is right-trimmed and blank text becomes NULL unless ``clean=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crosswalker.functions.text import clean_text_columns

L, I, S, D, DB, B, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                         T.DoubleType(), T.BinaryType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "transcripts": _schema(
        ("transcriptid", L), ("companyid", L), ("keydevid", L), ("keydeveventtypeid", I),
        ("transcriptpresentationtypename", S), ("mostimportantdateutc", D),
        ("transcriptcreationdate_utc", D), ("transcriptcreationtime_utc", I), ("headline", S),
        ("transcriptcollectiontypeid", I)),
    "components": _schema(
        ("transcriptcomponentid", L), ("transcriptid", L), ("componentorder", I),
        ("transcriptcomponenttypeid", I), ("transcriptpersonid", L), ("proid", L),
        ("speakertypeid", I), ("componenttext", S)),
    "persons": _schema(
        ("transcriptpersonid", L), ("transcriptpersonname", S), ("companyname", S),
        ("companyid", L), ("proid", L), ("speakertypeid", I)),
    "professionals": _schema(
        ("proid", L), ("companyname", S), ("title", S), ("currentproflag", I)),
    "company_links": _schema(
        ("companyid", L), ("gvkey", S), ("startdate", D), ("enddate", D)),
    "speaker_extract": _schema(
        ("file_name", S), ("row_no", L), ("transcriptpersonid", DB), ("transcriptpersonname", B),
        ("companyname", B), ("loaded_at", TS)),
    "price_targets": _schema(
        ("ticker", S), ("cname", S), ("estimid", S), ("alysnam", S), ("amaskcd", L),
        ("horizon", I), ("value", DB), ("estcur", S), ("anndats", D), ("anntims", I),
        ("actdats", D), ("usfirm", I)),
    "recommendations": _schema(
        ("ticker", S), ("cname", S), ("estimid", S), ("analyst", S), ("amaskcd", L),
        ("ireccd", I), ("etext", S), ("anndats", D), ("anntims", I), ("actdats", D),
        ("usfirm", I)),
    "ticker_links": _schema(
        ("ticker", S), ("permno", L), ("ncusip", S), ("sdate", D), ("edate", D), ("score", I)),
    "security_links": _schema(
        ("gvkey", S), ("linkprim", S), ("liid", S), ("linktype", S), ("lpermno", L),
        ("lpermco", L), ("linkdt", D), ("linkenddt", D)),
    "reviewed_pairs": _schema(
        ("transcriptpersonid", L), ("amaskcd", L), ("is_match", I), ("reviewer", S),
        ("reviewed_at", TS), ("note", S)),
}

CALL_TABLES = ("components", "transcripts", "company_links", "persons", "professionals")
FORECAST_TABLES = ("price_targets", "recommendations", "ticker_links", "security_links")
PIPELINE_TABLES = CALL_TABLES + FORECAST_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, clean: bool = True) -> DataFrame:
    """Read input ``name`` under ``root`` with its declared schema; clean text unless told not to."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return clean_text_columns(df) if clean else df


def read_tables(spark: SparkSession, root: str, names=PIPELINE_TABLES,
                clean: bool = True) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n, clean) for n in names}
