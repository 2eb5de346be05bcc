"""The hand-off files as the matching step receives them.

The call-side match input travels between steps as a UTF-8 CSV, the forecast-side one in Latin-1. Writers upstream are not
always this library: integers may arrive as floats ('2010.0'), trailing fields may be missing and
single fields may hold text that is not a number. The reader therefore takes columns by position
under the declared schema, keeps every data line, and counts for each row the fields that are
present but fail their type, so damaged rows can be reviewed instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalker.sources.csv import bad_field_counts, is_bad, read_csv_text, read_typed_csv

# Declared schema of the call-side hand-off file, in column order.
TRANSCRIPT_HANDOFF_SCHEMA = T.StructType([
    T.StructField("transcriptpersonid", T.LongType()),
    T.StructField("proid", T.LongType()),
    T.StructField("companyofperson", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gvkey", T.StringType()),
    T.StructField("fname", T.StringType()),
    T.StructField("lname", T.StringType()),
])

# Declared schema of the forecast hand-off file, in column order.
FORECAST_HANDOFF_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("estimid", T.StringType()),
    T.StructField("amaskcd", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("permno", T.LongType()),
    T.StructField("gvkey", T.StringType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("lname1", T.StringType()),
    T.StructField("lname2", T.StringType()),
])

# Characters that the matching step reserves for each text column.
DECLARED_WIDTHS = {"companyofperson": 92, "gvkey": 6, "fname": 19, "lname": 22, "ticker": 6, "estimid": 8,
                   "analyst": 20, "lname1": 17, "lname2": 12}


def read_forecast_handoff(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the forecast hand-off file plus ``bad_fields`` per row."""
    return read_typed_csv(spark, path, FORECAST_HANDOFF_SCHEMA, "latin-1")


def forecast_handoff_bad_fields(spark: SparkSession, path: str) -> DataFrame:
    """One row: per column, the number of lines whose field is present but fails its type."""
    text = read_csv_text(spark, path, FORECAST_HANDOFF_SCHEMA.fieldNames(), "latin-1")
    return bad_field_counts(text, FORECAST_HANDOFF_SCHEMA)


def field_report(text: DataFrame, file: str, schema: T.StructType,
                 widths: dict[str, int] | None = None) -> DataFrame:
    """What is wrong with each column of a file that was read as text by position.

    One row per column: n_rows (data lines), n_empty (fields absent or empty), n_bad (other fields that
    fail their type) and n_too_long (fields over the declared width; null for columns without one). All
    columns are counted in one pass, so the file is read once, and only counts are shuffled.
    """
    widths = DECLARED_WIDTHS if widths is None else widths

    def counts(field: T.StructField):
        value = F.col(field.name)
        too_long = F.lit(None).cast("long")
        if field.name in widths and isinstance(field.dataType, T.StringType):
            too_long = F.count_if(F.char_length(value) > widths[field.name])
        return F.struct(F.lit(file).alias("file"), F.lit(field.name).alias("column"),
                        F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.coalesce(value, F.lit("")) == "").alias("n_empty"),
                        F.count_if(is_bad(field)).alias("n_bad"), too_long.alias("n_too_long"))

    return (text.agg(F.array(*map(counts, schema.fields)).alias("columns"))
            .select(F.explode("columns").alias("c")).select("c.*"))


def handoff_field_report(spark: SparkSession, transcript_path: str, forecast_path: str) -> DataFrame:
    """``field_report`` of both hand-off files, read back from disk in their encodings."""
    files = [("transcript", transcript_path, TRANSCRIPT_HANDOFF_SCHEMA, "utf-8"),
             ("forecast", forecast_path, FORECAST_HANDOFF_SCHEMA, "latin-1")]
    calls, forecasts = (field_report(read_csv_text(spark, path, schema.fieldNames(), encoding), file, schema)
                        for file, path, schema, encoding in files)
    return calls.unionByName(forecasts)
