"""Raw extract files: detect each file's text encoding, decode, and transcode.

Extract files arrive as raw rows with text still in bytes. Most files are UTF-8; some were written
in Latin-1. A file is decoded as UTF-8 only when every one of its byte values is valid UTF-8;
otherwise all of its values are decoded as Latin-1, so one file never mixes encodings. The
decision is a per-file ``bool_and`` aggregated on the executors and joined back by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalker.functions.text import blank_to_null
from crosswalker.sources.csv import ENCODING_NAMES, check_encodable, csv_writer

TEXT_COLUMNS = ("transcriptpersonname", "companyname")
OUTPUT_COLUMNS = ["file_name", "row_no", "transcriptpersonid", "transcriptpersonname",
                  "companyname", "encoding"]


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def file_encodings(raw: DataFrame, text_columns=TEXT_COLUMNS) -> DataFrame:
    """(file_name, encoding): 'utf-8' when every non-NULL byte value of the file is valid UTF-8."""
    valid = F.lit(True)
    for c in text_columns:
        valid = valid & F.coalesce(F.is_valid_utf8(F.col(c)), F.lit(True))
    per_file = raw.groupBy("file_name").agg(F.bool_and(valid).alias("_utf8"))
    return per_file.select("file_name", F.when(F.col("_utf8"), "utf-8").otherwise("latin-1")
                           .alias("encoding"))


def decode_extract_rows(raw: DataFrame, text_columns=TEXT_COLUMNS) -> DataFrame:
    """Typed, decoded rows: one per (file_name, row_no), with the file's encoding."""
    raw = lowercase_columns(raw)
    enc = file_encodings(raw, text_columns)
    joined = raw.join(enc, "file_name")
    decoded = {c: blank_to_null(F.when(F.col("encoding") == "utf-8", F.decode(F.col(c), "UTF-8"))
                                .otherwise(F.decode(F.col(c), "ISO-8859-1")))
               for c in text_columns}
    out = joined.select("file_name", "row_no",
                        F.col("transcriptpersonid").cast("long").alias("transcriptpersonid"),
                        *[decoded[c].alias(c) for c in text_columns], "encoding")
    # Rows sharing (file_name, row_no) are delivered copies of one row.
    return out.distinct()


def transcode_files(decoded: DataFrame, out_dir: str,
                    columns=("transcriptpersonid", "transcriptpersonname", "companyname")) -> DataFrame:
    """Write one CSV per extract file in its detected encoding under ``out_dir/<encoding>/``.

    Rows of one file are brought to one task so each file becomes one CSV file, in row order.
    Returns (file_name, encoding, n_rows).
    """
    for encoding in ENCODING_NAMES:
        part = decoded.where(F.col("encoding") == encoding)
        check_encodable(part.select(*columns), encoding)
        files = (part.repartition("file_name").sortWithinPartitions("file_name", "row_no")
                 .select("file_name", *columns))
        csv_writer(files, encoding).partitionBy("file_name").csv(f"{out_dir}/{encoding}")
    return decoded.groupBy("file_name", "encoding").agg(F.count(F.lit(1)).alias("n_rows"))
