"""Drops lines that many documents share, such as menus, licences and footers.

A line's key is the line without ASCII blanks at its ends, with A-Z in lower case. Lines are
exploded and their keys hashed; keys found in many documents are dropped everywhere but in the one
document with the largest id. Only hashes, ids and line numbers are grouped and joined; the texts
move once, to meet the numbers of the lines that they lose, and are put together again by position.

Counting is partial before each shuffle, so a line that a third of all documents hold costs one row
per task. Hashes have 96 bits, so that different lines do not meet in corpora of any real size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalker.sources.scratch import landed

BLANKS = " \t\n\v\f\r"
MIN_DOCS = 3
MIN_CHARS = 20

# What the digest of kept lines per document must be, as DuckDB states it.
KEPT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
common AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
  SELECT keyed.*, common.key IS NOT NULL AND doc_id <> keeper AS gone
  FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT gone), ''))
         AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _folded(text: Column) -> Column:
    """A-Z in lower case; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                      counts: bool = False) -> DataFrame:
    """``docs`` without the lines whose key at least ``min_docs`` documents hold.

    Keys of fewer than ``min_chars`` characters never count. The document with the largest id among
    those with a key keeps all its lines of that key. Rows with the same id are one document for
    the count. A missing text stays missing. Every column is kept; with ``counts``, n_lines and
    n_dropped are added (or replaced).
    """
    text = F.col(text_col)
    keys = F.transform(F.split(_folded(text), "\n", -1), lambda line: F.trim(line, F.lit(BLANKS)))
    lines = landed(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                    F.posexplode(keys).alias("line_no", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "version", "line_no", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")), "lines")
    # Written, so that the join can split the rows of a line that very many documents hold.
    common = landed(lines.groupBy("h1", "h2")
                    .agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"))
                    .where(F.col("n_docs") >= min_docs).drop("n_docs"), "common_lines")
    gone = (lines.join(common, ["h1", "h2"]).where(F.col("id") != F.col("keeper"))
            .groupBy("id", "version").agg(F.collect_set("line_no").alias("gone")))
    rows = docs.select(F.struct("*").alias("row"), F.split(text, "\n", -1).alias("lines"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"),
                       lambda line_no: F.get("lines", line_no))
    new_text = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    # Rows that share an id may have different texts, and line numbers belong to a text.
    same = (F.col("row")[id_col] == F.col("id")) & (F.xxhash64(F.col("row")[text_col]) == F.col("version"))
    result = (rows.join(gone, same, "left")
              .withColumn("row", F.col("row").withField(text_col, new_text)))
    if counts:
        n_lines = F.when(F.col("lines").isNull(), 1).otherwise(F.size("lines")).cast("long")
        n_gone = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long")
        result = result.withColumn("row", F.col("row").withField("n_lines", n_lines)
                                   .withField("n_dropped", n_gone))
    return result.select("row.*")
