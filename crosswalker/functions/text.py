"""Text rules shared by every step.

Raw text arrives padded and sometimes blank. The matching rules treat trailing blanks as absent and
blank text as missing, so every text column is right-trimmed of spaces and an empty result becomes
NULL. Regular expressions run on the JVM (Java syntax); the character classes below give the
Unicode meaning of whitespace and word characters that the name rules are defined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode whitespace: ASCII tab to carriage return, the four separators U+001C to U+001F,
# next line U+0085, and every space, line and paragraph separator.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NOT_WS = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
# Word characters: letters and digits of any script, and underscore.
WORD = r"[\p{L}\p{N}_]"
NOT_WORD = r"[^\p{L}\p{N}_]"
# ASCII punctuation: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"


def blank_to_null(col: Column) -> Column:
    """Right-trim spaces; an empty result is NULL."""
    trimmed = F.rtrim(col)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def clean_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply ``blank_to_null`` to the given (default: all) string columns, keeping column order."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select([blank_to_null(F.col(c)).alias(c) if c in targets else F.col(c)
                      for c in df.columns])


def strip_ws(col: Column) -> Column:
    """Remove Unicode whitespace from both ends."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+\z", "")


def empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)
