"""Surname and given-name match keys, as native Spark column expressions.

Speaker names on calls are free text ("Nora T. Quillfeather II", "Analyst for Oto Brackwater",
"Ines Marlow – Harbour Bank"); analyst names on forecast rosters are upper-case surnames padded
to a fixed width with an initial ("TAMBLYN       O"), or two-person teams ("FENN/AKERS    R").
Both are reduced to surname keys that the match joins on. The rules are applied in order; they
decide which rows match, so known quirks are kept (a particle found inside a given name, a roster
surname cut at an embedded "IV"). Everything runs on the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalker.functions.text import ASCII_PUNCT, NOT_WORD, NOT_WS, WORD, WS, empty_to_null, strip_ws

PARSE_ERROR = "Error"

# Speaker rule 3: characters and suffixes deleted, and markers that start a trailing affiliation
# (comma, "from", "with", en dash, spaced hyphen) deleted with the rest of the line.
SPEAKER_NOISE = r"[()?\-]|III|II|IV|Jr\.|Sr\.|,[^\n]*|from[^\n]*|with[^\n]*|–[^\n]*| - [^\n]*"
# Speaker rule 4: the name ends at the first "; " or " of " ...
SPEAKER_TAIL = r"(?s)( of |;).*"
# ... and a stand-in ("Analyst for Y") is resolved to what follows the last " for ".
SPEAKER_STANDIN = " for "
# Speaker rule 5: surname particles Van Den, Van, De, Di, Den, Din (first letter either case).
SURNAME_PARTICLE = rf"(Van Den|Van|[dD][ei]n?){WS}+{WORD}*"
# Roster cut: from the first comma, generational suffix, or a wide gap before an initial.
ROSTER_CUT = rf"(,|III|II|IV|JR|SR|{WS}{{3,}}{WORD})[^\n]*"


def _finish(token: Column) -> Column:
    """No token means the name could not be parsed; an empty key is missing."""
    key = F.upper(F.regexp_replace(token, r"[^A-Za-z0-9_]", ""))
    return F.when(token == "", F.lit(PARSE_ERROR)).when(key != "", key)


# Speaker rule 2: all periods are deleted when the last non-whitespace character is one.
FINAL_PERIOD = rf"\.{WS}*\z"


def _speaker_core(name: Column) -> Column:
    """Rules 1 to 4: the cleaned name that both keys are taken from."""
    no_digits = F.regexp_replace(name, r"\p{Nd}+", "")
    no_periods = F.when(no_digits.rlike(FINAL_PERIOD), F.replace(no_digits, F.lit("."), F.lit(""))
                        ).otherwise(no_digits)
    denoised = F.regexp_replace(no_periods, SPEAKER_NOISE, "")
    head = F.regexp_replace(denoised, SPEAKER_TAIL, "")
    return F.substring_index(head, SPEAKER_STANDIN, -1)


def _with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns that are worked out once per row, wherever they are used.

    A filter on a column is otherwise moved below the projection that makes it, with a copy of the whole
    expression for every mention. Rules that build on each other then outgrow what Spark compiles. No
    filter moves below a generated row, even if there is just one.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def add_speaker_keys(df: DataFrame, name: str = "transcriptpersonname", fname: str = "fname",
                     lname: str = "lname") -> DataFrame:
    """Add given-name and surname keys of the free-text speaker name column ``name``.

    NULL names give NULL keys; a name with no token left gives 'Error'. Every regular expression is
    evaluated once per row.
    """
    core = "_name_core"
    staged = _with_computed(df, **{core: _speaker_core(F.col(name))})
    c = F.col(core)
    particle = F.regexp_extract(c, SURNAME_PARTICLE, 0)
    base = F.when(c.contains("."), F.substring_index(c, ".", -1)).otherwise(
        F.regexp_replace(c, ASCII_PUNCT, ""))
    staged = _with_computed(staged, _name_particle=particle, _name_base=base)
    last_token = F.regexp_extract(F.col("_name_base"), rf"({NOT_WS}+){WS}*\z", 1)
    first_token = F.regexp_extract(c, rf"^{WS}*({NOT_WS}+)", 1)
    surname_token = F.when(F.col("_name_particle") != "", F.col("_name_particle")).otherwise(last_token)
    staged = _with_computed(staged, _name_first=first_token, _name_last=surname_token)
    keyed = _with_computed(staged, **{fname: _finish(F.col("_name_first")), lname: _finish(F.col("_name_last"))})
    return keyed.drop(core, "_name_particle", "_name_base", "_name_first", "_name_last")


def _roster_cut(col: Column) -> Column:
    return F.regexp_replace(col, ROSTER_CUT, "")


def add_roster_keys(df: DataFrame, name: str = "analyst", lname1: str = "lname1",
                    lname2: str = "lname2") -> DataFrame:
    """Add the surname keys of the roster name column ``name``.

    A team 'A/B' gives two keys, each cut and upper-cased with spaces and punctuation kept; other
    parts are ignored. A single name of several tokens loses its last character (the initial), is
    cut, and keeps only word characters; its second key is NULL.
    """
    parts = F.split(F.col(name), "/")
    is_team = F.size(parts) > 1
    several_tokens = F.col(name).rlike(rf"{NOT_WS}{WS}+{NOT_WS}")
    dropped = F.when(several_tokens, strip_ws(F.left(F.col(name), F.char_length(F.col(name)) - 1))
                     ).otherwise(F.col(name))
    staged = df.select("*", is_team.alias("_team"),
                       F.try_element_at(parts, F.lit(1)).alias("_part1"),
                       F.try_element_at(parts, F.lit(2)).alias("_part2"),
                       dropped.alias("_single"))
    team1 = empty_to_null(F.upper(_roster_cut(F.col("_part1"))))
    team2 = empty_to_null(F.upper(_roster_cut(F.col("_part2"))))
    single = empty_to_null(F.upper(F.regexp_replace(_roster_cut(F.col("_single")), NOT_WORD, "")))
    keyed = _with_computed(staged, **{lname1: F.when(F.col("_team"), team1).otherwise(single),
                                      lname2: F.when(F.col("_team"), team2)})
    return keyed.drop("_team", "_part1", "_part2", "_single")
