"""Effective-dated links compared by calendar year.

A link row carries a start and an end date, either of which may be open (NULL). A fact of year
``y`` uses every link whose start year is at most ``y`` and whose end year is at least ``y``, both
inclusive, so a link that changes in mid-year gives two rows for that year. A fact with an unknown
year only uses links with an open start. The join is an equi-join on the link key with this range
test as a residual, so Spark hashes or sorts on the key and never compares all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_in_year(year: Column, start: Column, end: Column) -> Column:
    start_ok = start.isNull() | (F.year(start) <= year)
    end_ok = end.isNull() | year.isNull() | (year <= F.year(end))
    return start_ok & end_ok


def link_by_year(facts: DataFrame, links: DataFrame, on: list[tuple[str, str]], year: str,
                 start: str, end: str, take: list[str], how: str = "inner") -> DataFrame:
    """Join ``facts`` to the ``links`` valid in the fact's ``year``.

    ``on`` pairs a fact column with a link column; ``take`` lists the link columns to add.
    ``how`` is 'inner' (unlinked facts drop) or 'left' (they keep NULLs).
    """
    fa, li = facts.alias("_f"), links.alias("_l")
    cond = None
    for fc, lc in on:
        term = F.col(f"_f.{fc}") == F.col(f"_l.{lc}")
        cond = term if cond is None else cond & term
    cond = cond & valid_in_year(F.col(f"_f.{year}"), F.col(f"_l.{start}"), F.col(f"_l.{end}"))
    joined = fa.join(li, cond, how)
    return joined.select(*[F.col(f"_f.{c}") for c in facts.columns],
                         *[F.col(f"_l.{c}") for c in take])
