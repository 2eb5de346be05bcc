"""Blocked equality match where the right side offers several alternative keys.

Matching a speaker surname against either member of a two-person analyst team is an OR condition.
Evaluated as a join residual it would compare every pair inside a block (firm and year). Instead,
each right row is expanded into one row per distinct non-NULL alternative key, and the match is a
plain equi-join on block columns plus key, which Spark hashes or sorts like any other join. A pair
that matches through both keys appears once, because the alternatives are de-duplicated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_keys(right: DataFrame, alt_keys: list[str], as_col: str = "_match_key") -> DataFrame:
    """One row per right row and distinct non-NULL value among ``alt_keys``."""
    keys = F.array_distinct(F.filter(F.array(*[F.col(k) for k in alt_keys]),
                                     lambda k: k.isNotNull()))
    return right.select("*", F.explode(keys).alias(as_col))


def match_any_key(left: DataFrame, right: DataFrame, block: list[str], left_key: str,
                  alt_keys: list[str], how: str = "inner") -> DataFrame:
    """Pairs with equal ``block`` columns and ``left_key`` equal to any of ``alt_keys``.

    ``block`` must be non-empty: without it the match would be a cross product. The result has
    every left column, and the right columns prefixed with ``r_``. ``how`` may be 'inner',
    'left_semi' or 'left_anti'.
    """
    if not block:
        raise ValueError("a blocked match needs at least one block column")
    exploded = explode_keys(right, alt_keys)
    r = exploded.select(*[F.col(c).alias(f"r_{c}") for c in right.columns],
                        F.col("_match_key"))
    cond = F.col(left_key) == F.col("_match_key")
    for b in block:
        cond = cond & (F.col(b) == F.col(f"r_{b}"))
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop("_match_key")
