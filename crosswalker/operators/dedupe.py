"""One row per key, chosen by a total order.

``first_by`` is an aggregation, not a window: every map task first reduces its rows to one per key
(partial aggregation), so a key that holds a large share of all rows costs one row per task in the
shuffle instead of all of its rows in one task. The order is encoded as a struct whose natural
ordering is the requested one, and ``min`` of (order, payload) picks the row; the payload breaks
any remaining tie, so the choice never depends on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class By:
    """One ordering term: column name, direction and where NULLs go."""
    col: str
    desc: bool = False
    nulls_last: bool | None = None  # default: first when ascending, last when descending

    def terms(self, dtype: T.DataType) -> list[Column]:
        c = F.col(self.col)
        nulls_last = self.nulls_last if self.nulls_last is not None else self.desc
        flag = c.isNull() if nulls_last else c.isNotNull()
        if not self.desc:
            return [flag, c]
        if isinstance(dtype, T.DateType):
            return [flag, -F.unix_date(c)]
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            return [flag, -c.cast("long")]
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
            return [flag, -c]
        raise TypeError(f"descending order on {dtype} is not supported for {self.col}")


def asc(col: str, nulls_last: bool | None = None) -> By:
    return By(col, False, nulls_last)


def desc(col: str, nulls_last: bool | None = None) -> By:
    return By(col, True, nulls_last)


def ranked(df: DataFrame, order: list[By | str], payload: list[str]) -> Column:
    """A struct of ``payload`` whose smallest value is the row first under ``order``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    terms = [term.alias(f"_o{i}_{j}") for i, o in enumerate(o if isinstance(o, By) else asc(o) for o in order)
             for j, term in enumerate(o.terms(types[o.col]))]
    return F.struct(*terms, *[F.col(c).alias(c) for c in payload])


def first_by(df: DataFrame, keys: list[str], order: list[By | str],
             columns: list[str] | None = None) -> DataFrame:
    """For each distinct ``keys`` (NULL equal to NULL), the row first under ``order``.

    Returns ``columns`` (default: all columns of ``df``) in the order given.
    """
    columns = columns or df.columns
    packed = ranked(df, order, [c for c in columns if c not in keys])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c)
                           for c in columns])
