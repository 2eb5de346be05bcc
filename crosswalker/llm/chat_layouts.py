"""Brings chat records of different layouts into one form: a list of turns with role and text.

Every layout is a declaration: which nested fields it has, and which expressions make turns of them.
A record's schema fingerprint is the hash of the paths of the fields it fills, as far as any layout
knows them; the layout with that fingerprint converts it. A table may mix layouts, as it does after
reading JSON lines from several sources; each row is converted by its own. Rows whose fingerprint
no layout has keep a missing layout and missing turns, so that they can be set apart and declared.
"""

from __future__ import annotations

import dataclasses
import hashlib
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"


@dataclasses.dataclass(frozen=True)
class Layout:
    """``required`` fields are filled in every record; ``optional`` ones may be missing or null.

    A path names nested fields with dots; [] marks a list of records.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[], Column]

    def fingerprints(self) -> list[str]:
        subsets = itertools.chain.from_iterable(
            itertools.combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [hashlib.sha256("\n".join(sorted((*self.required, *more))).encode()).hexdigest()
                for more in subsets]


def _listed(column: str, role: str, text: str, names: dict[str, str] | None = None):
    """Turns from a list of records; ``names`` gives the usual names of this layout's roles."""
    def turns() -> Column:
        def turn(record: Column) -> Column:
            who = F.coalesce(record[role].cast("string"), F.lit(""))
            for own, usual in (names or {}).items():
                who = F.when(who == own, usual).otherwise(who)
            return F.struct(who.alias("role"),
                            F.coalesce(record[text].cast("string"), F.lit("")).alias("text"))
        return F.transform(column, turn)
    return turns


def _fixed(*parts: tuple[str, tuple[str, ...]]):
    """Turns from single fields; a turn joins its fields by blank lines, if any is filled."""
    def turns() -> Column:
        made = [F.when(F.coalesce(*columns).isNotNull(), F.struct(
            F.lit(role).alias("role"), F.concat_ws("\n\n", *columns).alias("text")))
            for role, columns in parts]
        return F.filter(F.array(*made), lambda turn: turn.isNotNull())
    return turns


LAYOUTS = (
    Layout("turns", ("turns[]",), ("turns[].role", "turns[].text"), _listed("turns", "role", "text")),
    Layout("messages", ("messages[]",), ("messages[].role", "messages[].content"),
           _listed("messages", "role", "content")),
    Layout("conversations", ("conversations[]",),
           ("conversations[].from", "conversations[].value"),
           _listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    Layout("prompt", ("prompt",), ("response", "system"), _fixed(
        ("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("instruction", ("instruction",), ("input", "output", "system"), _fixed(
        ("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def filled_paths(schema: T.StructType) -> dict[str, Column]:
    """Every field path of a schema with the test whether a row fills it."""
    found: dict[str, Column] = {}

    def add(path: str, kind: T.DataType, is_filled: Callable[[Callable[[Column], Column]], Column]):
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found[f"{path}[]"] = is_filled(lambda value: value.isNotNull())
            for field in kind.elementType:
                add(f"{path}[].{field.name}", field.dataType, lambda test, name=field.name: is_filled(
                    lambda value: F.exists(value, lambda record: test(record[name]))))
        elif isinstance(kind, T.StructType):
            for field in kind:
                add(f"{path}.{field.name}", field.dataType, lambda test, name=field.name: is_filled(
                    lambda value: test(value[name])))
        else:
            found[path] = is_filled(lambda value: value.isNotNull())

    for field in schema:
        add(field.name, field.dataType, lambda test, name=field.name: F.coalesce(
            test(F.col(f"`{name}`")), F.lit(False)))
    return found


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with the columns layout and canonical (its turns), which replace namesakes.

    Fields that no layout knows have no effect. A list without any record gives no turns.
    """
    paths = filled_paths(records.schema)
    known = {path for layout in layouts for path in (*layout.required, *layout.optional)}
    used = [F.when(test, F.lit(path)) for path, test in sorted(paths.items()) if path in known]
    fingerprint = F.sha2(F.concat_ws("\n", F.lit(None).cast("string"), *used), 256)
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        fields = {*layout.required, *layout.optional}
        if not fields <= paths.keys():
            # Columns that a layout could read may be absent from this table.
            if not {*layout.required} <= paths.keys() or any("[]" in field for field in fields):
                continue
            for absent in fields - paths.keys():
                records = records.withColumn(absent, F.lit(None).cast("string"))
        fits = F.col("_fingerprint").isin(layout.fingerprints())
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, layout.turns().cast(TURNS)).otherwise(turns)
    added = [column for column in records.columns if column not in paths and "." not in column]
    return (records.withColumn("_fingerprint", fingerprint)
            .withColumns({"layout": name, "canonical": turns})
            .drop("_fingerprint", *(c for c in added if c in known)))
