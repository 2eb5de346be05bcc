"""Writes canonical turns as one training text each conversation, with a loss mask.

A turn is ``### role``, a line break, the text and ``</turn>``. Control strings that occur inside a
role or text are broken by a mark, so they never look like a turn's start or end, and everything can
be read back exactly. The loss mask lists the character spans of the assistant's texts; marks
and role lines are outside of it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

START, END = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"
_MARK = "\\-"  # stands inside a control string; a backslash of the text itself becomes \e
_CONTROL = re.compile(r"#(?=##)|<(?=/turn>)")
FORMATTED = pa.struct([("text", pa.string()), ("loss", pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
READ = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                  ("learned", pa.list_(pa.string()))])


def escape(text: str) -> str:
    return _CONTROL.sub(lambda match: match[0] + _MARK, text.replace("\\", "\\e"))


def unescape(text: str) -> str:
    return text.replace(_MARK, "").replace("\\n", "\n").replace("\\e", "\\")


def format_turns(turns: list[dict]) -> dict:
    """The text of a conversation and the spans (end exclusive) of what the assistant says."""
    parts, spans, length = [], [], 0
    for turn in turns:
        head = START + escape(turn["role"] or "").replace("\n", "\\n") + "\n"
        body = escape(turn["text"] or "")
        start = length + len(head)
        if turn["role"] == LEARNED_ROLE:
            spans.append({"start": start, "end": start + len(body)})
        parts += [head, body, END]
        length = start + len(body) + len(END)
    return {"text": "".join(parts), "loss": spans}


def read_turns(text: str, loss: list[dict]) -> dict:
    """The turns of a formatted text, and the texts under its loss mask, all unescaped."""
    turns = []
    for part in text.split(END)[:-1]:
        role, _, body = part.removeprefix(START).partition("\n")
        turns.append({"role": unescape(role), "text": unescape(body)})
    return {"turns": turns,
            "learned": [unescape(text[span["start"]:span["end"]]) for span in loss]}


def formatted(turns: Column) -> Column:
    """text and loss of canonical turns; missing turns give an empty text."""

    @F.arrow_udf("struct<text: string, loss: array<struct<start: long, end: long>>>")
    def written(batch: pa.Array) -> pa.Array:
        return pa.array([format_turns(row.as_py() or []) for row in batch], FORMATTED)

    return written(turns)


def read_back(conversation: Column) -> Column:
    """turns and learned texts of what ``formatted`` made."""

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned: array<string>>")
    def read(batch: pa.Array) -> pa.Array:
        return pa.array([read_turns(row["text"].as_py(), row["loss"].as_py()) for row in batch], READ)

    return read(conversation)
