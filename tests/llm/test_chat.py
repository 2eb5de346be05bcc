"""Chat layouts and exact round trips through the template. All chat turns here are made up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from crosswalker.llm.chat_format import END, format_turns, formatted, read_back, read_turns
from crosswalker.llm.chat_layouts import canonical_turns

PIECES = st.lists(st.sampled_from(
    ["###", "#", "# ", "\\", "\\-", "\\e", "\\n", "\n", "</turn>", "</turn>\n", "<", "/turn>", "é",
     "### assistant\n", "ok "]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PIECES), PIECES),
                max_size=5))
def test_round_trip(turns):
    rows = [{"role": role, "text": text} for role, text in turns]
    made = format_turns(rows)
    assert made["text"].count(END) == len(turns)
    back = read_turns(made["text"], made["loss"])
    assert back["turns"] == rows
    assert back["learned"] == [text for role, text in turns if role == "assistant"]


def test_each_row_is_converted_by_its_own_layout(spark):
    schema = ("id int, layout int, messages array<struct<role: string, content: string>>, "
              "conversations array<struct<from: string, value: string>>, prompt string, "
              "response string, instruction string, input string, output string, note string")
    rows = [
        (1, 9, [("user", "a"), ("assistant", None)], None, None, None, None, None, None, "n"),
        (2, 9, None, [("human", "a"), ("gpt", "b")], None, None, None, None, None, None),
        (3, 9, None, None, "a", "b", None, None, None, None),
        (4, 9, None, None, None, None, "a", "b", "c", None),
        (5, 9, None, None, None, None, None, None, "c", None),
        (6, 9, [], None, None, None, None, None, None, None),
        (7, 9, None, None, "a", None, None, None, None, None)]
    found = canonical_turns(spark.createDataFrame(rows, schema))
    assert found.columns == [f.split()[0] for f in schema.replace("<role: string, content: string>", "")
                             .replace("<from: string, value: string>", "").split(", ")] + ["canonical"]
    got = {r.id: (r.layout, r.canonical and [tuple(t) for t in r.canonical]) for r in found.collect()}
    assert got == {
        1: ("messages", [("user", "a"), ("assistant", "")]),
        2: ("conversations", [("user", "a"), ("assistant", "b")]),
        3: ("prompt", [("user", "a"), ("assistant", "b")]),
        4: ("instruction", [("user", "a\n\nb"), ("assistant", "c")]),
        5: (None, None), 6: ("messages", []), 7: ("prompt", [("user", "a")])}


def test_missing_turns_give_an_empty_text(spark):
    df = spark.createDataFrame([(None,)], "canonical array<struct<role: string, text: string>>")
    row = df.withColumn("made", formatted(df["canonical"])).withColumn("back", read_back("made")).first()
    assert row.made.text == "" and row.back.turns == [] and row.back.learned == []
