"""Surname and given-name keys on hand-written names, including awkward ones."""

from __future__ import annotations

from crosswalker.functions.names import PARSE_ERROR, add_roster_keys, add_speaker_keys


def speaker_keys(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)],
                               "i int, transcriptpersonname string")
    rows = add_speaker_keys(df).orderBy("i").collect()
    return [(r.fname, r.lname) for r in rows]


def roster_keys(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, analyst string")
    rows = add_roster_keys(df).orderBy("i").collect()
    return [(r.lname1, r.lname2) for r in rows]


def test_plain_and_decorated_speaker_names(spark):
    got = speaker_keys(spark, [
        "Tilda Moss",
        "Nora T. Quillfeather II",
        "Analyst for Oto Brackwater",
        "Ines Marlow – Harbour Bank",
        "Una Pell, CFA",
        "Lars Tuck from Acme Securities",
    ])
    assert got == [("TILDA", "MOSS"), ("NORA", "QUILLFEATHER"), ("OTO", "BRACKWATER"),
                   ("INES", "MARLOW"), ("UNA", "PELL"), ("LARS", "TUCK")]


def test_surname_particles_stay_with_the_surname(spark):
    got = speaker_keys(spark, ["Peter Van Den Berg", "Luca Di Marco", "Anna de Vries"])
    assert [lname for _, lname in got] == ["VANDENBERG", "DIMARCO", "DEVRIES"]


def test_missing_and_unparseable_speaker_names(spark):
    got = speaker_keys(spark, [None, "(?)"])
    assert got[0] == (None, None)
    assert got[1] == (PARSE_ERROR, PARSE_ERROR)


def test_roster_names_single_and_team(spark):
    got = roster_keys(spark, ["TAMBLYN       O", "FENN/AKERS    R", "MOSS", "O'QUILL       P",
                              None])
    assert got == [("TAMBLYN", None), ("FENN", "AKERS"), ("MOSS", None), ("OQUILL", None),
                   (None, None)]
