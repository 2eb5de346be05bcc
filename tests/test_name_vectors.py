"""Surname keys on a broad set of speaker and roster names, expected keys traced by hand."""

from __future__ import annotations

import pytest

from crosswalker.functions.names import add_roster_keys, add_speaker_keys

# Invented speaker names, one or more for each rule, with (fname, lname). '\t' and '\xa0' are a tab
# and a no-break space; one name carries a mis-decoded apostrophe.
SPEAKER_VECTORS = [
    ("Tilda Moss", "TILDA", "MOSS"),
    ("Quentin", "QUENTIN", "QUENTIN"),
    ("Edda R. Lindgrove", "EDDA", "LINDGROVE"),
    ("\xa0Otis\xa0F.\xa0Garrowby\t", "OTIS", "GARROWBY"),
    ("Petra Holm 12:07", "PETRA", "HOLM"),
    ("(Milo Tarn?)", "MILO", "TARN"),
    ("Sela Ash-Burrow", "SELA", "ASHBURROW"),
    ("Ivo Crane II", "IVO", "CRANE"),
    ("Ruth Ember, Sr.", "RUTH", "EMBER"),
    ("Gil Thorne, CFA", "GIL", "THORNE"),
    ("Dora Finch from Lakeside", "DORA", "FINCH"),
    ("Noel Birch with Lakeside Partners", "NOEL", "BIRCH"),
    ("Ines Marlow – Harbour Bank", "INES", "MARLOW"),
    ("Jonas Pike - Harbour Bank; Director", "JONAS", "PIKE"),
    ("Vera Lund of Harbour Bank", "VERA", "LUND"),
    ("Tess Arbor for Oto Brackwater", "OTO", "BRACKWATER"),
    ("Maud O'Tarrow", "MAUD", "OTARROW"),
    ("Rolf Oâ€™Quill", "ROLF", "OQUILL"),
    ("Greta Van Loon", "GRETA", "VANLOON"),
    ("Paul Van Den Moor", "PAUL", "VANDENMOOR"),
    ("Elsa Di Corvo", "ELSA", "DICORVO"),
    # Quirks the rules keep on purpose.
    ("Trudi Marsh", "TRUDI", "DIMARSH"),          # a particle found inside the given name
    ("Otto Van Der Moor", "OTTO", "VANDER"),      # only one word follows the particle
    ("Karl Moss Jr.", "KARL", "JR"),              # the final period goes before suffixes are cut
    ("Lou Askwith", "LOU", "ASK"),                # 'with' starts an affiliation even inside a word
    ("Lou Ask CFA", "LOU", "CFA"),                # a title without a comma stays
    ("Zoë Brûlart", "ZO", "BRLART"),              # letters outside ASCII are dropped from keys
]

# Invented roster names, with (lname1, lname2).
ROSTER_VECTORS = [
    ("TAMBLYN       O", "TAMBLYN", None),
    ("MOSS", "MOSS", None),
    ("FENN/AKERS    R", "FENN", "AKERS"),
    ("LINDGROVE/TARN", "LINDGROVE", "TARN"),
    ("ASH-BURROW    S", "ASHBURROW", None),
    ("DE CORVO      E", "DECORVO", None),
    ("EMBER,SR.     R", "EMBER", None),
    ("CRANE III     I", "CRANE", None),
    ("O'TARROW      M", "OTARROW", None),
    ("OLIVERSEN     D", "OL", None),               # cut at an embedded 'IV'
    ("IVERSHAM      D", None, None),               # cut to nothing
    ("VAN MOOR", "VANMOO", None),                  # the last character is taken for an initial
    ("O'TARN/FOX/LUND", "O'TARN", "FOX"),          # team names keep punctuation; a third is ignored
]


@pytest.fixture(scope="module")
def speaker_keys(spark):
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(SPEAKER_VECTORS)],
                               "i int, transcriptpersonname string")
    return {r.i: (r.fname, r.lname) for r in add_speaker_keys(df).collect()}


@pytest.fixture(scope="module")
def roster_keys(spark):
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(ROSTER_VECTORS)],
                               "i int, analyst string")
    return {r.i: (r.lname1, r.lname2) for r in add_roster_keys(df).collect()}


@pytest.mark.parametrize("i", range(len(SPEAKER_VECTORS)), ids=[v[0] for v in SPEAKER_VECTORS])
def test_speaker_vector(speaker_keys, i):
    _, fname, lname = SPEAKER_VECTORS[i]
    assert speaker_keys[i] == (fname, lname)


@pytest.mark.parametrize("i", range(len(ROSTER_VECTORS)), ids=[v[0] for v in ROSTER_VECTORS])
def test_roster_vector(roster_keys, i):
    _, lname1, lname2 = ROSTER_VECTORS[i]
    assert roster_keys[i] == (lname1, lname2)
