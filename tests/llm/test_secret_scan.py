"""Secret spans against plain pattern searches, and candidates of known kinds. All secrets are made up."""

from __future__ import annotations

import hashlib
import random
import re
import string

from crosswalker.llm import jobs
from crosswalker.llm.secret_scan import IDENTIFIERS, secret_spans, secrets

CODE = 'def connect(host):\n    client = Client(host, port=5432)\n    client.login(user)\n    settings["private_key"] = "'


def by_form(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_spans_by_form_equal_plain_searches():
    rng = random.Random(8)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "=", ":", " ", '"', "'", "\n", "AKIA",
             "é", "😀", "abc", "0123456789ab", "ABCDEFGH12", "K", "x=y", "ffffffffffffffffffffffff"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        got = [s for s in secrets(text) if s[0] != "novel"]
        assert [(start, ["assign", "access", "hex"].index(kind), end) for kind, start, end in got] == by_form(text)


def test_random_strings_are_found_by_what_they_add():
    rng = random.Random(9)
    hits = misses = 0
    for _ in range(200):
        secret = "".join(rng.choices(string.ascii_letters + string.digits, k=20)) + "4x"
        hits += ("novel", len(CODE), len(CODE) + 22) in secrets(f'{CODE}{secret}"\n')
        name = "_".join(rng.sample(IDENTIFIERS, 3)) + "_2"
        misses += secrets(f'{CODE}{name}"\n') != []
    assert hits >= 198 and misses <= 2


def test_strings_need_a_telling_word_and_are_found_once():
    secret = "q7Zr0XbT9sLw3VnKf5Hd"
    assert secrets(f"The parcel {secret} has arrived.") == []
    assert secrets(f"key {'-' * 5} {secret}") == [("novel", 10, 30)]
    assert secrets(f"the login is {secret} or {secret}")[0] == ("novel", 13, 33)
    assert secrets(f'private token = "{secret}"') == [("assign", 8, 37)]


def test_column_function(spark):
    texts = [None, "", "password=hunter22", "é😀 password=hunter22", "plain words only", "a" * 2_000_000,
             "a1" * 1_000_000 + " key " + "aé" * 1_000_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", secret_spans("text").alias("s"))
    got = {r.id: [tuple(s) for s in r.s] for r in rows.collect()}
    assert got == {0: [], 1: [], 2: [("assign", 0, 17)], 3: [("assign", 3, 20)], 4: [], 5: [("hex", 0, 2_000_000)],
                   6: [("hex", 0, 2_000_000)]}
    assert rows.limit(0).collect() == []


def test_digests_of_documents(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kinds = ["assign", "access", "hex"]
    for r in jobs.document_secrets(spark, folder).collect():
        spans = by_form(texts[r.doc_id])
        listed = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == i for s in spans) for i in range(3)]
        assert ",".join(s for s in r.spans.split(",") if "novel" not in s) == listed
