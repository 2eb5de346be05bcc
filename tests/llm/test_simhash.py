"""Fingerprints and groups against bit-by-bit and pair-by-pair versions."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from crosswalker.llm import simhash


def _brute_print(text, k):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    rows = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(row.encode(), 42) for row in rows]
    return sum(1 << bit for bit in range(64)
               if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _brute_groups(prints, max_bits):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_fingerprints_match_bit_counts():
    for text in (None, "", " \t", "One", "a b c", "a b c d", "É é É é\nx Y z " * 9, "a a a a a a a"):
        assert simhash.fingerprint(text, 4) == _brute_print(text, 4)


def test_index_finds_the_groups_of_all_pairs():
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in [*prints][:20]:
        for _ in range(40):
            base ^= 1 << rng.randrange(64)  # drifts away in small steps
            prints.add(base)
    by_rank = sorted(prints, key=lambda g: int("".join(
        str(bit) for bit in np.bitwise_xor.accumulate([int(c) for c in f"{g:064b}"])), 2))
    got = simhash.groups(np.array(by_rank, np.uint64), 4)
    expected = _brute_groups(by_rank, 4)
    assert len(set(zip(got.tolist(), expected))) == len(set(expected)) == len(set(got.tolist()))


def test_components_in_spark(spark):
    rng = random.Random(4)
    words = ["ab", "cd", "ef", "gh", "été", "x"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 6))) for _ in range(150)]
    base = [str(rng.random()) for _ in range(200)]
    for i in range(20):
        texts.append(" ".join(base[:i * 5] + ["changed"] + base[i * 5:]))
    texts += [None, "", texts[0], texts[0]]
    ids = rng.sample(range(-50, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, "z") for i, t in zip(ids, texts)],
                                 "doc_id long, text string, fingerprint string")
    prints = [_brute_print(t, 4) for t in texts]
    labels = _brute_groups(prints, 4)
    expected = {i: (p, min(j for j, m in zip(ids, labels) if m == label))
                for i, p, label in zip(ids, prints, labels)}
    for bucket_size in (1024, 1):  # few and many blocks
        got = simhash.near_duplicates(docs, 4, 4, bucket_size=bucket_size).collect()
        assert {r.id: (r.fingerprint % 2 ** 64, r.component) for r in got} == expected
    assert simhash.near_duplicates(docs.limit(0), 4, 4).collect() == []
