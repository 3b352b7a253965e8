"""Fingerprints and their components against all pairs, and the masks' promise."""

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from betlake.llm import fingerprints

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(rows):
    """(id, fingerprint, smallest id in reach) of (id, fingerprint) rows, by comparing every pair."""
    label = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (rows[a][1] ^ rows[b][1]).bit_count() <= 2:
            label = [label[a] if x == label[b] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if x == y and r[0] is not None), default=None) for x in set(label)}
    return sorted(((i, f"{p:016x}", least[x]) for (i, p), x in zip(rows, label)), key=str)


def test_every_pair_in_the_radius_meets_under_a_mask():
    for radius in (1, 2, 3):
        masks = fingerprints.covering_masks(radius, 20)
        assert all(any(not m & sum(1 << i for i in at) for m in masks) for at in combinations(range(20), radius))
        assert len(masks) == 2 ** (radius + 1) - 1 and min(m.bit_count() for m in fingerprints.covering_masks(radius)) >= 32


def test_documents_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    long = " ".join(f"w{i}" for i in rng.integers(0, 5000, 3000))
    texts = [None, "", " \t\n", "One", "one", "two words", "ÉTÉ été Été", "a\u00a0b c", long, long + " end", long.replace("w7 ", "x "), "x " * 200_000]
    texts += [" ".join(rng.choice(["red", "blue", "green", "grey"], 6)) for _ in range(60)]
    rows = [(i * 7 % 101, t, 1) for i, t in enumerate(texts)] + [(3, "One", 1), (3, "One", 1), (None, "ONE", 1), (None, "alone here now", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    got = sorted((tuple(r) for r in fingerprints.fingerprint_components(docs).collect()), key=str)
    assert got == _components([(i, _print(t)) for i, t, _ in rows])
    assert fingerprints.fingerprint_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 3])
def test_crowded_fingerprints(spark, bits):
    """Many fingerprints around a few centres, with chains of neighbours: the links join what all pairs would."""
    rng = np.random.default_rng(bits)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for c in rng.integers(0, 1 << 63, 4) for _ in range(60)}
    prints |= {sum(1 << i for i in range(n)) for n in range(0, 60, 2)}
    rows = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = [tuple(r) for r in fingerprints.near_fingerprints(spark.createDataFrame(rows, "print long")).collect()]
    unsigned = lambda p: p % (1 << 64)
    assert all((unsigned(a) ^ unsigned(b)).bit_count() <= 2 for a, b in links)
    label = {p: p for p in prints}
    for a, b in links:
        old, new = label[unsigned(a)], label[unsigned(b)]
        label = {p: new if x == old else x for p, x in label.items()}
    want = {(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 2}
    assert all(label[a] == label[b] for a, b in want)
