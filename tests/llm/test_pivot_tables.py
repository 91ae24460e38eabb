import re

import numpy as np
from plantline.llm import pivot_tables
from plantline.llm.pivot_tables import fingerprint, link_near, near_fingerprints, simhash_classes
from xxhash import xxh64_intdigest

# Made-up texts: near copies, blanks, short ones and one with more runs than are hashed at once.
BASE = [f"word{i % 97} Zone{i % 31}" for i in range(400)]
TEXTS = [
    " ".join(BASE), " ".join([*BASE[:200], "other", *BASE[201:]]), "\n".join(BASE).upper(), "", None, " \t\n",
    "one two", "one  TWO", "ünï cödé 🙂 x y", "w " * 150_000,
]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_classes(bits, limit):
    """First row that each row is connected with, by comparing all."""
    part = list(range(len(bits)))
    for i, one in enumerate(bits):
        for j, other in enumerate(bits[:i]):
            if (one ^ other).bit_count() <= limit and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return part


def crowd(count, seed):
    """Made-up fingerprints, most of them a few bits away from one of five."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**63, 5, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (count, 3), dtype=np.uint64), axis=1)
    near = centres[rng.integers(0, 5, count)] ^ flips
    return np.unique(np.where(rng.random(count) < 0.7, near, rng.integers(0, 2**64, count, dtype=np.uint64)))


def test_fingerprints_equal_plain_ones():
    assert [fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


def test_links_connect_what_all_comparisons_connect(spark, monkeypatch):
    bits = crowd(600, 1)
    want = plain_classes(bits.tolist(), 4)
    common = link_near(np.zeros(len(bits), np.uint64), bits).tolist()
    assert [common.index(c) for c in common] == want
    monkeypatch.setattr(pivot_tables, "BLOCK", 60)
    table = spark.createDataFrame([(b,) for b in bits.view(np.int64).tolist()], "bits long").repartition(3)
    row = {b: i for i, b in enumerate(bits.view(np.int64).tolist())}
    part = list(range(len(bits)))
    for a, b in near_fingerprints(table).collect():
        low, high = sorted((part[row[a]], part[row[b]]))
        part = [low if p == high else p for p in part]
    assert part == want


def test_classes_of_documents(spark):
    rows = [(i + 10, text, 1) for i, text in enumerate(TEXTS)] + [(5, "one two", 2), (None, "one two", 2), (None, "nobody else", 2), (10, TEXTS[0], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    got = sorted(map(tuple, simhash_classes(docs).collect()), key=str)
    prints = [plain_fingerprint(text) for _, text, _ in rows]
    part = plain_classes(prints, 4)
    least = [min((rows[j][0] for j in range(len(rows)) if part[j] == p and rows[j][0] is not None), default=None) for p in part]
    assert got == sorted(((i, f"{p:016x}", c) for (i, _, _), p, c in zip(rows, prints, least)), key=str)
    assert simhash_classes(docs.limit(0)).collect() == []
