import re
from collections import Counter, defaultdict

import numpy as np
from plantline.llm import collocations
from plantline.llm.collocations import equal_partitions, find_collocations

SCHEMA = "lang string, text string, rank string"


def plain_collocations(rows, least, percent, top, most):
    """Count every phrase in a dictionary."""
    counts = defaultdict(Counter)
    for lang, text, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        held = {
            p[s : s + n] for p, a in frequent.items() for n in range(2, len(p)) for s in range(len(p) - n + 1)
            if 100 * a >= percent * own[p[s : s + n]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows():
    """Random words of three languages, one phrase in most texts, and odd rows."""
    rng = np.random.default_rng(3)
    words = np.array(["Kiln", "de", "en", "ofen", "heiß", "zone", "a", "b", "c", "🙂", "x-y", "fr"])
    rows = []
    for i in range(300):
        picked = words[rng.zipf(1.4, 40) % len(words)]
        marks = rng.choice([" ", "  ", "\t", ", ", ".", "\n"], 40, p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])
        rows.append((["en", "de", None][i % 3], "".join(map("".join, zip(picked, marks))) + " New York City", "r"))
    return rows + [("en", None, "r"), ("en", "", None), ("fr", " .\n", "r"), (None, "one " * 50, "r"), rows[0], rows[0]]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for most, percent, top, block in ((3, 50, 2000, 10**6), (4, 80, 7, 500), (3, 50, 2000, 500)):
        monkeypatch.setattr(collocations, "BLOCK", block)
        got = find_collocations(docs, most_words=most, contained_percent=percent, top=top)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, percent, top, most)


def test_large_partitions_are_split_three_ways(monkeypatch):
    monkeypatch.setattr(collocations, "SMALL", 150)
    rng = np.random.default_rng(1)
    words = rng.zipf(1.5, (5000, 3)).astype(np.uint64) % np.uint64(30)
    words[words[:, 1] == 0, 2] = 0
    weights = rng.integers(1, 5, 5000)
    want = Counter()
    for row, weight in zip(words.tolist(), weights.tolist()):
        for n in range(1, 4):
            if 0 not in row[:n]:
                want[tuple(row[:n])] += weight
    got = Counter()
    for depth, rows, totals in equal_partitions(words, weights, 20):
        for row, total in zip(words[rows].tolist(), totals.tolist()):
            got[tuple(row[:depth])] += total
    assert got == Counter({p: n for p, n in want.items() if n >= 20})


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
