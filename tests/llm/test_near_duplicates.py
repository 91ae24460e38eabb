import random

import numpy as np
import pyarrow as pa

from plantline.llm import near_duplicates, sketches
from plantline.llm.graphs import connected_components
from plantline.llm.near_duplicates import near_duplicate_classes, shingle_sets


def classes_by_brute_force(docs):
    """Every pair compared on word tuples, then joined."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and either and 100 * both >= 75 * either:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def invented_documents():
    """Made-up texts: copies with edits, exact copies, and odd rows."""
    pick = random.Random(3)
    vocabulary = [f"word{i}" for i in range(400)]
    docs = []
    for _ in range(12):
        base = pick.choices(vocabulary, k=pick.choice([6, 30, 120]))
        for copy in range(8):
            words = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            docs.append(" ".join(words).upper() if copy == 1 else "  ".join(words))
    docs += [None, "", " \t\n", "one", "ONE", "one two", "two one", "x " * 3000, "x " * 2000]
    return list(enumerate(docs, 5))


def found(spark, docs):
    rows = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}


def test_classes_equal_brute_force(spark):
    docs = invented_documents()
    assert found(spark, docs) == classes_by_brute_force(docs)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    docs = invented_documents()
    assert found(spark, docs) == classes_by_brute_force(docs)


def test_null_ids_stay_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    rows = sorted(near_duplicate_classes(docs).collect(), key=str)
    assert [tuple(r) for r in rows] == [(1, 1, 1, True)] * 2 + [(None, 1, None, True)] * 2
    assert near_duplicate_classes(docs.where("false")).count() == 0


def test_share_of_equal_coordinates_is_near_the_similarity():
    numbers = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    for shared in (300, 1000, 1800):
        a, b = numbers[:2000], np.concatenate([numbers[:shared], numbers[2000 : 4000 - shared]])
        similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((sketches.sketch(a) == sketches.sketch(b)).mean() - similarity) < 0.12


def test_every_coordinate_is_filled_for_tiny_sets():
    assert (sketches.sketch(np.array([7], np.uint64)) < 2**64 - 1).all()


def test_shingles_ignore_case_of_ascii_letters_only():
    sets = shingle_sets(pa.array(["A b", "a B", "É", "é"]))
    assert sets[0].tolist() == sets[1].tolist()
    assert sets[2].tolist() != sets[3].tolist()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 1 for i in range(2, 21)} | {i: 100 for i in range(101, 120)}
