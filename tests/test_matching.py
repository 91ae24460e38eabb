"""Nearest-string matching against a brute-force search in plain Python."""

import random

import pyarrow.parquet as pq
import pytest

from plantline.operators import matching as X
from plantline.plans import catalogs
from tests.helpers import data_folder

NO_MATCH = ("", 2147483647)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_nearest(source, candidates):
    """candidates: list of (rank, text); ties go to the smallest rank."""
    if source is None or not candidates:
        return NO_MATCH
    best = None
    for rank, text in sorted(candidates):
        d = levenshtein(source.lower(), text.lower())
        if best is None or d < best[1]:
            best = (text, d)
    return best


def ranked(rows, key, column):
    first = {}
    for r in rows:
        v = column(r)
        if v is not None:
            first[v] = min(first.get(v, r["line_no"]), r["line_no"])
    return [(rank, text) for text, rank in first.items()]


def catalog_rows(scale):
    return pq.read_table(f"{data_folder(scale)}/tag_catalog.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_string_is_exact(spark, scale):
    rows = catalog_rows(scale)
    cands = ranked(rows, "line_no", lambda r: r["right_tag"])
    want = {
        s: brute_nearest(s, cands) for s in {r["left_tag"] for r in rows if r["left_tag"] is not None}
    }
    got = {r.left_tag: (r.match, r.distance) for r in catalogs.nearest_string(spark, data_folder(scale)).collect()}
    assert got == want


def both(tag, descr):
    return None if tag is None or descr is None else f"{tag} - {descr}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_matching_is_exact(spark, scale):
    rows = catalog_rows(scale)
    got = catalogs.match_tag_catalogs(spark, data_folder(scale)).collect()
    assert len(got) == 2 * len(rows)
    sides = {"left_to_right": ("left", "right"), "right_to_left": ("right", "left")}
    by_key = {}
    for r in got:
        by_key.setdefault((r.direction, r.line_no), []).append(r)
    for direction, (s, c) in sides.items():
        tags = ranked(rows, "line_no", lambda r: r[f"{c}_tag"])
        descrs = ranked(rows, "line_no", lambda r: r[f"{c}_description"])
        boths = ranked(rows, "line_no", lambda r: both(r[f"{c}_tag"], r[f"{c}_description"]))
        for row in rows:
            out = by_key[(direction, row["line_no"])]
            for o in out:
                assert (o.match_tag, o.tag_distance) == brute_nearest(row[f"{s}_tag"], tags)
                assert (o.match_description, o.descr_distance) == brute_nearest(row[f"{s}_description"], descrs)
                assert (o.match_both, o.both_distance) == brute_nearest(
                    both(row[f"{s}_tag"], row[f"{s}_description"]), boths
                )


def test_chunked_and_salted_paths_agree(spark):
    # made-up tags for the test, with ties, case differences, accents and NULLs
    left = spark.createDataFrame(
        [("Pump_1",), ("VALVE-2",), (None,), ("Módulo",), ("x",)], "s string"
    )
    right = spark.createDataFrame(
        [("pump_2", 1), ("Pump_3", 2), ("valve", 3), ("modulo", 4), ("MÓDULO", 5), (None, 6), ("pump_1 ", 7)],
        "t string, r long",
    )
    plain = {r.source: (r.match, r.distance) for r in X.nearest(left, "s", right, "t", "r").collect()}
    chunked = X.nearest(left, "s", right, "t", "r", chunk_size=2).collect()
    salted = X.nearest(left, "s", right, "t", "r", chunk_size=2, broadcast_candidates=1, salts=3).collect()
    assert {r.source: (r.match, r.distance) for r in chunked} == plain
    assert {r.source: (r.match, r.distance) for r in salted} == plain
    assert plain[None] == NO_MATCH
    assert plain["Módulo"] == ("MÓDULO", 0)
    assert plain["Pump_1"] == ("pump_2", 1)


def test_index_finds_the_same_as_a_full_comparison(spark):
    # made-up tags in two groups, some alike, some far from everything
    rng = random.Random(4)
    def tag():
        return "".join(rng.choice("aB1-é") for _ in range(rng.choice([0, 1, 2, 5, 6, 7])))

    sources = [(g, tag()) for g in "xy" for _ in range(150)] + [("x", None), (None, "aB"), ("x", "nothing is near to this")]
    candidates = {(g, tag()) for g in "xy" for _ in range(60)} | {(None, "ab1")}
    ranked = [(g, text, rank) for rank, (g, text) in enumerate(sorted(candidates, key=str))]
    left = spark.createDataFrame(sources, "g string, s string")
    right = spark.createDataFrame(ranked, "g string, t string, r long")
    got = X.nearest(left, "s", right, "t", "r", group_col="g", index_candidates=0).collect()
    want = {(g, s, *brute_nearest(s, [(rank, t) for h, t, rank in ranked if h == g])) for g, s in sources}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_no_candidates(spark):
    left = spark.createDataFrame([("a",)], "s string")
    right = spark.createDataFrame([], "t string, r long")
    assert [tuple(r) for r in X.nearest(left, "s", right, "t", "r").collect()] == [("a", "", 2147483647)]


def test_long_texts_are_searched_whole(spark):
    # made-up descriptions; what is left after two removals would be millions of texts each
    long = "".join(random.Random(7).choice("abcdefgh") for _ in range(3000))
    left = spark.createDataFrame([(long,), (long[:1500],)], "s string")
    right = spark.createDataFrame([(long[:700] + "-" + long[703:], 1), (long[:1499] + "--", 2)], "t string, r long")
    got = {len(r.source): (r.match[-2:], r.distance) for r in X.nearest(left, "s", right, "t", "r", index_candidates=0).collect()}
    assert got == {3000: (long[-2:], 3), 1500: ("--", 2)}
