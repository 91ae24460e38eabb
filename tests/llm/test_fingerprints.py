import random

from pyspark.sql import functions as F

from plantline.llm import fingerprints
from plantline.llm.fingerprints import fingerprint, likeness, with_fingerprints


def invented_text(seed, words=400):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghé", k=pick.randint(2, 9))) for _ in range(words))


def test_edits_keep_most_of_the_signature(spark):
    rows = []
    for seed in range(20):
        text, other = invented_text(seed), invented_text(seed + 100)
        cut = len(text) // 3
        rows.append((text, text[:-cut] + other[:cut], other))
    docs = spark.createDataFrame(rows, "text string, edited string, other string")
    marked = with_fingerprints(docs, {"text": "a", "edited": "b", "other": "c"})
    for near, far in marked.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).collect():
        assert near > 0.45 and far < 0.3


def test_long_texts_are_read_in_steps(monkeypatch):
    text = invented_text(1, 5000)
    whole = fingerprint(text)
    monkeypatch.setattr(fingerprints, "STEP", 1000)
    assert fingerprint(text) == whole


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (1, "a", "x"), (1, "a", "x")], "id long, text string, mark string")
    marked = with_fingerprints(docs, {"text": "mark"})
    assert marked.columns == ["id", "mark"]
    marks = [r["mark"] for r in marked.collect()]
    assert marks[0] == marks[1] == "3::" and marks[2] == marks[3] != "3::"
    both = marked.select(likeness(F.col("mark"), F.lit("3::")), likeness(F.lit(None).cast("string"), F.col("mark")))
    assert sorted(r[0] for r in both.collect()) == [0, 0, 1, 1] and all(r[1] is None for r in both.collect())
    assert with_fingerprints(docs.where("false"), {"text": "mark"}).count() == 0
