import math
from collections import Counter

import pytest

from plantline.llm import ngram_model
from plantline.llm.hash_tables import mapped_path

# Made-up texts.
TRAINED = ["the cat sat on the mat", "the dog sat on the cat", "The cat ran", None, "", "a b c d e f g h", "a b c x", "a b"] * 3
SCORED = ["the cat sat", "unseen words here", "", None, "the the the", "A B C"]


def pairs_of(text):
    words = (text or "").lower().split()
    return list(zip(["</s>", *words], [*words, "</s>"]))


def by_the_book(text):
    """Interpolated modified Kneser-Ney on plain dictionaries."""
    pairs = Counter(p for t in TRAINED for p in pairs_of(t))
    follows = Counter(b for _, b in pairs)
    words = len({b for t in TRAINED for _, b in pairs_of(t)})

    def discounts(counts):
        n = [max(1, sum(c == i for c in counts.values())) for i in range(5)]
        share = n[1] / (n[1] + 2 * n[2])
        found = [1 - 2 * share * n[2] / n[1], 2 - 3 * share * n[3] / n[2], 3 - 4 * share * n[4] / n[3]]
        return [0] + [min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1)]

    upper, lower = discounts(pairs), discounts(follows)
    total = 0.0
    for a, b in pairs_of(text):
        left = sum(lower[min(c, 3)] for c in follows.values()) / len(pairs)
        chance = (follows[b] - lower[min(follows[b], 3)]) / len(pairs) + left / (words + 1)
        own = {p: c for p, c in pairs.items() if p[0] == a}
        if own:
            count = pairs[a, b]
            spread = sum(upper[min(c, 3)] for c in own.values())
            chance = (count - upper[min(count, 3)] + spread * chance) / sum(own.values())
        total += math.log10(chance)
    return total


def test_scores_equal_a_plain_model(spark):
    model = ngram_model.train(spark.createDataFrame([(t,) for t in TRAINED], "text string").repartition(3))
    docs = spark.createDataFrame(list(enumerate(SCORED)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in ngram_model.score(docs, model).collect()}
    for doc_id, text in enumerate(SCORED):
        assert found[doc_id]["score"] == pytest.approx(by_the_book(text), rel=1e-6)
        assert found[doc_id]["n_tokens"] == len(pairs_of(text))
    assert found[1]["n_known"] == 1 and model.tokens == sum(len(pairs_of(t)) for t in TRAINED)


def test_a_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = ngram_model.score(docs, ngram_model.train(docs.where("false"))).first()
    assert row["n_known"] == 0 and row["score"] == pytest.approx(0.0, abs=1e-6)


def test_tables_need_a_mounted_folder():
    assert mapped_path("file:///shared/a") == mapped_path("/shared/a") == "/shared/a"
    with pytest.raises(ValueError):
        mapped_path("hdfs://name/a")
