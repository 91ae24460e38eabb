import random

import pytest

from plantline.llm import language_id, toxicity

# Made-up languages: each has letters of its own among shared ones.
LETTERS = {"aa": "abcdeab", "bb": "bcdefgf", "cc": "éüñcdeé"}
INSULTS = ["grobnik", "grobnikal", "misgrobnik"]


def sentence(pick, lang, words=8):
    return " ".join("".join(pick.choices(LETTERS[lang], k=pick.randint(2, 7))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def language_model(spark):
    pick = random.Random(4)
    rows = [(sentence(pick, lang), lang) for lang in LETTERS for _ in range(80)] + [(None, "aa"), ("abc", None)]
    return language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_of_unseen_texts(spark, language_model):
    pick = random.Random(5)
    rows = [(i, sentence(pick, lang), lang) for i in range(40) for lang in LETTERS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = language_id.identify_languages(docs, language_model)
    assert found.columns == ["doc_id", "text", "lang_pred", "lang_score"]
    truth = {text: lang for _, text, lang in rows}
    rows = found.collect()
    assert sum(truth[r["text"]] == r["lang_pred"] for r in rows) > 0.95 * len(rows)
    assert all(0 <= r["lang_score"] <= 1 for r in rows)


def test_texts_without_letters_have_no_language(language_model):
    for text in (None, "", "123 %!", " \n"):
        assert language_id.predict(language_model, text) == ("und", 0.0)
    assert language_id.predict(language_model, "é" * 3_000_000)[0] == "cc"


def test_no_labels_no_model(spark):
    docs = spark.createDataFrame([("abc", None)], "text string, lang string")
    assert language_id.fit_language_model(docs) is None
    assert language_id.identify_languages(docs, None).first()["lang_pred"] == "und"
    assert language_id.keep_identified(docs).count() == 0


def test_copies_of_a_text_are_sampled_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(language_id, "DOCS_PER_LANGUAGE", 50)
    rows = [(200 * lang + i, f"text {lang}", f"l{lang}") for lang in range(20) for i in range(200)]
    sample = language_id.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    counts = [r["count"] for r in sample.groupBy("lang").count().collect()]
    assert len(counts) == 20 and all(25 <= n <= 80 for n in counts)


def test_toxic_sentences_are_found_from_document_labels(spark):
    pick = random.Random(6)
    docs, labels = [], []
    for doc_id in range(400):
        sentences = [sentence(pick, "aa") for _ in range(6)]
        toxic = doc_id % 4 == 0
        if toxic:
            sentences[3] = f"You are a {pick.choice(INSULTS)} abc."
        docs.append((doc_id, " ".join(sentences)))
        labels.append((doc_id, int(toxic)))
    learned = spark.createDataFrame(docs[:300], "doc_id long, text string")
    model = toxicity.fit_toxicity_model(learned, spark.createDataFrame(labels, "doc_id long, toxic int"))
    odd = [(1000, None), (1001, ""), (1002, "... !"), (None, "abc")]
    rows = toxicity.score_toxicity(spark.createDataFrame(docs[300:] + odd, "doc_id long, text string"), model).collect()
    found = {r["doc_id"]: r for r in rows}
    assert all((found[i]["score"] >= 0.5) == bool(toxic) for i, toxic in labels[300:])
    assert all("grobnik" in s["sentence"] for i, t in labels[300:] if t for s in found[i]["offending"])
    assert found[1000]["score"] == found[1001]["score"] == found[1002]["score"] == 0
    assert toxicity.fit_toxicity_model(learned, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")) is None
