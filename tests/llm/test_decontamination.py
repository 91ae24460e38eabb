import random
from collections import Counter

import numpy as np
import pyarrow as pa

from plantline.llm import decontamination
from plantline.llm.decontamination import PASSAGE, STEPS_AT_ONCE, STRIDE, common_in_order, learn_corpus, with_leaks, words_of


def words(pick, count):
    return ["".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 6))) for _ in range(count)]


def test_copied_and_reworded_passages_are_found(spark):
    pick = random.Random(8)
    common = words(pick, 40)
    items = [(i, " ".join(pick.choice([*common, *words(pick, 30)]) for _ in range(pick.choice([15, 30, 55])))) for i in range(20)]
    docs, truth = [], set()
    for doc_id in range(120):
        text = [pick.choice([*common, *words(pick, 40)]) for _ in range(pick.choice([0, 30, 300]))]
        if doc_id % 3 == 0:
            item = doc_id % 20
            passage = items[item][1].upper().split()
            if doc_id % 2:  # drop a word in eight
                passage = [w for i, w in enumerate(passage) if i % 8 != 5]
            at = pick.randint(0, len(text))
            text[at:at] = passage
            truth.add((doc_id, item))
        docs.append((doc_id, ", ".join(text), "kept"))
    odd = [(500, None, "x"), (501, "", "x"), (502, "!?", "x")]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    rows = with_leaks(table, benchmark).collect()
    assert len(rows) == len(docs) + 3
    assert {(r["doc_id"], leak["item_id"]) for r in rows for leak in r["leaks"]} == truth


def test_every_copy_is_found_with_a_large_benchmark(spark):
    pick = random.Random(3)
    vocabulary = words(pick, 10_000)
    often = [1 / (i + 5) ** 0.8 for i in range(len(vocabulary))]  # a few words are in most items, as in real texts
    items = [(i, " ".join(pick.choices(vocabulary, often, k=pick.randint(20, 50)))) for i in range(500)]
    docs, truth = [], set()
    for item, passage in items:
        copied = passage.split()
        reworded = [w if i % 6 else pick.choice(vocabulary) for i, w in enumerate(copied, 1)]
        for doc_id, held in ((item, copied), (1_000 + item, reworded)):
            around = pick.choices(vocabulary, often, k=40)
            docs.append((doc_id, " ".join([*around[:20], *held, *around[20:]])))
            truth.add((doc_id, item))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = with_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], leak["item_id"]) for r in rows for leak in r["leaks"]} == truth


def test_passages_told_in_other_words_are_found(spark):
    # made-up language: every thing has two names, and texts on a subject use either
    pick = random.Random(4)
    subjects = [[words(pick, 2) for _ in range(60)] for _ in range(30)]

    def tell(things):
        return [pick.choice(names) for names in things]

    docs = [(i, " ".join(tell(pick.choices(subjects[i % 30], k=120)))) for i in range(1_500)]
    items, truth = [], set()
    for item in range(30):
        things = pick.choices(subjects[item], k=40)
        passage = tell(things)
        other = [b if w == a else a for w, (a, b) in zip(passage, things)]
        changed = pick.sample(range(30), 18)  # 45 of 100 words, the answer stays
        told = [other[i] if i in changed else w for i, w in enumerate(passage)]
        items.append((item, " ".join(passage), " ".join(passage[30:])))
        around = tell(pick.choices(subjects[item], k=80))
        docs.append((10_000 + item, " ".join([*around[:40], *told, *around[40:]])))
        truth.add((10_000 + item, item))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = with_leaks(table, spark.createDataFrame(items, "item_id long, text string, answer string")).collect()
    found = {(r["doc_id"], leak["item_id"]) for r in rows for leak in r["leaks"]}
    assert found <= truth and len(found) >= 0.9 * len(truth)


def test_latent_space_is_fitted_on_every_passage_of_every_document(spark):
    pick = random.Random(9)
    vocabulary = sorted(set(words(pick, 60)))[:40]
    docs = [(" ".join(pick.choices(pick.sample(vocabulary, 4), k=pick.choice([5, 150, 500]))),) for _ in range(200)]
    table = spark.createDataFrame([*docs, (None,), ("",)], "text string")
    corpus = learn_corpus(table, spark.createDataFrame([("an item",)], "text string"))
    weight = corpus.weights(corpus.vocabulary)[:-1]
    passages = []
    for (text,) in docs:
        held = words_of(pa.array([text]))[0]
        for start in range(0, len(held), PASSAGE):
            row = (held[start : start + PASSAGE, None] == corpus.vocabulary).sum(axis=0) * weight
            passages.append(row / np.linalg.norm(row))
    # with as many directions as words, the places tell the whole matrix
    _, values, vectors = np.linalg.svd(np.array(passages), full_matrices=False)
    places = vectors.T / values * weight[:, None]
    assert corpus.texts == 202 and len(corpus.vocabulary) == 40
    assert np.allclose(corpus.latent[:-1] @ corpus.latent[:-1].T, places @ places.T, rtol=1e-3, atol=1e-4)


def test_passages_anywhere_in_a_very_long_text(spark):
    # a made-up text that is searched in several pieces, with passages around their ends
    pick = random.Random(6)
    vocabulary = words(pick, 5_000)
    items = [(i, " ".join(pick.choices(vocabulary, k=40))) for i in range(12)]
    text = pick.choices(vocabulary, k=3 * STEPS_AT_ONCE * STRIDE)
    places = {i: STEPS_AT_ONCE * STRIDE * (1 + i % 2) - 50 + 9 * i for i in range(0, 12, 3)} | {1: 0, 2: len(text) - 40}
    for item, at in places.items():
        text[at : at + 40] = items[item][1].split()
    others = [(3, f"other text {i}") for i in range(20)]
    table = spark.createDataFrame([(1, " ".join(text)), (1, items[4][1]), *others], "doc_id long, text string")
    rows = with_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    long, short, *none = (r["leaks"] for r in rows)
    assert {leak["item_id"] for leak in long} == set(places) and [leak["item_id"] for leak in short] == [4] and not any(none)
    assert all(leak["common"] == 1 and 0 <= places[leak["item_id"]] - leak["word"] <= 3 * STRIDE for leak in long)


def test_long_texts_reach_workers_a_few_mb_at_a_time(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 300, 1, 1).selectExpr("id AS doc_id", "repeat('some words ', 10000) AS text")  # 33 MB
    benchmark = spark.createDataFrame([(1, "other words of an item")], "item_id long, text string")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    assert with_leaks(docs, benchmark).where("size(leaks) > 0").count() == 0
    held = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(held) > 30_000_000 and max(held) < 6_000_000


def test_only_windows_with_enough_of_an_items_words_are_compared(spark, monkeypatch):
    pick = random.Random(5)
    vocabulary = words(pick, 3_000)
    benchmark = [(i, " ".join(pick.choices(vocabulary, k=40))) for i in range(20)]
    texts = [pick.choices(vocabulary, k=400) for _ in range(30)]
    texts[7][100:140] = benchmark[3][1].split()
    passages = spark.createDataFrame(benchmark, "item_id long, text string").selectExpr("*", "text AS answer")
    docs = spark.createDataFrame([(" ".join(text),) for text in texts], "text string")
    items = decontamination.prepare_items(learn_corpus(docs, passages), passages)
    compared = []
    cosines = decontamination._cosines
    monkeypatch.setattr(decontamination, "_cosines", lambda *a: compared.extend(a[-1].tolist()) or cosines(*a))
    found = decontamination.find_in_words(items, *words_of(pa.array([" ".join(text) for text in texts])))
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[3] if i == 7 else [] for i in range(30)]
    # of 30,000 pairs of a window and an item
    assert 0 < len(compared) < 10 and {items.ids[i] for i in compared} == {3}


def items_for(spark, benchmark, texts):
    passages = spark.createDataFrame(benchmark, "item_id long, text string").selectExpr("*", "text AS answer")
    return decontamination.prepare_items(learn_corpus(spark.createDataFrame([(text,) for text in texts], "text string"), passages), passages)


def test_windows_that_only_repeat_an_items_common_words_are_not_compared(spark, monkeypatch):
    pick = random.Random(12)
    common, rare = words(pick, 5), words(pick, 3_000)

    def tell(usual, others):
        return pick.sample([*pick.choices(common, k=usual), *pick.choices(rare, k=others)], usual + others)

    benchmark = [(i, " ".join(tell(14, 26))) for i in range(20)]
    texts = [tell(220, 180) for _ in range(30)]
    texts[7][100:140] = benchmark[3][1].split()
    texts = [" ".join(text) for text in texts]
    items = items_for(spark, benchmark, texts)
    compared = []
    for name in ("_shared_words", "_cosines"):
        compare = getattr(decontamination, name)
        monkeypatch.setattr(decontamination, name, lambda *a, compare=compare: compared.extend(a[-1].tolist()) or compare(*a))
    found = decontamination.find_in_words(items, *words_of(pa.array(texts)))
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[3] if i == 7 else [] for i in range(30)]
    # of 30,000 pairs of a window and an item
    assert 0 < len(compared) < 50


def test_no_window_with_enough_of_an_items_words_is_missed(spark):
    pick = random.Random(13)
    vocabulary = words(pick, 300)
    often = [1 / (i + 1) for i in range(len(vocabulary))]
    benchmark = [(i, " ".join(pick.choices(vocabulary, often, k=pick.choice([3, 9, 30, 60])))) for i in range(25)]
    texts = [" ".join(pick.choices(vocabulary, often, k=STRIDE * pick.randint(1, 30))) for _ in range(40)]
    items = items_for(spark, benchmark, texts)
    enough = set()
    hashes, first = words_of(pa.array(texts))
    for start, end in zip(first.tolist(), first[1:].tolist()):
        for item, own in enumerate(items.words):
            span = STRIDE * int(decontamination._spans(np.array([len(own)]))[0])
            for at in range(start, end, STRIDE):
                window = Counter(hashes[max(start, at - STRIDE) : min(end, at + span + STRIDE)].tolist())
                if (window & Counter(own.tolist())).total() >= decontamination.PARAPHRASED * len(own):
                    enough.add((at // STRIDE, item))
    places = np.searchsorted(items.known, hashes)
    places[~np.isin(hashes, items.known)] = len(items.known)
    step, item = decontamination._candidates(items, places.reshape(-1, STRIDE), np.diff(first) // STRIDE)
    assert enough and enough <= set(zip(step.tolist(), item.tolist()))


def test_hashes_tell_words_apart_however_long_they_are():
    long = "ab" * 50
    texts = ["One two", f"two {long} ONE", f"{long}a {long}", long[:64], long[:65], ""]
    hashes, first = words_of(pa.array(texts))
    plain = " ".join(texts).lower().split()
    assert first.tolist() == [0, 2, 5, 7, 8, 9, 9]
    assert all((hashes[i] == hashes[j]) == (a == b) for i, a in enumerate(plain) for j, b in enumerate(plain))


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert with_leaks(docs, benchmark.where("false")).first()["leaks"] == []
    assert with_leaks(docs.where("false"), benchmark).count() == 0


def test_common_subsequence_equals_the_usual_table():
    pick = np.random.default_rng(2)
    for _ in range(50):
        a, b = pick.integers(0, 6, pick.integers(1, 20)), pick.integers(0, 6, pick.integers(0, 25))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_in_order(a, b) == table[-1, -1]
