import random
import zlib

from plantline.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string"


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    pick = random.Random(1)
    rows = [(i, "é" * int(pick.paretovariate(1.5) * 20), pick.choice(["en", "de", None]),
             "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    rows += [(5000, None, None, None), (5001, "", "en", "hot")]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=6).collect()
    assert len(got) == len(rows)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]])) for r in got)
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(6)]
    largest = max(r["size"] for r in got)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 6 + 2 * largest
    for shard in range(6):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_one_shard_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s")] * 3, SCHEMA)
    assert [r["shard"] for r in shard_documents(docs, shards=1).collect()] == [0, 0, 0]
    assert sorted(r["slot"] for r in shard_documents(docs, shards=2).collect() if r["shard"] == 0)[:1] in ([0], [])
    assert shard_documents(docs.where("false"), shards=4).count() == 0
