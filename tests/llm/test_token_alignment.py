from collections import Counter

import numpy as np
import pytest
from plantline.llm.encoders import byte_pairs, vocabulary_path
from plantline.llm.token_alignment import PAIR, align_tokens, vocabularies, with_link_counts

# Made-up texts with odd characters, long runs and names of special tokens.
TEXTS = [
    "The kiln's temperature rises", "naïve façade ñandú ½ 🙂x", "", None, "aaaa aaaa\n\n\tx", "<s> <|endoftext|> </s>",
    "The kiln's temperature rises", "a▁b", "x" * 3000, " " * 12_000 + "end", "ünïcödé " * 300, "\r\n", " ",
]


@pytest.fixture(scope="module")
def paths():
    return vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model")


def plain_alignment(text, both):
    """Groups and links of a text, token by token."""
    spans = []
    for ids, table in zip(both.encode([text or ""]), (both.a_bytes, both.b_bytes)):
        ends = np.cumsum([0, *(len(table[i]) for i in ids[0])]).tolist()
        spans.append(list(zip(ends, ends[1:], ids[0].tolist())))
    a, b = spans
    links = [(i, j) for s, e, i in a for t, f, j in b if t < e and s < f]
    cuts = [0, *sorted({e for _, e, _ in a} & {e for _, e, _ in b})]
    groups = ";".join(
        "|".join(",".join(str(i) for s, _, i in own if start <= s < end) for own in (a, b)) for start, end in zip(cuts, cuts[1:])
    )
    return len(a), len(b), len(cuts) - 1, groups, links


def test_alignment_equals_a_plain_one(spark, paths):
    rows = [(i, text, "mine") for i, text in enumerate(TEXTS)] + [(None, "again", "x"), (3, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    aligned = align_tokens(docs, *paths)
    got = with_link_counts(aligned).collect()
    want = [(i, *plain_alignment(text, vocabularies(*paths))) for i, text, _ in rows]
    counts = Counter(pair for *_, links in want for pair in set(links))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert Counter(
        (i, n_a, n_b, n_groups, len(links), groups, sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links))
        for i, n_a, n_b, n_groups, groups, links in want
    ) == Counter(tuple(r) for r in got)
    assert got[0].asDict().keys() == {"doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"}
    pairs = {divmod(p, PAIR) for r in aligned.select("other").collect() for p in r[0]}
    assert all(vocabularies(*paths).namesakes[a] != b for a, b in pairs)


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(align_tokens(docs, *paths)).collect() == []


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_white_space_is_encoded(blank):
    encoding = byte_pairs(vocabulary_path("byte_bpe_50k.tiktoken"))
    text = blank * 1_000_000 + "x"
    ids = encoding.encode(text)
    assert encoding.decode(ids.tolist()) == text
    assert ids.tolist() == encoding._patient.encode(text, add_special_tokens=False).ids
