import os

import numpy as np
from tokenizers import Tokenizer

from plantline.llm.encoders import byte_pairs
from plantline.llm.packing import default_ranks_path, pack_documents, shares, token_ids

# Made-up texts with odd characters.
ODD_TEXTS = ["", None, "Hello  world's end\n\n\t x", "naïve façade ñandú 12345 ½", "a" * 3000, "🙂🙃    x", "<|im_end|> \\ <"]


def test_ids_equal_the_json_tokenizers():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = byte_pairs(default_ranks_path())
    for text in [*ODD_TEXTS, "a <|endoftext|> b"]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert token_ids(encoding, text).tolist() == [*want, 1]


def test_shares_add_up_and_waste_little():
    for rest in range(1, 2048):
        cut = shares(rest, 2048)
        assert sum(length for length, _ in cut) == rest
        assert all(0 <= 2048 - length * k < length for length, k in cut)


def test_every_token_lies_in_one_piece(spark):
    rows = [(i, "some words here " * (i * 7 % 900)) for i in range(150)] + list(enumerate(ODD_TEXTS, 500)) + [(None, "x"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    pieces = pack_documents(docs, default_ranks_path()).toPandas()
    assert (pieces["token_ids"].map(len) == 4 * pieces["length"]).all()
    encoding = byte_pairs(default_ranks_path())
    for doc_id, text in enumerate(ODD_TEXTS, 500):
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own["token_ids"]), "<u4").tolist() == token_ids(encoding, text).tolist()
        assert (own["length"].cumsum() - own["length"] == own["start"]).all()
    assert pieces["length"].sum() == sum(len(token_ids(encoding, text)) for _, text in rows)
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert filled["length"].sum().max() <= 2048
    assert all((g["length"].cumsum() - g["length"] == g["offset"]).all() for _, g in filled)
    assert filled.ngroups <= pieces["length"].sum() / 2048 * 1.02 + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, default_ranks_path()).count() == 0
