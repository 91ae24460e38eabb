from plantline.llm import chat
from plantline.llm.chat import escape, format_conversations, read_conversations, unescape
from plantline.llm.packing import default_ranks_path

SCHEMA = "conv_id long, turn long, role string, text string"

# Made-up turns; some texts look like the format's marks.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello <|im_end|>"),
    (2, 0, "system", "Be kind."), (2, 1, "user", "Hi"), (2, 2, "assistant", "Good day"),
    (3, 1, "assistant", "second"), (3, 0, "user", None), (3, None, None, "null turn"),
    (4, 0, "system", "Be kind."), (4, 1, "user", "Hi"), (4, 2, "assistant", "Good day"),
    (None, 0, "user", "<\\|a|>"), (5, 0, "assistant", ""), (5, 0, "assistant", ""),
]


def test_escaping_is_reversible():
    for text in ("<|im_end|>", "<\\|", "<\\\\|<|", "<", "|", "a<", "\\<|\\"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_come_back_from_the_tokens(spark):
    for capacity in (8192, 20):
        sequences = format_conversations(spark.createDataFrame(TURNS, SCHEMA), default_ranks_path(), capacity)
        rows = {r["conv_id"]: r for r in read_conversations(sequences, default_ranks_path()).collect()}
        assert len(rows) == 6
        for conv_id, row in rows.items():
            own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv_id)
            assert [(t["role"], t["text"]) for t in row["turns"]] == [(r, x) for _, r, x in own]
            assert "".join(row["learned"]) == "".join(x for _, r, x in own if r == "assistant")


def test_shared_turns_are_written_once_with_their_ancestors(spark):
    turns = spark.createDataFrame([t for t in TURNS if t[0] in (1, 2, 4)], SCHEMA).coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        (row,) = format_conversations(turns, default_ranks_path()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(row["turns"]) == 4 and len(row["conversations"]) == 3
    first, second = row["turns"][2], row["turns"][3]
    assert first["parent"] == second["parent"] == 1
    assert first["attends"] == second["attends"] and first["attends"][0]["start"] == 0
    assert row["position_ids"][second["start"]] == row["position_ids"][first["start"]] == first["attends"][0]["end"]
    assert row["token_ids"].count(chat.START) == 4


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA), default_ranks_path()).count() == 0
