r"""Chat formatting that writes turns shared by several conversations once.

Conversations that begin with the same turns form a tree. Sorted by their turns,
they come in depth-first order, so each one only adds the turns that it does not
share with the one before it. Spark sorts them over all tasks; the copies of one
conversation, or all those with one common first turn, may lie in any number of
tasks, each of which repeats what they share once.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles and
texts, a ``<`` that a ``|`` follows gets a backslash between the two, one more
than it already has, so no text can pass for a mark and reading takes it away
again. In the tokens, marks have ids of their own.

Tokens have the position they would have in their own conversation alone. They
may attend to what comes before them in their turn and to the intervals of
their ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.encoders import byte_pairs

START, SEPARATOR, END = 50257, 50258, 50259
MARKS = {START: "<|im_start|>", SEPARATOR: "<|im_sep|>", END: "<|im_end|>"}
LEARNED_ROLE = "assistant"

# Conversations that one sequence may hold, as copies take no room in it.
MOST_CONVERSATIONS = 4_096

_INTERVALS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_TURN = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("attends", _INTERVALS)]
)
_SCHEMA = pa.schema(
    [("sequence_id", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
     ("loss_mask", pa.list_(pa.bool_())), ("turns", pa.list_(_TURN)),
     ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])))]
)
SEQUENCES = """
    sequence_id long, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, parent: int, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, turn: int>>
"""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class _Sequence:
    """A sequence being written; ``path`` has the turns of the latest conversation."""

    tokens: list[np.ndarray] = field(default_factory=list)
    positions: list[np.ndarray] = field(default_factory=list)
    losses: list[np.ndarray] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[tuple[str, str], int]] = field(default_factory=list)
    length: int = 0

    def shared(self, turns: list[tuple[str, str]]) -> int:
        count = 0
        for own, (known, _) in zip(turns, self.path):
            if own != known:
                break
            count += 1
        return count

    def add(self, turn: tuple[str, str], ids: np.ndarray, loss: np.ndarray) -> None:
        parent = self.path[-1][1] if self.path else -1
        attends: list[dict] = []
        position = 0
        if self.path:
            above = self.turns[parent]
            attends = [dict(i) for i in above["attends"]]
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1]["end"] = above["end"]
            else:
                attends.append({"start": above["start"], "end": above["end"]})
            position = sum(i["end"] - i["start"] for i in attends)
        self.turns.append({"start": self.length, "end": self.length + len(ids), "parent": parent, "attends": attends})
        self.path.append((turn, len(self.turns) - 1))
        self.tokens.append(ids)
        self.losses.append(loss)
        self.positions.append(np.arange(position, position + len(ids)))
        self.length += len(ids)

    def batch(self, number: int) -> pa.RecordBatch:
        def joined(parts: list[np.ndarray]) -> np.ndarray:
            return np.concatenate(parts) if parts else np.zeros(0, int)

        columns = [
            [number], [joined(self.tokens)], [joined(self.positions)], [joined(self.losses).astype(bool)],
            [self.turns], [self.conversations],
        ]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _write_trees(batches: Iterator[pa.RecordBatch], ranks_path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoding = byte_pairs(ranks_path)
    number = TaskContext.get().partitionId() << 32
    sequence = _Sequence()

    def tokens(turn: tuple[str, str]) -> tuple[np.ndarray, np.ndarray]:
        role, text = (encoding.encode(escape(part)) for part in turn)
        ids = np.array([START, *role, SEPARATOR, *text, END], np.int32)
        loss = np.zeros(len(ids), bool)
        if turn[0] == LEARNED_ROLE:
            loss[len(role) + 2 : -1] = True
        return ids, loss

    for batch in batches:
        for conv_id, rows in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
            turns = [(t["role"], t["text"]) for t in rows.as_py()]
            shared = sequence.shared(turns)
            new = [tokens(t) for t in turns[shared:]]
            full = sequence.length + sum(len(ids) for ids, _ in new) > capacity
            if sequence.conversations and (full or len(sequence.conversations) >= MOST_CONVERSATIONS):
                yield sequence.batch(number)
                number += 1
                sequence = _Sequence()
                new = [tokens(t) for t in turns[:shared]] + new
                shared = 0
            del sequence.path[shared:]
            for turn, (ids, loss) in zip(turns[shared:], new):
                sequence.add(turn, ids, loss)
            sequence.conversations.append({"conv_id": conv_id, "turn": sequence.path[-1][1]})
    if sequence.conversations:
        yield sequence.batch(number)


def format_conversations(turns: DataFrame, ranks_path: str, capacity: int = 8192) -> DataFrame:
    """Sequences of conversation trees from rows ``conv_id``, ``turn``, ``role``, ``text``.

    Returns per sequence ``token_ids``, ``position_ids``, ``loss_mask`` (the
    assistant's texts), ``turns`` (token span, parent turn and the ancestors'
    intervals) and ``conversations`` (each with its last turn). A sequence has
    at most ``capacity`` tokens unless a single conversation has more.

    A conversation's rows go by ``turn``, nulls first, and by role and text
    where that repeats; each row is a turn. A null role or text is empty. Rows
    with a null id form one conversation.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    return (
        whole.withColumn("path", path)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
        .mapInArrow(lambda batches: _write_trees(batches, ranks_path, capacity), SEQUENCES)
    )


def read_conversations(sequences: DataFrame, ranks_path: str) -> DataFrame:
    """Conversations back from the tokens of their sequences.

    Returns ``conv_id``, ``turns`` (role and text of each), ``learned`` (the
    texts under the loss mask, in order) and ``formatted_chars``, the length of
    the conversation in the written form.
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pairs(ranks_path)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, mask = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("token_ids", "loss_mask"))
                turns = batch.column("turns")[row].as_py()
                texts, learned, lengths = [], [], []
                for t in turns:
                    own = ids[t["start"] : t["end"]]
                    middle = int(np.flatnonzero(own == SEPARATOR)[0])
                    parts = [encoding.decode(own[a:b].tolist()) for a, b in ((1, middle), (middle + 1, len(own) - 1))]
                    under = own[mask[t["start"] : t["end"]]]
                    texts.append({"role": unescape(parts[0]), "text": unescape(parts[1])})
                    learned.append([unescape(encoding.decode(under.tolist()))] if len(under) else [])
                    lengths.append(sum(map(len, parts)) + sum(map(len, MARKS.values())))
                rows = []
                for conversation in batch.column("conversations")[row].as_py():
                    path, at = [], conversation["turn"]
                    while at >= 0:
                        path.append(at)
                        at = turns[at]["parent"]
                    path.reverse()
                    rows.append((conversation["conv_id"], [texts[i] for i in path],
                                 [text for i in path for text in learned[i]], sum(lengths[i] for i in path)))
                for some in range(0, len(rows), 256):
                    columns = list(zip(*rows[some : some + 256]))
                    types = (pa.int64(), pa.list_(turn), pa.list_(pa.string()), pa.int64())
                    yield pa.record_batch(
                        [pa.array(c, t) for c, t in zip(columns, types)],
                        names=["conv_id", "turns", "learned", "formatted_chars"],
                    )

    return sequences.mapInArrow(
        read, "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, formatted_chars long"
    )
