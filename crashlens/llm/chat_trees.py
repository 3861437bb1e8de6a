"""Conversations as training sequences that hold shared beginnings once.

Conversations that start with the same turns form a prefix tree.  The tree's turns
are written one after another, depth first, so that tokens which conversations
share are trained once.  Position ids count along each turn's own branch, and each
turn has the intervals of the sequence that its ancestors take up: its tokens attend
to those and to what comes before them in the turn, as if the branch stood alone.

Conversations are ordered by their turns over the whole cluster and cut into trees
of bounded size; a beginning shared by very many is repeated once in each tree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TREE_TOKENS = 8192
TREE_CONVERSATIONS = 1024
_INTERVALS = "array<struct<start:int,end:int>>"
_TURNS = f"array<struct<start:int,end:int,parent:int,attends:{_INTERVALS}>>"
_TREE = f"ids array<int>, positions array<int>, loss array<boolean>, turns {_TURNS}, leaves array<struct<conv_id:long,turn:int>>"


def escape(text: str) -> str:
    """Keep a text's own ``<|`` from looking like a mark: one more backslash goes between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class ChatTokens:
    """A byte-level vocabulary with two more ids, for the marks around a turn."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.marks = {self.tokenizer.get_vocab_size(): START, self.tokenizer.get_vocab_size() + 1: END}

    def turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """A turn's ids, and where the escaped text begins and ends in them."""
        start, end = self.marks
        head, body, line = (e.ids for e in self.tokenizer.encode_batch([escape(role) + "\n", escape(text), "\n"], add_special_tokens=False))
        return [start, *head, *body, end, *line], 1 + len(head), 1 + len(head) + len(body)

    def text(self, ids: list[int]) -> str:
        """The text that the ids stand for, marks included."""
        parts, at = [], 0
        for i, token in enumerate([*ids, next(iter(self.marks))]):
            if token in self.marks:
                parts.append(self.tokenizer.decode(ids[at:i], skip_special_tokens=False) if at < i else "")
                parts.append(self.marks[token] if i < len(ids) else "")
                at = i + 1
        return "".join(parts)


def _tokens(shared: Broadcast) -> ChatTokens:
    return shared.value.get("tokens") or shared.value.setdefault("tokens", ChatTokens(shared.value["vocabulary"]))


def _share(spark: SparkSession, vocabulary_path: str) -> Broadcast:
    with open(vocabulary_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"vocabulary": file.read()})


def _builder(shared: Broadcast, most_tokens: int, most_conversations: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared)
        new_tree = lambda: {"ids": [], "positions": [], "loss": [], "turns": [], "leaves": []}
        as_batch = lambda tree: pa.RecordBatch.from_pylist([tree], schema=kinds)
        interval = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        turn = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("attends", interval)])
        leaf = pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])
        kinds = pa.schema([
            ("ids", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
            ("turns", pa.list_(turn)), ("leaves", pa.list_(leaf)),
        ])
        tree, before, path = new_tree(), [], []
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                if len(tree["ids"]) >= most_tokens or len(tree["leaves"]) >= most_conversations:
                    yield as_batch(tree)
                    tree, before, path = new_tree(), [], []
                common = 0
                while common < min(len(turns), len(before)) and turns[common] == before[common]:
                    common += 1
                before, path = turns, path[:common]
                for role, text in turns[common:]:
                    ids, begin, end = tokens.turn(role, text)
                    at, parent = len(tree["ids"]), path[-1] if path else -1
                    attends, position = [], 0
                    if path:
                        above = tree["turns"][parent]
                        attends = [dict(i) for i in above["attends"]]
                        if attends and attends[-1]["end"] == above["start"]:
                            attends[-1]["end"] = above["end"]
                        else:
                            attends.append({"start": above["start"], "end": above["end"]})
                        position = tree["positions"][above["end"] - 1] + 1
                    path.append(len(tree["turns"]))
                    tree["turns"].append({"start": at, "end": at + len(ids), "parent": parent, "attends": attends})
                    tree["ids"] += ids
                    tree["positions"] += range(position, position + len(ids))
                    tree["loss"] += [role == "assistant" and begin <= i < end for i in range(len(ids))]
                tree["leaves"].append({"conv_id": conv_id, "turn": path[-1]})
        if tree["leaves"]:
            yield as_batch(tree)

    return build


def chat_trees(
    conversations: DataFrame, vocabulary_path: str, most_tokens: int = TREE_TOKENS, most_conversations: int = TREE_CONVERSATIONS
) -> DataFrame:
    """One row per tree of ``conversations`` (``conv_id, turn, role, text``).

    ``ids``, ``positions`` and ``loss`` (true for assistant texts) have an entry per
    token.  ``turns`` has each turn's place, its parent's index (-1: none) and the
    intervals that it ``attends`` to before itself; ``leaves`` the last turn of each
    conversation.  A tree is closed once it has ``most_tokens``, so one conversation is
    never cut.  Rows without a role or text count as empty ones, rows without a
    conversation are one of their own, and equal turn numbers go by role and text."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
    shared = _share(conversations.sparkSession, vocabulary_path)
    return ordered.mapInArrow(_builder(shared, most_tokens, most_conversations), _TREE)


def _reader(shared: Broadcast):
    mark = re.compile(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared)
        for batch in batches:
            for tree in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                texts, trained = [], []
                loss = np.array(tree["loss"], dtype=bool)
                for turn in tree["turns"]:
                    ids = tree["ids"][turn["start"] : turn["end"]]
                    texts.append(tokens.text(ids))
                    trained.append(unescape(tokens.text([ids[i] for i in np.flatnonzero(loss[turn["start"] : turn["end"]])])))
                rows = []
                for leaf in tree["leaves"]:
                    path, at = [], leaf["turn"]
                    while at >= 0:
                        path.append(at)
                        at = tree["turns"][at]["parent"]
                    formatted = "".join(texts[i] for i in reversed(path))
                    turns = [(unescape(role), unescape(text)) for role, text in mark.findall(formatted)]
                    learned = "".join(trained[i] for i in reversed(path))
                    rows.append({
                        "conv_id": leaf["conv_id"],
                        "n_turns": len(turns),
                        "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                        "loss_chars": len(learned),
                        "loss_sha256": sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(formatted),
                    })
                yield pa.RecordBatch.from_pylist(rows)

    return read


def read_back(trees: DataFrame, vocabulary_path: str) -> DataFrame:
    """What each conversation says when read from ``trees`` alone: its number of turns and a digest of them,
    the length and digest of what is trained on, and the length with all marks."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return trees.mapInArrow(_reader(_share(trees.sparkSession, vocabulary_path)), schema)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
