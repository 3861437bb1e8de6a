"""Shards, manifests and trees of beginnings against plain Python, on small made-up rows with odd ones."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crashlens.llm import merkle, sharding, turn_prefixes

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, shard string"


def hashed(text):
    return sha256(text.encode()).hexdigest()


def documents(seed, count):
    rng = random.Random(seed)
    rows = [(i, rng.choice("ab"), rng.choice(["en", "en", "en", "é", "", None]), i, f"Text {i} ß\n", "x") for i in range(count)]
    return rows + [(None, None, None, None, None, None), (3, "a", "en", 3, "Text 3", "x"), (3, "a", "en", 3, "Text 3", "x"), (-5, "", "fr", 0, "", "")]


def test_shards_hold_every_row_once_in_random_order(spark):
    # A third of the rows are the same one, more than a bucket holds.
    rows = documents(1, 200) + [(7, "a", "en", 1, "again " * 20, "x")] * 100
    docs = spark.createDataFrame(rows, SCHEMA)
    shuffled = lambda docs, seed: [tuple(r) for r in sharding.shuffled_shards(docs, 7, seed, bucket_bytes=4000).collect()]
    got = shuffled(docs, 5)
    assert Counter(r[:5] for r in got) == Counter(r[:5] for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r[5]].append(r[6])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    place = lambda rows: sorted(rows, key=lambda r: r[5:])
    assert place(shuffled(docs.repartition(3), 5)) == place(got) != place(shuffled(docs, 6))
    few = sharding.shuffled_shards(docs.limit(2), 7).collect()
    assert sorted(r.slot for r in few) == [0, 0]
    assert sharding.shuffled_shards(docs.limit(0), 7).isEmpty()


def test_every_order_of_a_bucket_is_as_likely(spark):
    docs = spark.createDataFrame([(i,) for i in range(3)], "doc_id long")
    orders = Counter(
        tuple(r.doc_id for r in sorted(sharding.shuffled_shards(docs, 1, seed).collect(), key=lambda r: r.slot)) for seed in range(40)
    )
    assert len(orders) == 6


def tree(leaves):
    """Digest of a list of leaves, and for each the digests beside it on the way there."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += [digest for digest, _ in run[:k] + run[k + 1 :]]
        nodes = [(hashed("".join(digest for digest, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize(("levels", "count"), [(1, 150), (4, 150), (1, 8), (1, 0)])
def test_manifest_is_the_tree_of_all_documents(spark, monkeypatch, levels, count):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.RUN**levels)
    rows = documents(2, count)
    said = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    by_lang = defaultdict(list)
    for doc_id, source, lang, n_chars, text, _ in rows:
        leaf = hashed("".join(map(said, (doc_id, source, lang, n_chars, text))))
        by_lang[lang is not None, (lang or "").encode()].append((doc_id is not None, doc_id or 0, leaf))
    trees = [(sorted(by_lang[lang]), *tree([leaf for *_, leaf in sorted(by_lang[lang])])) for lang in sorted(by_lang)]
    root, above = tree([subroot for _, subroot, _ in trees])
    expected = [
        (leaf, subroot, root, hashed("".join(proof + further)))
        for (leaves, subroot, proofs), further in zip(trees, above)
        for (*_, leaf), proof in zip(leaves, proofs)
    ]
    changed = F.when(F.col("doc_id") % 2 == 0, F.lit("changed")).otherwise(F.col("text"))
    now = merkle.leaf_digest(*map(F.col, merkle.FIELDS[:-1]), changed)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), now.alias("now"))
    proof = merkle.witness_digest(F.col("witness")).alias("proof")
    folded = merkle.fold(F.col("now"), F.col("witness")).alias("folded")
    got = found.select("doc_id", "leaf", "subroot", "root", proof, folded).collect()
    assert sorted(tuple(r)[1:5] for r in got) == sorted(expected)
    assert all((r.folded == root) == (r.doc_id is None or r.doc_id % 2 == 1) for r in got)


def test_empty_manifest(spark):
    none = merkle.manifest(spark.createDataFrame([], SCHEMA), F.lit(1).alias("more"))
    assert none.columns == ["doc_id", "leaf", "subroot", "root", "witness", "more"] and none.isEmpty()


def test_tree_of_beginnings(spark):
    # Made-up chats, in which many begin alike, some repeat others and some are beginnings of others.
    rng = random.Random(4)
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hé", "ok", ""])) for _ in range(rng.randrange(6))] for c in range(300)}
    chats |= {c: chats[7] for c in range(300, 450)}
    rows = [(c, list(turns), "x") for c, turns in chats.items()]
    kind = "conv_id long, turns array<struct<role string, text string>>, node string"
    found = turn_prefixes.prefix_tree(spark.createDataFrame(rows, kind).repartition(5))

    members, children = defaultdict(list), defaultdict(set)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    expected = sorted(
        (
            len(n), min(members[n]), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]),
            sum(not children[m] for m in below[n]),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[n] if m),
            hashed(",".join(str(c) for c in sorted(members[n]) if len(chats[c]) == len(n))),
        )
        for n in members
    )
    nodes = found.nodes.join(turn_prefixes.end_digests(found.ends), "node", "left").na.fill({"parent_conv_id": -1, "ends_sha256": hashed("")})
    counted = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, nodes.select(*counted).collect())) == expected


def test_whole_conversations_keep_the_order_of_turns(spark):
    rows = [(1, 2, "b", "two"), (1, None, None, "first"), (1, 1, "a", None), (2, 0, "a", "x"), (2, 0, "a", "x")]
    got = turn_prefixes.whole_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, [tuple(t) for t in r.turns]) for r in got.collect()) == [
        (1, [("", "first"), ("a", ""), ("b", "two")]),
        (2, [("a", "x"), ("a", "x")]),
    ]
    assert turn_prefixes.prefix_tree(got.limit(0)).nodes.isEmpty()
