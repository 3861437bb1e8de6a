"""Copies, similar texts and repeated lines against plain Python, on small made-up texts with odd rows."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from crashlens.llm import exact_copies, repeated_lines, similar_texts
from crashlens.session import materialize

ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "one"), (905, "x" * 50_000), (906, "é ñ\nß")]


def texts(seed, count=60):
    """Made-up texts, some changed a little or copied from an earlier one."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = [rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 90))]
        if rows and rng.random() < 0.6:
            words = rng.choice(rows)[1].split(" ")
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "more") for r in rows], "doc_id long, text string, keep_id string")


@pytest.mark.parametrize("block_chars", [8, 4096])
def test_copy_groups_are_those_of_equal_texts(spark, block_chars):
    rows = texts(1) + ODD + [(901, "")]
    got = exact_copies.copy_groups(frame(spark, rows), block_chars).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = sorted((i, min(ids), len(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    left = exact_copies.drop_copies(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "keep_id"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(ids) for ids in groups.values())


@pytest.mark.parametrize(("width", "percent", "in_group"), [(3, 90, 1000), (5, 80, 1000), (1, 50, 1000), (1, 50, 3), (3, 70, 2)])
def test_similar_groups_lose_no_link(spark, monkeypatch, width, percent, in_group):
    monkeypatch.setattr(similar_texts, "GROUP_DOCUMENTS", in_group)
    rows = texts(2, 120) + ODD
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b], changed = component[a], True
    got = sorted(map(tuple, similar_texts.similar_groups(frame(spark, rows), width, percent).collect()))
    assert got == sorted((i, len(s), component[i]) for i, s in sets.items())


def test_short_texts_that_differ_in_a_word_are_linked(spark):
    # Made up: pairs of 16 words, so 12 shingles, of which 11 are common to both.
    first = [[f"w{i}x{j}" for j in range(16)] for i in range(300)]
    rows = [(2 * i, " ".join(words)) for i, words in enumerate(first)]
    rows += [(2 * i + 1, " ".join([*words[:-1], "other"])) for i, words in enumerate(first)]
    got = similar_texts.similar_groups(frame(spark, rows), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(600)}


def test_phrases_that_many_texts_share_lead_to_no_comparisons(spark, monkeypatch):
    rows = {}

    def counted(df, name):
        df = materialize(df, name)
        rows[name] = df.count()
        return df

    monkeypatch.setattr(similar_texts, "materialize", counted)
    # Made up: a third of each text is common to all.
    common = [f"word{i}" for i in range(30)]
    docs = [(i, " ".join([*common, *(f"own{i}x{j}" for j in range(60))])) for i in range(100)]
    got = similar_texts.similar_groups(frame(spark, docs), 1, 80).collect()
    assert all(r.doc_id == r.component_id for r in got)
    assert rows["shared_keys"] == 0


def test_texts_of_their_own_are_left_out_before_keys_are_chosen(spark, monkeypatch):
    rows = {}

    def counted(df, name):
        df = materialize(df, name)
        rows[name] = df.count()
        return df

    monkeypatch.setattr(similar_texts, "materialize", counted)
    # Made up: a quarter of each text is common to all, and only the last ten texts have a near copy.
    common = [f"word{i}" for i in range(50)]
    docs = [(i, " ".join([*common, *(f"own{i}x{j}" for j in range(150))])) for i in range(300)]
    docs += [(i + 10, text + " end") for i, text in docs[-10:]]
    got = similar_texts.similar_groups(frame(spark, docs), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - 10 if i >= 300 else i for i in range(310)}
    assert 20 <= rows.get("texts_with_company", len(docs)) < 100


def shuffled_rows(node):
    """How many rows the exchanges of a plan that has run have written."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if name == "ShuffleQueryStageExec":
        return shuffled_rows(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_only_texts_that_are_compared_are_shuffled(spark):
    docs = frame(spark, [(i, f"text {i}") for i in range(2000)] + [(None, "no id"), (3, "id of another"), (6, None)])
    rows = spark.createDataFrame([(3, 1), (3, 2), (6, 1), (None, 1), (5000, 1)], "doc_id long, group long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = similar_texts._with_texts(docs, rows)
        got = sorted((r.doc_id, r.group, r.text or "") for r in texts.collect())
        sets = similar_texts._with_short_sets(docs, rows, 1)
        counts = sorted((r.doc_id, r.group, len(r.shingles)) for r in sets.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == [(3, 1, "id of another"), (3, 1, "text 3"), (3, 2, "id of another"), (3, 2, "text 3"), (6, 1, ""), (6, 1, "text 6")]
    assert counts == [(3, 1, 2), (3, 1, 3), (3, 2, 2), (3, 2, 3), (6, 1, 0), (6, 1, 2)]
    assert all(shuffled_rows(df._jdf.queryExecution().executedPlan()) < 500 for df in (texts, sets))


@pytest.mark.parametrize("most_bits", [similar_texts.MOST_BITS, 100_000, 7])
def test_picked_texts_include_all_that_were_asked_for(spark, monkeypatch, most_bits):
    monkeypatch.setattr(similar_texts, "MOST_BITS", most_bits)
    docs = spark.range(-20_000, 20_000).withColumnRenamed("id", "doc_id")
    ids = docs.where("doc_id % 4 = 0")
    got = {r.doc_id for r in similar_texts._picked(docs, ids).collect()}
    assert got >= {r.doc_id for r in ids.collect()}
    assert most_bits == 7 or len(got) < 20_000


def test_comparisons_grow_in_line_with_a_family_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "GROUP_DOCUMENTS", 20)
    common = [f"word{i}" for i in range(60)]
    rows = {}

    def counted(df, name):
        df = materialize(df, name)
        rows[name] = df.count()
        return df

    monkeypatch.setattr(similar_texts, "materialize", counted)
    compared = []
    for copies in (100, 200, 400):
        family = [(i, " ".join([*common, f"end{i}"])) for i in range(copies)]
        # Made up: one more text that shares most words with the family but isn't similar enough.
        outside = [(copies, " ".join(common[:45] + [f"other{i}" for i in range(15)]))]
        got = similar_texts.similar_groups(frame(spark, family + outside), 1, 90).collect()
        assert {r.doc_id: r.component_id for r in got} == {i: 0 for i in range(copies)} | {copies: copies}
        compared.append(rows["group_pairs"])
    assert compared[-1] <= 4 * max(compared[0], 100)


def test_repeated_keys_are_found_across_batches():
    rows = sorted((key, own) for key in range(40) for own in random.Random(key).choices(range(5), k=random.Random(key).randrange(1, 5)))
    expected = {(a, key, min(b for k, b in rows if k == key)) for key, a in rows if len({b for k, b in rows if k == key}) > 1}
    for size in (1, 2, 3, 7, 100):
        batches = [
            pa.RecordBatch.from_arrays([pa.array([a for _, a in part]), pa.array([key for key, _ in part])], ["a", "key"])
            for part in (rows[i : i + size] for i in range(0, len(rows), size))
        ]
        got = [tuple(r.values()) for batch in similar_texts._repeated(iter(batches)) for r in batch.to_pylist()]
        assert len(got) == len(set(got)) and set(got) == expected


def cleaned(rows):
    holders = {}
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    keep = lambda doc_id, line: min(holders.get(key(line), {doc_id})) == doc_id
    return sorted((i, "\n".join(line for line in (t or "").split("\n") if keep(i, line))) for i, t in rows)


def test_repeated_lines_can_be_added_and_taken_back(spark):
    lines = ["A line that is long enough", " a LINE that is long enough\t", "short", "ééééééééé", "another long line", ""]
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(lines) + rng.choice(["", " 1", " 2"]) for _ in range(5))) for i in range(40)] + ODD
    first, second = frame(spark, rows[:20]), frame(spark, rows[20:])
    said = lambda index, docs: sorted((r.doc_id, r.text) for r in repeated_lines.drop_repeated_lines(docs, index).collect())
    index = repeated_lines.LineIndex.build(first)
    grown = index.insert(second)
    assert said(grown, frame(spark, rows)) == cleaned(rows)
    assert said(grown.delete(second), first) == said(index, first) == cleaned(rows[:20])


@pytest.mark.parametrize("sent", [repeated_lines.SENT_FILTER_BYTES, 0])
def test_filters_of_many_shards_and_repeated_ids(spark, monkeypatch, sent):
    monkeypatch.setattr(repeated_lines, "SENT_FILTER_BYTES", sent)
    monkeypatch.setattr(repeated_lines, "SHARD_KEYS", 10)
    monkeypatch.setattr(repeated_lines, "BUCKETS", 64)
    rng = random.Random(5)
    rows = [(i, "\n".join(f"a line with the number {rng.randrange(90)}" for _ in range(6))) for i in range(60)] + ODD
    index = repeated_lines.LineIndex.build(frame(spark, rows))
    assert index.shards > 5
    assert sorted((r.doc_id, r.text) for r in repeated_lines.drop_repeated_lines(frame(spark, rows), index).collect()) == cleaned(rows)
    # Two rows of one id: each loses what others have, and nothing else.
    shared = [(1, "this line is shared"), (2, "this line is shared\nunique in the first"), (2, "unique in the second\nthis line is shared")]
    got = repeated_lines.drop_repeated_lines(frame(spark, shared), repeated_lines.LineIndex.build(frame(spark, shared)))
    assert sorted(r.text for r in got.collect()) == ["this line is shared", "unique in the first", "unique in the second"]


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [(1, "x")]).limit(0)
    assert exact_copies.copy_groups(none).isEmpty()
    assert similar_texts.similar_groups(none).isEmpty()
    assert repeated_lines.drop_repeated_lines(none, repeated_lines.LineIndex.build(none)).isEmpty()
