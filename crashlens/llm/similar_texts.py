"""Links between documents whose word shingles overlap, exact and without all pairs.

Similar documents are put into groups, and the union of each group's shingles is
stored.  A document that isn't connected to a group yet is held against the unions of
the groups that it shares a key with.  Only where a union covers enough of its shingles
is the group opened and its members compared.

The keys make this exact.  A document's keys are its rarest shingles, one more than a
similar document can lack.  Shingles that no other document has come first and lead
nowhere, so a text that is mostly its own has no keys to be compared by, whatever
phrases or passages it shares.  A small part of all shingles is enough to find most of
these texts, and they are left out before the keys of the others are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import mix, shingles, slices, word_hashes
from crashlens.operators.graph import connected_components
from crashlens.session import materialize
from crashlens.sources.tables import read_table

GROUP_DOCUMENTS = 1000
GROUP_SHINGLES = 250_000
HALF = 1 << 63  # of all hashes
MOST_BITS = 1 << 28
_JUMPS = 2


def _few(percent: int) -> int:
    """Where hashes end of which a set has about twice as many as a similar one can lack, or half of them if that is less."""
    return min(HALF, (1 << 64) * (100 - percent) // 50)


def _offered(own_set: np.ndarray, percent: int, end: int) -> tuple[np.ndarray, int]:
    """The hashes that a set's keys are chosen from, and how many of the commonest can be left out.

    Those below ``end`` are enough if the set has more of them than a similar one can
    lack.  A set that is too small for that offers all, and none is left out."""
    hashes = mix(own_set)
    if len(own_set) * (100 - percent) < percent:
        return hashes[:0], 0  # only equal sets are similar
    needed = len(own_set) - -(-len(own_set) * percent // 100) + 1
    low = hashes[hashes < np.uint64(end)]
    # One less is left out, should two shingles of a set have the same key.
    return (low, len(low) - needed) if len(low) > needed else (hashes, 0)


def _profiles(width: int, percent: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                hashes, rows = word_hashes(data, offsets)
                sets = [shingles(hashes[rows[i] : rows[i + 1]], width) for i in range(end - first)]
                a, b = ([_name(x) for x in side] for side in (sets, (~x for x in sets)))
                few, spare = ([_offered(x, percent, end_hash)[1] for x in sets] for end_hash in (_few(percent), HALF))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *map(pa.array, (list(map(len, sets)), a, b, few, spare))],
                    ["doc_id", "n_shingles", "a", "b", "spare_of_few", "spare"],
                )

    return profile


def _name(own_set: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(own_set).sum(dtype=np.uint64).astype(np.int64))


def _keys(width: int, percent: int, end_hash: int, bits: int):
    """``a, key`` for all that a set's keys are chosen from below ``end_hash``, keys of ``bits`` bits; copies have the same keys, so a task gives them once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(0)):
                hashes, rows = word_hashes(data, offsets)
                names, keys = [], []
                for i in np.flatnonzero(np.diff(rows)):
                    own = shingles(hashes[rows[i] : rows[i + 1]], width)
                    name = _name(own)
                    if name not in done:
                        done.add(name)
                        names.append(name)
                        keys.append((_offered(own, percent, end_hash)[0] >> np.uint64(64 - bits)).view(np.int64))
                if names:
                    sets = np.repeat(np.array(names), [len(k) for k in keys])
                    yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(np.concatenate(keys))], ["a", "key"])

    return find


def _with_company(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``classes`` that can have a similar one, from few of their keys.

    A set with more keys of its own than a similar one can lack has none."""
    shared = _shared(keys).groupBy("a").agg(F.count(F.lit(1)).alias("shared"))
    return classes.join(shared, "a").where("shared >= spare_of_few").drop("shared")


def _picked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few more, without a shuffle of the texts.

    A bitmap of hashed ids is sent to the texts, two bytes for each id and 32 MB at most."""
    size = min(MOST_BITS, 16 * ids.count() + 1)
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    maps = ids.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(maps), (F.bitmap_bucket_number(spot) == F.col("part")) & is_set, "left_semi")


def _rarest(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """Of all ``a, key``, enough for any two similar sets to have one in common.

    Let a set's keys be sorted by how often they occur, after those that no other set has.
    Before the first one that it shares with a similar set are only keys that the other
    lacks, which are few.  So the commonest ones, counted from the end, are left out."""
    everywhere = Window.partitionBy("key")
    held = keys.select("a", "key", F.count(F.lit(1)).over(everywhere).alias("times"), F.min("a").over(everywhere).alias("low"), F.max("a").over(everywhere).alias("high"))
    place = F.dense_rank().over(Window.partitionBy("a").orderBy(F.desc("times"), F.desc("key")))
    placed = held.where("low <> high").select("a", "key", "times").join(classes.select("a", "spare"), "a").withColumn("place", place)
    return placed.where("place >= spare").select("a", "key")


def _short_sets(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                hashes, rows = word_hashes(data, offsets)
                sets = [shingles(hashes[rows[i] : rows[i + 1]], width).astype(np.int32) for i in range(end - first)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(sets, pa.list_(pa.int32()))], ["doc_id", "shingles"])

    return read


def _with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with the text of their ``doc_id``, which takes less room than its shingles.

    The rows are written first, so Spark sees when they are few enough to be sent to the texts.
    If they aren't, only the texts that have a row are shuffled."""
    rows = materialize(rows, "compared_texts")
    return _picked(docs, rows).join(rows, "doc_id")


def _with_short_sets(docs: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Rows with the shingles of their ``doc_id``, 32 bits of each."""
    rows = materialize(rows, "compared_texts")
    return _picked(docs, rows).mapInArrow(_short_sets(width), "doc_id long, shingles array<int>").join(rows, "doc_id")


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, those whose key several sets have, with the least of these as ``leader``."""
    last, leader, told = np.zeros((2, 0), dtype=np.int64), 0, False
    for batch in batches:
        key, own = np.concatenate([last, np.stack([batch.column(i).to_numpy() for i in (1, 0)])], axis=1)
        differs = np.ones(len(key), dtype=bool)
        differs[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        key, own = key[differs], own[differs]
        if not len(key):
            continue
        begins = np.ones(len(key), dtype=bool)
        begins[1:] = key[1:] != key[:-1]
        leaders = own[np.flatnonzero(begins)][np.cumsum(begins) - 1]
        if last.size:
            leaders[key == last[0, 0]] = leader
        repeated = ~begins
        repeated[:-1] |= ~begins[1:]
        repeated[0] &= not told
        # Whether the last row's key is repeated may only show in the next batch.
        first = last.size and key[-1] == last[0, 0]
        told = bool(not begins[-1] or (first and told))
        last, leader = np.array([[key[-1]], [own[-1]]]), leaders[-1]
        yield pa.RecordBatch.from_arrays([pa.array(c[repeated]) for c in (own, key, leaders)], ["a", "key", "leader"])


def _shared(keys: DataFrame) -> DataFrame:
    """``a, key, leader`` for the keys that several sets have, each once for a set."""
    return keys.repartition("key").sortWithinPartitions("key", "a").mapInArrow(_repeated, "a long, key long, leader long")


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all rows in a row, numbered from 0, and where each row's begin."""
    lists = table["shingles"].combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0)
    _, tokens = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    return tokens, np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])


def _sets_of_texts(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_sets``, from the rows' texts."""
    sets = []
    for first, end, data, offsets in slices(table["text"]):
        hashes, rows = word_hashes(data, offsets)
        sets += [shingles(hashes[rows[i] : rows[i + 1]], width) for i in range(end - first)]
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    return tokens, np.cumsum([0, *map(len, sets)])


def _union(table: pa.Table) -> pa.Table:
    """All shingles that a group's texts have."""
    union = np.unique(table["shingles"].combine_chunks().flatten().to_numpy())
    return pa.table({"group": table["group"][:1], "shingles": pa.array([union], pa.list_(pa.int32()))})


def _within_bound(percent: int):
    """Of the texts held against a group, those that its union covers enough to be similar to a text in it."""

    def bound(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")])  # the union has no id, so it is last
        tokens, bounds = _sets(table)
        union = np.zeros(tokens.max() + 1, dtype=bool)
        union[tokens[bounds[-2] :]] = True
        covered = np.add.reduceat(union[tokens], bounds[:-1])
        return table.filter(pa.array((100 * covered >= percent * np.diff(bounds)) & table["doc_id"].is_valid().to_numpy())).select(["doc_id", "group", "other"])

    return bound


def _compare(width: int, percent: int):
    """Links that connect all similar texts of a group, or of two groups (``second`` is true in one of them).

    The text with ``first`` is compared first and is what similar ones are linked to."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "descending"), ("doc_id", "ascending")])
        docs = table["doc_id"].to_numpy()
        second = table["second"].to_numpy()
        tokens, bounds = _sets_of_texts(table, width)
        sizes = np.diff(bounds)
        members = np.flatnonzero(second) if second.any() else np.arange(len(docs))
        held = np.concatenate([tokens[bounds[i] : bounds[i + 1]] for i in members])
        starts = np.concatenate([[0], np.cumsum(sizes[members])[:-1]])
        label = np.arange(len(docs))
        mark = np.zeros(tokens.max() + 1, dtype=np.int32)
        for q in np.flatnonzero(~second):
            if np.all(label[members] == label[q]):
                continue
            own = tokens[bounds[q] : bounds[q + 1]]
            mark[own] = 1
            common = np.add.reduceat(mark[held], starts)
            mark[own] = 0
            similar = members[100 * common >= percent * (len(own) + sizes[members] - common)]
            joined = np.append(label[similar], label[q])
            label[np.isin(label, joined)] = joined.min()
        linked = docs != docs[label]
        return pa.table({"x": docs[linked], "y": docs[label[linked]]})

    return compare


def _groups(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Put each text that shares a key into a group of limited size: ``a, doc_id, leader, group``."""
    # A text joins the group of the least text that it shares a key with, and then that one's own group.
    leaders = materialize(shared.groupBy("a").agg(F.min("leader").alias("leader")), "text_leaders")
    for _ in range(_JUMPS):
        heads = leaders.select(F.col("a").alias("leader"), F.col("leader").alias("head"))
        leaders = leaders.join(heads, "leader").select("a", F.col("head").alias("leader"))
    members = materialize(classes.join(leaders, "a").select("a", "doc_id", "n_shingles", "leader"), "text_members")
    parts = members.groupBy("leader").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / GROUP_DOCUMENTS, F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts")
    )
    group = F.xxhash64("leader", F.pmod(F.xxhash64("a"), "parts")).alias("group")
    return materialize(members.join(parts, "leader").select("a", "doc_id", "leader", group), "text_groups")


def _meetings(held: DataFrame) -> DataFrame:
    """Which texts have to be compared across groups, from the ``key`` that each ``doc_id`` has, its ``group`` and its ``component``.

    Only texts that share a key and aren't connected yet meet.  Most texts with a key
    are usually connected; these meet the others, and not each other."""
    counts = held.groupBy("key", "component").agg(F.count(F.lit(1)).alias("texts"))
    main = counts.groupBy("key").agg(F.max_by("component", "texts").alias("main"), F.count(F.lit(1)).alias("components"))
    held = materialize(held.join(main.where("components > 1").select("key", "main"), "key"), "split_keys")
    others = held.groupBy("key", "main", F.col("group").alias("other")).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = others.where("low <> main OR high <> main").drop("main")
    met = held.where("component = main").join(mixed, "key").unionByName(held.where("component <> main").join(others.drop("main"), "key"))
    met = met.where("group <> other AND (low <> component OR high <> component)")
    group, other = F.least("group", "other"), F.greatest("group", "other")
    return materialize(met.select("doc_id", group.alias("group"), other.alias("other"), (F.col("group") > F.col("other")).alias("second")).distinct(), "group_pairs")


def _links(docs: DataFrame, shingle_count: int, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``x, y`` between representatives of different sets, enough to connect all similar ones."""
    # Short keys take less room.  With 12 bits more than it takes to number them all, few are equal by chance.
    bits = min(64, shingle_count.bit_length() + 12)
    keys = lambda end_hash: docs.select("text").mapInArrow(_keys(width, percent, end_hash, bits), "a long, key long")

    # Most texts have nothing similar, which few keys show.  Only the others are read and compared from here on.
    classes = materialize(_with_company(keys(_few(percent)), classes), "sets_with_company")
    docs = materialize(_picked(docs, classes.select("doc_id")), "texts_with_company")
    shared = materialize(_shared(_rarest(keys(HALF), classes)), "shared_keys")
    groups = _groups(shared, classes)
    compare, links = _compare(width, percent), "x long, y long"

    # Within each group.  Its leader is in every part of it, so that near copies of one text are connected through that.
    leaders = groups.select(F.col("leader").alias("a"), "group").distinct().join(classes.select("a", "doc_id"), "a")
    own = groups.join(leaders.select("doc_id", "group"), ["doc_id", "group"], "left_anti").select("doc_id", "group", F.lit(False).alias("first"))
    within = own.unionByName(leaders.select("doc_id", "group", F.lit(True).alias("first"))).withColumn("second", F.lit(False))
    near = materialize(_with_texts(docs, within).groupBy("group").applyInArrow(compare, links), "group_links")

    # Across groups: a text is compared with another group's only if the union of that group's shingles covers it enough.
    label = near.groupBy(F.col("x").alias("doc_id")).agg(F.min("y").alias("component"))
    labelled = groups.join(label, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    pairs = _meetings(shared.select("a", "key").join(labelled, "a").select("doc_id", "key", "group", "component"))
    entered = pairs.where("NOT second").select(F.col("other").alias("group")).distinct()
    unions = materialize(
        _with_short_sets(docs, groups.join(entered, "group", "left_semi").select("doc_id", "group"), width)
        .groupBy("group")
        .applyInArrow(_union, "group long, shingles array<int>"),
        "group_unions",
    )
    # A union is sent once for every thousand texts that are held against it.
    asked = pairs.where("NOT second").select("doc_id", "group", "other")
    parts = asked.groupBy("other").agg(F.ceil(F.count(F.lit(1)) / GROUP_DOCUMENTS).alias("parts"))
    covers = unions.withColumnRenamed("group", "other").join(parts, "other").select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("group"), "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "shingles"
    )
    asked = asked.join(parts, "other").select("doc_id", "group", "other", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    asked = _with_short_sets(docs, asked, width).select(*covers.columns)
    bound = asked.unionByName(covers).groupBy("other", "part").applyInArrow(_within_bound(percent), "doc_id long, group long, other long")
    passed = materialize(bound, "covered_texts")
    opened = pairs.where("second").join(passed.select("group", "other").distinct(), ["group", "other"], "left_semi")
    opened = opened.unionByName(passed.withColumn("second", F.lit(False))).withColumn("first", F.lit(False))
    return near.unionByName(_with_texts(docs, opened).groupBy("group", "other").applyInArrow(compare, links))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    The overlap is the size of the intersection over that of the union.  Returns
    ``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``,
    ``text``): the set's size and the smallest id that links lead to.  A text of
    fewer words is one shingle.  Null texts and texts without words have no
    shingles and link with nothing.  Rows that repeat an id count as one document.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = materialize(docs.mapInArrow(_profiles(width, percent), "doc_id long, n_shingles long, a long, b long, spare_of_few long, spare long"), "text_profiles")
    filled = profiles.where("n_shingles > 0")
    classes = materialize(
        filled.groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"), *(F.max(c).alias(c) for c in ("n_shingles", "spare_of_few", "spare"))),
        "equal_sets",
    )
    shingle_count = profiles.agg(F.sum("n_shingles")).first()[0] or 1
    links = _links(docs, shingle_count, classes, width, percent)
    labels = connected_components(materialize(links, "text_links"))
    named = classes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "a", "b", F.coalesce("component", "doc_id").alias("component_id")
    )
    named = materialize(named, "text_components")
    return profiles.join(named, ["a", "b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each group of similar ones.

    Rows that share an id stay or go together; a row without an id stays."""
    gone = similar_groups(docs, width, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of texts that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), width=3, percent=90)
