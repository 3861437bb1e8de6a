"""From raw documents to packed sequences, on small made-up tables with odd rows."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, text, "en", None, 0) for i, text in docs], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_bad_documents_go_and_clean_ones_are_packed(spark, scratch_dir):
    rng = random.Random(3)
    words = lambda n: [f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(900)}" for _ in range(n)]
    clean = {i: words(60) for i in range(200)}
    item = words(40)
    docs = {i: " ".join(text) for i, text in clean.items()}
    # Stand-ins for offensive words, in every third document.
    toxic = {i for i in clean if i % 3 == 0}
    docs |= {i: " ".join(["grumbler", *clean[i][:30], "fiendish", "grumbler", *clean[i][30:]]) for i in toxic}
    docs |= {300: docs[1], 301: docs[1] + " ", 302: " ".join([*clean[2], "end"]), 303: " ".join(words(30) + item + words(30))}
    odd = [(400, None), (401, "  "), (None, "no id " + " ".join(words(20))), (403, " ".join(words(9000)))]
    labels = [(i, 1, int(i in toxic)) for i in clean]
    folder = tables(spark, scratch_dir, [*docs.items(), *odd], labels, [(1, " ".join(item)), (2, None)])
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    # Of the texts without words one stays, as an exact copy of the others; an empty text isn't white space.
    assert kept == (set(clean) - toxic) | {400, 401, None, 403}
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048


def test_empty_tables_give_no_sequences(spark, scratch_dir):
    assert corpus_pipeline.run(spark, tables(spark, scratch_dir, [], [], [])).isEmpty()
