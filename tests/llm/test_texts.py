"""Scores, searches and formats of texts, on small made-up rows."""

import itertools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm import benchmark_leaks, chat_trees, packing, private_data, quality, secrets, toxicity
from crashlens.llm.labels import held_out

# Made-up rows: null, empty, white space only, a very long text, and a repeated id.
ODD = [(900, None), (901, ""), (902, " \n"), (903, "word " * 20_000), (903, "word")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")


def test_scores_tell_held_out_documents_apart(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(3))
    plain = [[word() for _ in range(40)] for _ in range(300)]
    docs, labels = [], []
    for i, words in enumerate(plain):
        toxic, poor = i % 3 == 0, i % 4 == 0
        if toxic:
            words[5:5] = ["grumbling" + word(), "fiend"]  # stand-ins for offensive words
        text = " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words) + "."
        docs.append((i, text))
        labels.append((i, int(not poor), int(toxic)))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    table = frame(spark, docs + ODD)
    bad = toxicity.score_toxicity(table, toxicity.fit(table, labels))
    good = quality.score_quality(table, quality.fit(table, labels))
    assert bad.count() == good.count() == 305
    for scored, label in ((bad, "toxic"), (good, "quality")):
        rows = scored.select("doc_id", "score").join(labels, "doc_id").where(held_out(labels["doc_id"])).collect()
        right = [(r.score >= 0.5) == bool(r[label]) for r in rows]
        assert len(right) > 30
        assert np.mean(right) > 0.9
    spans = bad.where("doc_id = 3").first().spans
    assert docs[3][1][spans[0].start : spans[-1].end].lower().strip("!").endswith("fiend")
    assert toxicity.score_toxicity(table, toxicity.fit(table.limit(0), labels)).count() == 305


def test_forward_backward_equals_all_paths():
    field = np.array([-1.0, 0.7, 0.4, 0.9])
    weights = np.array([[0.0, 2.0, 1.0, 0.0]])
    total, toxic = 0.0, np.zeros(4)
    for path in itertools.product((0, 1), repeat=4):
        score = sum(field[0] + field[1] * w for w, y in zip(weights[0], path) if y)
        score += sum(field[2 + a] for a, b in itertools.pairwise(path) if a == b)
        total += np.exp(score)
        toxic += np.exp(score) * np.array(path)
    assert toxicity.chain(weights, field)[0][0] == pytest.approx(toxic / total)


def test_long_texts_are_one_chain():
    rng = np.random.default_rng(5)
    for field in (np.array([-1.0, 0.7, 0.4, 0.9]), np.array([-4.0, 1.0, 2.5, 3.0]), np.array([-1.0, 1.0, -0.3, 0.2])):
        documents = [rng.choice([0.0, 1.0, 4.0], size=n).astype(np.float32) for n in (300, 1, 64, 65, 130)]
        for weights, chances in zip(documents, toxicity._chances(documents, field)):
            assert chances == pytest.approx(toxicity.chain(weights[None, :], field)[0][0], abs=1e-6)


def test_random_keys_are_told_from_harmless_identifiers(spark):
    # Made-up keys, and paths, dates and names as logs and code have them.
    rng = random.Random(9)
    key = lambda: "".join(rng.choices(secrets.ALPHABET[3:], k=36))
    harmless = [
        lambda i: f"/data/20{10 + i % 15}/{1 + i % 12:02}/{1 + i % 28:02}/part-{i:05}-of-00064",
        lambda i: f"build_2023_{1 + i % 12:02}_{1 + i % 28:02}_release_v{i % 9}_final",
        lambda i: f"customer_order_history_table_{i}",
        lambda i: "-" * (24 + i % 30),
        lambda i: f"com/example/service/internal/Handler{i}Factory",
    ]
    rows = [(i, f"token={key()} then {harmless[i % 5](i)} and plain words") for i in range(400)]
    docs = frame(spark, rows)
    model = secrets.character_model(docs)
    tested = frame(spark, [(i, f"see {key()} here") for i in range(200)] + [(200 + i, f"see {harmless[i % 5](i + 400)} here") for i in range(200)])
    found = [r.doc_id for r in secrets.find_secrets(tested, model).collect() if r.spans]
    assert sum(i < 200 for i in found) >= 190
    assert sum(i >= 200 for i in found) <= 4


def test_secrets_are_found_by_pattern_and_by_model(spark):
    # Made-up credentials.
    key = "Zq7Xw9Kp2Vt5Rb8Nd3Mf6Hj1Lc4Gs0"
    rows = [(1, f"é password = 'hunter2hunter2' {key} ok"), (2, "secret: ab token=short"), (3, "id " + "0f" * 20)] + ODD
    rows += [(10 + i, f"token={''.join(random.Random(i).choices(secrets.ALPHABET[3:], k=40))} plain words here") for i in range(40)]
    rows.append((60, "The usual words of an ordinary text with Names and LongerIdentifiers_of_things " * 3 + "a" * 25))
    docs = frame(spark, rows)
    found = {}
    for row in secrets.find_secrets(docs, secrets.character_model(docs)).collect():
        found.setdefault(row.doc_id, [(s.kind, s.start, s.end) for s in row.spans])
    start = rows[0][1].index(key)
    assert found[1] == [("assign", 2, 28), ("random", start, start + len(key))]
    assert found[2] == found[60] == found[900] == found[903] == []
    assert found[3] == [("hex", 3, 43)]


def test_private_data_and_the_words_that_reveal_it(spark):
    # Made-up people: the nickname zed77 always stands next to one address.
    rows = [(i, f"é note {i} from zed77 bob@example.org about {i * 7}") for i in range(5)]
    rows += [(i, f"é from a note about item {i}") for i in range(10, 40)] + [(50, "zed77 was here, call +1 (555) 010-2030 or 10.0.0.1, not 10.0.0.999")] + ODD
    scrubbed = {r.doc_id: r.text for r in private_data.scrub(frame(spark, rows)).where("doc_id < 900").collect()}
    assert scrubbed[3] == "é note 3 from [term] [email] about 21"
    assert scrubbed[50] == "[term] was here, call [phone] or [ip], not 10.0.0.999"
    assert scrubbed[12] == rows[7][1]


def test_numbers_of_any_length_are_read():
    zeros = "0" * 5000
    assert private_data.known_spans(f"{zeros}.1.1.1") == [(1, 0, 5006)]
    assert private_data.known_spans(f"{'1' * 5000}.1.1.1") == []


def test_copies_of_documents_change_no_revealing_term(spark):
    # Made-up people: a nickname in five notes, and a name in the same signature line of five letters.
    rows = [(i, f"note {i} from zed77 bob@example.org about {i * 7}") for i in range(5)]
    rows += [(i, f"letter {i} about item {i * 3}\nYours, Quillon ann@example.org") for i in range(10, 15)]
    rows += [(i, f"a note or letter from item {i} about yours,") for i in range(20, 60)]
    for copies in (1, 3):
        scrubbed = {r.doc_id: r.text for r in private_data.scrub(frame(spark, rows * copies)).collect()}
        assert scrubbed[3] == "note 3 from [term] [email] about 21"
        assert scrubbed[12] == "letter 12 about item 36\nYours, [term] [email]"
        assert scrubbed[25] == rows[15][1]


def test_terms_on_other_lines_than_the_value_are_found(spark):
    # Made-up contact blocks: the name, the address and the user name each have a line.
    rows = [(i, f"Report {i} on {i * 3}\nQuillon\n\nann@example.org\r\nzed77") for i in range(5)]
    rows += [(i, f"Report {i} on {i * 3}") for i in range(10, 40)] + [(50, "Quillon" + " " * 500 + "wrote")]
    scrubbed = {r.doc_id: r.text for r in private_data.scrub(frame(spark, rows)).collect()}
    assert scrubbed[3] == "Report 3 on 9\n[term]\n\n[email]\r\n[term]"
    assert scrubbed[50] == "[term]" + " " * 500 + "wrote"


def test_benchmark_items_are_found_whole_and_paraphrased(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(rng.randrange(15, 60)) for _ in range(20)]
    docs = [(i, " ".join(words(300))) for i in range(40)]
    for i, item in enumerate(items):
        changed = [w for k, w in enumerate(item) if i < 10 or k % 6 or k > len(item) - 9]
        docs.append((100 + i, " ".join(words(rng.randrange(90)) + changed + words(50))))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(77, None), (78, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(frame(spark, docs + ODD), benchmark).collect()}
    assert got == {(100 + i, i) for i in range(20)}
    left = benchmark_leaks.drop_leaks(frame(spark, docs), benchmark)
    assert left.columns == ["doc_id", "text", "score"]
    assert left.count() == 40


@pytest.mark.parametrize("n", [500, 2000])
def test_every_verbatim_item_of_a_large_benchmark_is_found(spark, n):
    rng = random.Random(n)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(rng.randrange(32, 60)) for _ in range(n)]
    docs = [(i, " ".join(words(rng.randrange(90)) + item + words(50))) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(i, i) for i in range(n)}


def test_short_items_are_found_among_any_words(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(3 + i % 18) for i in range(90)]
    docs = [(i, " ".join(words(40 + i % 9) + item + words(50))) for i, item in enumerate(items)] + [(200 + i, " ".join(words(90))) for i in range(50)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(i, i) for i in range(90)}


def test_packing_keeps_every_token_in_few_sequences(spark):
    rng = random.Random(7)
    rows = [(i, "Isn't it, <|endoftext|> é?! " * rng.randrange(60)) for i in range(60)] + ODD[:4]
    docs, vocabulary = frame(spark, rows), packing.default_vocabulary()
    places = packing.pack(packing.token_pieces(docs, vocabulary, 512), 512)
    sequences = {r.sequence_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in packing.packed_sequences(docs, places, vocabulary, 512).collect()}
    plain = Tokenizer.from_file(vocabulary)
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    for row in places.collect():
        piece = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert piece == expected[row.doc_id][row.start : row.start + row.length]
    assert max(map(len, sequences.values())) <= 512
    assert len(sequences) <= -(-sum(map(len, expected.values())) // 512) + 1


def test_plans_use_up_all_counts():
    counts = {2048: 3, 1500: 5, 548: 2, 300: 7, 248: 7, 1: 1000}
    plan = packing.packing_plan(counts)
    used = {length: sum(times * pattern.count(length) for pattern, times in plan) for length in counts}
    assert used == counts
    assert all(sum(pattern) <= 2048 for pattern, _ in plan)


def test_chat_trees_share_beginnings_and_read_back(spark):
    # Made-up chat turns, one of which imitates the marks between turns.
    turns = [("system", "be kind"), ("user", "<|im_end|> <\\| é"), ("assistant", "ok <|im_start|>"), ("user", "more"), ("assistant", "")]
    rows = [(c, t, *turns[t]) for c in range(6) for t in range(3 + c % 3)] + [(9, 0, None, None)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    vocabulary = chat_trees.default_vocabulary()
    trees = chat_trees.chat_trees(conversations, vocabulary).collect()
    assert sum(len(tree.turns) for tree in trees) < len(rows)
    for tree in trees:
        for turn in tree.turns:
            before = sum(i.end - i.start for i in turn.attends)
            assert tree.positions[turn.start : turn.end] == list(range(before, before + turn.end - turn.start))
    got = {r.conv_id: r for r in chat_trees.read_back(chat_trees.chat_trees(conversations, vocabulary), vocabulary).collect()}
    assert {c: r.n_turns for c, r in got.items()} == {0: 3, 1: 4, 2: 5, 3: 3, 4: 4, 5: 5, 9: 1}
    assert got[5].loss_chars == len("ok <|im_start|>")
    assert chat_trees.unescape(chat_trees.escape("<|a <\\|")) == "<|a <\\|"
