"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from sightline.llm import (
    chat, components, exact_dedup, language, mixing, near_dedup, packing, passages, privacy, vector_dedup, warc)

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, count int"


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def corpus():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(800)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = prose(120), prose(50)
    edited = lambda t, i: " ".join(w if k != i else "changed" for k, w in enumerate(t.split(" ")))
    texts = [None, "", " \n", "one", "One", "A\tb  c", "a b c", "a b c", "a " * 90, prose(9000), base, base]
    texts += [edited(base, 7 * i) for i in range(12)] + [prose(20) + " " + passage + " " + prose(30) for _ in range(6)]
    texts += [prose(rng.randint(1, 200)) for _ in range(30)]
    return [(i * 3, t, ["x", None, "y"][i % 3], [None, "s1", "s2", "s2"][i % 4], "other", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def reached(ids, links):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_exact_duplicates(rows, docs, none):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    # In a tiny filter every row may repeat; the result is the same.
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, filter_cells=64).collect()} == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {min(g) for g in groups.values()}
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_near_duplicates(rows, docs, none):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = reached(sets, links)
    assert links and {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == {
        (i, len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(none).count() == 0


def test_repeated_passages(rows, docs, none):
    texts = {i: words(t) for i, t, *_ in rows}
    seen = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    expected = set()
    for doc_id, w in texts.items():
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected.add((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert {tuple(r) for r in passages.remove_repeated_passages(docs).collect()} == expected
    assert passages.remove_repeated_passages(none).count() == 0


def test_repeated_passages_of_rows_without_an_id_of_their_own(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdef", k=6)) for _ in range(n))
    passage, copied = prose(40), prose(60)
    rows = [(None, prose(5) + " " + passage), (None, prose(70)), (7, passage + " " + prose(9)), (7, prose(80)), (8, copied),
            (8, copied), (None, copied), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.remove_repeated_passages(docs).collect()
    left = [(t or "").replace(passage, "").replace(copied, "").strip() for _, t in rows]
    assert sorted((str(r["doc_id"]), r["text"]) for r in found) == sorted((str(i), t) for (i, _), t in zip(rows, left))


def test_mixing_meets_targets(rows, docs, none):
    found = mixing.mix_sources(docs, block=64).collect()
    sizes, sources = {i: len(words(t)) for i, t, *_ in rows}, {r[0]: r[3] for r in rows}
    assert {r["doc_id"]: r["size"] for r in found} == sizes and all(r["taken"] <= 3 * r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[sources[r["doc_id"]]] += r["taken"]
    for r in found:
        assert abs(taken[sources[r["doc_id"]]] - r["target"]) <= 1
    assert mixing.mix_sources(none).count() == 0


def test_packing_keeps_every_token(rows, docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs).collect():
        pieces[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for doc_id, text, *_ in rows:
        ids = b"".join(bytes(p["ids"]) for p in sorted(pieces[doc_id], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
        assert own[-1]["offset"] + own[-1]["length"] <= packing.SEQUENCE
    assert packing.pack_documents(none).count() == 0


def test_words_are_remembered_with_their_full_stops(monkeypatch):
    """Text made up for the test. Ids equal the tokenizer's for whole texts, also when earlier words were forgotten."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    texts = ["Cats, dogs. (cats). x_y. 3.5, a.b.,, .", "<|endoftext|> Dogs. <|x. CATS", "\u039f\u0394\u039f\u03a3. \u03a3", "a\x1cb\x85c d\u00a0e.", ""]
    expected = [np.array([*packing.Words(path).tokenizer.encode(t, add_special_tokens=False).ids, packing.END], "<u4").tobytes() for t in texts]
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 10, raising=False)
    words = packing.Words(path)
    for _ in range(3):
        assert words.encode(texts) == expected
        assert {b"cats,", b"dogs."} <= words.known.keys()


def test_language_held_out_accuracy(spark, none):
    rng = random.Random(3)
    letters = {"x": "abcdeé", "y": "defghß"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12)), lang)
            for i, lang in enumerate("xy" * 100)] + [(900, None, "x"), (901, "12 !", "y"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 100"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[100:200]) >= 98
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify(docs, language.train(none)).collect()} == {"und"}


def test_personal_data(spark):
    """All people, addresses and numbers here are made up for the test."""
    texts = [f"to{i} Marisol writes from mari@example.com often" for i in range(4)]
    texts += ["é 4111 1111 1111 1111 07, call +1 (555) 010-9999 or 10.0.0.255.7 not 1.2.3.400", None, "a" * 30000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in privacy.find_personal_data(docs).collect()}
    marked = lambda i, c: [(s["kind"], texts[i][s["start"]:s["end"]]) for s in sorted(found[i][c])]
    assert marked(0, "found") == [("email", "mari@example.com")] and ("term", "Marisol") in marked(0, "terms")
    assert marked(4, "found") == [("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255")]
    assert not found[5]["found"] and not found[6]["found"]
    clean = {r["doc_id"]: r["text"] for r in privacy.redact(docs).collect()}
    assert clean[0] == "to0 [term] writes from [email] often"


def test_revealing_names_on_either_side_of_a_stretch(spark):
    """A name and its address, both made up for the test, at every place around the end of a stretch."""
    texts = ["x" * (privacy.STRETCH - k) + " Marisol: mari@example.com" for k in range(0, 40, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.find_personal_data(docs).collect():
        assert [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["terms"]] == ["Marisol"]


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    vectors = [(c + rng.normal(scale=0.08, size=8)).tolist() for c in centres for _ in range(8)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + vectors[:9])]
    rows += [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 1), (903, vectors[0], None)]
    x = np.array([np.float32(v) for _, v, _ in rows[:-4]], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = [(int(a), int(b)) for a, b in zip(*np.nonzero(x @ x.T >= 0.98)) if a != b and (a - b) % 2 == 0]
    least, links = reached([r[0] for r in rows], near), Counter(a for a, _ in near)
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert near and {tuple(r) for r in found.collect()} == {(i, links[i], least[i], least[i] == i) for i in least}


def test_archive_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://www.example.com/a?b=1", page), (2, "http://example.org", page), (3, None, page), (4, "::[", None),
            (5, "http://example.org", "short"), (6, "http://example.org", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.new_output_path(spark, "archive_test")
    index = warc.write_archive(pages, folder)
    found = {r["page_id"]: r for r in warc.read_captures(pages, folder, index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        6: ("response", None)}
    assert bytes(found[3]["payload"]).decode() == page and found[1]["payload_bytes"] == len(page.encode())
    unknown = spark.createDataFrame([(9, "http://example.org")], "page_id long, url string")
    assert warc.read_captures(unknown, folder, index).count() == 0


def test_archives_in_shared_stores(spark):
    assert [warc.arrow_path(p) for p in ("s3a://b/x", "dbfs:/x/y", "dbfs:///x", "file:///x", "hdfs://n/x", "/x")] == [
        "s3://b/x", "/dbfs/x/y", "/dbfs/x", "file:///x", "hdfs://n/x", "/x"]
    pages = spark.createDataFrame([(1, "http://example.org", "")], "page_id long, url string, html string")
    with pytest.raises(ValueError, match="ftp://x/y"):
        warc.write_archive(pages, "ftp://x/y")


def test_chats_keep_the_longest_snapshot(spark):
    """Conversations made up for the test."""
    turns = ["hi", "hello <|im_end|>", "bye"]
    rows = [(c, t, ["user", "assistant"][t % 2], turns[t]) for c, n in ((1, 1), (2, 3), (3, 3), (4, 2)) for t in range(n)]
    rows += [(5, 0, "user", "hello"), (5, 0, "user", "hello"), (6, None, None, None)]
    logged = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_chats(logged).collect()}
    assert {i: (r["n_turns"], r["copies"]) for i, r in found.items()} == {2: (3, 2), 5: (1, 1), 6: (1, 1)}
    assert found[2]["text"].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <im_end><|im_end|>\n")


def test_pipeline_keeps_each_text_once(spark, docs, none):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    texts = [r["text"] for r in kept.collect()]
    assert texts and len(texts) == len(set(texts)) and all(re.search(r"[^\W\d_]", t) for t in texts)
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.mix_sources(spark, kept, ""), "")
    assert packed.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, "")
    assert none.count() == 0


def test_pipeline_keeps_texts_without_any_language_label(spark):
    rows = [(1, "plain words", None), (2, "12 !", None), (3, None, None), (4, "mehr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_revealing_names_are_marked_wherever_they_stand(spark):
    """All people and addresses here are made up for the test."""
    texts = [f"{i}: Marisol, mari@example.com" for i in range(4)]
    texts += ["Marisol " + "and so on " * 20 + "ask mari@example.com", "we met Marisol, and Marisol left."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["terms"]]
             for r in privacy.find_personal_data(docs).collect()}
    assert found[4] == ["Marisol"] and found[5] == ["Marisol"] * 2


def test_copies_do_not_hide_revealing_names(spark):
    """A name and its address, both made up for the test, in four texts stored ten times each."""
    texts = [f"{i}: Marisol, mari@example.com" for i in range(4)] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.find_personal_data(docs).collect()
    assert len(found) == 40 and all([texts[r["doc_id"]][s["start"]:s["end"]] for s in r["terms"]] == ["Marisol"] for r in found)


@pytest.mark.parametrize("name", ["marisol", "Bo", "مريم", "मीरा"])
def test_revealing_names_without_a_capital_or_of_two_letters(spark, name):
    """The names and the address are made up for the test."""
    texts = [f"{i} {name}: 10.0.0.{i // 4}" for i in range(4)] + [f"{i} {name}" for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.find_personal_data(docs).collect():
        assert [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["terms"]] == [name]


def test_near_duplicates_keep_documents_without_an_id_of_their_own(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[4]), (None, texts[4] + " end"),
            (9, texts[5]), (8, texts[5] + " end")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame(
        rows[:5] + rows[7:], "doc_id long, text string").collect())


def test_turns_without_a_conversation_stay_apart(spark):
    """Turns made up for the test."""
    rows = [(None, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "user", "hi"), (None, 0, "user", "what is new"),
            (None, 0, "user", "begun"), (1, 0, "user", "begun"), (1, 1, "assistant", "done"), (2, 0, "user", "alone"),
            (None, 4, "user", "alone")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    text = lambda *turns: "".join(f"<|im_start|>{role}\n{said}<|im_end|>\n" for role, said in turns)
    assert {tuple(r) for r in found} == {
        (None, 1, 3, text(("user", "hi"))), (None, 1, 1, text(("user", "what is new"))),
        (1, 2, 1, text(("user", "begun"), ("assistant", "done"))), (2, 1, 2, text(("user", "alone")))}
    assert len(found) == 4


def test_mix_follows_the_schedule(spark):
    """Of two sources, the second weighs twice as much and is smaller, so its documents repeat."""
    rows = [(i if i % 9 else None, f"w{i} " * 16, "a" if i < 400 else "b") for i in range(600)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), block=64).collect()
    sources, places = [r["source"] for r in mixed], defaultdict(list)
    for i, r in enumerate(mixed):
        places[r["text"]].append(i)
    assert len(mixed) == 600 and all(len(places[t]) == 2 for _, t, source in rows if source == "b")
    assert all(b - a > 200 for p in places.values() for a, b in zip(p, p[1:]))
    assert all(abs(sources[i:i + 60].count("b") - 40) <= 8 for i in range(0, 600, 60))


@pytest.mark.parametrize("operator", [
    near_dedup.near_duplicates, packing.pack_documents, lambda docs: language.identify(docs, language.train(docs))])
def test_texts_reach_python_in_small_batches(spark, docs, operator):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    operator(docs)
    sizes = spark.range(3000, numPartitions=1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"id": [len(b)]}) for b in batches), "id long").collect()
    assert sum(r["id"] for r in sizes) == 3000 and max(r["id"] for r in sizes) <= 500


@pytest.mark.parametrize("module, operator, most", [
    (components, lambda docs: components.connected_components(docs.selectExpr("doc_id", "doc_id + 3")), 1),
    (mixing, mixing.mixed_documents, 5)])
def test_plans_stay_small(docs, monkeypatch, module, operator, most):
    """The driver holds all joins of a plan at once, so each written step has few."""
    joins, stage = [], module.stage
    count = lambda df: joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
    monkeypatch.setattr(module, "stage", lambda df, name: (count(df), stage(df, name))[1])
    count(operator(docs))
    assert max(joins) <= most, joins
