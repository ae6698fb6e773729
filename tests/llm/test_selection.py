"""Quality rules, importance resampling and vector codes against brute force, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from sightline.llm import importance, quality, vector_codes

SCHEMA = "doc_id long, text string, lang string, score string, kept string, _found int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [None, "", " \n\t", "One two", "12 !! #", "# a|b <x>\n\n# a|b <x>\n \n# a|b <x>", prose(60) + "\n" + prose(60),
             "Same words again " * 40, "\U0001f600 中文 " * 30, "x" * 200_000, prose(60_000)]
    texts += [prose(rng.randint(10, 300)).upper() if i % 5 == 0 else prose(rng.randint(10, 300)) for i in range(150)]
    made = [(i * 7, t, ["en", None, "xx"][i % 3], "clash", "clash", i) for i, t in enumerate(texts)]
    return made + made[20:23] + [(None, prose(40), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_measures_of_every_text(docs, rows):
    found = quality.judge(docs)
    assert set(found.columns) == {*docs.columns, "quality", "base_failed"}
    expected = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        w = re.findall("[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = len({k for i, t in enumerate(zip(w, w[1:], w[2:])) if seen[t] > 1 for k in range(i, i + 3)})
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        expected[doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                 repeated, len(w) < 50 or 100 * repeated > 50 * len(w)] += 1
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r["doc_id"], *[r["quality"][n] for n in names], r["base_failed"]) for r in found.collect()) == expected


def test_token_measures_and_bands(spark):
    """Texts made up for the test: prose, the same prose damaged, and a short list said again in another order."""
    from sentencepiece import SentencePieceProcessor

    prose = ("When the ferry came in, most of the passengers had already left their seats and stood near the doors, "
             "holding bags, umbrellas and small children by the hand. Outside it was raining again. A man in a yellow "
             "coat waved to somebody on board, then checked his watch, shook his head and walked slowly back towards "
             "the station, where the last train north would leave before anyone could reach it.")
    rng = random.Random(2)
    dull = " ".join(w for _ in range(30) for w in rng.sample(["home", "news", "shop", "login", "help", "about"], 6))
    texts = [prose, " ".join(w.encode("utf-16-be").hex() for w in prose.split()), dull, "1 2 3 4 5 6 7 8 9 0 " * 6]
    found = quality.judge(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r for r in found.collect()}
    assert [found[i]["kept"] for i in range(4)] == [True, False, False, False] and not found[1]["base_failed"]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], quality.TOKENIZER))
    times = Counter(model.encode(prose))
    total = sum(times.values())
    m = found[0]["quality"]
    assert m["n_tokens"] == total and m["script"] == "latin" and m["byte_share"] == 0
    assert m["token_entropy"] == pytest.approx(-sum(n / total * math.log2(n / total) for n in times.values()))
    assert found[3]["quality"]["script"] is None


def expected_ranks(rows, target, percent):
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    buckets = lambda t: [crc32(w.encode()) % 10000 for w in words(t)]
    own = [(r[0], buckets(r[1])) for r in rows]
    s, t = Counter(b for _, bs in own for b in bs), Counter(b for text in target for b in buckets(text))
    ratio = lambda b: (t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))
    scored = []
    for doc_id, bs in own:
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in bs) // max(len(bs), 1)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = order[:percent * len(order) // 100]
    rest = Counter(scored) - Counter(drawn)
    return Counter([(*r, i + 1) for i, r in enumerate(drawn)]) + Counter({(*r, None): n for r, n in rest.items()})


@pytest.mark.parametrize("percent", [0, 10, 97, 100])
def test_draw_ranks(spark, docs, rows, percent):
    target = [rows[6][1], None, "and more"]
    texts = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    found = Counter(tuple(r) for r in importance.draw_ranks(docs, texts, percent).collect())
    assert found == expected_ranks(rows, target, percent)


def test_resampled_documents_keep_their_columns(spark, docs, rows):
    texts = spark.createDataFrame([(rows[6][1],)], "text string")
    found = importance.resample(docs, texts, 30)
    ranks = expected_ranks(rows, [rows[6][1]], 30)
    assert found.columns == docs.columns
    assert {r["doc_id"] for r in found.collect()} == {r[0] for r in ranks if r[4]}


@pytest.mark.parametrize("wanted", [1, 2, 5, 6, 9])
def test_cutoff_with_ties_and_extreme_numbers(spark, wanted):
    values = [-2 ** 63, -5, 0, 0, 0, 7, 7, 2 ** 62, 2 ** 63 - 1]
    assert importance.cutoff(spark.createDataFrame([(v,) for v in values], "v long"), "v", wanted) == values[wanted - 1]


def test_vector_codes(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(scale=0.4, size=(700, 8)).round(1).tolist()
    made = [(i, v, i % 3 or None, "clash") for i, v in enumerate(vectors)] + [(5, vectors[5], 2, "clash")] * 300
    odd = [(900, None, 0, ""), (901, [None] * 8, 0, ""), (902, [math.nan] * 8, 1, ""), (903, [], 0, ""), (904, [1.0], 0, "")]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int, code string").repartition(4)
    made.sort(key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in made]) * 1024).astype(int).reshape(-1, 4, 2)
    books = x[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        far = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        entry = far.argmin(-1)
        if turn < 4:
            for p, k in {(p, k) for row in entry for p, k in enumerate(row)}:
                books[p, k] = x[entry[:, p] == k, p].sum(0) // (entry[:, p] == k).sum()
    error, by_label = far.min(-1).sum(-1), Counter()
    for r, e in zip(made, error):
        by_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    assert Counter(tuple(r) for r in vector_codes.compress(table).collect()) == Counter(
        (r[0], bytes(c.tolist()).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(made, entry, error))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert quality.judge(none).count() == 0
    assert importance.draw_ranks(none, none).count() == importance.resample(none, none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(vectors).count() == 0
