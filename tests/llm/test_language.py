"""Code lengths of the language model against a plain context model; the texts are made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sightline.llm import language


def plain_bits(training, text):
    """Code ``text`` byte by byte after counting every context of ``training`` in dictionaries."""
    after = defaultdict(Counter)
    for t in training:
        t = language.LEAD + t
        for i in range(language.ORDER, len(t)):
            for k in range(language.ORDER + 1):
                after[t[i - k:i]][t[i]] += 1
    bits, text = 0.0, language.LEAD + text
    for i in range(language.ORDER, len(text)):
        for k in range(language.ORDER, -1, -1):
            seen = after.get(text[i - k:i], Counter())
            total = seen.total()
            if not total or k and total < language.LEAST_SEEN:
                continue
            if text[i] in seen:
                bits -= math.log2(seen[text[i]] / (total + len(seen)))
                break
            bits -= math.log2(len(seen) / (total + len(seen)))
        else:
            bits += 8
    return bits


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(2)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(40))
    return {"x": [prose("abcé") for _ in range(5)], "y": [prose("bcdж") for _ in range(5)] + [""]}


def test_code_lengths_equal_a_plain_context_model(spark, samples, monkeypatch):
    rows = [(i, text, lang) for lang, texts in samples.items() for i, text in enumerate(texts)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["x", "y"]
    texts = [t.encode() for t in ["", "a", samples["x"][0], samples["y"][1][:50] + "\0\xff", "", "", "\n\n\n\n\n", "zz abc ж", "漢字"]]
    expected = [[plain_bits([t.encode() for t in samples[lang]], text) for lang in "xy"] for text in texts]
    assert np.allclose(model.code_lengths(texts), expected)
    for window in range(1, 12):  # wherever a window ends, also within a lead
        monkeypatch.setattr(language, "WINDOW", window)
        assert np.allclose(model.code_lengths(texts), expected)


def test_long_texts_clashing_columns_and_repeated_rows(spark, samples):
    long = " ".join(samples["y"][:5]) * 6000
    rows = [(1, samples["x"][0], "x", "mine", 5)] * 3 + [(2, samples["y"][0], "y", None, None), (3, long, None, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score int")
    found = language.identify(docs, language.train(docs)).collect()
    assert len(long) > 1 << 20 and sorted((r["doc_id"], r["lang_pred"]) for r in found) == [(1, "x")] * 3 + [(2, "y"), (3, "y")]
    assert docs.columns == list(found[0].asDict())


def test_training_stops_at_its_bytes(spark, samples, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_BYTES", 1)
    docs = spark.createDataFrame([(i, "ab"[i % 2] * 9, "x") for i in range(8)], "doc_id long, text string, lang string")
    a, b = language.train(docs).code_lengths([b"a" * 9, b"b" * 9])[:, 0]
    assert abs(a - b) > 50  # one document was read, so one of the letters is unknown
