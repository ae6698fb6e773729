"""Personal data in random and in very long texts. Every address and number here is made up for the test."""

import hashlib
import random
import re

import pytest

from sightline.llm import privacy

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if holds(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    parts = ["ana@mail.example", "@", ".", "-", "..", "10.0.0.1", "256", ".7", "4111 1111 1111 1111", "4111-1111-1111-1111", "0",
             "55", "+49 (30) 123-4567", "+", "+1", "  ", "é", "\U0001f600", "a", "_%", "\n", "1" * 16, " 79927398713 ", "12345678903555"]
    return [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500))]


def test_random_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r["doc_id"]: r for r in privacy.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert sorted((s["start"], s["order"], s["end"], s["kind"]) for s in found[i]["found"]) == sorted(
            (a, list(PLAIN).index(k), b, k) for k, a, b in expected(text)), repr(text)


def test_columns_of_the_job(spark, texts, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(texts[:300])]
    spark.createDataFrame(rows + rows[:5], "doc_id long, text string, entities string").write.parquet(f"{tmp_path}/documents.parquet")
    found = privacy.find_personal_data_job(spark, str(tmp_path)).collect()
    assert len(found) == 305
    for r in found:
        own = expected(texts[r["doc_id"]])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in own)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in PLAIN] == [sum(k == kind for k, *_ in own) for kind in PLAIN]
        assert set(filter(None, listed.split(","))) <= set(r["spans"].split(","))


def test_very_long_texts(spark):
    """An address of 100,000 labels, 100,000 addresses in one text, and a million characters without any."""
    texts = ["x@a" + ".a" * 100_000, "".join(f"é u{i}@b.c " for i in range(100_000)), "word " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["found"] for r in privacy.find_personal_data(docs).collect()}
    assert [len(found[i]) for i in range(3)] == [1, 100_000, 0] and found[0][0]["end"] == len(texts[0])
    assert all(texts[1][s["start"]:s["end"]] == f"u{i}@b.c" for i, s in enumerate(found[1]))
    clean = {r["doc_id"]: r["text"] for r in privacy.redact(docs).collect()}
    assert clean == {0: "[email]", 1: "é [email] " * 100_000, 2: texts[2]}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, near string")
    assert privacy.find_personal_data(none).count() == privacy.redact(none).count() == 0
