"""Quality rules: repetition counts, and how a public tokenizer copes with a text.

A vocabulary learnt from ordinary text codes ordinary text in few, varied tokens. Shouting,
random strings and damaged encodings break into letters or single bytes, and boilerplate
repeats a handful of tokens. Three measures show this: characters per token, the share of
tokens that are raw bytes, and the entropy of a text's tokens. What is usual differs by
language and script, so each has a band of its own.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import table

TOKENIZER = "piece_bpe_32k.model"
#: Texts with fewer words, or with a larger share of their words in repeated three-word windows, fail.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Characters and texts measured together; a longer text is measured alone.
CHUNK_CHARACTERS, CHUNK_TEXTS = 4_000_000, 2000


class Band(NamedTuple):
    """What is usual: characters per token from and to, most raw bytes, least bits per token in a long text."""

    least_characters: float
    most_characters: float
    most_bytes: float
    least_entropy: float


#: By language where ``lang`` names one of these.
LANGUAGES = {"en": Band(1.8, 8, 0.05, 6), "de": Band(1.8, 8, 0.05, 6), "es": Band(1.7, 8, 0.05, 6),
             "fr": Band(1.65, 8, 0.05, 6)}
#: A short text can't reach the entropy of a long one: this share of the bits of its token count is enough.
SHORT_SHARE = 0.7
#: By script otherwise, with the last character of each; characters between two scripts belong to the later one.
SCRIPTS = {"latin": (0x36F, Band(1, 8, 0.15, 4.5)), "greek": (0x3FF, Band(0.7, 6, 0.1, 3.5)),
           "cyrillic": (0x52F, Band(1.2, 8, 0.1, 4.5)), "hebrew": (0x5FF, Band(0.7, 6, 0.1, 3.5)),
           "arabic": (0x8FF, Band(0.7, 6, 0.2, 3.5)), "other": (0x10FFFF, Band(0.25, 6, 0.9, 3.5))}

MEASURES = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
            "script:string,n_tokens:long,characters_per_token:double,byte_share:double,token_entropy:double>")
_WORDS, _SYMBOLS = re.compile("[^\x20\x09-\x0D]+"), re.compile("[#*$%&|<>]")


@functools.lru_cache(maxsize=1)
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if _WORDS.search(line)]
    return len(lines) - len(set(lines))


def _in_repeated_windows(word: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """The words of each text that lie in a three-word window found twice or more in it."""
    covered = np.zeros(len(word), dtype=bool)
    at = np.flatnonzero(doc[2:] == doc[:-2])
    if len(at):
        kinds = int(word.max()) + 1
        pair = np.unique(word[at] * kinds + word[at + 1], return_inverse=True)[1]
        triple = np.unique(pair * kinds + word[at + 2], return_inverse=True)[1]
        _, window, times = np.unique(triple * n_docs + doc[at], return_inverse=True, return_counts=True)
        again = at[times[window] > 1]
        for i in range(3):
            covered[again + i] = True
    return np.bincount(doc[covered], minlength=n_docs)


def _measured(texts: list[str], path: str) -> pa.StructArray:
    model, is_byte = _vocabulary(path)
    n, words = len(texts), [_WORDS.findall(t) for t in texts]
    number: dict[str, int] = {}
    doc = np.repeat(np.arange(n), [len(ws) for ws in words])
    word = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(words)), np.int64, len(doc))
    sums = lambda each: np.bincount(doc, weights=np.array(each, dtype=float)[word], minlength=n)
    characters = sums([len(w) for w in number])
    names, lasts = list(SCRIPTS), [last for last, _ in SCRIPTS.values()]
    letters = [max(w) if w.isalpha() else next(filter(str.isalpha, w), "") for w in number]
    script = np.searchsorted(lasts, [ord(c) if c else -1 for c in letters])
    lettered = np.array([bool(c) for c in letters], dtype=bool)
    by_script = np.stack([sums((script == i) & lettered) for i in range(len(SCRIPTS))])

    # Each word's tokens, then those of all words in a row.
    coded = model.encode(list(number), out_type=int, num_threads=1)
    size = np.fromiter(map(len, coded), np.int64, len(coded))
    tokens = np.fromiter(chain.from_iterable(coded), np.int64, int(size.sum()))
    each = size[word]
    first = np.repeat((np.cumsum(size) - size)[word] - (np.cumsum(each) - each), each)
    tokens, owner = tokens[first + np.arange(len(first))], np.repeat(doc, each)
    total = np.maximum(np.bincount(owner, minlength=n), 1)
    kinds, times = np.unique(owner * len(is_byte) + tokens, return_counts=True)
    entropy = np.log2(total) - np.bincount(kinds // len(is_byte), weights=times * np.log2(times), minlength=n) / total
    return pa.StructArray.from_arrays([
        pa.array([len(ws) for ws in words], pa.int64()), pa.array(characters.astype(np.int64)),
        pa.array(sums([len(_SYMBOLS.findall(w)) for w in number]).astype(np.int64)),
        pa.array([_repeated_lines(t) for t in texts], pa.int64()),
        pa.array(_in_repeated_windows(word, doc, n).astype(np.int64)),
        pa.array([names[i] if most else None for i, most in zip(by_script.argmax(0), by_script.max(0))], pa.string()),
        pa.array(np.bincount(owner, minlength=n)), pa.array(characters / total),
        pa.array(np.bincount(owner, weights=is_byte[tokens], minlength=n) / total),
        pa.array(np.maximum(entropy, 0))],
        names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "script",
               "n_tokens", "characters_per_token", "byte_share", "token_entropy"])


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if chunk and (size + len(text) > CHUNK_CHARACTERS or len(chunk) == CHUNK_TEXTS):
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    yield chunk


def measures(text: Column, tokenizer: str | None = None) -> Column:
    """A struct of ``MEASURES`` for each text.

    Words are runs without white space, and each is tokenised by itself. ``script`` is that of most
    words with a letter, null without any. ``tokenizer`` is a SentencePiece model with byte tokens,
    by default the one in the folder TOKENIZER_DIR.
    """
    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
        return pa.concat_arrays([_measured(chunk, path) for chunk in _chunks(texts)])

    return measured(text.cast("string"))


def _within(m: Column, band: Band) -> Column:
    least_entropy = F.least(F.lit(float(band.least_entropy)), SHORT_SHARE * F.log2(F.greatest(m["n_tokens"], F.lit(1))))
    return (m["characters_per_token"].between(band.least_characters, band.most_characters)
            & (m["byte_share"] <= band.most_bytes) & (m["token_entropy"] >= least_entropy))


def judge(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``quality``, ``base_failed`` and ``kept`` to ``docs``.

    ``quality`` holds the measures. ``base_failed`` marks texts that are too short or repeat
    themselves; the others are kept if their measures lie in the band of their language, or of their
    script if ``lang`` is missing or not listed. Texts without a letter are not kept. A null text
    counts as empty and fails; repeated rows get the same verdict; columns with one of the three names are
    replaced; an empty table gives an empty result.
    """
    m = F.col("quality")
    by_script = F.lit(False)
    for script, (_, band) in SCRIPTS.items():
        by_script = F.when(m["script"] == script, _within(m, band)).otherwise(by_script)
    usual = by_script
    if "lang" in docs.columns:
        for lang, band in LANGUAGES.items():
            usual = F.when(F.col("lang") == lang, m["script"].isNotNull() & _within(m, band)).otherwise(usual)
    failed = (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
    return (docs.withColumn("quality", measures(F.col("text"), tokenizer))
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & usual))


def judge_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs).select("doc_id", "quality.*", "base_failed", "kept").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "script", "n_tokens", "characters_per_token", "byte_share", "token_entropy")
