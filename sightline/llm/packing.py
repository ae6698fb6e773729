"""Packing tokenised documents into training sequences of fixed length.

Every task packs its own documents, a bounded buffer at a time, so nothing is
shuffled. Whole windows are cut off first. For the ends that remain, the few
ways in which up to three lengths fill a window are listed, and non-negative
least squares finds how often to repeat each so that the uses match the
histogram of lengths. Counts are rounded down; what is left over is packed
greedily, cut where a sequence is full.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import small_batches, table

SEQUENCE = 2048
#: The id that ends every document.
END = 1
TOKENIZER = "word_bpe_49k.json"
#: Tokens packed together, and words whose ids a worker remembers at least.
BUFFER_TOKENS, REMEMBERED_WORDS = 4_000_000, 200_000
#: Lengths are matched in steps of this many tokens, rounded up.
STEP = 16

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
_CAPITAL_SIGMA = "\u03a3".encode()


class Words:
    """Token ids word by word, as little-endian 32-bit integers.

    The tokenizer makes a text lower-case and never joins characters across white
    space, nor letters to the full stops and commas that end a word. So a text's
    ids are its words' ids in a row, and a word seen before, with or without them,
    need not be tokenised again.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.ends_run = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _each(self, pieces: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(c.ids, dtype="<u4").tobytes() for c in coded]

    def _letters(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that are one run of letters each: of many in one text, which is cut where runs end."""
        found: list[bytes] = []
        lines = [pieces[i:i + 500] for i in range(0, len(pieces), 500)]
        for line, coded in zip(lines, self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(coded.ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_run[ids]) + 1)).tolist()
            data = ids.tobytes()
            # A letter can become a letter and a mark, which are two runs.
            found += [data[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(line) else self._each(line)
        return found

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``."""
        new = {w for w in words if w not in self.known}
        seen = new & self.before.keys()
        self.known.update(zip(seen, map(self.before.__getitem__, seen)))
        new -= seen
        cut = {}
        for word in new:
            if word.endswith((b".", b",")) and _CAPITAL_SIGMA not in word:
                stem = word.rstrip(b".,")
                if stem.decode().isalnum():
                    cut[word] = stem, word[len(stem):]
        if cut:
            self._learn(set().union(*cut.values()))
            self.known.update((w, self.known[stem] + self.known[end]) for w, (stem, end) in cut.items())
        rest = {w: w.decode() for w in new if w not in self.known}
        letters = {w: text for w, text in rest.items() if text.isalpha()}
        others = {w: text for w, text in rest.items() if w not in letters}
        self.known.update(zip(letters, self._letters(list(letters.values()))))
        self.known.update(zip(others, self._each(list(others.values()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        # The strings of special tokens are told apart by case, and a capital sigma has two lower-case forms.
        lower = [t if "<|" in t or "\u03a3" in t else t.lower() for t in texts]
        words = [t.encode().split() for t in lower]  # in bytes, only ASCII white space separates
        if len(self.known) > REMEMBERED_WORDS:  # those not seen lately go
            self.known, self.before = {}, self.known
        self._learn(set().union(*words))
        end = np.array([END], dtype="<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, ws)) + end for ws in words]


@functools.lru_cache(maxsize=1)
def _words(path: str) -> Words:
    return Words(path)


@functools.lru_cache(maxsize=1)
def fillings(steps: int) -> np.ndarray:
    """The ways in which one to three lengths fill a window: a column each, with the uses of every length."""
    ways = [(a, b, steps - a - b) for a in range(steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    uses = np.zeros((steps + 1, len(ways)))
    for i, way in enumerate(ways):
        np.add.at(uses[:, i], list(way), 1)
    return uses[1:]  # a length of 0 stands for a shorter way


@functools.lru_cache(maxsize=1)
def _products(steps: int) -> np.ndarray:
    uses = fillings(steps)
    return uses.T @ uses


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, products: np.ndarray | None = None) -> np.ndarray:
    """The x >= 0 for which ``a @ x`` is nearest to ``b``, by the active-set method; ``products`` is ``a.T @ a``."""
    products = a.T @ a if products is None else products
    wanted = a.T @ b
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        at = np.flatnonzero(free)
        gain = np.where(free, -np.inf, wanted - x[at] @ products[at])
        if gain.max() <= 1e-6 * max(1, b.max()):
            break
        # What still gains is independent of the columns in use, so theirs and its products can be solved.
        free[gain.argmax()] = True
        while True:
            at = np.flatnonzero(free)
            best = np.linalg.solve(products[np.ix_(at, at)], wanted[at])
            if not len(at) or best.min() > 1e-9:
                x[:] = 0
                x[at] = best
                break
            low = best <= 1e-9
            step = (x[at][low] / np.maximum(x[at][low] - best[low], 1e-12)).min()
            x[at] += step * (best - x[at])
            free[at[low & (x[at] <= 1e-9)]] = False
            x[~free] = 0
    return x


def pack(lengths: list[int], window: int = SEQUENCE, step: int = STEP) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: (document, start, length, sequence, offset) for every piece."""
    pieces, sequences = [], 0
    ends: list[list[int]] = [[] for _ in range(-(-window // step) + 1)]
    for i, n in enumerate(lengths):
        for start in range(0, n - window + 1, window):
            pieces.append((i, start, window, sequences, 0))
            sequences += 1
        if n % window:
            ends[-(-(n % window) // step)].append(i)
    uses, histogram = fillings(len(ends) - 1), np.array([len(e) for e in ends[1:]], dtype=float)
    repeats = np.floor(nonnegative_least_squares(uses, histogram, _products(len(ends) - 1)) + 1e-6)
    gaps: list[tuple[int, int]] = []
    for way in np.argsort(-repeats, kind="stable")[:int((repeats > 0).sum())]:
        need = [(k + 1, int(uses[k, way])) for k in np.flatnonzero(uses[:, way])]
        for _ in range(int(min(repeats[way], *(len(ends[k]) // n for k, n in need)))):
            offset = 0
            for i in (ends[k].pop() for k, n in need for _ in range(n)):
                size = lengths[i] % window
                pieces.append((i, lengths[i] - size, size, sequences, offset))
                offset += size
            if offset < window:
                gaps.append((sequences, offset))
            sequences += 1
    gaps.sort(key=lambda gap: -gap[1])  # the widest gap is the last
    for i in (i for e in reversed(ends) for i in e):
        start = lengths[i] - lengths[i] % window
        while start < lengths[i]:
            if not gaps:
                gaps.append((sequences, 0))
                sequences += 1
            sequence, offset = gaps.pop()
            size = min(lengths[i] - start, window - offset)
            pieces.append((i, start, size, sequence, offset))
            start += size
            if offset + size < window:
                gaps.append((sequence, offset + size))
    return pieces


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str | None) -> Iterator[pa.RecordBatch]:
    words = _words(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    first = TaskContext.get().partitionId() << 33
    keys: list[int | None] = []
    coded: list[bytes] = []

    def emptied() -> Iterator[pa.RecordBatch]:
        nonlocal first
        pieces = pack([len(c) // 4 for c in coded])
        for k in range(0, len(pieces), 2000):
            doc, start, length, sequence, offset = map(list, zip(*pieces[k:k + 2000]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([keys[i] for i in doc], pa.int64()), "start": start, "length": length,
                "ids": [coded[i][4 * s:4 * (s + n)] for i, s, n in zip(doc, start, length)],
                "doc_tokens": [len(coded[i]) // 4 for i in doc], "sequence_id": [first + s for s in sequence],
                "offset": offset})
        first += 1 + max((p[3] for p in pieces), default=-1)
        keys.clear()
        coded.clear()

    size = 0
    for batch in batches:
        for k in range(0, len(batch), 1000):
            part = batch.slice(k, 1000)
            keys += part["doc_id"].to_pylist()
            coded += (new := words.encode(part["text"].to_pylist()))
            size += sum(map(len, new)) // 4
            if size >= BUFFER_TOKENS:
                yield from emptied()
                size = 0
    yield from emptied()


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of ``SEQUENCE`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Each token,
    and the end mark after each document, is in one piece. A null text counts as
    empty; repeated rows are packed each time. ``tokenizer`` is a file for the
    ``tokenizers`` library, by default the one in the folder TOKENIZER_DIR.
    Other columns are ignored; an empty table gives no pieces.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: _packed(batches, tokenizer), PIECES)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
