"""Hashes of runs of words, for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.llm.staging import SPACE

_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1 << 40, 1 << 62)) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK = 1 << 20


def plain_words(text: Column) -> Column:
    """The text's words joined by single spaces, in UTF-8; null counts as empty."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", " ")
    return F.encode(F.trim(joined), "UTF-8")


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``CHUNK`` bytes."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0x9E3779B97F4A7C15)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def word_runs(texts: list[bytes], words: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``words`` words of each text.

    Returns the hashes in order of text and position, the number of each text's
    runs, and the number of its words. With ``whole_if_shorter`` a text of fewer
    words counts as one run. The texts come from :func:`plain_words`. A run's
    hash is a difference of prefix sums, so it costs the same for any length.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = data == 32
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    runs = np.maximum(n_words - words + 1, 0)
    if whole_if_shorter:
        runs = np.where((n_words > 0) & (runs == 0), 1, runs)
    before = np.cumsum(runs) - runs
    head = np.repeat(first[:-1] - before, runs) + np.arange(runs.sum())
    tail = np.minimum(head + words, np.repeat(first[1:], runs)) - 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
    at = starts[head]
    return mixed((sums[ends[tail]] - sums[at]) * _powers(_INVERSE, len(data))[at]), runs, n_words
