"""Near-duplicate documents by MinHash.

A document is the set of its five-word shingles. Documents with equal sets are
one class from the start. The minima of many universal hash functions over a set
form its signature; signatures are cut into bands, and classes that agree on a
whole band are compared: first by signature, then on the full sets. Within a band's
bucket everybody is compared with one member instead of with each other. Members
that this leaves in different components are then compared across components in
blocks, first by signature, then, where those nearly agree, on the full sets. One link
joins two components, so no more is returned: no connection is lost, and a large group
never makes all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sightline.llm.components import connected_components
from sightline.llm.shingles import chunks, plain_words, word_runs
from sightline.llm.staging import small_batches, stage, table

SHINGLE_WORDS = 5
#: Documents are linked when this percentage of all their shingles is shared.
SIMILARITY = 75
#: A pair at the threshold misses every band once in 200,000 times.
BANDS, BAND_ROWS = 32, 4
#: Signatures that agree in a smaller part are not compared in full: at the threshold, once in 10^7 times.
LEAST_AGREEMENT = 0.55
#: Members of a bucket that one task compares across components, about.
BLOCK = 1024
#: Of those that resemble each other, members whose full sets one task compares, about.
SET_BLOCK = 256

_RANDOM = np.random.default_rng(75)
_FACTORS = _RANDOM.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)

_SKETCH = "doc_id long, n_shingles long, set_key binary, signature binary"


def _words(text: Column) -> Column:
    """Words with A-Z in lower case; other letters stay as they are."""
    return plain_words(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    hashes, runs, _ = word_runs(texts, SHINGLE_WORDS, whole_if_shorter=True)
    return [np.unique(part) for part in np.split(hashes, np.cumsum(runs)[:-1])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The high halves of the hash minima: a row for each set, none of them empty."""
    hashes, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    minima = np.empty((len(sets), len(_FACTORS)), dtype="<u4")
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        minima[:, i] = np.minimum.reduceat(hashes * factor + offset, starts) >> np.uint64(32)
    return minima


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["doc_id"], batch["words"].to_pylist()
        for a, b in chunks(texts):
            sets = _sets(texts[a:b])
            full = [s for s in sets if len(s)]
            rows = iter(signatures(full) if full else [])
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids.slice(a, b - a), "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "signature": [next(rows).tobytes() if len(s) else None for s in sets]})


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["doc"], batch["words"].to_pylist()
        for a, b in chunks(texts):
            yield pa.RecordBatch.from_pydict({"doc": ids.slice(a, b - a),
                                              "shingles": [s.tobytes() for s in _sets(texts[a:b])]})


@F.arrow_udf(BooleanType())
def _agree(first: pa.Array, second: pa.Array) -> pa.Array:
    """Whether two signatures agree in enough places to compare the sets."""
    read = lambda column: np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(len(column), -1)
    return pa.array((read(first) == read(second)).mean(axis=1) >= LEAST_AGREEMENT)


@F.arrow_udf(BooleanType())
def _similar(first: pa.Array, second: pa.Array) -> pa.Array:
    """Whether two sets share enough of their union."""
    found = []
    for a, b in zip(first, second):
        a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        found.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
    return pa.array(found, pa.bool_())


class _Joined:
    """Which of a task's items are joined, directly or through others."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, item: int) -> int:
        while (above := self.above.get(item, item)) != item:
            self.above[item] = self.above.get(above, above)
            item = above
        return item

    def join(self, a: int, b: int) -> bool:
        """Join two items; whether they were apart."""
        a, b = self.top(a), self.top(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array([pair[i] for pair in found], pa.int64()) for i, k in enumerate("ab")})


def _resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the members of each block whose signatures nearly agree though their components differ."""
    for batch in batches:
        members, ends = batch["members"].flatten(), np.cumsum([len(m) for m in batch["members"]])
        docs, components = members.field("doc").to_pylist(), members.field("component").to_numpy()
        rows = np.frombuffer(b"".join(members.field("signature").to_pylist()), "<u4").reshape(len(docs), -1)
        found, joined = [], _Joined()
        for start, end in zip(np.concatenate(([0], ends[:-1])), ends):
            for i in range(start, end - 1):
                apart = i + 1 + np.flatnonzero(components[i + 1:end] != components[i])
                near = apart[(rows[apart] == rows[i]).mean(axis=1) >= LEAST_AGREEMENT]
                found += [(docs[i], docs[j]) for j in near if joined.join(docs[i], docs[j])]
        yield _pairs(found)


def _bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each block, compare full sets across components; yield links until the linked ones are joined."""
    for batch in batches:
        found = []
        for i, j, members in zip(*(batch[c].to_pylist() for c in ("i", "j", "members"))):
            sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
            sizes = np.array([len(s) for s in sets])
            kinds, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            starts, joined = np.cumsum(sizes) - sizes, _Joined()
            components, side = np.array([m["component"] for m in members]), np.array([m["own"] for m in members])
            for a in np.flatnonzero(side == i):
                held = np.zeros(len(kinds), dtype=bool)
                held[numbers[starts[a]:starts[a] + sizes[a]]] = True
                shared = np.add.reduceat(held[numbers], starts, dtype=np.int64)
                near = 100 * shared >= SIMILARITY * (sizes[a] + sizes - shared)
                for b in np.flatnonzero(near & (side == j) & (components != components[a])):
                    if joined.join(int(components[a]), int(components[b])):
                        found.append((members[a]["doc"], members[b]["doc"]))
        yield _pairs(found)


def _confirmed(pairs: DataFrame, values: DataFrame, column: str, test: Column) -> DataFrame:
    """The pairs (a, b) whose values pass ``test`` on columns ``first`` and ``second``."""
    one = values.select(F.col("doc").alias("a"), F.col(column).alias("first"))
    two = values.select(F.col("doc").alias("b"), F.col(column).alias("second"))
    return pairs.join(one, "a").join(two, "b").filter(test).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents belong to the same group of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links reach, itself included) and ``kept`` (the document
    with that id). A document of one to four words has one shingle, all of it; one
    without words, or with a null text, has none and is linked with nothing. Rows
    that share an id should be copies; a null id is never kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    sketches = stage(words.mapInArrow(_sketches, _SKETCH), "near_sketches")
    classes = stage(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature")), "near_classes")
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        F.substring("signature", i * 4 * BAND_ROWS + 1, F.lit(4 * BAND_ROWS)))))
    members = classes.select("doc", band.alias("band", "key"))
    centre = F.min(F.struct(F.xxhash64("doc", "band").alias("order"), "doc"))["doc"]
    buckets = members.groupBy("band", "key").agg(centre.alias("centre"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stage(members.join(buckets, ["band", "key"]).select("band", "key", "doc", "centre"), "near_members")

    pairs = (members.filter("doc != centre")
             .select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct())
    texts = words.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stage(texts.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("doc"), "words")
                 .mapInArrow(_shingle_sets, "doc long, shingles binary"), "near_sets")

    likely = _confirmed(pairs, classes, "signature", _agree("first", "second"))
    stars = stage(_confirmed(likely, sets, "shingles", _similar("first", "second")), "near_links")
    groups = connected_components(stars)
    placed = members.join(groups, F.col("doc") == F.col("node"), "left").select(
        "band", "key", "doc", F.coalesce("component", "doc").alias("component"))
    # With two members, the only pair has been compared.
    split = (placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.count(F.lit(1)).alias("n"))
             .filter("low != high and n > 2").select("band", "key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    own, other = F.pmod(F.xxhash64("doc"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (placed.join(split, ["band", "key"]).join(classes.select("doc", "signature"), "doc")
              .select("band", "key", "doc", "component", "signature", own.alias("own"), other.alias("other"))
              .groupBy("band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list(F.struct("doc", "component", "signature")).alias("members")))
    clouds = connected_components(blocks.select("members").mapInArrow(_resembling, "a long, b long"))
    clouds = clouds.select(F.col("node").alias("doc"), F.col("component").alias("cloud"))
    sizes = clouds.groupBy("cloud").agg(F.ceil(F.count(F.lit(1)) / SET_BLOCK).alias("blocks"))
    bridges = (clouds.join(sizes, "cloud").join(sets, "doc").join(groups, F.col("doc") == F.col("node"), "left")
               .select("cloud", "doc", F.coalesce("component", "doc").alias("component"), "shingles",
                       own.alias("own"), other.alias("other"))
               .groupBy("cloud", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
               .agg(F.collect_list(F.struct("doc", "component", "own", "shingles")).alias("members"))
               .select("i", "j", "members").mapInArrow(_bridges, "a long, b long"))
    # The groups so far stand for the links within them, so only bridges are left to follow.
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                  .unionByName(bridges))

    reached = classes.join(groups, F.col("doc") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc").alias("component"))
    return (sketches.join(reached, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest id.

    A document is known by its id and text together, so ids may be missing or
    shared; rows that repeat both are kept once.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key"))["_key"]
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(first.alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
