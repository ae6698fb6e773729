"""Compression of embeddings to one byte for each of their parts.

Every part has a codebook, refined by assigning all parts to their nearest entry and moving each
entry to the mean of its parts. Equal parts are counted first, so each different one is assigned
once, with its count as weight. Sorted by their numbers, the different parts are the leaves of a
trie: parts that begin alike share the path from the root, and with it the distances to all entries
summed so far. Everything is counted in whole numbers, so results do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import stage, table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are counted in steps of one to this many, up to the bound on either side.
SCALE, BOUND = 1024, 1 << 26
#: Leaves whose distances are held at a time.
LEAVES = 1024


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each of the sorted ``parts``, and its squared distance.

    Stretches of neighbouring leaves are visited in turn, each from the root down, all nodes of a level
    at once: a node adds one component's distance to what its parent has.
    """
    span = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.int32 if parts.shape[1] * (2 * span) ** 2 < 2 ** 31 else np.int64
    book = book.astype(kind)
    entry, distance = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
    for at in range(0, len(parts), LEAVES):
        leaves = parts[at:at + LEAVES].astype(kind)
        begins = np.arange(len(leaves)) == 0  # where a node's leaves begin
        node, sums = np.zeros(len(leaves), dtype=np.int64), np.zeros((1, len(book)), dtype=kind)
        for i in range(parts.shape[1]):
            begins[1:] |= leaves[1:, i] != leaves[:-1, i]
            first = np.flatnonzero(begins)
            step = leaves[first, i, None] - book[:, i]
            sums = sums[node[first]] + step * step
            node = np.cumsum(begins) - 1
        best = sums.argmin(axis=1)  # of equal ones the first
        entry[at:at + LEAVES], distance[at:at + LEAVES] = best[node], sums[np.arange(len(best)), best][node]
    return entry, distance


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _refined(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the floored mean of the parts nearest to it; one without parts stays."""
    width = books.shape[2]
    shared = parts.sparkSession.sparkContext.broadcast(books)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)  # the last one counts
        for batch in batches:
            own, values, n = batch["part"].to_numpy(), _numbers(batch["value"], width), batch["n"].to_numpy()
            for p in np.unique(own):
                rows, weight = values[own == p].astype(np.int64), n[own == p]
                entry, _ = nearest(rows, shared.value[p])
                order = np.argsort(entry, kind="stable")
                weighted = np.column_stack([rows, np.ones_like(weight)])[order] * weight[order, None]
                used, first = np.unique(entry[order], return_index=True)
                sums[p, used] += np.add.reduceat(weighted, first)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"at": at, "sum": sums.reshape(-1)[at]})

    found = parts.mapInArrow(summed, "at long, sum long").groupBy("at").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros(books.size // width * (width + 1), dtype=np.int64)
    sums[found["at"].to_numpy()] = found["sum"].to_numpy()
    sums = sums.reshape(*books.shape[:2], width + 1)
    count = sums[..., width:]
    return np.where(count > 0, sums[..., :width] // np.maximum(count, 1), books)


def scaled_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and the vector in whole steps (``value``), and the length of a part.

    Vectors that are null, empty, or hold null or non-finite components are left out, as are those whose length
    differs from that of the least ``vec_id``. The last part is filled up with zeros.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(usable & (F.size("embedding") > 0))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    size = first[0] if first else PARTS
    width = -(-size // PARTS)
    step = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(BOUND)), F.lit(-BOUND)).cast("int")
    value = F.concat(F.transform("embedding", step), F.array_repeat(F.lit(0), width * PARTS - size))
    return usable.filter(F.size("embedding") == size).select("vec_id", "label", value.alias("value")), width


def learn_codebooks(scaled: DataFrame, width: int) -> np.ndarray:
    """The codebooks, by part, entry and component; they start as the vectors of the least ids."""
    starts = scaled.orderBy(F.col("vec_id").asc_nulls_last(), "value").limit(ENTRIES).select("value").toArrow()
    books = np.array(starts["value"].to_pylist(), dtype=np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    each = F.array(*[F.slice("value", p * width + 1, width) for p in range(PARTS)])
    parts = (scaled.select(F.posexplode(each).alias("part", "value"))
             .groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
             .repartitionByRange("part", "value").sortWithinPartitions("part", "value"))
    parts = stage(parts, "vector_parts")
    for _ in range(ROUNDS):
        books = _refined(parts, books)
    return books


def encode(scaled: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the squared distance in steps."""
    shared = scaled.sparkSession.sparkContext.broadcast(books)
    width = books.shape[2]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _numbers(batch["value"], PARTS * width)
            codes, error = np.zeros((len(batch), PARTS), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for p in range(PARTS if len(batch) else 0):
                leaves, leaf = np.unique(values[:, p * width:(p + 1) * width], axis=0, return_inverse=True)
                entry, distance = nearest(leaves, shared.value[p])
                codes[:, p] = entry[leaf]
                error += distance[leaf]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(error)], names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in scaled.schema}
    return scaled.mapInArrow(encoded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def codebooks_sha256(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """The code of every usable vector and what is lost by it.

    Returns one row per vector that ``scaled_vectors`` keeps: ``vec_id``, ``code``, ``error``, ``label_error`` (the
    errors of its label, or of all vectors without one) and ``codebooks_sha256``. Repeated rows count each time.
    Other columns are ignored; an empty table gives an empty result.
    """
    scaled, width = scaled_vectors(vectors)
    scaled = stage(scaled, "vector_steps")
    books = learn_codebooks(scaled, width)
    codes = stage(encode(scaled, books), "vector_codes")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_sha256(books)).alias("codebooks_sha256"))


def compress_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes."""
    return compress(table(spark, tables_dir, "embeddings"))
