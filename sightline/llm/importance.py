"""Resampling documents towards a target distribution, by importance weights.

Words fall into hashed buckets. A bucket gains where the target texts use it more than the
corpus does, and a document weighs the mean gain of its words. Gumbel noise from a hash of the
id turns the highest scores into a draw without replacement. The draw needs no global sort: the
scores are written once, and jobs that only count rows close in on the score, then on the id,
at which the draw ends. Only the drawn rows are sorted, by range, for their ranks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.staging import stage, table

BUCKETS = 10_000
#: Features are all runs of one to this many words.
LONGEST_RUN = 1
#: Documents with fewer words are not drawn.
LEAST_WORDS = 20
#: Percent of the other documents that are drawn.
PERCENT = 10
SEED = 2024
#: Parts into which a counting job cuts the range that holds the end of the draw.
PARTS = 32
_LAST_ID = 2 ** 63 - 1

#: Words in lower-case UTF-8: digits, letters a to z and everything beyond ASCII.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def _features(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each feature."""
    words = _WORDS.findall((text or b"").lower())  # bytes: only A to Z change
    runs = list(words)
    for k in range(2, LONGEST_RUN + 1):
        runs += [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % BUCKETS


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                n += np.bincount(_features(text.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    found = (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros(BUCKETS)
    n[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return n


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio between the target's share of a bucket and the corpus's, each count raised by one."""
    s, t = _bucket_counts(docs), _bucket_counts(target)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(doc_id: Column) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Add ``n_features``, ``n_words``, ``weight`` and ``score`` to ``docs``, replacing columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_features:long,n_words:long,weight:long>")
    def weighed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, buckets = _features(text.as_py())
            rows.append((len(buckets), n_words, int(shared.value[buckets].sum()) // max(len(buckets), 1)))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n_features", "n_words", "weight"])

    found = docs.withColumn("_found", weighed(F.col("text").cast("binary")))
    return found.withColumns({
        "n_features": F.col("_found.n_features"), "n_words": F.col("_found.n_words"), "weight": F.col("_found.weight"),
        "score": F.col("_found.weight") + _noise(F.col("doc_id"))}).drop("_found")


def cutoff(rows: DataFrame, value: str, wanted: int) -> int:
    """The least number that ``value`` does not exceed in at least ``wanted`` rows.

    Each job counts the rows up to several marks, which halves the range as many times at once.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        marks = sorted({low + (high - low) * i // PARTS for i in range(PARTS)})
        counts = rows.agg(*[F.count(F.when(F.col(value) <= F.lit(m), 1)) for m in marks]).first()
        enough = next((i for i, n in enumerate(counts) if n >= wanted), len(marks))
        high = marks[enough] if enough < len(marks) else high
        low = marks[enough - 1] + 1 if enough else low
    return low


def _drawn(scores: DataFrame, percent: int) -> tuple[Column, int]:
    """Which of the written ``scores`` are drawn, as a condition on their columns, and how many."""
    able, last = F.col("n_words") >= LEAST_WORDS, F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    rows = scores.filter(able).select((-F.col("score")).alias("lost"), last.alias("id"))
    wanted = rows.count() * percent // 100
    if not wanted:
        return F.lit(False), 0
    lost = cutoff(rows, "lost", wanted)
    before = rows.filter(F.col("lost") < lost).count()
    end = cutoff(rows.filter(F.col("lost") == lost), "id", wanted - before)
    return able & ((F.col("score") > -lost) | ((F.col("score") == -lost) & (last <= end))), wanted


def _scores(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    return stage(score(docs.select("doc_id", "text"), gains).drop("text"), "importance_scores")


def draw_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The score of every document, and the rank of those drawn to resemble ``target``.

    Returns one row per document: ``doc_id`` (an integer), ``n_features``, ``weight``, ``score`` and
    ``rank``, from 1 by falling score, then rising id; null if not drawn. A null text has no features and
    weighs 0; a null id comes after all others. Of rows that repeat an id and a score at the end of the
    draw, as many are drawn as are wanted. Other columns are ignored; an empty table gives an empty result.
    """
    scores = _scores(docs, bucket_gains(docs, target))
    drawn, wanted = _drawn(scores, percent)
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scores.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    if not wanted:
        return rest
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features")]
    # The place holds the number of the range in its upper bits, and the row within the range below.
    placed = stage(scores.filter(drawn).select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "importance_ranks")
    part = F.shiftright("_place", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    parts = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"))
    rank = F.col("_earlier") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.join(F.broadcast(parts), part == F.col("_part"))
    return ranked.select(*columns, F.when(rank <= wanted, rank).alias("rank")).unionByName(rest)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents that ``draw_ranks`` draws, with all their columns.

    Rows that repeat an id and a score at the end of the draw are all taken.
    """
    gains = bucket_gains(docs, target)
    drawn, _ = _drawn(_scores(docs, gains), percent)
    own = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return score(own, gains).filter(drawn).select("_row.*")


def draw_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark texts most, by rank, and the scores of all."""
    return draw_ranks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
