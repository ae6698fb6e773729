"""Exact deduplication of texts by two-pass Bloom filtering.

The first pass marks the cells of a fixed-size Bloom filter that more than one
row hits. The second pass tests every row against them: a text that repeats
has all its cells marked, so a row with an unmarked cell is unique and passes
straight through. Only the other rows are shuffled and grouped by their digest.
The filter has a fixed size; on a corpus that outgrows it more rows are
shuffled, and the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import SPACE, stage, table

#: Cells of the Bloom filter, one bit each: 32 MB wherever it is sent.
FILTER_CELLS = 1 << 28
#: Parts into which the rows of one text are dealt when they meet their group.
SALTS = 16


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", " ")
    return F.sha2(F.encode(plain, "UTF-8"), 256)


def _cells(digest: Column, cells: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(cells)) for i in range(2)]


def _shared_cells(digests: DataFrame, cells: int) -> np.ndarray:
    """The filter as 64-bit words; a bit is set where at least two rows hit the cell."""
    hit = (digests.select(F.explode(F.array(*_cells(F.col("text_sha256"), cells))).alias("cell"))
           .groupBy("cell").count().filter("count > 1"))
    words = (hit.groupBy(F.shiftright("cell", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros((cells + 63) // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _maybe_repeated(spark: SparkSession, bitmap: np.ndarray, digest: Column, cells: int) -> Column:
    shared = spark.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def hits(first: pd.Series, second: pd.Series) -> pd.Series:
        marked = np.ones(len(first), dtype=bool)
        for cell in (first.to_numpy(), second.to_numpy()):
            marked &= (shared.value[cell >> 6] >> (cell & 63)) & 1 == 1
        return pd.Series(marked)

    return hits(*_cells(digest, cells))


def _groups(repeated: DataFrame) -> DataFrame:
    return repeated.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                               F.count(F.lit(1)).alias("group_size"))


def exact_duplicates(docs: DataFrame, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id with
    that text), ``group_size``, ``kept`` and ``text_sha256``. A null text equals
    an empty one. A null id never stays unless all ids of its text are null.
    Rows that repeat an id and its text share their verdict. Other columns are
    ignored; an empty table gives an empty result.
    """
    digests = stage(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text_digests")
    bitmap = _shared_cells(digests, filter_cells)
    tested = digests.withColumn("maybe", _maybe_repeated(docs.sparkSession, bitmap, F.col("text_sha256"),
                                                         filter_cells))
    unique = tested.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    repeated = tested.filter("maybe").select("doc_id", "text_sha256")
    groups = _groups(repeated).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = repeated.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return unique.unionByName(salted.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Rows that repeat both an id and its text are kept once.
    """
    digest = "_text_sha256"
    read = docs.withColumn(digest, text_digest(F.col("text")))
    digests = stage(read.select("doc_id", F.col(digest).alias("text_sha256")), "text_digests")
    bitmap = _shared_cells(digests, filter_cells)
    tested = read.withColumn("_maybe", _maybe_repeated(docs.sparkSession, bitmap, F.col(digest), filter_cells))
    repeated = digests.filter(_maybe_repeated(docs.sparkSession, bitmap, F.col("text_sha256"), filter_cells))
    keep = _groups(repeated).select(F.col("keep_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha"))
    same = (F.col(digest) == F.col("_keep_sha")) & F.col("doc_id").eqNullSafe(F.col("_keep_id"))
    kept = tested.filter("_maybe").join(keep, same, "left_semi").dropDuplicates(["doc_id", digest])
    return tested.filter(~F.col("_maybe")).unionByName(kept).select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
