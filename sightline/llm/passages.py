"""Removal of passages that repeat anywhere in the corpus.

A passage repeats if a window of ``WINDOW`` words occurs at two places. Windows are
found without comparing documents, and without shuffling all of them:

1. Neighbouring windows share the least hash among their shorter runs of words, so they
   form stretches, each marked by that hash. Equal windows have equal marks. A first pass
   sets the cells of a fixed-size filter that at least two stretches hit.
2. A second pass returns only the stretches whose mark may repeat. Equal stretches are
   counted whole.
3. Where stretches with one mark differ, a third pass counts their single windows,
   each known by its mark and its own hash.

Everything is counted before it is brought together, so a passage in a third of all
documents makes no large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sightline.llm.shingles import chunks, mixed, plain_words, word_runs
from sightline.llm.staging import stage, table

WINDOW = 35
#: Words in the runs whose least hash marks a window.
MARK = 20
#: Cells of the filter, one bit each: 32 MB wherever it is sent.
FILTER_CELLS = 1 << 28
#: Two hashes that tell rows apart, also those that share an id or have none.
ROW = ["row", "row_check"]


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Per stretch: its text, first window, mark, and where its windows begin in the last item, all window hashes."""
    windows, n, _ = word_runs(texts, WINDOW)
    marks, n_marks, _ = word_runs(texts, MARK)
    if not len(windows):
        empty = np.empty(0, np.int64)
        return empty, empty, empty.astype(np.uint64), empty, windows
    text, before = np.repeat(np.arange(len(texts)), n), np.cumsum(n) - n
    at = np.arange(len(windows)) - before[text] + (np.cumsum(n_marks) - n_marks)[text]
    least = at + np.lib.stride_tricks.sliding_window_view(marks, WINDOW - MARK + 1).argmin(axis=1)[at]
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return text[first], first - before[text[first]], marks[least[first]], first, windows


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["words"].to_pylist()
        for a, b in chunks(texts):
            cells, n = np.unique(stretches(texts[a:b])[2] % np.uint64(FILTER_CELLS), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cells.astype(np.int64), "n": n.astype(np.int64)})


def _filter(cells: DataFrame) -> np.ndarray:
    """A filter as 64-bit words, with a bit for each ``cell``."""
    found = (cells.groupBy(F.shiftright("cell", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_CELLS // 64, dtype=np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def _marked(words: DataFrame, bitmap: np.ndarray, with_windows: bool) -> DataFrame:
    """Stretches whose mark is in the filter, with a key for all their words and perhaps their windows' hashes."""
    shared = words.sparkSession.sparkContext.broadcast(bitmap)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["words"].to_pylist()
            for a, b in chunks(texts):
                text, start, mark, first, windows = stretches(texts[a:b])
                cell = (mark % np.uint64(FILTER_CELLS)).astype(np.int64)
                size = np.diff(np.append(first, len(windows)))
                keep = np.flatnonzero((shared.value[cell >> 6] >> (cell & 63)) & 1)
                last = first[keep] + size[keep] - 1
                key = mixed(windows[first[keep]] * np.uint64(3) + mixed(windows[last] + size[keep].astype(np.uint64)))
                own = pa.array(a + text[keep])
                columns = {name: batch[name].take(own) for name in ROW}
                columns |= {"start": start[keep], "size": size[keep], "mark": mark[keep].view(np.int64),
                            "key": key.view(np.int64)}
                if with_windows:
                    ends = np.concatenate(([0], np.cumsum(size[keep])))
                    inside = np.arange(ends[-1]) + np.repeat(first[keep] - ends[:-1], size[keep])
                    columns["windows"] = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                                  pa.array(windows[inside].view(np.int64)))
                yield pa.RecordBatch.from_pydict(columns)

    columns = "row long, row_check long, start long, size long, mark long, key long" + ", windows array<long>" * with_windows
    return words.mapInArrow(found, columns)


def repeated_spans(words: DataFrame) -> DataFrame:
    """Spans of words covered by repeated windows: the keys of the row and ``spans``, an array of start and end."""
    hit = words.select("words").mapInArrow(_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).filter("n > 1")
    suspects = stage(_marked(words, _filter(hit), False), "passage_stretches")
    kinds = stage(suspects.groupBy("mark", "key").agg(F.count(F.lit(1)).alias("n")), "passage_kinds")
    whole = suspects.join(kinds.filter("n > 1"), ["mark", "key"], "left_semi").select(*ROW, "start", "size")

    varied = kinds.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("mark")
    cells = varied.select(F.col("mark").bitwiseAND(F.lit(FILTER_CELLS - 1)).alias("cell"))
    single = stage(_marked(words, _filter(cells), True).join(kinds.join(varied, "mark", "left_semi"), ["mark", "key"]),
                   "passage_windows")
    # Of equal stretches one stands for all when single windows are counted.
    repeated = (single.groupBy("mark", "key").agg(F.first("windows").alias("windows"))
                .select("mark", F.explode("windows").alias("window")).groupBy("mark", "window").count().filter("count > 1"))
    part = (single.filter("n = 1").select(*ROW, "start", "mark", F.posexplode("windows").alias("i", "window"))
            .join(repeated, ["mark", "window"], "left_semi")
            .select(*ROW, (F.col("start") + F.col("i")).alias("start"), F.lit(1).cast("long").alias("size")))
    span = F.struct("start", (F.col("start") + F.col("size") + WINDOW - 1).alias("end"))
    return stage(whole.unionByName(part).groupBy(*ROW).agg(F.collect_set(span).alias("spans")), "passage_spans")


@F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("text", StringType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words outside the spans, joined by spaces, and how many there were and went."""
    rows = []
    for text, own in zip(texts, spans):
        words = text.as_py().split(b" ") if len(text.as_py()) else []
        n = len(words)
        if own.is_valid:
            kept = np.ones(n, dtype=bool)
            for span in own.as_py():
                kept[span["start"]:span["end"]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        rows.append((n, n - len(words), b" ".join(words).decode()))
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], names=["n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of ``WINDOW`` words that also occurs elsewhere.

    All occurrences go, the first too; windows are judged on the input. Returns one
    row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words
    that stay, joined by single spaces. A null text has no words. Rows that repeat an
    id or have none are documents of their own. Other columns are ignored; an empty
    table gives an empty result.
    """
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    words = words.withColumns({"row": F.xxhash64("doc_id", "words"), "row_check": F.xxhash64(F.lit(1), "words")})
    return (words.join(repeated_spans(words.drop("doc_id")), ROW, "left")
            .select("doc_id", _without("words", "spans").alias("left")).select("doc_id", "left.*"))


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document, as a checksum."""
    return remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
