"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes, with the counts
of the bytes that followed. A byte costs its share in the longest context that
has seen it, and an escape for each longer context that has not. The counts are
frozen after training, so each tree is kept as a sorted table of what its entries
cost, and a text's exact code length in a language is a sum of table entries. The
language that codes the text shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.staging import small_batches, table

#: Documents read per language when training; chosen by a hash of their id.
TRAINING_DOCUMENTS = 400
#: No further document is read for a language once those before it hold this many bytes.
TRAINING_BYTES = 4 << 20
#: Bytes in the longest contexts.
ORDER = 4
#: A context enters the tree when it has been seen this often.
LEAST_SEEN = 2
#: What is returned for a text without letters.
UNDETERMINED = "und"
#: Every text is coded as if it followed these bytes.
LEAD = b"\n" * ORDER
#: Bytes counted or scored at a time; a text's number among those of a window fits into 20 bits.
WINDOW = 1 << 20


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte and the ``ORDER`` bytes before it as one number, the nearest bytes highest.

    In this order a sequence's neighbours share its shorter contexts, so lookups of sorted sequences stay close together.
    """
    codes = np.zeros(len(data) - ORDER, dtype=np.int64)
    for k in range(ORDER + 1):
        codes |= data[k:len(codes) + k].astype(np.int64) << 8 * k
    return codes


def _seen(grams: np.ndarray, length: int) -> np.ndarray:
    """Keys of the last byte of ``grams`` after the ``length`` bytes before it."""
    return length << 49 | grams >> 8 * (ORDER - length)


def _escapes(grams: np.ndarray, length: int) -> np.ndarray:
    """Keys of an escape after the ``length`` bytes before the last one of ``grams``."""
    return length << 49 | 1 << 48 | (grams & ((1 << 8 * ORDER) - 1)) >> 8 * (ORDER - length)


class ContextTree:
    """What each byte, or an escape, costs after each context: sorted keys and their bits."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray):
        self.keys, self.bits = keys, bits

    @classmethod
    def grown(cls, grams: np.ndarray, n: np.ndarray) -> ContextTree:
        """The tree of a language in which each of ``grams`` occurs ``n`` times."""
        keys, bits = [], []
        for length in range(ORDER + 1):
            seen, first, at = np.unique(_seen(grams, length), return_index=True, return_inverse=True)
            counts = np.bincount(at, n)
            contexts, own = np.unique(_escapes(grams[first], length), return_inverse=True)
            total, kinds = np.bincount(own, counts), np.bincount(own)
            known = total >= (LEAST_SEEN if length else 1)
            keys += [contexts[known], seen[known[own]]]
            bits += [-np.log2(kinds / (total + kinds))[known], -np.log2(counts / (total + kinds)[own])[known[own]]]
        keys, bits = np.concatenate(keys), np.concatenate(bits)
        order = np.argsort(keys)
        return cls(keys[order], bits[order].astype(np.float32))

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, np.where(found, self.bits[at], 0)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each of ``grams`` after those before it."""
        costs, left = np.zeros(len(grams)), np.arange(len(grams))
        for length in range(ORDER, -1, -1):
            found, bits = self._find(_seen(grams[left], length))
            costs[left] += bits
            left = left[~found]
            costs[left] += self._find(_escapes(grams[left], length))[1]
        costs[left] += 8  # a byte that the language never showed
        return costs


class LanguageModel:
    """The context tree of each language."""

    def __init__(self, trees: dict[str, ContextTree]):
        self.languages, self.trees = list(trees), list(trees.values())

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        data = np.frombuffer(b"".join(LEAD + t for t in texts), dtype=np.uint8)
        ends = np.cumsum([len(LEAD) + len(t) for t in texts])
        totals = np.zeros((len(texts), len(self.languages)))
        for a in range(ORDER, len(data), WINDOW):
            b = min(a + WINDOW, len(data))
            first, last = np.searchsorted(ends, [a, b - 1], side="right")
            text = np.repeat(np.arange(last - first + 1), np.diff(np.minimum(ends[first:last + 1], b), prepend=a))
            grams = _grams(data[a - ORDER:b]) << 20 | text
            leads = (ends[max(first - 1, 0):last, None] + np.arange(ORDER)).ravel() - a
            grams = np.sort(np.delete(grams, leads[(leads >= 0) & (leads < b - a)]))  # the lead itself costs nothing
            # Few sequences make up most of a text, so each is looked up once.
            text, grams = grams & ((1 << 20) - 1), grams >> 20
            new = np.flatnonzero(np.diff(grams, prepend=-1))
            times = np.diff(new, append=len(grams))
            for i, tree in enumerate(self.trees):
                totals[first:last + 1, i] += np.bincount(text, np.repeat(tree.costs(grams[new]), times), last - first + 1)
        return totals


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte sequence occurs in each text."""
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            data = np.frombuffer(LEAD + text, dtype=np.uint8)
            for a in range(0, len(text), WINDOW):
                grams, n = np.unique(_grams(data[a:a + WINDOW + ORDER]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": n.astype(np.int64)})


def _grow(counts: pa.Table) -> pa.Table:
    tree = ContextTree.grown(counts["gram"].to_numpy(), counts["n"].to_numpy())
    return pa.table({"lang": counts["lang"][:1], "keys": [tree.keys], "bits": [tree.bits]})


def train(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the languages in ``lang`` from at most ``per_language`` rows of each, or about ``TRAINING_BYTES``.

    Rows without a language are passed over; rows that share an id are chosen together. Without any labelled row the model
    knows no language. A tree's size follows the different byte sequences in its language's sample.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    # Ids are ranked without their texts, so only the chosen texts are moved; the choice is bounded by ``per_language``.
    # Hashes spread evenly, so the first ones lie in a share known beforehand, and only that share is ranked.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= (2 * per_language + 100) / F.col("_rows")
    earlier = F.sum("_bytes").over(order.rowsBetween(Window.unboundedPreceding, -1))
    chosen = (known.select("doc_id", "lang", F.octet_length("text").cast("long").alias("_bytes"))
              .join(F.broadcast(rows), "lang").filter(first)
              .withColumns({"_rank": F.row_number().over(order), "_earlier": F.coalesce(earlier, F.lit(0))})
              .filter((F.col("_rank") <= per_language) & (F.col("_earlier") < TRAINING_BYTES))
              .select(F.col("doc_id").alias("_doc_id"), F.col("lang").alias("_lang")).distinct())
    sample = (known.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("lang") == F.col("_lang")),
                         "left_semi")
              .select("lang", F.encode(F.lower("text"), "UTF-8").alias("text")))
    trees = (sample.mapInArrow(_gram_counts, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .groupBy("lang").applyInArrow(_grow, "lang string, keys array<long>, bits array<float>").toArrow())
    found = {lang: ContextTree(keys.values.to_numpy(), bits.values.to_numpy())
             for lang, keys, bits in zip(trees["lang"].to_pylist(), trees["keys"], trees["bits"])}
    return LanguageModel(dict(sorted(found.items())))


def _predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``; null where the text has no letter."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        known = shared.value
        lengths = known.code_lengths([t or b"" for t in texts.to_pylist()])
        best = lengths.argmin(axis=1)
        worse = np.minimum(lengths - lengths.min(axis=1, keepdims=True), 1000)
        score = 1 / np.exp2(-worse).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array([known.languages[i] for i in best], pa.string()),
                                           pa.array(score)], names=["lang", "score"])

    return predicted(F.encode(F.lower(text), "UTF-8"))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``.

    ``score`` is the winner's probability if all languages are equally likely
    beforehand. A text that is null or has no letter gets ``und`` and 0, as does
    every text when the model knows no language. Only ``text`` is looked at;
    columns of these two names are replaced.
    """
    letters = has_letter(F.col("text"))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return (docs.withColumn("_found", _predict(docs.sparkSession, model, F.col("text")))
            .withColumns({"lang_pred": F.when(letters, F.col("_found.lang")).otherwise(UNDETERMINED),
                          "score": F.when(letters, F.col("_found.score")).otherwise(0.0)}).drop("_found"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled four fifths."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
