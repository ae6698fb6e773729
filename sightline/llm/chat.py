"""Chat transcripts from logged conversations.

A chat service often logs the whole conversation again after every turn, so a log
holds many snapshots of one conversation. Rolling hashes over the turns show which
conversations are the beginning of a longer one; only the longest are formatted.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from sightline.llm.staging import stage, table

START, END = "<|im_start|>", "<|im_end|>"


@F.arrow_udf(ArrayType(BinaryType()))
def _prefix_hashes(conversations: pa.Array) -> pa.Array:
    """For each conversation, a hash of its first turn, its first two turns, and so on."""
    found = []
    for turns in conversations.to_pylist():
        rolling, own = hashlib.sha256(), []
        for digest in turns:
            rolling.update(digest)
            own.append(rolling.digest())
        found.append(own)
    return pa.array(found, pa.list_(pa.binary()))


def _said() -> Column:
    """A digest of a turn's role and text."""
    return F.sha2(F.encode(F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("r"),
                                              F.coalesce("text", F.lit("")).alias("t"))), "UTF-8"), 256)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that are not the beginning of a longer one.

    Returns ``conv_id``, ``n_turns`` and ``copies``, the number of conversations
    with the same turns; the smallest id stands for them. A turn is its role and
    text; null counts as empty. Turns follow their number, then role and text; a
    row logged twice counts once. Each row without an id is a conversation of one
    turn; where no conversation with an id says the same, ``alone`` is the turn's digest.
    """
    said = turns.select("conv_id", "turn", "role", _said().alias("said"))
    logged = said.filter("conv_id is not null").dropDuplicates(["conv_id", "turn", "said"])
    alone = said.filter("conv_id is null").select("conv_id", "said", F.unhex(F.sha2(F.unhex("said"), 256)).alias("whole"))
    order = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "said")))
    known = (logged.groupBy("conv_id").agg(order.alias("turns"))
             .select("conv_id", _prefix_hashes(F.transform("turns", lambda t: F.unhex(t["said"]))).alias("hashes"))
             .select("conv_id", F.lit(None).cast("string").alias("said"), F.element_at("hashes", -1).alias("whole"), "hashes"))
    hashes = stage(known.unionByName(alone.withColumn("hashes", F.array("whole"))), "chat_prefixes")
    distinct = hashes.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"),
                                           F.first("hashes").alias("hashes"), F.max("said").alias("said"))
    begun = distinct.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole")).distinct()
    return distinct.join(begun, "whole", "left_anti").select(
        "conv_id", F.size("hashes").alias("n_turns"), "copies", F.when(F.col("conv_id").isNull(), F.col("said")).alias("alone"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text for each maximal conversation.

    Returns ``conv_id``, ``n_turns``, ``copies`` and ``text``: every turn between a
    start and an end mark, its role on the first line. Marks inside a turn lose
    their bars, so a text can't forge a turn. Other columns are ignored; an empty
    table gives an empty result.
    """
    clean = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    kept = maximal_conversations(turns).withColumnsRenamed({"conv_id": "_conv_id", "alone": "_alone"})
    lone = F.col("conv_id").isNull()
    rows = turns.select("conv_id", F.when(lone, _said()).alias("alone"), F.when(~lone, F.col("turn")).alias("turn"),
                        clean(F.col("role")).alias("role"), clean(F.col("text")).alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & F.col("alone").eqNullSafe(F.col("_alone"))
    chats = (rows.dropDuplicates().join(kept, same).groupBy("conv_id", "alone", "n_turns", "copies")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    turn = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))
    return chats.select("conv_id", "n_turns", "copies", F.array_join(F.transform("turns", turn), "").alias("text"))


def format_chats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training text of every conversation that no longer one contains."""
    return format_chats(table(spark, tables_dir, "conversations"))
