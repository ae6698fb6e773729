"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and cut into blocks of equal length. The
slots of the mix are dealt to sources by a golden-ratio sequence, so any stretch
of the schedule holds the sources in their target proportions. A source's slots
are ranked, and slot ``r`` takes block ``r`` of the source, beginning again when
its blocks are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.staging import SPACE, running_total, stage, table

#: Words in a block.
BLOCK_WORDS = 4096
#: A document, and so a source, is taken this many times at most.
MAX_PASSES = 3
#: Sources, in order, weigh 1, 2, 3, 1, 2, 3 and so on.
WEIGHT_CYCLE = 3
#: Cells in which slots look up their source, and buckets in which documents are shuffled.
LOOKUP_CELLS, SHUFFLE_BUCKETS = 4096, 1024
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its number, size and target.

    Sources share the total by weight. A target above ``MAX_PASSES`` times its
    source's size stops there, and the others share the excess by weight.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", (F.col("source_no") - 1) % WEIGHT_CYCLE + 1)
               .withColumn("most", F.col("source_size") * MAX_PASSES)
               .withColumn("full_at", F.col("most") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(every)))
    # In the order in which sources fill up, the share per weight if all before a source are full.
    filling = Window.orderBy("full_at", "source_no")
    before, onward = (filling.rowsBetween(Window.unboundedPreceding, -1),
                      filling.rowsBetween(0, Window.unboundedFollowing))
    share = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward)
    first_open = F.min(F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "source_no", "share")))
    return (sources.withColumn("share", share)
            .withColumn("level", first_open.over(every)["share"])
            .select("source", "source_no", "source_size",
                    F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("most")),
                               F.col("most")).cast("double").alias("target")))


def _slot_plan(targets: DataFrame, block: int) -> DataFrame:
    """Per source: blocks, words to take, slots, and where its slots begin among all slots."""
    size, words = F.col("source_size"), F.col("words")
    return (targets.filter("source_size > 0").withColumn("words", F.round("target").cast("long"))
            .withColumn("blocks", F.ceil(size / block))
            .withColumn("rest", words % size)
            .withColumn("slots", F.floor(words / size) * F.col("blocks") + F.ceil(F.col("rest") / block))
            .withColumn("slot_end", F.sum("slots").over(Window.orderBy("source_no")))
            .select("source_no", "blocks", "rest", "slots", (F.col("slot_end") - F.col("slots")).alias("slot_start"),
                    "slot_end"))


def schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix in order: ``slot``, ``source_no``, ``pass``, ``block`` and ``words_of_block``.

    ``pass`` counts how often the source's blocks were used up before.
    ``words_of_block`` is null for a whole block; a source's last slot may take
    only the first words of its block, so that its total meets the target.
    """
    spark = targets.sparkSession
    plan = stage(_slot_plan(targets, block), "mix_slots")
    total = plan.agg(F.coalesce(F.max("slot_end"), F.lit(0)).alias("n")).first()["n"]
    cell = lambda position: F.floor(position * LOOKUP_CELLS / F.lit(max(total, 1)))
    lookup = plan.filter("slots > 0").withColumn(
        "cell", F.explode(F.sequence(cell(F.col("slot_start")), cell(F.col("slot_end") - 1))))
    turn = (F.col("id") + 0.5) * GOLDEN
    drawn = (spark.range(total).withColumn("position", F.floor((turn - F.floor(turn)) * total))
             .withColumn("cell", cell(F.col("position"))).join(lookup, "cell")
             .filter("position >= slot_start and position < slot_end")
             .select(F.col("id").alias("slot"), "source_no"))
    ranked = running_total(stage(drawn, "mix_drawn"), ["source_no"], F.col("slot"), F.lit(1), "rank",
                           F.shiftright("slot", 16))
    ranked = stage(ranked, "mix_ranked")
    dealt = ranked.groupBy("source_no").count()
    # The sequence deals a source a few slots more or less than planned: the surplus is dropped, the rest follows.
    missing = (plan.join(dealt, "source_no", "left").withColumn("count", F.coalesce("count", F.lit(0)))
               .filter("count < slots")
               .select("source_no", F.explode(F.sequence("count", F.col("slots") - 1)).alias("rank"))
               .select((F.col("rank") + total).alias("slot"), "source_no", "rank"))
    number = F.col("rank") % F.col("blocks")
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0)
    return (ranked.unionByName(missing).join(plan, "source_no").filter("rank < slots")
            .select("slot", "source_no", F.floor(F.col("rank") / F.col("blocks")).alias("pass"), number.alias("block"),
                    F.when(last, F.col("rest") - number * block).alias("words_of_block")))


def _mix(docs: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """What ``mix_sources`` returns, with ``source_no`` and ``start`` (its source's words before it), and the schedule."""
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    targets = stage(source_targets(sizes), "mix_targets")
    key = F.xxhash64("doc_id", F.lit("mix"))
    known = sizes.join(targets.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    placed = running_total(known.filter("size > 0"), ["source_no"], F.struct(key, F.col("doc_id"), F.col("size")),
                           F.col("size"), "start",
                           F.shiftright(key, 64 - SHUFFLE_BUCKETS.bit_length() + 1))
    slots = stage(schedule(targets, block), "mix_schedule")
    uses = slots.groupBy("source_no", "block").agg(
        F.count_if(F.col("words_of_block").isNull()).alias("whole"),
        F.coalesce(F.max("words_of_block"), F.lit(0)).alias("part"))
    end = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block),
                                                             F.floor((end - 1) / block))))
    opens = F.col("block") * block
    covered = lambda upto: F.greatest(F.least(end, upto) - F.greatest(F.col("start"), opens), F.lit(0))
    columns = ["source_no", "start", "doc_id", "size", "source_size", "target"]
    taken = (pieces.join(uses, ["source_no", "block"], "left")
             .withColumn("taken", F.coalesce(F.col("whole") * covered(opens + block)
                                             + covered(opens + F.col("part")), F.lit(0)))
             .groupBy(*columns).agg(F.sum("taken").alias("taken")))
    empty = known.filter("size = 0").withColumns({"start": F.lit(0).cast("long"), "taken": F.lit(0).cast("long")})
    return taken.unionByName(empty.select(*columns, "taken")), slots


def mix_sources(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document: ``doc_id``, ``size`` (its words),
    ``source_size``, ``target`` (its source's) and ``taken``, repeats counted. A
    null text has no words; a null source is a source of its own, the last. The
    shuffle follows ``doc_id``, so reruns agree. Other columns are ignored; an
    empty table gives an empty result.
    """
    return _mix(docs, block)[0].drop("source_no", "start")


def mixed_documents(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken, in the order of the schedule.

    A document stands at the slot of the block in which it begins, so its repeats
    lie a pass through its source apart. One that the mix takes in part counts as
    taken when at least half of it is. Documents without words stay once. A document
    is known by its id, source and text together; rows that repeat all three should be one.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    taken, slots = _mix(keyed.select(F.col("_key").alias("doc_id"), "source", "text"), block)
    taken = stage(taken, "mix_taken")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    placed = (taken.filter("size > 0").withColumn("times", times).filter("times > 0")
              .groupBy(F.col("doc_id").alias("_key"))
              .agg(F.max(F.struct("times", "source_no", "start")).alias("at")).select("_key", "at.*")
              .select("_key", "source_no", F.col("start").alias("_start"), F.floor(F.col("start") / block).alias("block"),
                      F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("pass"))
              .join(slots.select("source_no", "pass", "block", F.col("slot").alias("_slot")), ["source_no", "pass", "block"])
              .select("_key", "_slot", "_start"))
    empty = taken.filter("size = 0").select(F.col("doc_id").alias("_key"), F.lit(None).cast("long").alias("_slot"),
                                            F.col("start").alias("_start")).distinct()
    places = stage(placed.unionByName(empty), "mix_places")
    return keyed.join(places, "_key").orderBy("_slot", "_start", "_key").select(*docs.columns)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words taken from every document when all sources are mixed to their weights."""
    return mix_sources(table(spark, tables_dir, "documents"))
