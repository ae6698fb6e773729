"""Helpers the corpus jobs share: reading tables, staging results and ranking without one large task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.session import new_output_path

#: White space that separates words; every other character belongs to a word.
SPACE = r"\x20\x09-\x0D"
#: Documents handed to Python at a time.
BATCH_ROWS = 500


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Let the session hand Python a few MB of texts at a time; both sides hold each batch in memory, some of it twice."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table is computed once, survives lost executors and cuts the
    lineage of whatever is built on it.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, keys: list[str], order: Column, amount: Column, name: str,
                  buckets: Column) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before each row of its key.

    ``buckets`` must rise with ``order``. Totals of the buckets are summed
    first, so a key's rows are sorted in as many tasks as it has buckets.
    """
    df = df.withColumns({"_bucket": buckets, "_amount": amount, "_order": order})
    sums = df.groupBy(*keys, "_bucket").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                       F.col("_bucket").alias("_bucket2"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    same = F.col("_bucket") == F.col("_bucket2")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    within = Window.partitionBy(*keys, "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(sums, same)
            .withColumn(name, F.col("_base") + F.col("_within"))
            .drop("_bucket", "_bucket2", "_amount", "_order", "_within", "_base",
                  *[f"_key{i}" for i in range(len(keys))]))
