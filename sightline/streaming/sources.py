"""Streaming sources: tables arriving as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline import schema
from sightline.sources.tables import read_small_parts


def file_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read new Parquet files of ``table`` in ``path`` as a stream, with its declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch. Tasks read little each, however large a micro-batch is.
    """
    read_small_parts(spark)
    reader = spark.readStream.schema(schema.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
