"""Reading and writing the stored tables.

Tables are Parquet. Reads declare the schema instead of inferring it, so a
scan reads only the footers it needs and column pruning reaches the files.
The sightings table is written partitioned by UTC ``day``; readers select
the table's columns, so a ``day`` partition column never leaks into results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from sightline import schema
from sightline.functions.time import utc_day
from sightline.session import new_output_path

#: Days that a task writes side by side; each takes a few MB.
OPEN_DAYS = 16
#: Sightings take some ten bytes each in a file and hundreds in memory, so a task reads some 16 MB of them, from files or a shuffle.
_SMALL_PARTS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DAYS)} | _SMALL_PARTS


def read_small_parts(spark: SparkSession) -> None:
    """Let the session's tasks read some 16 MB each, so that what they sort or group fits into memory."""
    for key, value in _SMALL_PARTS.items():
        spark.conf.set(key, value)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet tables."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(tables_dir, name))


def read_sightings(spark: SparkSession, path: str, extra_columns: tuple[str, ...] = (),
                   start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Scan a sightings table written by :func:`write_sightings`.

    The schema is declared (extra columns are text), so a table with no rows
    yet reads as empty. With ``start`` and ``end`` only the ``day``
    partitions of that range are listed and read (the planner cannot derive
    a ``day`` filter from one on ``ts``); rows are still filtered on ``ts``
    by the caller's range.
    """
    declared = StructType(schema.SIGHTINGS.fields + [StructField(c, StringType()) for c in extra_columns]
                          + [StructField("day", DateType())])
    df = spark.read.schema(declared).parquet(path)
    if start is not None or end is not None:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("day") >= F.lit(start.astimezone(dt.timezone.utc).date()))
        if end is not None:
            cond = cond & (F.col("day") <= F.lit(end.astimezone(dt.timezone.utc).date()))
        df = df.where(cond)
    return df.select(*schema.SIGHTING_COLUMNS, *extra_columns)


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    What follows starts from the written rows: they are worked out once, and lost executors don't matter.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def with_day(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the UTC ``day`` partition column."""
    return df.withColumn("day", utc_day(ts_col))


def write_by_day(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by its ``day`` column.

    A task keeps the files of its days open side by side, so its rows are
    neither shuffled nor sorted. Only the rows of a task that holds more than
    ``OPEN_DAYS`` days are sorted by day, from the first day too many on.
    Tasks read little, so they meet few days, and what they sort fits into memory.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in _WRITE_SETTINGS}
    try:
        for key, value in _WRITE_SETTINGS.items():
            conf.set(key, value)
        df.write.mode(mode).partitionBy("day").parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)


def write_sightings(df: DataFrame, path: str, mode: str = "errorifexists",
                    extra_columns: tuple[str, ...] = ()) -> None:
    """Write sightings partitioned by UTC day."""
    write_by_day(with_day(df.select(*schema.SIGHTING_COLUMNS, *extra_columns)), path, mode)
