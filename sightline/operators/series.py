"""Device graph series: top devices, per-device point lists and their axes.

Point lists are built in two levels. Rows are first collected and sorted per
(device, hour), which spreads a busy device over many tasks; the hour lists
are then concatenated in order per device. Only the final concatenation is
per device, and its size is bounded by the requested time range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sightline.functions.time import bucket_start, clock_label, in_range, resolve_range

#: Width of the first-level point chunks.
CHUNK_SECONDS = 3600
#: Parts into which the rows of one device are dealt.
DEVICE_PARTS = 16

_POINT = "struct<ts:timestamp,rssi:int>"


def top_devices(df: DataFrame, start: dt.datetime, end: dt.datetime, k: int = 2) -> DataFrame:
    """The ``k`` devices with the highest peak signal in the range.

    Ties are broken by device key. Plans as a partial aggregate plus a
    take-ordered top-k, so only ``k`` rows per task reach the final merge.
    """
    return (df.where(in_range("ts", start, end))
            .groupBy("mac_hash").agg(F.max("rssi").alias("max_rssi"))
            .orderBy(F.desc("max_rssi"), F.asc("mac_hash")).limit(k))


def top_device_series(df: DataFrame, start: dt.datetime, end: dt.datetime, k: int = 2) -> DataFrame:
    """Every in-range reading of the top-``k`` devices, oldest first (ties by id).

    The top list has exactly ``k`` rows, so broadcasting it is always safe.
    """
    top = F.broadcast(top_devices(df, start, end, k))
    return (df.where(in_range("ts", start, end)).select("mac_hash", "ts", "rssi", "id")
            .join(top, "mac_hash")
            .orderBy("ts", "id")
            .select("mac_hash", "max_rssi", "ts", "rssi"))


def shared_time_axis(series: DataFrame) -> DataFrame:
    """Sorted distinct ``HH:mm:ss`` clock times of a series (UTC)."""
    return series.select(clock_label("ts").alias("label")).distinct().orderBy("label")


def weak_device_sightings(rows: DataFrame, ceiling: int = -50) -> DataFrame:
    """Rows of devices none of whose rows is stronger than ``ceiling``.

    Decided on the given rows only. The rows of each device are dealt into
    ``DEVICE_PARTS`` parts, and an anti join drops the parts of devices with a
    strong reading, so a device that is always near never lands in one task.
    """
    return _weak_only(rows, ceiling).select("mac_hash", "rssi", "name", "ts")


def _weak_only(rows: DataFrame, ceiling: int) -> DataFrame:
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("ts"), F.lit(DEVICE_PARTS)))
    peak = F.max("_peak").over(Window.partitionBy("mac_hash"))
    strong = (dealt.groupBy("mac_hash", "_part").agg(F.max("rssi").alias("_peak"))
              .withColumn("_peak", peak).where(F.col("_peak") > F.lit(ceiling)).select("mac_hash", "_part"))
    return dealt.join(strong, ["mac_hash", "_part"], "left_anti").select(*rows.columns)


def _points(rows: DataFrame, newest_first: bool) -> DataFrame:
    """Per device: ordered ``points``, latest ts and peak signal."""
    chunks = (rows.withColumn("_chunk", bucket_start("ts", CHUNK_SECONDS))
              .groupBy("mac_hash", "_chunk")
              .agg(F.sort_array(F.collect_list(F.struct("ts", "id", "rssi")), asc=not newest_first).alias("pts"),
                   F.max("ts").alias("last_seen"), F.max("rssi").alias("max_rssi")))
    per_device = (chunks.groupBy("mac_hash")
                  .agg(F.sort_array(F.collect_list(F.struct("_chunk", "pts")), asc=not newest_first).alias("cs"),
                       F.max("last_seen").alias("last_seen"), F.max("max_rssi").alias("max_rssi")))
    points = F.transform(F.flatten(F.transform("cs", lambda c: c["pts"])),
                         lambda p: F.struct(p["ts"].alias("ts"), p["rssi"].alias("rssi")))
    return per_device.select("mac_hash", "last_seen", "max_rssi", points.alias("points"))


def device_series(df: DataFrame, devices: Iterable[str], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Oldest-first ``(ts, rssi)`` points per requested device within the range.

    Both bounds are required. Repeated devices collapse; a device without
    rows gets an empty list.
    """
    if start is None or end is None:
        raise ValueError("device_series needs both range bounds")
    start, end = resolve_range(start, end)
    wanted = list(dict.fromkeys(devices))
    spark: SparkSession = df.sparkSession
    requested = spark.createDataFrame([(d,) for d in wanted], StructType([StructField("mac_hash", StringType())]))
    if not wanted:
        return requested.select("mac_hash", F.array().cast(f"array<{_POINT}>").alias("points"))
    rows = df.where(in_range("ts", start, end) & F.col("mac_hash").isin(wanted))
    series = _points(rows, newest_first=False).select("mac_hash", "points")
    # The request holds one row per asked-for device, a list the caller passes in.
    return (F.broadcast(requested).join(series, "mac_hash", "left")
            .select("mac_hash", F.coalesce("points", F.array().cast(f"array<{_POINT}>")).alias("points")))


def _asked_for(df: DataFrame, start: dt.datetime, end: dt.datetime,
               devices: Iterable[str]) -> tuple[DataFrame, list[str]]:
    """Rows of the range and the listed devices (all if none is listed), and those devices once each."""
    start, end = resolve_range(start, end)
    wanted = list(dict.fromkeys(devices))
    rows = df.where(in_range("ts", start, end))
    return (rows.where(F.col("mac_hash").isin(wanted)) if wanted else rows), wanted


def recent_device_series(df: DataFrame, start: dt.datetime, end: dt.datetime, devices: Iterable[str] = (),
                         only_weak: bool = False, ceiling: int = -50) -> DataFrame:
    """Newest-first series per device seen in the range.

    Devices come most recently seen first, or in request order when devices
    are listed. With ``only_weak``, a device with an in-range reading above
    ``ceiling`` keeps its row and ``last_seen`` but shows no points.
    """
    rows, wanted = _asked_for(df, start, end, devices)
    if only_weak:
        seen = rows.groupBy("mac_hash").agg(F.max("ts").alias("last_seen"))
        shown = _points(_weak_only(rows, ceiling), newest_first=True).select("mac_hash", "points")
        series = seen.join(shown, "mac_hash", "left")
    else:
        series = _points(rows, newest_first=True)
    points = F.coalesce("points", F.array().cast(f"array<{_POINT}>"))
    order = (F.array_position(F.array(*[F.lit(w) for w in wanted]), F.col("mac_hash")) if wanted
             else F.desc("last_seen"))
    return series.select("mac_hash", "last_seen", points.alias("points")).orderBy(order)


def time_extent(df: DataFrame, start: dt.datetime, end: dt.datetime, devices: Iterable[str] = (),
                only_weak: bool = False, ceiling: int = -50) -> DataFrame:
    """Earliest and latest time that :func:`recent_device_series` shows; one row, NULLs when it shows nothing."""
    rows, _ = _asked_for(df, start, end, devices)
    shown = _weak_only(rows, ceiling) if only_weak else rows
    return shown.agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
