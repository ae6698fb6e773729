"""Scans, ranking, presence sessions and per-sensor thresholds.

A scan is one sensor's 5-second listening period. Sightings are clustered
once by ``(sensor_id, scan_ts)``; collapsing, ranking, summarising and
filtering scans all reuse that partitioning, so the scan pipeline costs a
single shuffle of the sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.device import path_loss_distance
from sightline.functions.time import bucket_start, plus_seconds

#: Time grain of partial presence sessions: sessions are found per
#: (sensor, minute) in parallel and stitched per sensor afterwards.
SESSION_GRAIN_SECONDS = 60
#: Time grain the threshold validity ranges are exploded to.
RANGE_GRAIN_SECONDS = 3600


def scan_snapshots(df: DataFrame, width_seconds: int = 5) -> DataFrame:
    """One row per sensor, scan period and device: its first reading by (ts, id).

    NULL sensor ids and '' keys are values like any other.
    """
    first = F.min(F.struct("ts", "id", "rssi", "name")).alias("first")
    return (df.select("sensor_id", bucket_start("ts", width_seconds).alias("scan_ts"),
                      "mac_hash", "id", "rssi", "ts", "name")
            .repartition("sensor_id", "scan_ts")
            .groupBy("sensor_id", "scan_ts", "mac_hash").agg(first)
            .select("sensor_id", "scan_ts", "mac_hash", "first.id", "first.rssi", "first.ts", "first.name"))


def rank_scan_devices(snapshots: DataFrame, threshold: int = -80, ref_rssi: float = -60.0,
                      exponent: float = 2.0) -> DataFrame:
    """Number each scan's passing devices from 1, strongest first (ties by key)."""
    w = Window.partitionBy("sensor_id", "scan_ts").orderBy(F.desc("rssi"), F.asc("mac_hash"))
    return (snapshots.where(F.col("rssi") >= F.lit(threshold))
            .select("sensor_id", "scan_ts", F.row_number().over(w).alias("rank"), "mac_hash", "rssi",
                    path_loss_distance("rssi", ref_rssi, exponent).alias("distance")))


def scan_summary(snapshots: DataFrame, threshold: int = -80) -> DataFrame:
    """Devices seen per scan, how many passed the threshold, and whether any did."""
    return (snapshots.groupBy("sensor_id", "scan_ts")
            .agg(F.count(F.lit(1)).alias("seen"),
                 F.count_if(F.col("rssi") >= F.lit(threshold)).alias("passing"))
            .withColumn("present", F.col("passing") > 0))


def presence_sessions(df: DataFrame, threshold: int = -80, hold_seconds: int = 5,
                      grain_seconds: int = SESSION_GRAIN_SECONDS) -> DataFrame:
    """Occupancy sessions per sensor: first passing sighting to last plus ``hold``.

    A new session starts when the gap to the previous passing sighting exceeds
    ``hold``; a gap of exactly ``hold`` continues it. Sessions are first found
    per (sensor, minute) in parallel, then partial sessions that touch across
    a minute boundary are stitched per sensor, so a busy sensor (or the NULL
    sensor of old rows) never funnels all its sightings through one task;
    the stitching step sees only the few sessions that fit into each sensor's minutes.
    """
    hold = f"{hold_seconds} seconds"
    partial = (df.where(F.col("rssi") >= F.lit(threshold))
               .select("sensor_id", "ts", bucket_start("ts", grain_seconds).alias("_grain"))
               .groupBy("sensor_id", "_grain", F.session_window("ts", hold).alias("s"))
               .agg(F.count(F.lit(1)).alias("count"))
               .select("sensor_id", F.col("s.start").alias("start_ts"), F.col("s.end").alias("end_ts"), "count"))
    w = Window.partitionBy("sensor_id").orderBy("start_ts")
    starts_new = F.coalesce(F.col("start_ts") > F.lag("end_ts").over(w), F.lit(True))
    grouped = partial.withColumn("_session", F.sum(starts_new.cast("int")).over(w))
    return (grouped.groupBy("sensor_id", "_session")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("count").alias("count"))
            .select("sensor_id", "start_ts", "end_ts", "count"))


def threshold_ranges(changes: DataFrame) -> DataFrame:
    """Validity ranges ``[ts, until)`` of each sensor's thresholds.

    Of several changes at one instant the highest ``seq`` wins. The latest
    change of a sensor has ``until`` NULL.
    """
    latest = changes.groupBy("sensor_id", "ts").agg(F.max_by("threshold", "seq").alias("threshold"))
    w = Window.partitionBy("sensor_id").orderBy("ts")
    return latest.withColumn("until", F.lead("ts").over(w))


def apply_threshold_changes(snapshots: DataFrame, changes: DataFrame, width_seconds: int = 5,
                            default: int = -80, grain_seconds: int = RANGE_GRAIN_SECONDS) -> DataFrame:
    """Filter scans by the threshold their sensor had at the end of the scan.

    An as-of join: closed ranges are exploded to the hours they touch and
    equi-joined on (sensor, hour); each sensor's open-ended latest range is
    joined on the sensor alone. Each scan matches at most one range; scans of
    sensors without an earlier change (or NULL sensors) use ``default``.
    Rows of the NULL sensor can match nothing, so their join key is spread
    by row id instead of sending them all to one partition.
    """
    ranges = threshold_ranges(changes)
    hours = F.sequence(F.unix_seconds(bucket_start("ts", grain_seconds)),
                       F.unix_seconds(bucket_start("until", grain_seconds)), F.lit(grain_seconds).cast("long"))
    closed = ranges.where(F.col("until").isNotNull()).select(
        F.lit(False).alias("_c_none"), F.col("sensor_id").alias("_c_sensor"), F.explode(hours).alias("_c_grain"),
        F.col("ts").alias("_c_from"), F.col("until").alias("_c_until"), F.col("threshold").alias("_closed"))
    opened = ranges.where(F.col("until").isNull()).select(
        F.lit(False).alias("_o_none"), F.col("sensor_id").alias("_o_sensor"), F.col("ts").alias("_o_from"),
        F.col("threshold").alias("_open"))
    no_sensor = F.col("sensor_id").isNull()
    scans = (snapshots.withColumn("_end", plus_seconds("scan_ts", width_seconds))
             .withColumn("_grain", F.unix_seconds(bucket_start("_end", grain_seconds)))
             .withColumn("_none", no_sensor)
             .withColumn("_sensor", F.when(no_sensor, F.col("id").cast("string")).otherwise(F.col("sensor_id"))))
    in_closed = ((F.col("_none") == F.col("_c_none")) & (F.col("_sensor") == F.col("_c_sensor"))
                 & (F.col("_grain") == F.col("_c_grain"))
                 & (F.col("_c_from") <= F.col("_end")) & (F.col("_end") < F.col("_c_until")))
    in_open = ((F.col("_none") == F.col("_o_none")) & (F.col("_sensor") == F.col("_o_sensor"))
               & (F.col("_o_from") <= F.col("_end")))
    joined = scans.join(closed, in_closed, "left").join(opened, in_open, "left")
    threshold = F.coalesce(F.col("_closed"), F.col("_open"), F.lit(default))
    return (joined.select("sensor_id", "scan_ts", "mac_hash", "rssi", threshold.alias("threshold"))
            .where(F.col("rssi") >= F.col("threshold")))
