"""Live reports on the sighting stream.

Each report is a windowed aggregation over event time ``ts`` with a
watermark, run in append mode: a group is emitted once, when the watermark
passes the end of its window, and its state is then dropped. The watermark
is declared on the raw stream, and filters are kept above it, so every arriving
row advances event time, also one that the report leaves out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.device import normalized_name
from sightline.functions.time import plus_seconds

LATENESS = "30 seconds"


def _watermarked(stream: DataFrame, lateness: str) -> DataFrame:
    return stream.withWatermark("ts", lateness)


def _seen(condition: Column) -> Column:
    """``condition`` as a filter that stays above the watermark.

    A filter that doesn't read the event time is moved below it, and the rows it
    drops would no longer advance event time.
    """
    return F.when(F.col("ts").isNotNull(), condition)


def interval_stats_stream(stream: DataFrame, width_seconds: int = 5, lateness: str = LATENESS) -> DataFrame:
    """Five-second signal statistics per name and environment, final buckets only."""
    return (_watermarked(stream, lateness).where(_seen(F.col("environment").isNotNull()))
            .groupBy(F.window("ts", f"{width_seconds} seconds").alias("w"),
                     normalized_name("name").alias("name"), "environment")
            .agg(F.avg("rssi").alias("avg_rssi"), F.min("rssi").alias("min_rssi"),
                 F.max("rssi").alias("max_rssi"), F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("bucket"), "name", "environment", "avg_rssi", "min_rssi",
                    "max_rssi", "count"))


def near_minute_summary_stream(stream: DataFrame, above: int = -30, lateness: str = LATENESS) -> DataFrame:
    """Per-minute count and peak of devices stronger than ``above``, final minutes only."""
    return (_watermarked(stream, lateness).where(_seen(F.col("rssi") > F.lit(above)))
            .groupBy(F.window("ts", "1 minute").alias("w"), "mac_hash", "name", "environment")
            .agg(F.count(F.lit(1)).alias("count"), F.max("rssi").alias("max_rssi"))
            .select(F.col("w.start").alias("minute"), "mac_hash", "name", "environment", "count", "max_rssi"))


def active_seconds_stream(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Active seconds per minute.

    Exact distinct counts are not supported on streams, so the count is
    built from two chained window aggregations: each active second is
    emitted once when final, then the seconds of each minute are counted.
    This gives the exact number with two small, partially aggregated states.
    """
    seconds = (_watermarked(stream, lateness)
               .groupBy(F.window("ts", "1 second").alias("s")).agg(F.count(F.lit(1)).alias("_n")))
    return (seconds.groupBy(F.window(F.window_time("s"), "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("active_seconds"))
            .select(F.col("w.start").alias("minute"), "active_seconds"))


def presence_sessions_stream(stream: DataFrame, threshold: int = -80, hold_seconds: int = 5,
                             lateness: str = LATENESS) -> DataFrame:
    """Presence sessions per sensor, each emitted once when it has closed."""
    return (_watermarked(stream, lateness).where(_seen(F.col("rssi") >= F.lit(threshold)))
            .groupBy("sensor_id", F.session_window("ts", f"{hold_seconds} seconds").alias("s"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("sensor_id", F.col("s.start").alias("start_ts"), F.col("s.end").alias("end_ts"), "count"))


def silent_sensors_stream(uploads: DataFrame, silence_seconds: int = 600, lateness: str = "30 minutes") -> DataFrame:
    """An alarm for each sensor that sends nothing for longer than ``silence_seconds``.

    A sensor's uploads form a session that stays open while none is missing. The session closes, and gives the alarm, once
    the other sensors' uploads show that the time has run out; an upload within ``lateness`` still fills the gap.
    """
    # An upload exactly at the end of the waiting time is still in time.
    session = F.session_window("received_at", f"{silence_seconds} seconds 1 microsecond")
    last = F.max("received_at")
    return (uploads.withWatermark("received_at", lateness).groupBy("sensor_id", session.alias("s"))
            .agg(last.alias("last_upload"), plus_seconds(last, silence_seconds).alias("alarm_at"))
            .select("sensor_id", "last_upload", "alarm_at"))


def scan_snapshots_stream(stream: DataFrame, width_seconds: int = 5, lateness: str = LATENESS) -> DataFrame:
    """First reading per sensor, scan and device, emitted once the scan has closed.

    State is kept per scan, not per device: there are far fewer entries to look up, write and remove.
    """
    scans = (_watermarked(stream, lateness)
             .groupBy("sensor_id", F.window("ts", f"{width_seconds} seconds").alias("w"))
             .agg(F.array_sort(F.collect_list(F.struct("mac_hash", "ts", "id", "rssi", "name"))).alias("_rows")))
    firsts = F.filter("_rows", lambda x, i: (i == 0) | ~F.get(F.col("_rows"), i - 1)["mac_hash"].eqNullSafe(x["mac_hash"]))
    return (scans.select("sensor_id", F.col("w.start").alias("scan_ts"), F.explode(firsts).alias("_first"))
            .select("sensor_id", "scan_ts", "_first.mac_hash", "_first.id", "_first.rssi", "_first.ts", "_first.name"))


def scan_reports_stream(stream: DataFrame, width_seconds: int = 5, threshold: int = -80,
                        lateness: str = LATENESS) -> DataFrame:
    """Per closed scan: devices seen and the ranked passing devices.

    A scan's readings are gathered in the window state (one scan is a few
    seconds of one sensor), then collapsed to each device's first reading,
    filtered and ranked inside the array.
    """
    scans = (_watermarked(stream, lateness)
             .groupBy("sensor_id", F.window("ts", f"{width_seconds} seconds").alias("w"))
             .agg(F.array_sort(F.collect_list(F.struct("mac_hash", "ts", "id", "rssi"))).alias("_rows")))
    firsts = F.filter("_rows", lambda x, i: (i == 0) | (F.get(F.col("_rows"), i - 1)["mac_hash"] != x["mac_hash"]))
    scans = scans.withColumn("_firsts", firsts)
    passing = F.sort_array(F.transform(F.filter("_firsts", lambda x: x["rssi"] >= F.lit(threshold)),
                                       lambda x: F.struct((-x["rssi"]).alias("k"), x["mac_hash"].alias("mac_hash"),
                                                          x["rssi"].alias("rssi"))))
    ranked = F.transform(passing, lambda x, i: F.struct((i + 1).alias("rank"), x["mac_hash"].alias("mac_hash"),
                                                        x["rssi"].alias("rssi")))
    return scans.select("sensor_id", F.col("w.start").alias("scan_ts"), F.size("_firsts").cast("long").alias("seen"),
                        ranked.alias("passing"))
