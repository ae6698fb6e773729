"""Reports over the whole history: devices, vendors, returning visitors, environments and sensors.

Each report first reduces the rows per device (or sensor and day), so a device
that everybody sees is aggregated where it is read and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.device import UNKNOWN_VENDOR, normalized_name
from sightline.functions.time import utc_day
from sightline.operators.enrich import attach_vendor, backfill_mac_hashes


def combined_sightings(stored: DataFrame, legacy: DataFrame, uploaded: DataFrame | None = None) -> DataFrame:
    """Stored sightings, legacy rows with ids of their own, and uploaded ones; ``source`` names where a row came from.

    Upload ids are numbered apart, so an equal id there is another sighting. The
    stored ids are merged in by partition: compressed well, they look small enough
    to broadcast, but every executor would hold them all.
    """
    parts = stored.withColumn("source", F.lit("stored")).unionByName(
        legacy.join(stored.select("id").hint("merge"), "id", "left_anti").withColumn("source", F.lit("legacy")))
    return parts if uploaded is None else parts.unionByName(uploaded.withColumn("source", F.lit("upload")))


def vendor_counts(df: DataFrame, registry: DataFrame, salt: str) -> DataFrame:
    """Sightings and distinct devices per vendor.

    A device's address is known if any of its rows has it, so rows whose
    address was blanked later count for their vendor too.
    """
    address = F.coalesce(F.max(F.when(F.col("mac") != "", F.col("mac"))), F.lit("")).alias("mac")
    devices = (backfill_mac_hashes(df, salt).groupBy("mac_hash").agg(address, F.count(F.lit(1)).alias("sightings"))
               .withColumn("id", F.xxhash64("mac_hash")))
    return attach_vendor(devices, registry).groupBy("vendor").agg(
        F.sum("sightings").alias("sightings"), F.count(F.lit(1)).alias("devices"))


def device_inventory(history: DataFrame) -> DataFrame:
    """One line per device: when, how often, where and how strongly it was seen, its usual name and its vendor.

    The usual name is the most frequent one, of equally frequent names the first.
    """
    # A device has few vendors. As a key they leave only numbers to aggregate, which needs no sort of all sightings.
    parts = history.groupBy("mac_hash", "name", "sensor_id", utc_day("ts").alias("day"), "vendor").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("n"),
        F.max("rssi").alias("max_rssi"))
    names = (parts.where(F.col("name") != "").groupBy("mac_hash", "name").agg(F.sum("n").alias("n"))
             .groupBy(F.col("mac_hash").alias("_device")).agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("name")))
    devices = parts.groupBy("mac_hash").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n").alias("sightings"),
        F.count_distinct("day").alias("days"), F.count_distinct("sensor_id").alias("sensors"),
        F.max("max_rssi").alias("max_rssi"), F.coalesce(F.max(F.when(F.col("vendor") != UNKNOWN_VENDOR, F.col("vendor"))), F.lit(UNKNOWN_VENDOR)).alias("vendor"))
    return devices.join(names, F.col("mac_hash").eqNullSafe(F.col("_device")), "left").select(
        "mac_hash", "first_seen", "last_seen", "sightings", "days", "sensors", "max_rssi",
        normalized_name("name").alias("name"), "vendor")


def unique_devices(history: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct devices of each sensor, and of the whole fleet (``sensor_id`` NULL), in the days that end with each day.

    A device counts from a day on which it is seen until its days run out or it is seen again. So each of its days adds
    one to the count and takes it away later, and running sums of these give all windows without counting a device twice.
    """
    seen = history.select("sensor_id", "mac_hash", utc_day("ts").alias("day")).distinct()
    fleet = seen.select(F.lit(None).cast("string").alias("sensor_id"), "mac_hash", "day").distinct()
    days = seen.where(F.col("sensor_id").isNotNull()).unionByName(fleet)
    again = F.lead("day").over(Window.partitionBy("sensor_id", "mac_hash").orderBy("day"))
    ends = [F.least(F.date_add("day", n), F.col("_again")) for n in windows]  # least() passes over NULL
    zeros = lambda i: [F.lit(-1 if k == i else 0).alias(f"_{n}") for k, n in enumerate(windows)]
    change = F.array(F.struct("day", F.lit(1).alias("_seen"), *[F.lit(1).alias(f"_{n}") for n in windows]),
                     *[F.struct(end.alias("day"), F.lit(0).alias("_seen"), *zeros(i)) for i, end in enumerate(ends)])
    changes = (days.withColumn("_again", again).select("sensor_id", F.explode(change).alias("_c")).select("sensor_id", "_c.*")
               .groupBy("sensor_id", "day").agg(*[F.sum(c).alias(c) for c in ("_seen", *[f"_{n}" for n in windows])]))
    upto = Window.partitionBy("sensor_id").orderBy("day")
    return (changes.select("sensor_id", "day", "_seen", *[F.sum(f"_{n}").over(upto).alias(f"devices_{n}d") for n in windows])
            .where("_seen > 0").drop("_seen"))


def device_retention(history: DataFrame) -> DataFrame:
    """How many of the devices first seen in one week are seen in each later one; weeks start on Monday (UTC)."""
    weeks = history.select("mac_hash", F.trunc(utc_day("ts"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("mac_hash"))
    counts = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("devices"))
    cohort = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("devices"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week", "devices", (F.col("devices") / cohort).alias("share"))


def environment_comparison(history: DataFrame) -> DataFrame:
    """Mean difference in signal of the devices that two environments share, every device weighing the same."""
    levels = (history.where(F.col("environment").isNotNull()).groupBy("mac_hash", "environment")
              .agg(F.avg("rssi").alias("level")))
    a = levels.select("mac_hash", F.col("environment").alias("environment_a"), F.col("level").alias("_a"))
    b = levels.select(F.col("mac_hash").alias("_device"), F.col("environment").alias("environment_b"), F.col("level").alias("_b"))
    return (a.join(b, F.col("mac_hash").eqNullSafe(F.col("_device")) & (F.col("environment_a") < F.col("environment_b")))
            .groupBy("environment_a", "environment_b")
            .agg(F.count(F.lit(1)).alias("devices"), F.avg(F.col("_a") - F.col("_b")).alias("mean_shift")))


def sensor_health(receipts: DataFrame) -> DataFrame:
    """Uploads by outcome, stored sightings and the longest silence in seconds, per sensor and UTC day.

    ``receipts`` carry the upload's ``sensor_id`` and ``received_at``.
    """
    day = Window.partitionBy("sensor_id", "day").orderBy("received_at")
    gap = (F.unix_micros("received_at") - F.lag(F.unix_micros("received_at")).over(day)) / 1e6
    status = F.col("status")
    return (receipts.withColumn("day", utc_day("received_at")).withColumn("_gap", gap).groupBy("sensor_id", "day")
            .agg(F.count(F.lit(1)).alias("uploads"), F.count_if(status == "error").alias("failed"),
                 F.count_if(status == "partial").alias("partial"),
                 F.count_if((status == "success") & (F.col("count") == 0)).alias("idle"),
                 F.sum("count").alias("stored"), F.max("_gap").alias("longest_gap")))
