"""Legacy dumps in the first table layout, and merging them into history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schema
from sightline.functions.time import utc_day
from sightline.sources.tables import read_existing, read_sightings, write_sightings


def upgrade_sightings(old: DataFrame, cluster_by_day: bool = False) -> DataFrame:
    """Bring first-layout rows to the current layout.

    A dump may repeat whole rows; each id is kept once. Later layouts added
    ``distance`` (0), ``environment`` (NULL) and ``mac_hash`` (''); the
    sensor is unknown. Nothing is trimmed, re-cased or filtered.

    Repeated rows are whole copies, so they share a day. With
    ``cluster_by_day`` the dump is range-partitioned by (day, id) and
    deduplicated on that pair in the same shuffle, so a following write by
    day produces few files per day partition.
    """
    if cluster_by_day:
        distinct = (old.withColumn("_day", utc_day("timestamp"))
                    .repartitionByRange("_day", "id").dropDuplicates(["_day", "id"]))
    else:
        distinct = old.dropDuplicates(["id"])
    return (distinct
            .select("id", "mac", F.lit("").alias("mac_hash"), "rssi", F.col("timestamp").alias("ts"), "name",
                    F.lit(0.0).alias("distance"), "service_uuid", "manufacturer_data",
                    F.lit(None).cast("string").alias("environment"),
                    F.lit(None).cast("string").alias("sensor_id")))


def merge_legacy(spark: SparkSession, target_path: str, legacy: DataFrame, staging_path: str) -> None:
    """Upsert upgraded legacy rows by id into the sightings table at ``target_path``.

    Rows whose id is already stored are skipped (the stored row wins), so a
    rerun with the same dump adds nothing. Only the target's ids inside the
    dump's id range are compared; Parquet statistics skip the other row
    groups. New rows are staged first, so the target is never read and
    written by the same job, and each task holds few days, so a day gets few
    files.
    """
    legacy = legacy.select(*schema.SIGHTING_COLUMNS)
    bounds = legacy.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds["lo"] is None:
        return
    stored = read_existing(spark, target_path)
    if stored is not None:
        stored = stored.select("id").where(F.col("id").between(bounds["lo"], bounds["hi"]))
        legacy = legacy.join(stored.hint("merge"), "id", "left_anti")  # not broadcast, however small the files
    write_sightings(legacy.repartitionByRange(utc_day("ts"), "id"), staging_path)
    write_sightings(read_sightings(spark, staging_path), target_path, mode="append")
