"""Enrichment jobs: backfills written to new tables, and lookups.

Backfills never write over the table they read; each run writes a new
table under the session's shared folder, partitioned by UTC day, and
returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import enrich
from sightline.plans import defaults as d
from sightline.session import new_output_path, use_utc
from sightline.sources.registry import load_vendor_registry
from sightline.sources.tables import read_sightings, read_table, write_sightings


def _write_new(spark: SparkSession, df: DataFrame, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    path = new_output_path(spark, name)
    write_sightings(df, path, extra_columns=extra)
    return read_sightings(spark, path, extra)


def backfill_mac_hashes_job(spark: SparkSession, tables_dir: str, salt: str = d.FLEET_SALT) -> DataFrame:
    """Salted device keys for rows that still carry a raw address."""
    use_utc(spark)
    df = enrich.backfill_mac_hashes(read_table(spark, tables_dir, "sightings"), salt)
    return _write_new(spark, df, "backfill_mac_hashes")


def backfill_device_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names from the address-to-name dictionary."""
    use_utc(spark)
    df = enrich.backfill_device_names(read_table(spark, tables_dir, "sightings"),
                                      read_table(spark, tables_dir, "device_names"))
    return _write_new(spark, df, "backfill_device_names")


def backfill_environments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Environments from the time-range rules."""
    use_utc(spark)
    df = enrich.backfill_environments(read_table(spark, tables_dir, "sightings"),
                                      read_table(spark, tables_dir, "environment_rules"))
    return _write_new(spark, df, "backfill_environments")


def recalibrate_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances recomputed with the model calibrated at -60 dBm for 1 m."""
    use_utc(spark)
    return enrich.recalibrate_distances(read_table(spark, tables_dir, "sightings")).select("id", "distance")


def load_vendor_registry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix-to-vendor dictionary parsed from registry lines."""
    return load_vendor_registry(read_table(spark, tables_dir, "registry_lines"))


def attach_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor of each sighting's device."""
    use_utc(spark)
    registry = load_vendor_registry(read_table(spark, tables_dir, "registry_lines"))
    return enrich.attach_vendor(read_table(spark, tables_dir, "sightings"), registry).select("id", "vendor")


def enrich_sightings_job(spark: SparkSession, tables_dir: str, salt: str = d.FLEET_SALT) -> DataFrame:
    """Hash, name, environment, distance and vendor in one pass, written by day."""
    use_utc(spark)
    df = enrich.enrich_sightings(
        read_table(spark, tables_dir, "sightings"), read_table(spark, tables_dir, "device_names"),
        read_table(spark, tables_dir, "environment_rules"),
        load_vendor_registry(read_table(spark, tables_dir, "registry_lines")), salt)
    return _write_new(spark, df, "enrich_sightings", ("vendor",))
