"""Visitor jobs: linked addresses, companion devices, routes and counts from sensors along walkways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import shifts, visitors
from sightline.session import use_utc
from sightline.sources.tables import read_table, write_and_read


def _sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "gate_sightings")


def linked_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which device key continues one that just fell silent."""
    return visitors.linked_addresses(_sightings(spark, tables_dir))


def companion_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which devices travel together."""
    return visitors.companion_devices(_sightings(spark, tables_dir))


def sensor_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common routes past the sensors, and how many carriers take them."""
    df = _sightings(spark, tables_dir)
    return visitors.sensor_paths(df, write_and_read(visitors.linked_addresses(df), "linked_addresses"))


def visitor_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per sensor and hour; the visitor of each device is written as a table of its own."""
    df = _sightings(spark, tables_dir)
    links = write_and_read(visitors.linked_addresses(df), "linked_addresses")
    owners = write_and_read(visitors.visitors(links, visitors.companion_devices(df)), "visitors")
    return visitors.visitor_counts(df, owners)


def signal_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a received level changed for good, and whether the device or the sensor did."""
    return shifts.signal_shifts(_sightings(spark, tables_dir))
