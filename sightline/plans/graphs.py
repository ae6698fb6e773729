"""Device graph jobs: range listings, top devices and per-device series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import filters, series
from sightline.plans import defaults as d
from sightline.session import use_utc
from sightline.sources.tables import read_table


def _sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "sightings")


def sightings_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sightings of the report range, newest first."""
    return filters.sightings_in_range(_sightings(spark, tables_dir), d.REPORT_START, d.REPORT_END)


def weak_device_sightings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of devices never stronger than -50 dBm within the report range."""
    rows = filters.rows_in_range(_sightings(spark, tables_dir), d.REPORT_START, d.REPORT_END)
    return series.weak_device_sightings(rows, ceiling=-50)


def top_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two devices with the strongest peak in the report range."""
    return series.top_devices(_sightings(spark, tables_dir), d.REPORT_START, d.REPORT_END, k=2)


def top_device_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of the top two devices, oldest first."""
    return series.top_device_series(_sightings(spark, tables_dir), d.REPORT_START, d.REPORT_END, k=2)


def shared_time_axis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clock-time axis for the top devices' series."""
    return series.shared_time_axis(top_device_series_job(spark, tables_dir))


def device_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the requested devices on the graph day."""
    return series.device_series(_sightings(spark, tables_dir), d.GRAPH_DEVICES, d.GRAPH_START, d.GRAPH_END)


def recent_device_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-first series of the graph day, weak devices only."""
    return series.recent_device_series(_sightings(spark, tables_dir), d.GRAPH_START, d.GRAPH_END,
                                       devices=(), only_weak=True, ceiling=-50)


def time_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last time shown in the device graph."""
    return series.time_extent(_sightings(spark, tables_dir), d.GRAPH_START, d.GRAPH_END, only_weak=True, ceiling=-50)
