"""Report jobs: read the stored tables from a folder and run one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import reports
from sightline.plans import defaults as d
from sightline.session import use_utc
from sightline.sources.tables import read_table


def _sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "sightings")


def interval_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: 5-second signal statistics per name and environment."""
    return reports.interval_stats(_sightings(spark, tables_dir))


def signal_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second signal bands of names matching the dashboard search."""
    return reports.signal_bands(_sightings(spark, tables_dir), d.REPORT_START, d.REPORT_END, d.SEARCH_TERMS)


def band_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal bands as Mean, Max and Min chart series per name."""
    return reports.band_series(reports.signal_bands(_sightings(spark, tables_dir), d.REPORT_START, d.REPORT_END,
                                                    d.SEARCH_TERMS, ordered=False))


def near_minute_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute count and peak of devices closer than -30 dBm."""
    return reports.near_minute_summary(_sightings(spark, tables_dir))


def near_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device ever seen closer than -30 dBm."""
    return reports.near_devices(_sightings(spark, tables_dir))


def available_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC days with data."""
    return reports.available_days(_sightings(spark, tables_dir))


def presence_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct seconds per minute of names matching the presence term."""
    return reports.presence_seconds(_sightings(spark, tables_dir), d.PRESENCE_TERM)


def active_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct seconds per minute with any sighting."""
    return reports.active_seconds(_sightings(spark, tables_dir))


def minute_presence_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the zero-filled minute-by-name presence table in local time."""
    return reports.minute_presence_table(_sightings(spark, tables_dir), d.PRESENCE_TERM, d.LOCAL_SHIFT_HOURS)


def minute_presence_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide minute-by-name presence table with active seconds."""
    return reports.minute_presence_pivot(_sightings(spark, tables_dir), d.PRESENCE_TERM, d.LOCAL_SHIFT_HOURS)
