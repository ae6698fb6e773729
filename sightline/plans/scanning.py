"""Scan jobs: snapshots, ranking, summaries, presence sessions, thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import scans
from sightline.session import use_utc
from sightline.sources.tables import read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return scans.scan_snapshots(read_table(spark, tables_dir, "sightings"), width_seconds=5)


def scan_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings collapsed to one first reading per sensor, scan and device."""
    return _snapshots(spark, tables_dir)


def rank_scan_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing devices of each scan ranked strongest first, with distance."""
    return scans.rank_scan_devices(_snapshots(spark, tables_dir), threshold=-80, ref_rssi=-60, exponent=2)


def scan_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seen and passing device counts per scan."""
    return scans.scan_summary(_snapshots(spark, tables_dir), threshold=-80)


def presence_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy sessions per sensor (threshold -80 dBm, hold 5 s)."""
    use_utc(spark)
    return scans.presence_sessions(read_table(spark, tables_dir, "sightings"), threshold=-80, hold_seconds=5)


def apply_threshold_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan rows passing the threshold their sensor had at scan end."""
    return scans.apply_threshold_changes(_snapshots(spark, tables_dir),
                                         read_table(spark, tables_dir, "threshold_changes"),
                                         width_seconds=5, default=-80)
