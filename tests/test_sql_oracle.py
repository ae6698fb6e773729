"""Each deterministic job against its SQL oracle (the .sql file beside its code), run by DuckDB on the same tables."""

import os

import pytest
from helpers import assert_same_rows, duck, rows_of

from sightline.operators import reports as ops_reports
from sightline.operators import scans as ops_scans
from sightline.plans import enrichment, graphs, ingestion, motion, reports, scanning
from sightline.sources.tables import read_table

LIB = os.path.join(os.path.dirname(__file__), "..", "sightline")

JOBS = {
    "interval_stats": reports.interval_stats_job,
    "signal_bands": reports.signal_bands_job,
    "band_series": reports.band_series_job,
    "near_minute_summary": reports.near_minute_summary_job,
    "near_devices": reports.near_devices_job,
    "available_days": reports.available_days_job,
    "presence_seconds": reports.presence_seconds_job,
    "active_seconds": reports.active_seconds_job,
    "minute_presence_table": reports.minute_presence_table_job,
    "sightings_in_range": graphs.sightings_in_range_job,
    "weak_device_sightings": graphs.weak_device_sightings_job,
    "top_devices": graphs.top_devices_job,
    "top_device_series": graphs.top_device_series_job,
    "shared_time_axis": graphs.shared_time_axis_job,
    "device_series": graphs.device_series_job,
    "recent_device_series": graphs.recent_device_series_job,
    "time_extent": graphs.time_extent_job,
    "scan_snapshots": scanning.scan_snapshots_job,
    "rank_scan_devices": scanning.rank_scan_devices_job,
    "scan_summary": scanning.scan_summary_job,
    "presence_sessions": scanning.presence_sessions_job,
    "apply_threshold_changes": scanning.apply_threshold_changes_job,
    "backfill_mac_hashes": enrichment.backfill_mac_hashes_job,
    "backfill_device_names": enrichment.backfill_device_names_job,
    "backfill_environments": enrichment.backfill_environments_job,
    "recalibrate_distances": enrichment.recalibrate_distances_job,
    "load_vendor_registry": enrichment.load_vendor_registry_job,
    "attach_vendor": enrichment.attach_vendor_job,
    "enrich_sightings": enrichment.enrich_sightings_job,
    "motion_features": motion.motion_features_job,
    "attach_motion_labels": motion.attach_motion_labels_job,
    "upgrade_sightings": ingestion.upgrade_sightings_job,
    "merge_legacy_sightings": ingestion.merge_legacy_sightings_job,
    "ingest_uploads": ingestion.ingest_uploads_job,
    "upload_receipts": ingestion.upload_receipts_job,
}

ORDERED = {"interval_stats", "signal_bands", "near_devices", "available_days", "top_devices",
           "shared_time_axis", "minute_presence_table"}


def oracle_sql(name):
    for sub in ("operators", "sources"):
        path = os.path.join(LIB, sub, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as f:
                return f.read()
    raise FileNotFoundError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    got = JOBS[name](spark, tables)
    expected = duck(tables, oracle_sql(name))
    assert got.columns == list(expected.columns)
    assert_same_rows(got, expected, ordered=name in ORDERED)


def test_sorted_reports_are_sorted(spark, sf001):
    rows = [(r["minute"], r["mac_hash"]) for r in reports.near_minute_summary_job(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0].timestamp(), r[1]))
    rows = [r["ts"] for r in graphs.sightings_in_range_job(spark, sf001).collect()]
    assert rows == sorted(rows, reverse=True)


@pytest.mark.parametrize("name", ["device_series", "recent_device_series", "time_extent"])
def test_graph_day_jobs_at_larger_scale(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.1")
    got = JOBS[name](spark, tables)
    expected = duck(tables, oracle_sql(name))
    assert len(expected) > 0
    assert_same_rows(got, expected)


ZONE_FREE = {
    "active_seconds": lambda df: ops_reports.active_seconds(df),
    "available_days": lambda df: ops_reports.available_days(df),
    "presence_sessions": lambda df: ops_scans.presence_sessions(df),
    "interval_stats": lambda df: ops_reports.interval_stats(df),
}


@pytest.mark.parametrize("name", sorted(ZONE_FREE))
def test_operators_do_not_depend_on_time_zone(spark, sf001, name):
    # An offset that is not a whole hour shows any zone-dependent bucketing.
    expected = duck(sf001, oracle_sql(name), time_zone="Asia/Kathmandu")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        got = rows_of(ZONE_FREE[name](read_table(spark, sf001, "sightings")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, expected)
