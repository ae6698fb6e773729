"""Every report on an empty sightings table: no rows, the right columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline import schema
from sightline.operators import filters, motion, reports, scans, series

UTC = dt.timezone.utc
START, END = dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 12, 31, tzinfo=UTC)

EMPTY_REPORTS = {
    "interval_stats": (reports.interval_stats, ["bucket", "name", "environment", "avg_rssi", "min_rssi",
                                                "max_rssi", "count"]),
    "near_devices": (reports.near_devices, ["mac_hash"]),
    "available_days": (reports.available_days, ["day"]),
    "active_seconds": (reports.active_seconds, ["minute", "active_seconds"]),
    "presence_seconds": (reports.presence_seconds, ["minute", "name", "seconds"]),
    "minute_presence_table": (reports.minute_presence_table, ["local_minute", "name", "seconds", "active_seconds"]),
    "sightings_in_range": (lambda df: filters.sightings_in_range(df, START, END), ["mac_hash", "rssi", "name", "ts"]),
    "top_devices": (lambda df: series.top_devices(df, START, END), ["mac_hash", "max_rssi"]),
    "scan_summary": (lambda df: scans.scan_summary(scans.scan_snapshots(df)),
                     ["sensor_id", "scan_ts", "seen", "passing", "present"]),
    "presence_sessions": (scans.presence_sessions, ["sensor_id", "start_ts", "end_ts", "count"]),
    "motion_features": (motion.motion_features, ["mac_hash", "slope", "variance", "std_dev", "rssi_range"]),
}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], schema.SIGHTINGS)


@pytest.mark.parametrize("name", sorted(EMPTY_REPORTS))
def test_empty_reports(empty, name):
    fn, columns = EMPTY_REPORTS[name]
    out = fn(empty)
    assert out.columns == columns
    assert out.count() == 0


def test_empty_series_still_list_requested_devices(empty):
    got = {r["mac_hash"]: r["points"] for r in series.device_series(empty, ["x", "x", ""], START, END).collect()}
    assert got == {"x": [], "": []}
    extent = series.time_extent(empty, START, END).collect()
    assert [tuple(r) for r in extent] == [(None, None)]


def test_training_without_devices_is_an_error(spark, empty):
    features = motion.motion_features(empty).withColumn("label", F.lit("moving"))
    with pytest.raises(ValueError):
        motion.train_motion_model(features)
