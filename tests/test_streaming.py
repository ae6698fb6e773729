"""Streaming operators on a small replayed stream equal their batch forms."""

import datetime as dt

import pytest
from fixtures import ten_sightings
from helpers import assert_same_rows
from pyspark.sql import functions as F

from sightline import schema
from sightline.functions.time import resolve_range
from sightline.operators import filters, reports, scans
from sightline.session import new_output_path
from sightline.streaming import jobs
from sightline.streaming import reports as live
from sightline.streaming.sources import file_stream


def replay(spark, build, name):
    """Feed the ten sightings, then a far-later row that moves the watermark past them."""
    root = new_output_path(spark, f"test_stream_{name}")
    ten = ten_sightings(spark)
    ten.coalesce(1).write.parquet(f"{root}/feed")
    late = [(99, "", "late", 0, dt.datetime(2025, 4, 23, tzinfo=dt.timezone.utc), "", 0.0, "", "", "", "s1")]
    spark.createDataFrame(late, schema.SIGHTINGS).coalesce(1).write.mode("append").parquet(f"{root}/feed")
    jobs.start_append(build(file_stream(spark, f"{root}/feed", "sightings", 1)), f"{root}/sink",
                      f"{root}/chk", available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/sink"), ten


def test_stream_interval_stats(spark):
    got, ten = replay(spark, live.interval_stats_stream, "interval")
    assert_same_rows(got, reports.interval_stats(ten))


def test_stream_presence_sessions(spark):
    got, ten = replay(spark, lambda s: live.presence_sessions_stream(s, threshold=-45), "sessions")
    assert_same_rows(got, scans.presence_sessions(ten, threshold=-45))


def test_stream_active_seconds(spark):
    got, ten = replay(spark, live.active_seconds_stream, "active")
    assert_same_rows(got, reports.active_seconds(ten))


def test_stream_scan_reports(spark):
    got, ten = replay(spark, live.scan_reports_stream, "scans")
    rows = {r["scan_ts"]: (r["seen"], [tuple(p) for p in r["passing"]]) for r in got.collect()}
    first = rows[dt.datetime(2025, 4, 21, 10, 0, 0)]
    assert first == (2, [(1, "a", -29), (2, "b", -30)])
    assert len(rows) == scans.scan_summary(scans.scan_snapshots(ten)).count()


def test_stream_scan_snapshots(spark):
    """The same first readings as in batch, from one state entry per scan; one device key is missing."""
    root = new_output_path(spark, "test_stream_snapshots")
    ten = ten_sightings(spark).withColumn("mac_hash", F.nullif("mac_hash", F.lit("b")))
    ten.coalesce(1).write.parquet(f"{root}/feed")
    query = jobs.start_append(live.scan_snapshots_stream(file_stream(spark, f"{root}/feed", "sightings")), f"{root}/sink",
                              f"{root}/chk", available_now=True)
    query.awaitTermination()
    expected = scans.scan_snapshots(ten)
    entries = sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress)
    assert entries == scans.scan_summary(expected).count() < expected.count()
    late = [(99, "", "late", 0, dt.datetime(2025, 4, 23, tzinfo=dt.timezone.utc), "", 0.0, "", "", "", "s1")]
    spark.createDataFrame(late, schema.SIGHTINGS).coalesce(1).write.mode("append").parquet(f"{root}/feed")
    jobs.start_append(live.scan_snapshots_stream(file_stream(spark, f"{root}/feed", "sightings")), f"{root}/sink",
                      f"{root}/chk", available_now=True).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{root}/sink"), expected)


def test_tasks_read_little_of_a_stream(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        path = new_output_path(spark, "test_small_parts")
        ten_sightings(spark).write.parquet(path)
        file_stream(spark, path, "sightings")
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("name", ["interval_stats", "near_minute_summary", "presence_sessions"])
def test_quiet_period_closes_groups(spark, name):
    """Only rows that the report leaves out follow the first row, which is still reported."""
    root = new_output_path(spark, f"test_quiet_{name}")
    at = dt.datetime(2025, 4, 21, 10, tzinfo=dt.timezone.utc)
    row = lambda i, hours, rssi, env: (i, "", "a", rssi, at + dt.timedelta(hours=hours), "n", 0.0, "", "", env, "s1")
    build = getattr(live, f"{name}_stream")
    for i, rows in enumerate([[row(1, 0, -20, "Open")], [row(2, 1, -100, None)], [row(3, 2, -100, None)]]):
        spark.createDataFrame(rows, schema.SIGHTINGS).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        jobs.start_append(build(file_stream(spark, f"{root}/feed", "sightings")), f"{root}/sink", f"{root}/chk",
                          available_now=True).awaitTermination()
    assert [r["count"] for r in spark.read.parquet(f"{root}/sink").collect()] == [1]


def test_batch_cut_short_is_completed(spark):
    """Part of a batch's rows is there without a finish mark; writing the batch again adds the others."""
    path = new_output_path(spark, "test_cut_short")
    rows = spark.createDataFrame([("s1", 1), (None, 1), (None, 2)], "sensor string, n int")
    rows.where("n = 1").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    for _ in range(2):
        jobs.append_missing(rows, path, ["sensor", "n"])
        assert_same_rows(spark.read.parquet(path), rows)


def test_range_bounds_parse_and_default():
    start, end = resolve_range(None, "2025-04-21T10:00:00", now="2025-04-21T12:00:00Z")
    assert start == dt.datetime(2025, 4, 21, 11, 0, tzinfo=dt.timezone.utc)
    assert end == dt.datetime(2025, 4, 21, 10, 0, tzinfo=dt.timezone.utc)
    with pytest.raises(ValueError):
        resolve_range("yesterday", None)


def test_range_with_text_bounds(spark):
    got = filters.sightings_in_range(ten_sightings(spark), "2025-04-21 10:00:05", "2025-04-21T10:01:00+00:00")
    assert got.count() == 4
    assert got.where(F.col("ts") > F.lit("2025-04-21 10:01:00").cast("timestamp")).count() == 0


def test_silent_sensors(spark):
    """Made-up uploads that arrive in three batches, one of them late enough to look like a silence at first."""
    root = new_output_path(spark, "test_silent")
    at = lambda minutes: dt.datetime(2025, 4, 21, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    upload = lambda i, sensor, minutes: (i, sensor, at(minutes), "no document")
    batches = [[upload(1, "a", 0), upload(2, "b", 0), upload(3, "a", 10), upload(3, "a", 10), upload(4, "b", 10.001)],
               [upload(5, "a", 28)], [upload(6, "a", 19), upload(7, "c", 200)]]
    for batch in batches:
        spark.createDataFrame(batch, schema.UPLOADS).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        jobs.start_append(live.silent_sensors_stream(file_stream(spark, f"{root}/feed", "uploads")), f"{root}/sink",
                          f"{root}/chk", available_now=True).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{root}/sink"), [
        (s, at(m), at(m + 10)) for s, m in (("a", 28), ("b", 0), ("b", 10.001))])
