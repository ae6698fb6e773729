"""Golden cases on the ten hand-made sightings."""

import datetime as dt

import pytest
from fixtures import t, ten_sightings
from pyspark.sql import functions as F

from sightline import schema
from sightline.operators import enrich, filters, reports, scans, series
from sightline.operators.motion import motion_features

WHOLE = (t(0, 0, 0), t(23, 59, 59, day=22))


def ids(df):
    return [r["id"] for r in df.collect()]


def test_range_is_inclusive_and_newest_first(spark):
    df = ten_sightings(spark)
    got = filters.sightings_in_range(df.withColumn("mac_hash", F.col("id").cast("string")),
                                     t(10, 0, 5), t(10, 1, 0))
    assert [r["mac_hash"] for r in got.collect()] == ["7", "6", "5", "4"]


def test_name_terms_are_anded_and_case_blind(spark):
    got = filters.filter_by_name(ten_sightings(spark), ["apple", "WATCH", ""]).orderBy("id")
    assert ids(got) == [1, 2, 3, 4, 7]


def test_interval_stats_drops_null_environment(spark):
    got = reports.interval_stats(ten_sightings(spark)).collect()
    assert len(got) == 6
    first = got[0]
    assert (first["name"], first["environment"], first["avg_rssi"], first["min_rssi"], first["max_rssi"],
            first["count"]) == ("Apple Watch", "Open", -28.0, -30, -25, 3)
    assert {r["name"] for r in got} == {"Apple Watch", "Others", "Speaker"}


def test_signal_bands_search_before_normalizing(spark):
    df = ten_sightings(spark)
    assert reports.signal_bands(df, *WHOLE).count() == 8
    assert reports.signal_bands(df, *WHOLE, terms=["Others"]).count() == 0


def test_near_minute_summary_keeps_null_environment(spark):
    got = [tuple(r) for r in reports.near_minute_summary(ten_sightings(spark)).collect()]
    minute = dt.datetime(2025, 4, 21, 10, 0)
    assert sorted(got, key=lambda r: r[1]) == [(minute, "a", "Apple Watch", "Open", 2, -25),
                                                (minute, "d", "apple tag", None, 1, -20)]


def test_near_devices_is_strict(spark):
    assert [r[0] for r in reports.near_devices(ten_sightings(spark)).collect()] == ["a", "d"]


def test_available_days(spark):
    assert [r[0] for r in reports.available_days(ten_sightings(spark)).collect()] == [
        dt.date(2025, 4, 21), dt.date(2025, 4, 22)]


def test_minute_presence_table_and_pivot(spark):
    df = ten_sightings(spark)
    cells = {(r["local_minute"].strftime("%H:%M"), r["name"]): (r["seconds"], r["active_seconds"])
             for r in reports.minute_presence_table(df).collect()}
    assert cells == {("12:00", "Apple Watch"): (3, 4), ("12:00", "apple tag"): (1, 4),
                     ("12:01", "Apple Watch"): (1, 1), ("12:01", "apple tag"): (0, 1)}
    wide = reports.minute_presence_pivot(df).collect()
    assert [tuple(r)[1:] for r in wide] == [(3, 1, 4), (1, 0, 1)]
    assert reports.minute_presence_pivot(df).columns == [
        "local_minute", "Apple Watch", "apple tag", reports.ACTIVE_SECONDS_HEADER]


def test_pivot_keeps_names_differing_in_case_apart(spark):
    df = ten_sightings(spark).withColumn("name", F.when(F.col("id") == 7, "apple watch").otherwise(F.col("name")))
    cols = reports.minute_presence_pivot(df).columns
    assert "Apple Watch" in cols and "apple watch#2" in cols


def test_environment_rules_last_wins(spark):
    rules = spark.createDataFrame([
        (1, t(0, 0, 0), t(23, 59, 59), "Day"),
        (2, t(10, 0, 5), t(10, 1, 0), "Peak"),
        (3, t(12, 0, 0), t(11, 0, 0), "Inverted"),
    ], schema.ENVIRONMENT_RULES)
    got = {r["id"]: r["environment"] for r in enrich.backfill_environments(ten_sightings(spark), rules).collect()}
    assert got == {1: "Day", 2: "Day", 3: "Day", 4: "Peak", 5: "Peak", 6: "Peak", 7: "Peak", 8: "Day",
                   9: None, 10: "Crowded"}


def test_weak_devices(spark):
    df = ten_sightings(spark)
    got = series.weak_device_sightings(df.withColumn("name", F.col("id").cast("string")))
    assert sorted(int(r["name"]) for r in got.collect()) == [5, 8]


def test_top_devices_and_axis(spark):
    df = ten_sightings(spark)
    assert [tuple(r) for r in series.top_devices(df, *WHOLE).collect()] == [("d", -20), ("a", -25)]
    axis = [r[0] for r in series.shared_time_axis(series.top_device_series(df, *WHOLE)).collect()]
    assert axis == ["10:00:00", "10:00:04", "10:00:05", "10:00:06", "10:01:00"]


def test_scan_snapshots_keep_first_reading(spark):
    got = sorted(r["id"] for r in scans.scan_snapshots(ten_sightings(spark)).collect())
    assert got == [1, 2, 4, 5, 6, 7, 8, 9, 10]


def test_presence_sessions_hold(spark):
    got = sorted((r["start_ts"], r["end_ts"], r["count"])
                 for r in scans.presence_sessions(ten_sightings(spark), threshold=-45).collect())
    d = dt.datetime
    assert got == [(d(2025, 4, 21, 10, 0, 0, 100000), d(2025, 4, 21, 10, 0, 11), 5),
                   (d(2025, 4, 21, 10, 1, 0), d(2025, 4, 21, 10, 1, 5), 1)]


def test_presence_sessions_stitch_across_hours(spark):
    # Made-up readings 4 s apart crossing an hour boundary: one session.
    base = dt.datetime(2025, 4, 21, 10, 59, 52, tzinfo=dt.timezone.utc)
    rows = [(i, "", "x", -40, base + dt.timedelta(seconds=4 * i), "", 0.0, "", "", "", "s1") for i in range(6)]
    df = spark.createDataFrame(rows, schema.SIGHTINGS)
    got = scans.presence_sessions(df, grain_seconds=10).collect()
    assert len(got) == 1 and got[0]["count"] == 6


def test_motion_features_single_device(spark):
    got = motion_features(ten_sightings(spark)).collect()
    assert len(got) == 1
    r = got[0]
    assert r["mac_hash"] == "a" and r["rssi_range"] == 20
    assert abs(r["slope"] + 6.4) < 1e-12 and abs(r["variance"] - 68) < 1e-12
    assert abs(r["std_dev"] - 8.246211251235321) < 1e-12


def test_recent_series_follow_request_order(spark):
    got = series.recent_device_series(ten_sightings(spark), *WHOLE, devices=["c", "a", "zz"]).collect()
    assert [r["mac_hash"] for r in got] == ["c", "a"]
    assert [p["rssi"] for p in got[1]["points"]] == [-45, -41, -25, -29]


def test_device_series_needs_both_bounds(spark):
    with pytest.raises(ValueError):
        series.device_series(ten_sightings(spark), ["a"], None, WHOLE[1])
