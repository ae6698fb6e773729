"""Reports over the whole history, on small rows made up for the tests and against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from helpers import assert_same_rows

from sightline.operators import history
from sightline.plans import history as jobs
from sightline.plans.ingestion import ingest_uploads_job, merge_legacy_sightings_job, upload_receipts_job
from sightline.sources.tables import read_table

COLUMNS = "mac_hash string, ts timestamp, rssi int, name string, environment string, sensor_id string, vendor string"


def seen(spark, *rows):
    start = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)  # a Monday
    return spark.createDataFrame([(m, start + dt.timedelta(days=d), *rest) for m, d, *rest in rows], COLUMNS)


@pytest.fixture(scope="module")
def built(spark, data_root):
    return [jobs.build_history_job(spark, f"{data_root}/odd").cache()]


def test_inventory_line(spark):
    rows = seen(spark, ("a", 0, -50, "b", None, None, "Unbekannt"), ("a", 1, -40, "a", None, "s1", "Acme"),
                ("a", 1, -60, "", None, "s2", "Unbekannt"), ("", 9, -70, None, None, "s1", "Unbekannt"))
    got = {r["mac_hash"]: tuple(r)[3:] for r in history.device_inventory(rows).collect()}
    assert got == {"a": (3, 2, 2, -40, "a", "Acme"), "": (1, 1, 1, -70, "Others", "Unbekannt")}


def test_sightings_are_not_sorted_for_the_inventory(spark):
    rows = seen(spark, ("a", 0, -50, "b", None, None, "Acme"))
    nearest = None
    for line in history.device_inventory(rows)._jdf.queryExecution().executedPlan().toString().splitlines():
        if "Aggregate(" in line:
            nearest = line
        if "Scan" in line:
            assert " HashAggregate(" in nearest


def test_retention_by_week(spark):
    rows = seen(spark, *[(m, d, -50, "", None, "s", "") for m, d in [("a", 0), ("a", 6), ("b", 6), ("a", 14), ("c", 7)]])
    week = lambda n: dt.date(2025, 1, 6) + dt.timedelta(weeks=n)
    assert sorted(map(tuple, history.device_retention(rows).collect())) == [
        (week(0), week(0), 2, 1.0), (week(0), week(2), 1, 0.5), (week(1), week(1), 1, 1.0)]


def test_environment_shift_weighs_devices_equally(spark):
    rows = seen(spark, *[(m, 0, r, "", e, "s", "") for m, r, e in [
        ("a", -40, "x"), ("a", -50, "x"), ("a", -60, "y"), ("b", -70, "x"), ("b", -70, "y"), ("b", -10, None), ("c", -1, "z")]])
    assert_same_rows(history.environment_comparison(rows), [("x", "y", 2, 7.5)])


def test_history_holds_every_row_once(spark, data_root, built):
    tables = f"{data_root}/odd"
    sizes = {r["source"]: r["count"] for r in built[0].groupBy("source").count().collect()}
    stored = read_table(spark, tables, "sightings").count()
    assert sizes == {"stored": stored, "legacy": merge_legacy_sightings_job(spark, tables).count() - stored,
                     "upload": ingest_uploads_job(spark, tables).count()}


def test_inventory_against_python(built):
    rows, devices = built[0].collect(), defaultdict(list)
    for r in rows:
        devices[r["mac_hash"]].append(r)
    expected = []
    for key, own in devices.items():
        names = Counter(r["name"] for r in own if r["name"])
        vendors = {r["vendor"] for r in own} - {"Unbekannt"}
        expected.append((key, min(r["ts"] for r in own), max(r["ts"] for r in own), len(own),
                         len({r["ts"].date() for r in own}), len({r["sensor_id"] for r in own} - {None}),
                         max(r["rssi"] for r in own),
                         min(names, key=lambda n: (-names[n], n.encode())) if names else "Others",
                         max(vendors) if vendors else "Unbekannt"))
    assert_same_rows(history.device_inventory(built[0]), expected)


def test_vendor_counts_add_up(spark, data_root):
    tables = f"{data_root}/odd"
    counts = {r["vendor"]: r for r in jobs.vendor_counts_job(spark, tables).collect()}
    assert sum(r["sightings"] for r in counts.values()) == merge_legacy_sightings_job(spark, tables).count()
    assert len(counts) > 1 and "Unbekannt" in counts


def test_sensor_health_against_python(spark, data_root):
    tables = f"{data_root}/odd"
    receipts = {r["payload_id"]: r for r in upload_receipts_job(spark, tables).collect()}
    days = defaultdict(dict)
    for r in read_table(spark, tables, "uploads").collect():
        days[r["sensor_id"], r["received_at"].date()][r["payload_id"]] = r["received_at"]
    expected = []
    for (sensor, day), own in days.items():
        told, times = [receipts[p] for p in own], sorted(own.values())
        status = Counter(t["status"] for t in told)
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        expected.append((sensor, day, len(own), status["error"], status["partial"],
                         sum(t["status"] == "success" and t["count"] == 0 for t in told),
                         sum(t["count"] for t in told), max(gaps, default=None)))
    assert_same_rows(jobs.sensor_health_job(spark, tables), expected)


def expected_unique(rows):
    seen = defaultdict(lambda: defaultdict(set))
    for r in rows:
        for sensor in {None, r["sensor_id"]}:
            seen[sensor][r["ts"].date()].add(r["mac_hash"])
    within = lambda days, last, n: set().union(*[own for day, own in days.items() if 0 <= (last - day).days < n])
    return [(sensor, day, *[len(within(days, day, n)) for n in (1, 7, 28)]) for sensor, days in seen.items() for day in days]


def test_unique_devices(spark, built):
    rng = random.Random(3)
    rows = seen(spark, *[(f"d{rng.randrange(12)}", rng.randrange(0, 90), -50, "", None, rng.choice(["s1", "s2", "", None]), "")
                         for _ in range(150)])
    for table in (rows, rows.unionByName(rows), built[0], rows.limit(0)):
        assert_same_rows(history.unique_devices(table), expected_unique(table.collect()))


def test_reports_read_a_history_built_before(spark, data_root, tmp_path):
    tables, folder = f"{data_root}/odd", f"{tmp_path}/history"
    rows = jobs.build_history_job(spark, tables, history_dir=folder)
    for job, report in ((jobs.device_inventory_job, history.device_inventory), (jobs.device_retention_job, history.device_retention),
                        (jobs.environment_comparison_job, history.environment_comparison),
                        (jobs.unique_devices_job, history.unique_devices)):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
        assert_same_rows(job(spark, f"{tmp_path}/no tables are read", folder), report(rows))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
