"""Scan payload documents against a plain-Python computation of the same documents."""

import hashlib
import json
import math

from pyspark.sql import functions as F

from sightline.plans import ingestion, reports
from sightline.sources.tables import read_table


def expected_documents(rows, salt="k7-fleet-salt"):
    scans = {}
    for r in set(rows):
        (rid, mac, rssi, ts_us, name, uuid, maker) = r
        scans.setdefault(ts_us - ts_us % 5_000_000, []).append(r)
    out = {}
    for key, members in scans.items():
        passing = sorted((m for m in members if m[2] >= -150), key=lambda m: (-m[2], m[0]))
        devices = [{"mac": "", "mac_hash": hashlib.sha256((m[1] + salt).encode()).hexdigest(), "rssi": m[2],
                    "name": m[4], "distance": 10 ** ((-140 - m[2]) / 20), "service_uuid": m[5],
                    "manufacturer_data": ""} for m in passing]
        out[key] = (len(passing), devices)
    return out


def test_encode_scan_payloads_brute_force(spark, sf001):
    old = read_table(spark, sf001, "sightings_v1")
    rows = [tuple(r) for r in old.select("id", "mac", "rssi", F.unix_micros("timestamp"), "name", "service_uuid",
                                          "manufacturer_data").collect()]
    expected = expected_documents(rows)
    got = ingestion.encode_scan_payloads_job(spark, sf001).select(F.unix_micros("scan_ts").alias("k"),
                                                                  "n_devices", "body").collect()
    assert len(got) == len(expected)
    for r in got:
        n, devices = expected[r["k"]]
        body = json.loads(r["body"])
        assert r["n_devices"] == n and list(body) == ["devices"]
        assert len(body["devices"]) == len(devices)
        for a, b in zip(body["devices"], devices):
            assert list(a) == list(b)
            assert math.isclose(a.pop("distance"), b.pop("distance"), rel_tol=1e-6)
            assert a == b


def test_pivot_matches_long_table(spark, sf001):
    wide = reports.minute_presence_pivot_job(spark, sf001)
    long = {(r["local_minute"], r["name"]): (r["seconds"], r["active_seconds"])
            for r in reports.minute_presence_table_job(spark, sf001).collect()}
    # Pivot columns follow the sorted names; a case-only twin carries a suffix.
    names = sorted({n for _, n in long})
    assert len(wide.columns) == len(names) + 2
    rebuilt = {}
    for r in wide.collect():
        for i, n in enumerate(names):
            rebuilt[(r[0], n)] = (r[i + 1], r[-1])
    assert rebuilt == long
