"""Randomized checks of the split-and-stitch algorithms against plain Python."""

import datetime as dt
import random

import numpy as np
import pytest

from sightline import schema
from sightline.operators import motion, scans

BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def random_rows(seed, n=400):
    # Made-up sightings: two sensors and a NULL sensor, bursts with gaps around the hold time.
    rng = random.Random(seed)
    rows, t = [], 0.0
    for i in range(n):
        t += rng.choice([0.0, 0.5, 1.0, 4.999, 5.0, 5.001, 7.0, 61.0])
        sensor = rng.choice(["s1", "s2", None])
        rssi = rng.randint(-100, -20)
        ts = BASE + dt.timedelta(microseconds=int(t * 1_000_000))
        rows.append((i, "", rng.choice(["a", "b", "c"]), rssi, ts, "", 0.0, "", "", "", sensor))
    return rows


def brute_sessions(rows, threshold=-80, hold=5.0):
    out = []
    for sensor in {r[10] for r in rows}:
        times = sorted(r[4] for r in rows if r[10] == sensor and r[3] >= threshold)
        start = prev = None
        count = 0
        for ts in times:
            if prev is not None and (ts - prev).total_seconds() > hold:
                out.append((sensor, start, prev + dt.timedelta(seconds=hold), count))
                start, count = None, 0
            if start is None:
                start = ts
            prev, count = ts, count + 1
        if start is not None:
            out.append((sensor, start, prev + dt.timedelta(seconds=hold), count))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("grain", [1, 7, 60, 3600])
def test_sessions_any_grain(spark, seed, grain):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, schema.SIGHTINGS)
    got = sorted(((r["sensor_id"], r["start_ts"].replace(tzinfo=dt.timezone.utc),
                   r["end_ts"].replace(tzinfo=dt.timezone.utc), r["count"])
                  for r in scans.presence_sessions(df, grain_seconds=grain).collect()), key=repr)
    assert got == brute_sessions(rows)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("chunk", [1, 13, 60])
def test_motion_slope_any_chunk(spark, seed, chunk):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, schema.SIGHTINGS)
    got = {r["mac_hash"]: r for r in motion.motion_features(df, chunk_seconds=chunk).collect()}
    for key in {r[2] for r in rows}:
        mine = sorted((int(r[4].timestamp()), r[0], r[3]) for r in rows if r[2] == key)
        y = np.array([m[2] for m in mine], dtype=float)
        slope = np.polyfit(np.arange(len(y), dtype=float), y, 1)[0]
        assert np.isclose(got[key]["slope"], slope, rtol=1e-9, atol=1e-9)
        assert np.isclose(got[key]["variance"], np.var(y), rtol=1e-9, atol=1e-9)
