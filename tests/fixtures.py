"""Small hand-made tables for golden cases. Every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sightline import schema

UTC = dt.timezone.utc


def t(h, m, s, ms=0, day=21):
    return dt.datetime(2025, 4, day, h, m, s, ms * 1000, tzinfo=UTC)


# (id, ts, mac_hash, rssi, name, environment); one sensor.
TEN = [
    (1, t(10, 0, 0, 100), "a", -29, "Apple Watch", "Open"),
    (2, t(10, 0, 0, 900), "b", -30, "Apple Watch", "Open"),
    (3, t(10, 0, 4, 999), "a", -25, "Apple Watch", "Open"),
    (4, t(10, 0, 5), "a", -41, "Apple Watch", "Open"),
    (5, t(10, 0, 5, 500), "c", -50, "", ""),
    (6, t(10, 0, 6), "d", -20, "apple tag", None),
    (7, t(10, 1, 0), "a", -45, "Apple Watch", "Open"),
    (8, t(10, 2, 0), "c", -70, "", ""),
    (9, t(23, 59, 59, 500), "e", -49, "Speaker", None),
    (10, t(0, 0, 0, day=22), "e", -80, "Speaker", "Crowded"),
]


def ten_sightings(spark: SparkSession) -> DataFrame:
    rows = [(i, f"02:00:00:00:00:{i:02d}", h, r, ts, n, 0.0, "", "", env, "s1") for i, ts, h, r, n, env in TEN]
    return spark.createDataFrame(rows, schema.SIGHTINGS)
