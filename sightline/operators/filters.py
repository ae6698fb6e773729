"""Row filters and projections over sightings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.device import name_matches
from sightline.functions.time import epoch_seconds, in_range, resolve_range


def rows_in_range(df: DataFrame, start: dt.datetime | str | None, end: dt.datetime | str | None,
                  devices: Iterable[str] = (), now: dt.datetime | str | None = None) -> DataFrame:
    """``(mac_hash, rssi, name, ts)`` of rows with ``start <= ts <= end``, optionally
    only of the listed devices, in no particular order.

    Bounds may be datetimes or ISO text (UTC when no zone is given; malformed
    text raises ``ValueError``). A missing start is ``now`` minus one hour, a
    missing end is ``now``. An empty device list means all devices. The range
    predicate reaches the Parquet scan as a pushed filter.
    """
    start, end = resolve_range(start, end, now)
    devices = list(dict.fromkeys(devices))
    cond = in_range("ts", start, end)
    if devices:
        cond = cond & F.col("mac_hash").isin(devices)
    return df.where(cond).select("mac_hash", "rssi", "name", "ts")


def sightings_in_range(df: DataFrame, start: dt.datetime | str | None, end: dt.datetime | str | None,
                       devices: Iterable[str] = (), now: dt.datetime | str | None = None) -> DataFrame:
    """The rows of :func:`rows_in_range`, newest first."""
    return rows_in_range(df, start, end, devices, now).orderBy(F.desc("ts"))


def filter_by_name(df: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Rows whose name contains every non-empty term, ignoring case."""
    return df.where(name_matches("name", list(terms)))


def motion_input(df: DataFrame) -> DataFrame:
    """Readings usable for motion features: ``(id, mac_hash, rssi, epoch_s)``.

    Rows with a NULL signal or address are dropped ('' passes); time is cut
    to whole epoch seconds.
    """
    return (df.where(F.col("rssi").isNotNull() & F.col("mac").isNotNull())
            .select("id", "mac_hash", "rssi", epoch_seconds("ts").alias("epoch_s")))
