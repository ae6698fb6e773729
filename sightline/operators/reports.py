"""Signal and presence reports over the sightings table.

Each report is one declarative plan: pruned scan, filter, partial
aggregation, one shuffle on the grouping key, final aggregation. Grouping
keys include a time bucket, so even the busiest device spreads over many
groups and no single group holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.device import name_matches, normalized_name
from sightline.functions.time import bucket_start, in_range, minute_of, plus_seconds, second_of, utc_day

#: Header of the active-seconds column in the wide minute table.
ACTIVE_SECONDS_HEADER = "Anzahl_Messungen_pro_Minute"


def interval_stats(df: DataFrame, width_seconds: int = 5) -> DataFrame:
    """Signal statistics per epoch-aligned bucket, device name and environment.

    Names are normalized (NULL or '' become ``Others``). Rows with a NULL
    environment are left out; '' is a valid environment. Sorted by key.
    """
    return (df.where(F.col("environment").isNotNull())
            .select(bucket_start("ts", width_seconds).alias("bucket"),
                    normalized_name("name").alias("name"), "environment", "rssi")
            .groupBy("bucket", "name", "environment")
            .agg(F.avg("rssi").alias("avg_rssi"), F.min("rssi").alias("min_rssi"),
                 F.max("rssi").alias("max_rssi"), F.count(F.lit(1)).alias("count"))
            .orderBy("bucket", "name", "environment"))


def signal_bands(df: DataFrame, start: dt.datetime, end: dt.datetime,
                 terms: Iterable[str] = (), width_seconds: int = 5, ordered: bool = True) -> DataFrame:
    """Five-second min, max and mean signal per name in a range, by name and time if ``ordered``.

    The name search runs before names are normalized, so searching for
    ``Others`` never matches unnamed rows. Environment plays no part.
    """
    bands = (df.where(in_range("ts", start, end) & name_matches("name", list(terms)))
             .select(normalized_name("name").alias("name"),
                     bucket_start("ts", width_seconds).alias("bucket"), "rssi")
             .groupBy("name", "bucket")
             .agg(F.min("rssi").alias("min_rssi"), F.max("rssi").alias("max_rssi"),
                  F.avg("rssi").alias("avg_rssi")))
    return bands.orderBy("name", "bucket") if ordered else bands


def band_series(bands: DataFrame) -> DataFrame:
    """Three time-ordered chart series per name (Mean, Max, Min) from signal bands.

    Each series holds one point per bucket of the name in the bands' range, so
    its length is bounded by the range, not by the number of sightings.
    """
    values = bands.select("name", "bucket",
                          F.col("avg_rssi").cast("double").alias("Mean"),
                          F.col("max_rssi").cast("double").alias("Max"),
                          F.col("min_rssi").cast("double").alias("Min"))
    long = values.unpivot(["name", "bucket"], ["Mean", "Max", "Min"], "stat", "value")
    return (long.groupBy("name", "stat")
            .agg(F.array_sort(F.collect_list(F.struct("bucket", "value"))).alias("points"))
            .select("name", "stat", F.concat("name", F.lit(" ("), "stat", F.lit(")")).alias("label"), "points"))


def near_minute_summary(df: DataFrame, above: int = -30) -> DataFrame:
    """Count and peak signal per minute and device of readings stronger than ``above``.

    NULL and '' environments are their own groups; names are not normalized.
    Newest minute first, then device key.
    """
    return (df.where(F.col("rssi") > F.lit(above))
            .select(minute_of("ts").alias("minute"), "mac_hash", "name", "environment", "rssi")
            .groupBy("minute", "mac_hash", "name", "environment")
            .agg(F.count(F.lit(1)).alias("count"), F.max("rssi").alias("max_rssi"))
            .orderBy(F.desc("minute"), "mac_hash"))


def near_devices(df: DataFrame, above: int = -30) -> DataFrame:
    """Sorted distinct devices ever seen strictly stronger than ``above``."""
    return (df.where(F.col("rssi") > F.lit(above)).select("mac_hash").distinct()
            .orderBy("mac_hash"))


def available_days(df: DataFrame) -> DataFrame:
    """Sorted distinct UTC dates with at least one sighting."""
    return df.select(utc_day("ts").alias("day")).distinct().orderBy("day")


def presence_seconds(df: DataFrame, term: str = "apple") -> DataFrame:
    """Distinct seconds per minute in which each matching name was seen.

    Matching ignores case; grouping is by the exact name, whatever the address.
    """
    return (df.where(name_matches("name", [term]))
            .select(minute_of("ts").alias("minute"), "name", second_of("ts").alias("second"))
            .groupBy("minute", "name")
            .agg(F.count_distinct("second").alias("seconds")))


def active_seconds(df: DataFrame) -> DataFrame:
    """Distinct seconds per minute with any sighting at all."""
    return (df.select(minute_of("ts").alias("minute"), second_of("ts").alias("second"))
            .groupBy("minute")
            .agg(F.count_distinct("second").alias("active_seconds")))


def matching_names(presence: DataFrame) -> list[str]:
    """The distinct names of a presence table, sorted: the columns of its wide form."""
    return [r["name"] for r in presence.select("name").distinct().orderBy("name").collect()]


def _presence_wide(df: DataFrame, term: str, names: Sequence[str] | None) -> tuple[DataFrame, list[str]]:
    presence = presence_seconds(df, term)
    if names is None:
        names = matching_names(presence)
    names = list(names)
    # Pivot on the position of the name, not the name itself: names that
    # differ only in case would otherwise give ambiguous column names.
    codes = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    coded = presence.withColumn("code", F.array_position(codes, F.col("name")).cast("int"))
    wide = (coded.groupBy("minute")
            .pivot("code", list(range(1, len(names) + 1)))
            .agg(F.first("seconds")))
    cells = [F.coalesce(F.col(str(i + 1)), F.lit(0)).cast("long").alias(f"c{i}") for i in range(len(names))]
    wide = wide.select("minute", *cells)
    wide = wide.join(active_seconds(df), "minute", "left")
    return wide, names


def minute_presence_table(df: DataFrame, term: str = "apple", shift_hours: float = 2) -> DataFrame:
    """The cells of the zero-filled minute-by-name presence table, in local time.

    One row per (minute with a matching name, matching name): seconds seen, 0
    when absent, and the minute's active seconds. The minute is shifted by a
    fixed ``shift_hours`` (no daylight-saving logic).
    """
    presence = presence_seconds(df, term)
    minutes = presence.select("minute").distinct().join(active_seconds(df), "minute")
    cells = minutes.crossJoin(presence.select("name").distinct())  # the table has every combination
    return (cells.join(presence, ["minute", "name"], "left")
            .select(plus_seconds("minute", shift_hours * 3600).alias("local_minute"), "name",
                    F.coalesce("seconds", F.lit(0)).cast("long").alias("seconds"),
                    F.col("active_seconds").cast("long").alias("active_seconds"))
            .orderBy("local_minute", "name"))


def minute_presence_pivot(df: DataFrame, term: str = "apple", shift_hours: float = 2,
                          names: Sequence[str] | None = None) -> DataFrame:
    """The wide minute table: local minute, one zero-filled column per matching
    name, and the minute's active seconds, sorted by minute.

    Column names are the device names; a name that equals an earlier one
    ignoring case gets a ``#n`` suffix so every column can be addressed.
    """
    wide, names = _presence_wide(df, term, names)
    seen: dict[str, int] = {}
    headers = []
    for n in names:
        key = n.lower()
        seen[key] = seen.get(key, 0) + 1
        headers.append(n if seen[key] == 1 else f"{n}#{seen[key]}")
    return (wide.select(plus_seconds("minute", shift_hours * 3600).alias("local_minute"),
                        *[F.col(f"c{i}").alias(h) for i, h in enumerate(headers)],
                        F.col("active_seconds").cast("long").alias(ACTIVE_SECONDS_HEADER))
            .orderBy("local_minute"))
