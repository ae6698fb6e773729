"""Backfills and lookups that enrich stored sightings.

Every operator keeps the row count: dictionaries are first reduced to one
row per key (the highest ``seq`` or ``line_no`` wins), then left-joined.
Blank addresses are the most common join key of all; they can never match a
dictionary entry (or match a single one), so they are kept out of the
shuffle join and spread over partitions by row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.device import (
    UNKNOWN_VENDOR, path_loss_distance, pseudonymized_key, vendor_prefix,
)
from sightline.functions.time import utc_day


def backfill_mac_hashes(df: DataFrame, salt: str) -> DataFrame:
    """Salted SHA-256 device keys for rows that carry an address.

    Rows with a blank address keep their key, so the job is idempotent and
    never gives all blank rows one shared key.
    """
    return df.withColumn("mac_hash", pseudonymized_key("mac", "mac_hash", salt))


def latest_names(names: DataFrame) -> DataFrame:
    """One name per address: the entry with the highest ``seq``."""
    return names.groupBy("mac").agg(F.max_by("name", "seq").alias("name"))


def _spread_key(is_blank: Column, key: Column, spread: Column) -> tuple[Column, Column]:
    """Join key columns that never match for blank rows and spread them by ``spread``."""
    return is_blank, F.when(is_blank, spread.cast("string")).otherwise(key)


def backfill_device_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Overwrite ``name`` where the raw address equals a dictionary address exactly.

    Other rows keep their name. A blank address takes the dictionary's entry
    for '' if there is one; that single value is read as a scalar subquery
    instead of joining every blank row on one key.
    """
    latest = latest_names(names)
    blank_name = latest.where(F.col("mac") == "").select("name").scalar()
    lookup = latest.where(F.col("mac") != "").select(
        F.lit(False).alias("_nb_blank"), F.col("mac").alias("_nb_key"), F.col("name").alias("_nb_name"))
    flag, key = _spread_key(F.col("mac") == "", F.col("mac"), F.col("id"))
    joined = (df.withColumn("_nb_blank", flag).withColumn("_nb_key", key)
              .join(lookup, ["_nb_blank", "_nb_key"], "left"))
    new_name = F.when(F.col("mac") == "", F.coalesce(blank_name, F.col("name"))) \
        .otherwise(F.coalesce(F.col("_nb_name"), F.col("name")))
    return joined.withColumn("name", new_name).select(*df.columns)


def environment_lookup(rules: DataFrame) -> DataFrame:
    """Rules per UTC day, highest ``seq`` first.

    A rule whose start is after its end covers nothing and is dropped. The
    lookup has one row per calendar day any rule touches, so it grows with
    the rules' span, not with the sightings. On a day that lies wholly inside
    a rule, older rules can't win and are left out, so many long rules leave
    few for each day.
    """
    valid = rules.where(F.col("start_ts") <= F.col("end_ts"))
    per_day = valid.select(
        "seq", "start_ts", "end_ts", "environment",
        F.explode(F.sequence(utc_day("start_ts"), utc_day("end_ts"))).alias("_env_day"))
    inside = (utc_day("start_ts") < F.col("_env_day")) & (F.col("_env_day") < utc_day("end_ts"))
    newest = F.max(F.when(inside, F.col("seq"))).over(Window.partitionBy("_env_day"))
    able = per_day.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("seq") >= F.col("_newest")))
    able = able.select("_env_day", F.struct((-F.col("seq")).alias("rank"), "start_ts", "end_ts", "environment").alias("rule"))
    return able.groupBy("_env_day").agg(F.sort_array(F.collect_list("rule")).alias("_env_rules"))


def backfill_environments(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``environment`` from the covering rule with the highest ``seq``.

    A rule covers a row when ``start_ts <= ts <= end_ts``. Rows no rule
    covers keep their value. An equi-join on the UTC day finds the few rules
    of that day, and the first covering one in ``seq`` order wins, so
    overlapping rules never duplicate a row.
    """
    joined = df.withColumn("_env_day", utc_day("ts")).join(environment_lookup(rules), "_env_day", "left")
    covering = F.filter(F.col("_env_rules"),
                        lambda r: (r["start_ts"] <= F.col("ts")) & (F.col("ts") <= r["end_ts"]))
    winner = F.get(covering, 0)
    new_env = F.when(winner.isNotNull(), winner["environment"]).otherwise(F.col("environment"))
    return joined.withColumn("environment", new_env).select(*df.columns)


def recalibrate_distances(df: DataFrame, ref_rssi: float = -60.0, exponent: float = 2.0) -> DataFrame:
    """Recompute ``distance`` from ``rssi`` with the path-loss model."""
    return df.withColumn("distance", path_loss_distance("rssi", ref_rssi, exponent))


def attach_vendor(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``vendor`` from the registry prefix of the raw address.

    The prefix is the first three ``:``-separated parts of the lower-cased
    address. Unregistered prefixes and blank addresses give ``Unbekannt``.
    Needs the raw address, so it must run before addresses are blanked.
    """
    lookup = registry.select(F.lit(False).alias("_v_blank"), F.col("oui").alias("_v_key"),
                             F.col("vendor").alias("_v_vendor"))
    prefix = vendor_prefix("mac")
    flag, key = _spread_key(prefix.isNull(), prefix, F.col("id"))
    joined = (df.withColumn("_v_blank", flag).withColumn("_v_key", key)
              .join(lookup, ["_v_blank", "_v_key"], "left"))
    return (joined.withColumn("vendor", F.coalesce(F.col("_v_vendor"), F.lit(UNKNOWN_VENDOR)))
            .select(*df.columns, "vendor"))


def enrich_sightings(df: DataFrame, names: DataFrame, rules: DataFrame, registry: DataFrame,
                     salt: str, ref_rssi: float = -60.0, exponent: float = 2.0) -> DataFrame:
    """All enrichments in one pass over the table.

    Every lookup reads the raw address or time as stored and writes a
    different column, so the order of the steps does not matter.
    """
    out = attach_vendor(df, registry)
    out = backfill_device_names(out, names)
    out = backfill_environments(out, rules)
    out = recalibrate_distances(out, ref_rssi, exponent)
    return backfill_mac_hashes(out, salt)
