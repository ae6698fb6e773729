"""People who pass the sensors, seen through the devices that they carry.

Phones change their address, and many people carry several devices. Addresses are linked where one
continues another, and devices where they travel together, so that routes and visitors can be counted.
All reports read sightings with ``id, mac_hash, rssi, ts, name, service_uuid, sensor_id``; rows without a
device key or a sensor are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.time import bucket_start, minute_of, utc_day
from sightline.operators.components import linked_groups
from sightline.sources.tables import write_and_read

#: Steps into which cells with equally many devices are dealt when the rarest ones are picked.
TIE_STEPS = 64


def located(df: DataFrame) -> DataFrame:
    """The sightings with a device key and a sensor."""
    return df.where((F.col("mac_hash") != "") & F.col("sensor_id").isNotNull())


def _taken(pairs: DataFrame, order: Column) -> DataFrame:
    """Pairs (a, b) taken in ``order``, each a and each b once at most.

    A pair that comes first for both its a and its b is taken whatever happens elsewhere. All such pairs are
    taken at once, what they rule out goes, and the rest is looked at again.
    """
    taken = None
    while True:
        first = lambda key: F.min(order).over(Window.partitionBy(key))
        marked = write_and_read(pairs.withColumn("_first", (first("a") == order) & (first("b") == order)), "link_pairs")
        now = marked.where("_first").select("a", "b")
        if now.isEmpty():
            return now if taken is None else taken
        taken = now if taken is None else taken.unionByName(now)
        pairs = (marked.where("not _first").drop("_first")
                 .join(now.select("a"), "a", "left_anti").join(now.select("b"), "b", "left_anti"))


def linked_addresses(df: DataFrame, silence_seconds: int = 60, rssi_step: int = 10) -> DataFrame:
    """Which device key continues which: ``previous``, the first of the chain (``carrier``) and the place in it.

    A key continues one that fell silent at the same sensor at most ``silence_seconds`` before, with the same name
    and service and a level within ``rssi_step``. The shortest silences are linked first.
    """
    row = F.struct("ts", "id", "sensor_id", "name", "service_uuid", "rssi")
    ends = write_and_read(located(df).groupBy("mac_hash").agg(F.min(row).alias("first"), F.max(row).alias("last")),
                          "device_ends")
    same, micros = ["sensor_id", "name", "service_uuid"], silence_seconds * 1_000_000
    slot = lambda end: F.floor(F.unix_micros(f"{end}.ts") / micros)
    ended = ends.select(F.col("mac_hash").alias("a"), *[F.col(f"last.{c}") for c in same], F.col("last.ts").alias("_a_ts"),
                        F.col("last.rssi").alias("_a_rssi"), F.explode(F.array(slot("last"), slot("last") + 1)).alias("_slot"))
    begun = ends.select(F.col("mac_hash").alias("b"), *[F.col(f"first.{c}") for c in same], F.col("first.ts").alias("_b_ts"),
                        F.col("first.rssi").alias("_b_rssi"), slot("first").alias("_slot"))
    pairs = (ended.join(begun, [*same, "_slot"])
             .select("a", "b", (F.unix_micros("_b_ts") - F.unix_micros("_a_ts")).alias("silence"),
                     F.abs(F.col("_a_rssi") - F.col("_b_rssi")).alias("step"))
             .where((F.col("silence") > 0) & (F.col("silence") <= micros) & (F.col("step") <= rssi_step)))
    links = _taken(pairs, F.struct("silence", "step", "a", "b"))
    own = ends.select("mac_hash").join(links.select(F.col("b").alias("mac_hash"), F.col("a").alias("previous")),
                                       "mac_hash", "left")
    # Each pass doubles the steps that a key has been followed back, until all have reached the first of their chain.
    chains = own.select("mac_hash", "previous", F.coalesce("previous", "mac_hash").alias("carrier"),
                        F.when(F.col("previous").isNull(), 0).otherwise(1).cast("long").alias("_back"))
    while True:
        chains = write_and_read(chains, "link_chains")
        far = chains.select(F.col("mac_hash").alias("carrier"), F.col("carrier").alias("_far"), F.col("_back").alias("_more"))
        further = chains.join(far, "carrier")
        if further.where("_more > 0").isEmpty():
            return chains.select("mac_hash", "previous", "carrier", (F.col("_back") + 1).alias("position"))
        chains = further.select("mac_hash", "previous", F.col("_far").alias("carrier"),
                                (F.col("_back") + F.col("_more")).alias("_back"))


def presence(df: DataFrame) -> DataFrame:
    """The minutes in which each device was seen, as one bit each, per sensor and hour."""
    minute = F.pmod(F.unix_seconds("ts"), F.lit(3600)) / 60
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.floor(minute).cast("int"))
    return located(df).groupBy("mac_hash", "sensor_id", bucket_start("ts", 3600).alias("hour")).agg(
        F.bit_or(bit).alias("minutes"))


def companion_devices(df: DataFrame, similarity: float = 0.5, sensors: int = 2) -> DataFrame:
    """Pairs of devices that share at least ``similarity`` of their minutes, at ``sensors`` different sensors or more.

    Two devices that are similar enough must share one of the cells (a minute at a sensor) that remain when a device
    leaves out its most crowded ones, up to the share it must have in common. Only devices that meet in such a cell are compared.
    """
    seen = write_and_read(presence(df), "presence")
    sizes = (seen.groupBy("mac_hash").agg(F.sum(F.bit_count("minutes")).alias("size"), F.count_distinct("sensor_id").alias("_n"))
             .where(F.col("_n") >= sensors).drop("_n"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(59)), lambda i: F.getbit("minutes", i) == 1)
    cells = seen.join(sizes, "mac_hash").select("mac_hash", "size", "sensor_id", "hour", F.explode(bits).alias("minute"))
    cell = ["sensor_id", "hour", "minute"]
    crowds = cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("_devices"))
    rank = F.col("_devices") * TIE_STEPS + F.pmod(F.xxhash64(*cell), F.lit(TIE_STEPS))
    ranked = write_and_read(cells.join(crowds.where("_devices > 1"), cell).select("mac_hash", "size", *cell, rank.alias("rank")),
                            "presence_cells")
    # Cells that nobody else saw come first in the order, so they count among the rare ones without being kept.
    met = ranked.groupBy("mac_hash", "size", "rank").agg(F.count(F.lit(1)).alias("_n"))
    total, upto = Window.partitionBy("mac_hash"), Window.partitionBy("mac_hash").orderBy("rank")
    before = F.col("size") - F.sum("_n").over(total) + F.sum("_n").over(upto) - F.col("_n")
    rare = F.col("size") - F.ceil(similarity * F.col("size") - 1e-9) + 1
    rare = met.withColumn("_before", before).where(F.col("_before") < rare).select("mac_hash", "rank")
    picked = ranked.join(rare, ["mac_hash", "rank"]).select(*cell, "mac_hash", "size")
    side = lambda s: picked.select(*cell, F.col("mac_hash").alias(f"device_{s}"), F.col("size").alias(f"_{s}"))
    alike = F.least("_a", "_b") >= similarity * F.greatest("_a", "_b") - 1e-9
    pairs = side("a").join(side("b"), cell).where((F.col("device_a") < F.col("device_b")) & alike)
    pairs = write_and_read(pairs.select("device_a", "device_b", "_a", "_b").distinct(), "companion_candidates")
    hours = lambda s: seen.select(F.col("mac_hash").alias(f"device_{s}"), "sensor_id", "hour", F.col("minutes").alias(f"_minutes_{s}"))
    both = F.bit_count(F.col("_minutes_a").bitwiseAND(F.col("_minutes_b")))
    shared = (pairs.join(hours("a"), "device_a").join(hours("b"), ["device_b", "sensor_id", "hour"]).where(both > 0)
              .groupBy("device_a", "device_b", "_a", "_b")
              .agg(F.sum(both).alias("together"), F.count_distinct("sensor_id").alias("sensors")))
    share = F.col("together") / (F.col("_a") + F.col("_b") - F.col("together"))
    return shared.select("device_a", "device_b", "together", "sensors", share.alias("similarity")).where(
        (F.col("similarity") >= similarity) & (F.col("sensors") >= sensors))


def _without_repeats(df: DataFrame, *keys: str) -> DataFrame:
    """Rows whose sensor differs from that of the row before them, by time, within ``keys``."""
    before = F.lag("sensor_id").over(Window.partitionBy(*keys).orderBy("ts", "id"))
    return df.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("sensor_id"))).drop("_before")


def sensor_paths(df: DataFrame, links: DataFrame, percent: int = 2, least: int = 5) -> DataFrame:
    """Stretches of sensors that at least ``percent`` of all carriers, and ``least`` of them, passed in a row on a day.

    ``links`` is what :func:`linked_addresses` returns for ``df``. A path can only be common if both the path without its
    last sensor and the one without its first are, so paths grow by a sensor at a time from common ones.
    """
    # The addresses of a carrier follow each other, so repeats can go per address and hour, before rows meet their carrier.
    steps = _without_repeats(located(df).select("mac_hash", "sensor_id", "ts", "id", bucket_start("ts", 3600).alias("hour")),
                             "mac_hash", "hour")
    carried = steps.join(links.select("mac_hash", "carrier"), "mac_hash").withColumn("day", utc_day("ts"))
    route = Window.partitionBy("carrier", "day").orderBy("ts", "id")
    stops = _without_repeats(carried, "carrier", "day").withColumn("place", F.row_number().over(route))
    paths = write_and_read(stops.select("carrier", "day", "place", F.array("sensor_id").alias("path")), "routes")
    carriers = links.agg(F.count_distinct("carrier")).first()[0]
    enough = max(least, -(-carriers * percent // 100))
    common = []
    follows = Window.partitionBy("carrier", "day").orderBy("place")
    while True:
        next_place, next_path = F.lead("place").over(follows), F.lead("path").over(follows)
        longer = (paths.withColumns({"_place": next_place, "_path": next_path}).where(F.col("_place") == F.col("place") + 1)
                  .select("carrier", "day", "place", F.concat("path", F.slice("_path", -1, 1)).alias("path")))
        longer = write_and_read(longer, "paths")
        counts = (longer.select("path", "carrier").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("carriers"))
                  .where(F.col("carriers") >= enough))
        counts = write_and_read(counts, "common_paths")
        common.append(counts)
        if counts.isEmpty():
            break
        paths = longer.join(counts.select("path"), "path", "left_semi").select("carrier", "day", "place", "path")
    found = common[0]
    for counts in common[1:]:
        found = found.unionByName(counts)
    return found.select("path", "carriers", (F.col("carriers") / F.lit(carriers)).alias("share"))


def visitors(links: DataFrame, companions: DataFrame) -> DataFrame:
    """The visitor of each device (``mac_hash``, ``visitor``): devices that links or companions connect are one."""
    carrier = lambda s: links.select(F.col("mac_hash").alias(f"device_{s}"), F.col("carrier").alias(s))
    together = companions.join(carrier("a"), "device_a").join(carrier("b"), "device_b").select("a", "b").where("a != b")
    groups = linked_groups(together)
    return links.join(groups, F.col("carrier") == F.col("node"), "left").select(
        "mac_hash", F.coalesce("component", "carrier").alias("visitor"))


def visitor_counts(df: DataFrame, owners: DataFrame, most_hours: int = 8) -> DataFrame:
    """Visitors per sensor and hour, their addresses, and the mean number of minutes in which each was seen.

    ``owners`` is what :func:`visitors` returns. Who is seen in more than ``most_hours`` hours of a UTC day is
    equipment and left out on that day.
    """
    seen = write_and_read(presence(df).join(owners, "mac_hash").groupBy("visitor", "sensor_id", "hour").agg(
        F.count(F.lit(1)).alias("addresses"), F.bit_or("minutes").alias("minutes")), "visitor_presence")
    day = utc_day("hour")
    hour = F.call_function("shiftleft", F.lit(1), F.pmod(F.unix_seconds("hour") / 3600, F.lit(24)).cast("int"))
    equipment = seen.groupBy("visitor", day.alias("_day")).agg(F.bit_count(F.bit_or(hour)).alias("_hours")).where(
        F.col("_hours") > most_hours)
    people = seen.withColumn("_day", day).join(equipment.select("visitor", "_day"), ["visitor", "_day"], "left_anti")
    return people.groupBy("sensor_id", "hour").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("addresses").alias("addresses"),
        F.avg(F.bit_count("minutes")).alias("minutes"))
