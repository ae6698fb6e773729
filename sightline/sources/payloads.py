"""Sensor upload documents.

The uploading sensor sends one JSON document per scan: its devices that
pass the signal filter, strongest first, with hashed address and estimated
distance; raw address and manufacturer data are blanked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.device import path_loss_distance, salted_hash
from sightline.functions.time import bucket_start


def encode_scan_payloads(scans: DataFrame, salt: str, threshold: int = -150, ref_rssi: float = -140.0,
                         exponent: float = 2.0, scan_key: tuple[str, ...] = ("scan_ts",)) -> DataFrame:
    """One upload document per scan.

    ``scans`` has the scan key columns plus ``id, mac, rssi, name,
    service_uuid``. Returns the key, ``n_devices`` (passing rows) and
    ``body``; a scan with no passing row still gives an empty array.
    """
    device = F.struct(
        F.lit("").alias("mac"), salted_hash("mac", salt).alias("mac_hash"), F.col("rssi"), F.col("name"),
        path_loss_distance("rssi", ref_rssi, exponent).alias("distance"), F.col("service_uuid"),
        F.lit("").alias("manufacturer_data"))
    passing = F.col("rssi") >= F.lit(threshold)
    ranked = F.when(passing, F.struct((-F.col("rssi")).alias("k1"), F.col("id").alias("k2"), device.alias("d")))
    grouped = scans.groupBy(*scan_key).agg(
        F.count_if(passing).cast("int").alias("n_devices"),
        F.sort_array(F.collect_list(ranked)).alias("_ranked"))
    devices = F.transform("_ranked", lambda r: r["d"])
    return grouped.select(*scan_key, "n_devices", F.to_json(F.struct(devices.alias("devices"))).alias("body"))


def legacy_scans(old: DataFrame, width_seconds: int = 5) -> DataFrame:
    """Stand-in scans from a first-layout dump: distinct rows, one scan per
    epoch-aligned ``width_seconds`` bucket of ``timestamp``."""
    return old.distinct().withColumn("scan_ts", bucket_start("timestamp", width_seconds))
