"""Table layouts.

``sightings`` is the fact table: one row per device seen once by a sensor.
Its layout is the current one; ``sightings_v1`` is the first layout, still
found in old dumps. ``gate_sightings`` come from sensors along walkways. ``uploads`` holds raw sensor envelopes. The others are
small dictionaries and control tables used for enrichment.
"""

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

SIGHTINGS = StructType([
    StructField("id", LongType()),
    StructField("mac", StringType()),
    StructField("mac_hash", StringType()),
    StructField("rssi", IntegerType()),
    StructField("ts", TimestampType()),
    StructField("name", StringType()),
    StructField("distance", DoubleType()),
    StructField("service_uuid", StringType()),
    StructField("manufacturer_data", StringType()),
    StructField("environment", StringType()),
    StructField("sensor_id", StringType()),
])

SIGHTING_COLUMNS = [f.name for f in SIGHTINGS.fields]

SIGHTINGS_V1 = StructType([
    StructField("id", LongType()),
    StructField("mac", StringType()),
    StructField("rssi", IntegerType()),
    StructField("timestamp", TimestampType()),
    StructField("name", StringType()),
    StructField("service_uuid", StringType()),
    StructField("manufacturer_data", StringType()),
])

UPLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("sensor_id", StringType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

DEVICE_NAMES = StructType([
    StructField("seq", LongType()),
    StructField("mac", StringType()),
    StructField("name", StringType()),
])

ENVIRONMENT_RULES = StructType([
    StructField("seq", LongType()),
    StructField("start_ts", TimestampType()),
    StructField("end_ts", TimestampType()),
    StructField("environment", StringType()),
])

REGISTRY_LINES = StructType([
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

THRESHOLD_CHANGES = StructType([
    StructField("seq", LongType()),
    StructField("sensor_id", StringType()),
    StructField("ts", TimestampType()),
    StructField("threshold", IntegerType()),
])

MOTION_LABELS = StructType([
    StructField("seq", LongType()),
    StructField("mac_hash", StringType()),
    StructField("label", StringType()),
])

REJECTS = StructType([
    StructField("payload_id", LongType()),
    StructField("pos", IntegerType()),
    StructField("reason", StringType()),
])

RECEIPTS = StructType([
    StructField("payload_id", LongType()),
    StructField("status", StringType()),
    StructField("count", LongType()),
    StructField("ids", ArrayType(LongType())),
])

GATE_SIGHTINGS = StructType([
    StructField("id", LongType()),
    StructField("mac_hash", StringType()),
    StructField("rssi", IntegerType()),
    StructField("ts", TimestampType()),
    StructField("name", StringType()),
    StructField("service_uuid", StringType()),
    StructField("sensor_id", StringType()),
])

TABLES = {
    "sightings": SIGHTINGS,
    "sightings_v1": SIGHTINGS_V1,
    "uploads": UPLOADS,
    "device_names": DEVICE_NAMES,
    "environment_rules": ENVIRONMENT_RULES,
    "registry_lines": REGISTRY_LINES,
    "threshold_changes": THRESHOLD_CHANGES,
    "motion_labels": MOTION_LABELS,
    "gate_sightings": GATE_SIGHTINGS,
}

__all__ = [
    "SIGHTINGS", "SIGHTING_COLUMNS", "SIGHTINGS_V1", "UPLOADS", "DEVICE_NAMES",
    "ENVIRONMENT_RULES", "REGISTRY_LINES", "THRESHOLD_CHANGES", "MOTION_LABELS",
    "GATE_SIGHTINGS", "REJECTS", "RECEIPTS", "TABLES",
]
