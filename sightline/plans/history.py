"""The full refresh of the history, and the reports that read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import enrich, history
from sightline.plans import defaults as d
from sightline.plans.ingestion import run_ingest
from sightline.session import new_output_path, use_utc
from sightline.sources import ingest
from sightline.sources.legacy import upgrade_sightings
from sightline.sources.registry import load_vendor_registry
from sightline.sources.tables import read_sightings, read_small_parts, read_table, write_sightings


def build_history_job(spark: SparkSession, tables_dir: str, salt: str = d.FLEET_SALT,
                      history_dir: str | None = None) -> DataFrame:
    """Stored sightings, the legacy dump and new uploads as one enriched table, written by day.

    Uploads and elements that can't be stored go to a quarantine table in the same folder. Reports can read the history
    again if ``history_dir`` names the new folder that it is written to.
    """
    use_utc(spark)
    root = history_dir or new_output_path(spark, "history")
    uploads = run_ingest(spark, read_table(spark, tables_dir, "uploads"), f"{root}/uploads")
    rows = history.combined_sightings(read_table(spark, tables_dir, "sightings"),
                                      upgrade_sightings(read_table(spark, tables_dir, "sightings_v1")),
                                      read_sightings(spark, uploads["sightings"]))
    enriched = enrich.enrich_sightings(
        rows, read_table(spark, tables_dir, "device_names"), read_table(spark, tables_dir, "environment_rules"),
        load_vendor_registry(read_table(spark, tables_dir, "registry_lines")), salt)
    write_sightings(enriched, f"{root}/sightings", extra_columns=("source", "vendor"))
    back = read_sightings(spark, f"{root}/sightings", ("source", "vendor"))
    return back.select("source", *[c for c in back.columns if c != "source"])


def vendor_counts_job(spark: SparkSession, tables_dir: str, salt: str = d.FLEET_SALT) -> DataFrame:
    """Sightings and devices per registered vendor, over stored and legacy sightings."""
    use_utc(spark)
    rows = history.combined_sightings(read_table(spark, tables_dir, "sightings"),
                                      upgrade_sightings(read_table(spark, tables_dir, "sightings_v1")))
    return history.vendor_counts(rows, load_vendor_registry(read_table(spark, tables_dir, "registry_lines")), salt)


def built_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """The history that an earlier :func:`build_history_job` wrote to ``history_dir``; without one, a new one is built."""
    read_small_parts(spark)
    if history_dir is None:
        return build_history_job(spark, tables_dir)
    use_utc(spark)
    return read_sightings(spark, f"{history_dir}/sightings", ("source", "vendor"))


def device_inventory_job(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """One line per device ever seen."""
    return history.device_inventory(built_history(spark, tables_dir, history_dir))


def device_retention_job(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Regulars against passers-by: devices of each week that come back later."""
    return history.device_retention(built_history(spark, tables_dir, history_dir))


def environment_comparison_job(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """How much stronger the same devices are received in one environment than in another."""
    return history.environment_comparison(built_history(spark, tables_dir, history_dir))


def unique_devices_job(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Distinct devices per sensor and for the fleet, per day and over the last 7 and 28 days."""
    return history.unique_devices(built_history(spark, tables_dir, history_dir))


def sensor_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, failures and silence of each sensor and day."""
    use_utc(spark)
    parsed = ingest.parse_uploads(read_table(spark, tables_dir, "uploads"))
    return history.sensor_health(ingest.upload_receipts(parsed, carry=("sensor_id", "received_at")))
