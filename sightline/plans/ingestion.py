"""Ingest, legacy and payload jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import defaults as d
from sightline.session import new_output_path, use_utc
from sightline.sources import export, ingest, legacy, payloads
from sightline.sources.tables import read_sightings, read_table, write_sightings


def ingest_paths(root: str) -> dict[str, str]:
    """Sink layout of an ingest target folder."""
    return {name: f"{root}/{name}" for name in ("sightings", "rejects", "receipts")}


def run_ingest(spark: SparkSession, envelopes: DataFrame, root: str) -> dict[str, str]:
    """Ingest envelopes into the sinks under ``root``; returns the sink paths."""
    use_utc(spark)
    paths = ingest_paths(root)
    ingest.ingest(spark, envelopes, paths["sightings"], paths["rejects"], paths["receipts"])
    return paths


def ingest_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the uploads table into a fresh sightings table and return it."""
    paths = run_ingest(spark, read_table(spark, tables_dir, "uploads"), new_output_path(spark, "ingest"))
    return read_sightings(spark, paths["sightings"])


def upload_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of the uploads table."""
    use_utc(spark)
    return ingest.upload_rejects(ingest.parse_uploads(read_table(spark, tables_dir, "uploads")))


def upload_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt per upload of the uploads table."""
    use_utc(spark)
    return ingest.upload_receipts(ingest.parse_uploads(read_table(spark, tables_dir, "uploads")))


def upgrade_sightings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy dump upgraded and written as a new sightings table."""
    use_utc(spark)
    path = new_output_path(spark, "upgrade_sightings")
    write_sightings(legacy.upgrade_sightings(read_table(spark, tables_dir, "sightings_v1"), cluster_by_day=True), path)
    return read_sightings(spark, path)


def merge_legacy_sightings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sightings plus the upgraded legacy rows whose id is new.

    The stored table is first copied to a fresh target, which the merge then
    upserts into, so the input tables stay untouched.
    """
    use_utc(spark)
    target = new_output_path(spark, "merge_legacy_sightings")
    write_sightings(read_table(spark, tables_dir, "sightings"), target)
    upgraded = legacy.upgrade_sightings(read_table(spark, tables_dir, "sightings_v1"))  # the merge deals rows by day
    legacy.merge_legacy(spark, target, upgraded, new_output_path(spark, "merge_legacy_staging"))
    return read_sightings(spark, target)


def encode_scan_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload documents re-created from the legacy dump's 5-second scans."""
    use_utc(spark)
    scans = payloads.legacy_scans(read_table(spark, tables_dir, "sightings_v1"), width_seconds=5)
    return payloads.encode_scan_payloads(scans, d.FLEET_SALT, threshold=-150, ref_rssi=-140, exponent=2)


def export_sightings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every sighting as the labelled seven-column CSV export and read it back."""
    use_utc(spark)
    path = new_output_path(spark, "export_sightings")
    export.export_sightings(read_table(spark, tables_dir, "sightings"), path)
    return export.read_export(spark, path)
