"""How rows reach files and tasks: days written side by side, exports in files of bounded size, devices dealt in parts."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from sightline import schema
from sightline.operators import history, series
from sightline.plans import enrichment, ingestion
from sightline.plans import history as history_plans
from sightline.sources import export, tables

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def sightings(spark, days, n=600):
    """Made-up sightings whose days alternate from row to row."""
    rows = spark.range(n, numPartitions=1)
    ts = F.lit(START) + F.make_dt_interval(days=(F.col("id") % days).cast("int"))
    return rows.select("id", F.lit("aa:bb:cc:00:00:01").alias("mac"), F.concat(F.lit("d"), F.col("id") % 3).alias("mac_hash"),
                       (-60 - F.col("id") % 3).cast("int").alias("rssi"), ts.alias("ts"), F.lit("n").alias("name"), F.lit(1.0).alias("distance"),
                       *[F.lit("").alias(c) for c in ("service_uuid", "manufacturer_data", "environment", "sensor_id")])


@pytest.fixture
def tables_dir(spark, tmp_path):
    for name, declared in schema.TABLES.items():
        df = sightings(spark, 5) if name == "sightings" else spark.createDataFrame([], declared)
        df.write.parquet(tables.table_path(str(tmp_path), name))
    return str(tmp_path)


@pytest.fixture
def sorted_writes(monkeypatch):
    """For every Parquet write: whether its rows are sorted by day first."""
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plan = self._df._jdf.queryExecution().optimizedPlan().toString()
        side_by_side = int(self._df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        seen.append(bool(re.search(r"Sort \[day#\d+ ASC NULLS FIRST\]", plan)) or side_by_side < 5)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


@pytest.mark.parametrize("job", [
    enrichment.backfill_mac_hashes_job,
    history_plans.build_history_job,
    enrichment.backfill_device_names_job,
    ingestion.merge_legacy_sightings_job,
    enrichment.backfill_environments_job,
    enrichment.enrich_sightings_job,
])
def test_days_are_written_without_a_sort(spark, tables_dir, sorted_writes, job):
    assert job(spark, tables_dir).count() == 600
    assert sorted_writes and not any(sorted_writes)


def test_more_days_than_are_kept_open(spark, tmp_path):
    rows = sightings(spark, tables.OPEN_DAYS + 70)
    tables.write_sightings(rows, str(tmp_path / "out"))
    back = tables.read_sightings(spark, str(tmp_path / "out"))
    assert sorted(back.collect()) == sorted(rows.select(*back.columns).collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_stored_ids_are_not_broadcast(spark):
    rows = sightings(spark, 5)
    both = history.combined_sightings(rows, rows.withColumn("id", F.col("id") + 500))
    assert "Broadcast" not in both._jdf.queryExecution().executedPlan().toString()
    assert both.groupBy("source").count().sort("source").collect() == [("legacy", 500), ("stored", 600)]


def test_a_device_is_dealt_over_tasks(spark):
    rows = sightings(spark, 600).repartition(4).withColumn("mac_hash", F.lit("near"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        weak = series.weak_device_sightings(rows)
        assert weak.count() == 600 and weak.select(F.spark_partition_id()).distinct().count() > 1
        one_strong = rows.withColumn("rssi", F.when(F.col("id") == 7, -40).otherwise(F.col("rssi")))
        assert series.weak_device_sightings(one_strong).count() == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_exported_files_have_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "FILE_ROWS", 100, raising=False)
    export.export_sightings(sightings(spark, 5), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 6
    assert export.read_export(spark, str(tmp_path / "out")).count() == 600
