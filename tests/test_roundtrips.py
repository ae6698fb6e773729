"""Round trips and properties: export, payload encoding then ingest, repartitioning."""

import json

from helpers import assert_same_rows
from pyspark.sql import functions as F

from sightline.plans import ingestion, reports
from sightline.session import new_output_path
from sightline.sources import ingest, payloads
from sightline.sources.export import EXPORT_HEADERS, export_sightings, read_export
from sightline.sources.tables import read_table


def test_export_round_trip(spark, sf0001):
    back = ingestion.export_sightings_job(spark, sf0001)
    table = read_table(spark, sf0001, "sightings")
    assert tuple(back.columns) == EXPORT_HEADERS
    assert back.count() == table.count()
    expected = table.select(F.col("mac"), F.col("rssi").cast("string"),
                            F.date_format("ts", "yyyy-MM-dd HH:mm:ss")).collect()
    # A blank address is an empty cell, which reads back as NULL.
    got = back.select(F.coalesce("MAC", F.lit("")), "RSSI", "Zeitstempel").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def test_export_keeps_names_exactly(spark):
    """Names made up for the test."""
    names = [" padded ", 'a "quoted", one', "two\nlines"]
    rows = [("m", -40, n, 1.5, "", "", i) for i, n in enumerate(names)]
    table = spark.createDataFrame(rows, "mac string, rssi int, name string, distance double, service_uuid string, "
                                        "manufacturer_data string, s long").withColumn("ts", F.timestamp_seconds("s"))
    path = new_output_path(spark, "export_names")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        export_sightings(table, path)
        back = {(r["Name"], r["Distanz"], r["Zeitstempel"]) for r in read_export(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert back == {(n, "1.5", f"1970-01-01 00:00:0{i}") for i, n in enumerate(names)}


def test_encoded_payloads_ingest_back(spark, sf0001):
    old = read_table(spark, sf0001, "sightings_v1")
    docs = payloads.encode_scan_payloads(payloads.legacy_scans(old), "salt", threshold=-150)
    first = docs.orderBy("scan_ts").first()
    devices = json.loads(first["body"])["devices"]
    assert len(devices) == first["n_devices"]
    assert [d["rssi"] for d in devices] == sorted((d["rssi"] for d in devices), reverse=True)
    envelopes = docs.select(F.monotonically_increasing_id().alias("payload_id"), F.lit("s").alias("sensor_id"),
                            F.col("scan_ts").alias("received_at"), "body")
    stored = ingest.stored_sightings(ingest.parse_uploads(envelopes))
    assert stored.count() == docs.agg(F.sum("n_devices")).first()[0]
    assert stored.where((F.col("mac") != "") | (F.col("manufacturer_data") != "")).count() == 0


def test_reports_survive_repartitioning(spark, sf0001):
    df = read_table(spark, sf0001, "sightings")
    from sightline.operators import reports as ops
    assert_same_rows(ops.interval_stats(df.repartition(13)), reports.interval_stats_job(spark, sf0001))
    assert_same_rows(ops.active_seconds(df.repartition(5, "name")), ops.active_seconds(df))


def test_read_sightings_prunes_days(spark, sf0001, capsys):
    import datetime as dt

    from sightline.session import new_output_path
    from sightline.sources.tables import read_sightings, write_sightings
    path = new_output_path(spark, "test_prune")
    write_sightings(read_table(spark, sf0001, "sightings"), path)
    day = read_sightings(spark, path).agg(F.min("ts")).first()[0].replace(tzinfo=dt.timezone.utc)
    start = day.replace(hour=0, minute=0, second=0, microsecond=0)
    part = read_sightings(spark, path, start=start, end=start + dt.timedelta(hours=23))
    capsys.readouterr()
    part.explain()
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out
    assert part.count() == read_sightings(spark, path).where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=1)))).count()
