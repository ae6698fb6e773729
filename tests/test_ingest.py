"""Upload ingest: element validation, receipts and idempotent reruns."""

import os

from pyspark.sql import functions as F

from sightline import schema
from sightline.operators.history import sensor_health
from sightline.plans.ingestion import run_ingest
from sightline.session import new_output_path
from sightline.sources import ingest
from sightline.sources.tables import read_sightings, read_table

# A made-up element as the uploading sensor writes it, empty key included.
BASE = '{"mac":"","mac_hash":"a","rssi":-40,"name":"","distance":0.1,"":""}'


def envelopes(spark, bodies):
    rows = [(i + 1, "s1", "2025-04-21 10:00:00", b) for i, b in enumerate(bodies)]
    return (spark.createDataFrame(rows, "payload_id long, sensor_id string, received_at string, body string")
            .withColumn("received_at", F.to_timestamp("received_at")))


def outcome(spark, body):
    parsed = ingest.parse_uploads(envelopes(spark, [body]))
    stored = ingest.stored_sightings(parsed).collect()
    rejects = ingest.upload_rejects(parsed).collect()
    receipt = ingest.upload_receipts(parsed).first()
    return stored, rejects, receipt


def test_one_element_defaults(spark):
    stored, rejects, receipt = outcome(spark, '{"devices":[' + BASE + ']}')
    assert len(stored) == 1 and not rejects and receipt["status"] == "success"
    r = stored[0]
    assert (r["id"], r["mac"], r["service_uuid"], r["manufacturer_data"], r["environment"]) == (65536, "", "", "", "")


def test_null_environment_stays_null(spark):
    stored, _, _ = outcome(spark, '{"devices":[' + BASE.replace('"":""', '"environment":null') + ']}')
    assert stored[0]["environment"] is None


def test_rssi_text_and_fraction(spark):
    for value in ('"-40"', "-40.7", '"-40.7"'):
        stored, _, _ = outcome(spark, '{"devices":[' + BASE.replace("-40", value) + ']}')
        assert stored[0]["rssi"] == -40


def test_empty_uploads_succeed(spark):
    for body in ("{}", '{"devices":[]}'):
        stored, rejects, receipt = outcome(spark, body)
        assert not stored and not rejects
        assert (receipt["status"], receipt["count"], receipt["ids"]) == ("success", 0, [])


def test_bad_middle_element_is_quarantined(spark):
    bad = BASE.replace('"rssi":-40,', "")
    stored, rejects, receipt = outcome(spark, '{"devices":[' + ",".join([BASE, bad, BASE]) + ']}')
    assert [r["id"] for r in stored] == [65536, 65538]
    assert [(r["payload_id"], r["pos"]) for r in rejects] == [(1, 1)]
    assert (receipt["status"], receipt["count"], receipt["ids"]) == ("partial", 2, [65536, 65538])


def test_whole_upload_errors(spark):
    for body in ('{"devices":[{"mac":"', "[" + BASE + "]", '{"devices":null}', '{"devices":3}', "", "<html>"):
        stored, rejects, receipt = outcome(spark, body)
        assert not stored
        assert [(r["pos"]) for r in rejects] == [None]
        assert receipt["status"] == "error"


def test_upload_of_bad_elements_only_is_an_error(spark):
    """Uploads made up for the test: only bad elements, some of them, none at all."""
    uploads = envelopes(spark, ['{"devices":[1,{"mac_hash":null}]}', '{"devices":[1,' + BASE + "]}", '{"devices":[]}'])
    expected = {(1, "error", 0), (2, "partial", 1), (3, "success", 0)}
    parsed = ingest.parse_uploads(uploads)
    assert {tuple(r)[:3] for r in ingest.upload_receipts(parsed).collect()} == expected
    paths = run_ingest(spark, uploads, new_output_path(spark, "test_bad_elements"))
    assert {tuple(r)[:3] for r in ingest.read_receipts(spark, paths["receipts"]).collect()} == expected
    health = sensor_health(ingest.upload_receipts(parsed, carry=("sensor_id", "received_at"))).first()
    assert [health[c] for c in ("uploads", "failed", "partial", "idle", "stored")] == [3, 1, 1, 1, 1]


def test_wrong_types_and_nulls_rejected(spark):
    cases = [BASE.replace('"mac_hash":"a"', '"mac_hash":7'), BASE.replace('"name":""', '"name":null'),
             BASE.replace("0.1", '"0.1"'), BASE.replace("-40", "true"), BASE.replace("-40", '"loud"'),
             BASE.replace('"":""', '"service_uuid":null'), "5"]
    for el in cases:
        stored, rejects, _ = outcome(spark, '{"devices":[' + el + ']}')
        assert not stored and [r["pos"] for r in rejects] == [0], el


def test_replayed_envelopes_count_once(spark):
    env = envelopes(spark, ['{"devices":[' + BASE + ']}'])
    parsed = ingest.parse_uploads(env.unionByName(env))
    assert ingest.stored_sightings(parsed).count() == 1
    assert ingest.upload_receipts(parsed).count() == 1


def test_ingest_job_rerun_adds_nothing(spark, sf0001):
    uploads = read_table(spark, sf0001, "uploads")
    root = new_output_path(spark, "test_ingest")
    paths = run_ingest(spark, uploads, root)
    first = read_sightings(spark, paths["sightings"]).count()
    receipts = spark.read.parquet(paths["receipts"]).count()
    run_ingest(spark, uploads, root)
    again = read_sightings(spark, paths["sightings"])
    assert again.count() == first
    assert again.select("id").distinct().count() == first
    assert spark.read.parquet(paths["receipts"]).count() == receipts
    assert os.path.basename(paths["sightings"]) == "sightings"
    assert set(spark.read.parquet(paths["sightings"]).columns) == set(schema.SIGHTING_COLUMNS) | {"day"}


def test_legacy_merge_rerun_adds_nothing(spark, sf0001):
    from sightline.sources import legacy
    from sightline.sources.tables import write_sightings

    target = new_output_path(spark, "test_merge")
    write_sightings(read_table(spark, sf0001, "sightings"), target)
    dump = legacy.upgrade_sightings(read_table(spark, sf0001, "sightings_v1"))
    legacy.merge_legacy(spark, target, dump, new_output_path(spark, "test_merge_stage"))
    once = read_sightings(spark, target)
    n = once.count()
    assert n == once.select("id").distinct().count()
    legacy.merge_legacy(spark, target, dump, new_output_path(spark, "test_merge_stage"))
    assert read_sightings(spark, target).count() == n


def test_malformed_bodies_and_numbers(spark):
    """Bodies made up for the test: text after the document, a repeated key, a number with a type suffix."""
    element = '{"mac_hash":"a","rssi":%s,"name":"n","distance":1.0}'
    bodies = ['{"devices":[%s]} x' % (element % "-40"), '{"devices":[%s]}' % (element % '-50,"rssi":-40'),
              '{"devices":[%s]}' % (element % '"-40d"'), '{"devices":[%s]}' % (element % '"-40"')]
    parsed = ingest.parse_uploads(envelopes(spark, bodies))
    assert {r["payload_id"] for r in ingest.upload_rejects(parsed).collect()} == {1, 3}
    assert sorted((r["id"] // 65536, r["rssi"]) for r in ingest.stored_sightings(parsed).collect()) == [(2, -40), (4, -40)]


def test_no_uploads_leave_empty_sinks(spark):
    paths = run_ingest(spark, envelopes(spark, ["{}"]).limit(0), new_output_path(spark, "test_no_uploads"))
    assert read_sightings(spark, paths["sightings"]).count() == 0
    assert ingest.read_rejects(spark, paths["rejects"]).count() == 0
    assert ingest.read_receipts(spark, paths["receipts"]).count() == 0


def test_missing_rejects_are_added(spark):
    """The first run stored only one of an upload's two rejects."""
    root = new_output_path(spark, "test_missing_rejects")
    uploads = envelopes(spark, ['{"devices":[1,2]}', "no document"])
    parsed = ingest.upload_rejects(ingest.parse_uploads(uploads, cluster_by_day=True), carry=("day",))
    parsed.where("pos = 0").write.partitionBy("day").parquet(f"{root}/rejects")
    for _ in range(2):
        paths = run_ingest(spark, uploads, root)
        stored = ingest.read_rejects(spark, paths["rejects"]).select("payload_id", "pos").collect()
        assert sorted(map(tuple, stored), key=repr) == [(1, 0), (1, 1), (2, None)]


def test_merge_writes_few_files_per_day(spark, sf0001):
    from sightline.sources import legacy
    from sightline.sources.tables import write_sightings

    target = new_output_path(spark, "test_merge_files")
    write_sightings(read_table(spark, sf0001, "sightings").limit(1), target)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        legacy.merge_legacy(spark, target, legacy.upgrade_sightings(read_table(spark, sf0001, "sightings_v1")),
                            new_output_path(spark, "test_merge_files_stage"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    files = spark.read.parquet(target).select("day", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("day").count().agg(F.max("count")).first()[0] <= 3
