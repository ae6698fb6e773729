"""Enrichment and metric golden cases."""


from sightline import schema
from sightline.functions.device import path_loss_distance
from sightline.operators import enrich
from sightline.operators.motion import classification_report
from sightline.operators.scans import apply_threshold_changes
from sightline.sources.registry import load_vendor_registry


def test_salted_hash_and_blank_address(spark):
    df = spark.createDataFrame([(1, "02:00:00:00:00:01", ""), (2, "", "a")], "id long, mac string, mac_hash string")
    got = {r["id"]: r["mac_hash"] for r in enrich.backfill_mac_hashes(df, "test-salt").collect()}
    assert got == {1: "6f9713019133af044a06e7eade7ee2e9d18c374eeec5e1dbf0605d095d2579e2", 2: "a"}
    twice = enrich.backfill_mac_hashes(enrich.backfill_mac_hashes(df, "test-salt"), "test-salt")
    assert {r["id"]: r["mac_hash"] for r in twice.collect()} == got


def test_path_loss_distance(spark):
    df = spark.createDataFrame([(-40,), (-60,), (-80,)], "rssi int")
    got = [r[0] for r in df.select(path_loss_distance("rssi")).collect()]
    assert [round(x, 12) for x in got] == [0.1, 1.0, 10.0]
    got = [r[0] for r in df.select(path_loss_distance("rssi", -140)).collect()]
    assert [round(x, 15) for x in got] == [0.00001, 0.0001, 0.001]


def registry(spark):
    # Made-up registry lines: a rename, a base-16 twin and a tab-padded entry.
    lines = [(1, "02-00-0A (hex)\t\tOld"), (2, "02000A (base 16)\t\tSkip"), (3, "02-00-0A (hex)\t\tAcme"),
             (4, "\t0a-bb-cc   (hex)\t\tLower Co \t")]
    return load_vendor_registry(spark.createDataFrame(lines, schema.REGISTRY_LINES))


def test_registry_parse(spark):
    got = {r["oui"]: r["vendor"] for r in registry(spark).collect()}
    assert got == {"02:00:0a": "Acme", "0a:bb:cc": "Lower Co"}


def test_attach_vendor(spark):
    df = spark.createDataFrame([(1, "02:00:0A:00:00:01"), (2, ""), (3, "ff:ff:ff:00:00:00"), (4, "0A:BB")],
                               "id long, mac string")
    got = {r["id"]: r["vendor"] for r in enrich.attach_vendor(df, registry(spark)).collect()}
    assert got == {1: "Acme", 2: "Unbekannt", 3: "Unbekannt", 4: "Unbekannt"}


def test_device_names_last_wins_and_blank(spark):
    df = spark.createDataFrame([(1, "m1", "old"), (2, "M1", "keep"), (3, "", "blank"), (4, "m2", "x")],
                               "id long, mac string, name string")
    names = spark.createDataFrame([(1, "m1", "first"), (2, "m1", "second"), (3, "x", "y")], schema.DEVICE_NAMES)
    got = {r["id"]: r["name"] for r in enrich.backfill_device_names(df, names).collect()}
    assert got == {1: "second", 2: "keep", 3: "blank", 4: "x"}
    names_blank = names.union(spark.createDataFrame([(4, "", "nameless")], schema.DEVICE_NAMES))
    got = {r["id"]: r["name"] for r in enrich.backfill_device_names(df, names_blank).collect()}
    assert got[3] == "nameless"


def test_many_long_rules_leave_few_per_day(spark):
    """Five hundred year-long rules, made up for the test; the newest covers a day, a later one its morning."""
    rules = spark.range(500).selectExpr("id as seq", "timestamp'2025-01-01 08:00:00' as start_ts",
                                        "timestamp'2025-12-31 20:00:00' as end_ts", "'rule' || id as environment")
    rules = rules.union(spark.sql("select 900L, timestamp'2025-06-01 00:00:00', timestamp'2025-06-01 11:59:59', 'am'"))
    lookup = enrich.environment_lookup(rules).selectExpr("_env_day", "size(_env_rules) as n")
    assert lookup.where("_env_day between '2025-01-02' and '2025-12-30'").selectExpr("max(n)").first()[0] == 2
    times = ["2025-01-01 07:00:00", "2025-01-01 08:00:00", "2025-06-01 10:00:00", "2025-06-01 12:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("cast(t as timestamp) as ts", "'old' as environment")
    got = enrich.backfill_environments(df, rules).orderBy("ts").collect()
    assert [r["environment"] for r in got] == ["old", "rule499", "am", "rule499"]


def test_threshold_at_equal_times(spark):
    """Of two changes at a scan's end the one with the higher number counts; a scan without a sensor has the default."""
    changes = spark.sql("select * from values (2L, 's1', timestamp'2025-04-21 10:00:05', -40), "
                        "(1L, 's1', timestamp'2025-04-21 10:00:05', -90), (3L, null, timestamp'2025-04-21 09:00:00', -30) "
                        "as t(seq, sensor_id, ts, threshold)")
    scans = spark.sql("select 1L as id, s as sensor_id, timestamp'2025-04-21 10:00:00' as scan_ts, m as mac_hash, r as rssi "
                      "from values ('s1', 'a', -40), ('s1', 'b', -41), (null, 'c', -80), ('s2', 'd', -81) as t(s, m, r)")
    got = apply_threshold_changes(scans, changes).select("mac_hash", "threshold").collect()
    assert sorted(map(tuple, got)) == [("a", -40), ("c", -80)]


def test_classification_report_exact(spark):
    truth = ["moving", "moving", "moving", "stationary"]
    pred = ["moving", "moving", "stationary", "stationary"]
    df = spark.createDataFrame(list(zip(truth, pred)), "label string, predicted_label string")
    got = {r["label"]: r for r in classification_report(df).collect()}
    m, s = got["moving"], got["stationary"]
    assert (m["precision"], round(m["recall"], 12), round(m["f1"], 12), m["support"]) == (1.0, round(2 / 3, 12), 0.8, 3)
    assert (s["precision"], s["recall"], round(s["f1"], 12), s["support"]) == (0.5, 1.0, round(2 / 3, 12), 1)
    assert got["accuracy"]["f1"] == 0.75 and got["accuracy"]["precision"] is None
    assert abs(got["macro avg"]["f1"] - (0.8 + 2 / 3) / 2) < 1e-12
    assert abs(got["weighted avg"]["recall"] - 0.75) < 1e-12


def test_classification_report_undefined_ratios_are_zero(spark):
    df = spark.createDataFrame([("moving", "moving")], "label string, predicted_label string")
    got = {r["label"]: r for r in classification_report(df).collect()}
    assert (got["stationary"]["precision"], got["stationary"]["recall"], got["stationary"]["f1"]) == (0.0, 0.0, 0.0)
