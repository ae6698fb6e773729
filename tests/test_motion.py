"""Motion features against a brute-force computation, split and model checks."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sightline.operators import motion
from sightline.plans import motion as jobs
from sightline.sources.tables import read_table


def test_features_match_numpy(spark, sf001):
    rows = read_table(spark, sf001, "sightings").select(
        "id", "mac_hash", "rssi", F.unix_seconds("ts").alias("s")).toPandas()
    expected = {}
    for key, g in rows.sort_values(["s", "id"]).groupby("mac_hash"):
        if len(g) < 4:
            continue
        y = g["rssi"].to_numpy(dtype=float)
        x = np.arange(len(y), dtype=float)
        expected[key] = (np.polyfit(x, y, 1)[0], np.var(y), np.std(y), int(y.max() - y.min()))
    got = {r["mac_hash"]: (r["slope"], r["variance"], r["std_dev"], r["rssi_range"])
           for r in motion.motion_features(read_table(spark, sf001, "sightings"), chunk_seconds=600).collect()}
    assert set(got) == set(expected)
    for key, (slope, var, std, rng) in expected.items():
        g = got[key]
        assert np.isclose(g[0], slope, rtol=1e-9, atol=1e-9), key
        assert np.isclose(g[1], var, rtol=1e-9, atol=1e-9)
        assert np.isclose(g[2], std, rtol=1e-9, atol=1e-9)
        assert g[3] == rng


def test_split_size_and_stability(spark):
    # Made-up labelled devices.
    rows = [(f"dev{i:03d}", "moving" if i % 3 else "stationary") for i in range(101)]
    df = spark.createDataFrame(rows + [("unlabelled", None)], "mac_hash string, label string")
    a = motion.split_labeled(df)
    b = motion.split_labeled(df.repartition(7))
    got_a = {r["mac_hash"]: r["is_test"] for r in a.collect()}
    got_b = {r["mac_hash"]: r["is_test"] for r in b.collect()}
    assert got_a == got_b
    assert len(got_a) == 101 and sum(got_a.values()) == 31


def test_training_is_accurate(spark, data_root):
    tested = jobs.train_motion_model_job(spark, f"{data_root}/sf0.1")
    pdf: pd.DataFrame = tested.toPandas()
    assert len(pdf) > 0
    assert (pdf["label"] == pdf["predicted_label"]).mean() >= 0.85


def test_classification_only_scores_unlabelled(spark, sf001):
    predictions = jobs.motion_classification_job(spark, sf001)
    labelled = jobs.attach_motion_labels_job(spark, sf001)
    unlabelled = {r[0] for r in labelled.where(F.col("label").isNull()).select("mac_hash").collect()}
    got = {r["mac_hash"]: r["predicted_label"] for r in predictions.collect()}
    assert set(got) == unlabelled
    assert set(got.values()) <= {"moving", "stationary"}
