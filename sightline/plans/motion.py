"""Motion classification jobs.

The full job writes the feature table, trains and saves the forest, writes
the held-out report and the predictions for unlabelled devices, each under
one run folder of the session's shared checkpoint area.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from sightline.operators import motion
from sightline.session import new_output_path, use_utc
from sightline.sources.tables import read_table

#: Split and forest parameters of the standard job.
TEST_FRACTION = 0.3
SEED = 42
TREES = 100


def features_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Compute device features, write them for reuse and return them read back."""
    use_utc(spark)
    path = path or new_output_path(spark, "motion_features")
    motion.motion_features(read_table(spark, tables_dir, "sightings"), min_samples=4).write.parquet(path)
    return spark.read.parquet(path)


def _labelled(spark: SparkSession, tables_dir: str, features: DataFrame) -> DataFrame:
    return motion.attach_motion_labels(features, read_table(spark, tables_dir, "motion_labels"))


def motion_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device slope, variance, deviation and range of signal."""
    return features_table(spark, tables_dir)


def attach_motion_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device features with hand labels."""
    return _labelled(spark, tables_dir, features_table(spark, tables_dir))


def split_labeled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test split of the labelled devices."""
    return motion.split_labeled(attach_motion_labels_job(spark, tables_dir), TEST_FRACTION, SEED)


def _train_and_test(spark: SparkSession, tables_dir: str, root: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    labelled = _labelled(spark, tables_dir, features_table(spark, tables_dir, f"{root}/features"))
    split = motion.split_labeled(labelled, TEST_FRACTION, SEED).select("mac_hash", "is_test")
    rows = labelled.join(split, "mac_hash")
    model = motion.train_motion_model(rows.where(~rows["is_test"]), trees=TREES, seed=SEED)
    model.write().save(f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    tested = (motion.predict_motion(model, rows.where(rows["is_test"]).drop("is_test"))
              .select("mac_hash", "label", "predicted_label"))
    tested.write.parquet(f"{root}/test_predictions")
    return model, spark.read.parquet(f"{root}/test_predictions"), labelled


def train_motion_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forest; return its predictions for the test devices."""
    _, tested, _ = _train_and_test(spark, tables_dir, new_output_path(spark, "motion_model"))
    return tested


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out precision, recall, F1 and support of the trained forest."""
    return motion.classification_report(train_motion_model_job(spark, tables_dir))


def motion_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole motion job; returns the predictions for unlabelled devices."""
    root = new_output_path(spark, "motion_classification")
    model, tested, labelled = _train_and_test(spark, tables_dir, root)
    motion.classification_report(tested).write.parquet(f"{root}/report")
    unlabelled = labelled.where(labelled["label"].isNull()).drop("label")
    motion.predict_motion(model, unlabelled).select("mac_hash", "predicted_label").write.parquet(f"{root}/predictions")
    return spark.read.parquet(f"{root}/predictions")
