"""Motion classification: per-device signal features, labels, split, forest, report.

A moving device's signal trends and spreads; a stationary one stays flat.
Features are computed per device without ever collecting a device's rows:
the least-squares slope of RSSI on the reading's position (0..n-1, ordered
by whole epoch second then id) is assembled from per-(device, minute)
co-moments, combined exactly with the parallel (Chan) update. Positions
inside a minute come from a window over that minute only; the minute's
offset is the count of the device's earlier readings. A device seen by every
sensor thus never sorts more than one minute of its readings in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.filters import motion_input

FEATURES = ("slope", "variance", "std_dev", "rssi_range")
CLASSES = ("moving", "stationary")
#: Hash buckets used to rank devices for the split without a single-task sort.
SPLIT_BUCKETS = 65536
CHUNK_SECONDS = 60


def motion_features(df: DataFrame, min_samples: int = 4, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``(mac_hash, slope, variance, std_dev, rssi_range)`` per device with at
    least ``min_samples`` readings. Variance and deviation are population
    statistics; repeated sightings count as separate readings."""
    rows = motion_input(df).withColumn("_chunk", F.floor(F.col("epoch_s") / F.lit(chunk_seconds)))
    in_chunk = Window.partitionBy("mac_hash", "_chunk").orderBy("epoch_s", "id")
    ranked = rows.withColumn("_r", (F.row_number().over(in_chunk) - 1).cast("double"))
    chunks = ranked.groupBy("mac_hash", "_chunk").agg(
        F.count(F.lit(1)).cast("double").alias("n_k"),
        F.avg("rssi").alias("y_k"),
        (F.covar_pop("_r", "rssi") * F.count(F.lit(1))).alias("c_k"),
        (F.var_pop("rssi") * F.count(F.lit(1))).alias("m2_k"),
        F.min("rssi").alias("lo"), F.max("rssi").alias("hi"))
    ordered = Window.partitionBy("mac_hash").orderBy("_chunk")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunks = (chunks
              .withColumn("_offset", F.coalesce(F.sum("n_k").over(before), F.lit(0.0)))
              .withColumn("_n", F.sum("n_k").over(whole))
              .withColumn("_y", F.sum(F.col("n_k") * F.col("y_k")).over(whole) / F.col("_n")))
    x_k = F.col("_offset") + (F.col("n_k") - 1) / 2
    x = (F.col("_n") - 1) / 2
    dy = F.col("y_k") - F.col("_y")
    per_device = chunks.groupBy("mac_hash").agg(
        F.first("_n").alias("n"),
        F.sum(F.col("c_k") + F.col("n_k") * (x_k - x) * dy).alias("sxy"),
        F.sum(F.col("m2_k") + F.col("n_k") * dy * dy).alias("m2"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    n = F.col("n")
    variance = F.col("m2") / n
    return (per_device.where(n >= F.lit(min_samples))
            .select("mac_hash",
                    (F.col("sxy") / (n * (n * n - 1) / 12)).alias("slope"),
                    variance.alias("variance"), F.sqrt(variance).alias("std_dev"),
                    (F.col("hi") - F.col("lo")).cast("int").alias("rssi_range")))


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per device: the entry with the highest ``seq``."""
    return labels.groupBy("mac_hash").agg(F.max_by("label", "seq").alias("label"))


def attach_motion_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features with their hand label, NULL where the device is not listed."""
    return features.join(latest_labels(labels), "mac_hash", "left")


def split_labeled(labelled: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """``(mac_hash, label, is_test)`` for labelled devices; exactly
    ``ceil(test_fraction * n)`` are test rows.

    Devices are ordered by a seeded SHA-256 of their key, so the split is the
    same on every run whatever the partitioning. The global rank is built
    from a rank inside each hash bucket plus the bucket's offset, so no
    single task sorts all devices.
    """
    rows = labelled.where(F.col("label").isNotNull()).select("mac_hash", "label")
    hashed = (rows.withColumn("_h", F.sha2(F.concat(F.col("mac_hash"), F.lit(f"#{seed}")), 256))
              .withColumn("_b", F.conv(F.substring("_h", 1, 4), 16, 10).cast("int")))
    local = hashed.withColumn("_lr", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "mac_hash")))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    in_order = Window.orderBy("_b")
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_c").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                                                    F.lit(0)))
               .withColumn("_total", F.sum("_c").over(in_order.rowsBetween(Window.unboundedPreceding,
                                                                            Window.unboundedFollowing))))
    ranked = local.join(F.broadcast(offsets), "_b")
    n_test = F.ceil(F.lit(float(test_fraction)) * F.col("_total"))
    return ranked.select("mac_hash", "label", ((F.col("_off") + F.col("_lr")) <= n_test).alias("is_test"))


def _with_label_index(df: DataFrame) -> DataFrame:
    return df.withColumn("_label_index", F.when(F.col("label") == CLASSES[0], 0.0)
                         .when(F.col("label") == CLASSES[1], 1.0))


def train_motion_model(train: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = 30) -> PipelineModel:
    """Random forest on the four features; moving is class 0, stationary 1.

    Gini impurity, bootstrap samples and square-root feature sampling; the
    depth is Spark's maximum, standing in for an unlimited depth.
    """
    if train.limit(1).count() == 0:
        raise ValueError("no labelled training devices")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label_index", predictionCol="_prediction",
                                    numTrees=trees, seed=seed, impurity="gini", bootstrap=True,
                                    featureSubsetStrategy="sqrt", maxDepth=max_depth,
                                    maxMemoryInMB=1024, rawPredictionCol="_raw", probabilityCol="_probability")
    return Pipeline(stages=[assembler, forest]).fit(_with_label_index(train))


def predict_motion(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` plus ``predicted_label`` ('moving' or 'stationary')."""
    scored = model.transform(features)
    predicted = F.when(F.col("_prediction") == 0.0, F.lit(CLASSES[0])).otherwise(F.lit(CLASSES[1]))
    return scored.withColumn("predicted_label", predicted).select(*features.columns, "predicted_label")


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and
    weighted averages, from ``(label, predicted_label)`` rows. Undefined
    ratios are 0."""
    truth, pred = F.col("label"), F.col("predicted_label")
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(truth == pred).alias("correct")]
    for i, c in enumerate(CLASSES):
        aggs += [F.count_if((truth == c) & (pred == c)).alias(f"tp{i}"),
                 F.count_if(truth == c).alias(f"sup{i}"), F.count_if(pred == c).alias(f"pp{i}")]
    t = scored.agg(*aggs)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    for i in range(len(CLASSES)):
        p, r = ratio(F.col(f"tp{i}"), F.col(f"pp{i}")), ratio(F.col(f"tp{i}"), F.col(f"sup{i}"))
        t = t.withColumn(f"p{i}", p).withColumn(f"r{i}", r)
        t = t.withColumn(f"f{i}", ratio(2 * F.col(f"p{i}") * F.col(f"r{i}"), F.col(f"p{i}") + F.col(f"r{i}")))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    k = len(CLASSES)
    macro = [sum(F.col(f"{m}{i}") for i in range(k)) / k for m in ("p", "r", "f")]
    weighted = [ratio(sum(F.col(f"{m}{i}") * F.col(f"sup{i}") for i in range(k)), F.col("total"))
                for m in ("p", "r", "f")]
    rows = [row(c, F.col(f"p{i}"), F.col(f"r{i}"), F.col(f"f{i}"), F.col(f"sup{i}")) for i, c in enumerate(CLASSES)]
    rows += [row("accuracy", F.lit(None), F.lit(None), ratio(F.col("correct"), F.col("total")), F.col("total")),
             row("macro avg", *macro, F.col("total")), row("weighted avg", *weighted, F.col("total"))]
    return t.select(F.inline(F.array(*rows)))
