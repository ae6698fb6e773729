"""Starting streaming jobs with checkpointed, exactly-once sinks.

Append-mode aggregations write to a Parquet file sink, whose commit log
makes each micro-batch's files visible exactly once. Jobs that need batch
logic per micro-batch (ingest, the threshold as-of join) use
``foreachBatch`` and write each batch idempotently: a replayed batch adds only
the rows that are not stored yet. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.operators.scans import apply_threshold_changes
from sightline.sources import ingest
from sightline.sources.tables import read_existing

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed
    incrementally) unless the session already names a state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def append_missing(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` are not in ``path`` yet, so that a write cut short is completed."""
    stored = read_existing(df.sparkSession, path)
    if stored is not None:
        stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_stored_{k}"))
        df = df.join(stored, same, "left_anti")
    df.write.mode("append").parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(df: DataFrame, sink_path: str, checkpoint_path: str, partition_by: tuple[str, ...] = (),
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append the finalized rows of a streaming DataFrame to a Parquet sink."""
    use_rocksdb_state(df.sparkSession)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, interval).start()


def start_ingest(envelopes: DataFrame, root: str, checkpoint_path: str, available_now: bool = False,
                 interval: str | None = None) -> StreamingQuery:
    """Ingest a stream of upload envelopes into the sinks under ``root``.

    There is no watermark: late uploads are kept. Each micro-batch runs the
    batch ingest, which skips ids already stored, so replayed envelopes and
    replayed micro-batches never add a row twice.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ingest.ingest(spark, batch, f"{root}/sightings", f"{root}/rejects", f"{root}/receipts")

    writer = envelopes.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


def start_threshold_filter(snapshots: DataFrame, changes_path: str, sink_path: str, checkpoint_path: str,
                           width_seconds: int = 5, default: int = -80, available_now: bool = False,
                           interval: str | None = None) -> StreamingQuery:
    """Filter closed scan snapshots by their sensor's threshold at scan end.

    ``changes_path`` is the table the control stream appends threshold
    changes to; each micro-batch joins against its current content. Each
    batch's output goes to its own folder; a replayed batch adds the rows that
    are missing there.
    """
    use_rocksdb_state(snapshots.sparkSession)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        changes = spark.read.parquet(changes_path).select("seq", "sensor_id", "ts", "threshold")
        out = apply_threshold_changes(batch, changes, width_seconds=width_seconds, default=default)
        append_missing(out, f"{sink_path}/batch_id={batch_id}", ["sensor_id", "scan_ts", "mac_hash"])

    writer = snapshots.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()
