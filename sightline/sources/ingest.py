"""Ingest of sensor uploads.

An upload envelope is ``(payload_id, sensor_id, received_at, body)``; the body
is JSON text ``{"devices": [{...}, ...]}``. Bodies are parsed once, as
VARIANT, which tells an absent key from an explicit null and keeps numeric
strings. Each element becomes one row with its outcome, so the stored
rows, the quarantine list and the receipts all come from one parse; the
only shuffle is the one that drops replayed envelopes, and the receipts
reuse its partitioning by upload.

Row ids are ``payload_id * 65536 + position``, so re-ingesting the same
uploads always yields the same ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schema
from sightline.functions.time import utc_day
from sightline.sources.tables import read_existing, write_by_day, write_sightings

#: Most elements one upload may carry; larger uploads are rejected whole.
MAX_ELEMENTS = 65536

_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _member(el: Column, key: str) -> Column:
    return F.variant_get(el, f"$.{key}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v))


def _rssi(el: Column) -> Column:
    # A cast alone would also take a type suffix, as in "-40d".
    is_number = F.try_variant_get(el, "$.rssi", "string").rlike(_NUMBER_TEXT)
    return F.when(is_number, F.try_variant_get(el, "$.rssi", "double").try_cast("int"))


def _required(reason: Column, el: Column, key: str, kind_ok: Column | None) -> Column:
    v = _member(el, key)
    out = reason.when(v.isNull(), F.lit(f"missing {key}")).when(F.is_variant_null(v), F.lit(f"null {key}"))
    if kind_ok is not None:
        out = out.when(~kind_ok, F.lit(f"{key} has the wrong type"))
    return out


def element_reason(el: Column) -> Column:
    """Why an element cannot be stored, or NULL if it can."""
    reason = F.when(~_kind(el).startswith("OBJECT"), F.lit("element is not an object"))
    reason = _required(reason, el, "mac_hash", _kind(_member(el, "mac_hash")) == "STRING")
    reason = _required(reason, el, "name", _kind(_member(el, "name")) == "STRING")
    rssi_kind = _kind(_member(el, "rssi"))
    reason = _required(reason, el, "rssi", rssi_kind.rlike(_NUMBER_KIND) | (rssi_kind == "STRING"))
    reason = reason.when(_rssi(el).isNull(), F.lit("rssi is not a number in range"))
    reason = _required(reason, el, "distance", _kind(_member(el, "distance")).rlike(_NUMBER_KIND))
    for key in ("service_uuid", "manufacturer_data"):
        v = _member(el, key)
        reason = reason.when(v.isNotNull() & F.is_variant_null(v), F.lit(f"null {key}"))
    return reason


def _optional_text(el: Column, key: str) -> Column:
    v = _member(el, key)
    return F.when(v.isNull(), F.lit("")).otherwise(_text(v))


def _element_fields(el: Column) -> list[Column]:
    env = _member(el, "environment")
    return [
        F.try_variant_get(el, "$.mac_hash", "string").alias("mac_hash"),
        _rssi(el).alias("rssi"),
        F.try_variant_get(el, "$.name", "string").alias("name"),
        F.try_variant_get(el, "$.distance", "double").alias("distance"),
        _optional_text(el, "service_uuid").alias("service_uuid"),
        _optional_text(el, "manufacturer_data").alias("manufacturer_data"),
        F.when(env.isNull(), F.lit("")).when(F.is_variant_null(env), F.lit(None).cast("string"))
        .otherwise(_text(env)).alias("environment"),
    ]


def parse_uploads(envelopes: DataFrame, cluster_by_day: bool = False) -> DataFrame:
    """One row per element of each distinct upload, with its outcome.

    Columns: ``payload_id, sensor_id, received_at, pos, reason`` and the
    parsed fields. ``pos`` is the element's 0-based position; ``reason`` is
    why it cannot be stored, NULL when it is stored. An upload rejected as a
    whole (not JSON, not an object, ``devices`` null or not an array, too
    many elements) gives one row with ``pos`` NULL and the upload's reason;
    an upload with no ``devices`` key or an empty list gives one row with
    both NULL. Elements are exploded before they are validated, so the
    per-element expressions run in generated code with shared
    subexpressions rather than inside array lambdas.

    Replayed envelopes are whole-row copies, so they share the arrival day.
    With ``cluster_by_day`` the uploads are range-partitioned by (arrival
    day, payload id) and deduplicated on that pair in the same shuffle, so
    each task holds one or two days and writes few files per day partition;
    the result then carries the ``day`` column.
    """
    if cluster_by_day:
        distinct = (envelopes.withColumn("day", utc_day("received_at"))
                    .repartitionByRange("day", "payload_id").dropDuplicates(["day", "payload_id"]))
        carry = ("day",)
    else:
        distinct = envelopes.dropDuplicates(["payload_id"])
        carry = ()
    # In a repeated key the last value counts. Text after the document makes the list below invalid or longer.
    envelopes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    documents = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    parsed = (distinct.withColumn("_documents", documents)
              .withColumn("_v", F.when(F.size("_documents") == 1, F.col("_documents")[0])))
    parsed = (parsed.withColumn("_devices", F.variant_get("_v", "$.devices", "variant"))
              .withColumn("_arr", F.try_variant_get("_v", "$.devices", "array<variant>")))
    upload_reason = (F.when(F.col("_v").isNull(), F.lit("body is not valid JSON"))
                     .when(~F.col("body").rlike(r"^[ \t\n\r]*\{"), F.lit("body is not a JSON object"))
                     .when(F.col("_devices").isNull(), F.lit(None).cast("string"))
                     .when(F.is_variant_null("_devices"), F.lit("devices is null"))
                     .when(F.col("_arr").isNull(), F.lit("devices is not an array"))
                     .when(F.size("_arr") > MAX_ELEMENTS, F.lit(f"more than {MAX_ELEMENTS} elements")))
    parsed = parsed.withColumn("_upload_reason", upload_reason)
    elements = parsed.select(
        "payload_id", "sensor_id", "received_at", "_upload_reason", *carry,
        F.posexplode_outer(F.when(F.col("_upload_reason").isNull(), F.col("_arr"))).alias("pos", "_el"))
    el = F.col("_el")
    reason = F.when(el.isNull(), F.col("_upload_reason")).otherwise(element_reason(el))
    return elements.select("payload_id", "sensor_id", "received_at", F.col("pos").cast("int").alias("pos"),
                           reason.alias("reason"), *_element_fields(el), *carry)


def _is_stored() -> Column:
    return F.col("pos").isNotNull() & F.col("reason").isNull()


def stored_sightings(parsed: DataFrame) -> DataFrame:
    """Sightings of the stored elements of parsed uploads."""
    return (parsed.where(_is_stored())
            .select((F.col("payload_id") * F.lit(MAX_ELEMENTS) + F.col("pos")).alias("id"),
                    F.lit("").alias("mac"), "mac_hash", "rssi", F.col("received_at").alias("ts"), "name",
                    "distance", "service_uuid", "manufacturer_data", "environment", "sensor_id"))


def upload_rejects(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine list: rejected elements, and whole uploads with ``pos`` NULL.

    ``carry`` names extra upload columns to keep on each row.
    """
    return parsed.where(F.col("reason").isNotNull()).select("payload_id", "pos", "reason", *carry)


def upload_receipts(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One receipt per upload: status, stored count and ascending stored ids.

    ``error`` when the whole upload or every one of its elements is rejected,
    ``partial`` when only some elements are, else ``success`` (also without elements).
    Parsed rows are still partitioned by upload, so this needs no shuffle
    when it follows :func:`parse_uploads` directly.
    """
    whole = F.col("pos").isNull() & F.col("reason").isNotNull()
    bad = F.col("pos").isNotNull() & F.col("reason").isNotNull()
    row_id = F.col("payload_id") * F.lit(MAX_ELEMENTS) + F.col("pos")
    receipts = parsed.groupBy("payload_id", *carry).agg(
        F.bool_or(whole).alias("_whole"), F.count_if(_is_stored()).alias("count"), F.count_if(bad).alias("_bad"),
        F.array_sort(F.collect_list(F.when(_is_stored(), row_id))).alias("ids"))
    status = (F.when(F.col("_whole") | ((F.col("_bad") > 0) & (F.col("count") == 0)), F.lit("error"))
              .when(F.col("_bad") > 0, F.lit("partial"))
              .otherwise(F.lit("success")))
    return receipts.select("payload_id", status.alias("status"), "count", "ids", *carry)


def _new_rows(df: DataFrame, path: str, keys: list[str], days: list, lo: int, hi: int) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are not stored in ``path`` yet.

    Ids follow upload arrival order, so a batch covers a narrow range of its first
    key; the range filter reaches the Parquet reader, whose statistics skip the
    other row groups of those days.
    """
    stored = read_existing(df.sparkSession, path)
    if stored is None:
        return df
    stored = stored.where(F.col("day").isin(days) & F.col(keys[0]).between(lo, hi))
    stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_stored_{k}"))
    # The join may deal the rows anew by key; few days a task keep files few.
    return df.join(stored, same, "left_anti").repartitionByRange("day", keys[0])


def ingest(spark: SparkSession, envelopes: DataFrame, sightings_path: str, rejects_path: str,
           receipts_path: str) -> None:
    """Parse uploads once, then append stored rows, rejects and receipts.

    The parsed uploads are kept on the executors' disks for the three writes
    and released afterwards; a lost part is parsed again. Each sink is
    partitioned by the UTC day of arrival. Rows already in a sink (same day,
    within the batch's key range) are skipped, so ingesting the same uploads
    again, or replaying a micro-batch that was stored in part, adds only what
    is missing. Without uploads the sinks are created empty.
    """
    parsed = parse_uploads(envelopes, cluster_by_day=True).persist(StorageLevel.DISK_ONLY)
    try:
        days = [r["day"] for r in parsed.select("day").distinct().collect()]
        lo, hi = parsed.agg(F.min("payload_id"), F.max("payload_id")).first()
        sightings = stored_sightings(parsed).withColumn("day", utc_day("ts"))
        rejects, receipts = upload_rejects(parsed, carry=("day",)), upload_receipts(parsed, carry=("day",))
        if days:
            sightings = _new_rows(sightings, sightings_path, ["id"], days, lo * MAX_ELEMENTS,
                                  hi * MAX_ELEMENTS + MAX_ELEMENTS - 1)
            rejects = _new_rows(rejects, rejects_path, ["payload_id", "pos"], days, lo, hi)
            receipts = _new_rows(receipts, receipts_path, ["payload_id"], days, lo, hi)
        write_sightings(sightings, sightings_path, mode="append")
        write_by_day(rejects, rejects_path, mode="append")
        write_by_day(receipts, receipts_path, mode="append")
    finally:
        parsed.unpersist()


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantine table."""
    return spark.read.schema(schema.REJECTS).parquet(path).select(*schema.REJECTS.fieldNames())


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Read the receipts table."""
    return spark.read.schema(schema.RECEIPTS).parquet(path).select(*schema.RECEIPTS.fieldNames())


__all__ = ["MAX_ELEMENTS", "parse_uploads", "stored_sightings", "upload_rejects", "upload_receipts",
           "ingest", "read_rejects", "read_receipts"]
