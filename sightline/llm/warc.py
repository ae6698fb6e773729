"""Web archives with a two-level capture index.

Every page becomes a record of a WARC file, each its own gzip member. The index
lists the captures by URL, host reversed, so that a site's pages are neighbours. Its
sorted lines are compressed in blocks, and a sparse directory names each block's first
line. A lookup finds the block by binary search in the directory, reads that range of
the index, searches it, and reads only the record's range of the archive.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sightline.llm.staging import stage, table
from sightline.session import new_output_path

#: Payloads of at least this many bytes are stored once.
LEAST_REVISIT = 1000
#: Lines in a block of the index.
BLOCK_LINES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 64

_CAPTURES = "capture string, file string, position long, bytes long"
_BLOCKS = "first string, file string, position long, bytes long"
_RECORDS = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
            "payload_digest string, refers_to long")


#: Spark's names of shared stores, and what Arrow calls them.
STORES = {"s3a://": "s3://", "s3n://": "s3://", "wasb://": "abfs://", "wasbs://": "abfss://", "dbfs:/": "/dbfs/"}


def arrow_path(folder: str) -> str:
    """A folder that Spark can use, as Arrow names it."""
    for ours, theirs in STORES.items():
        if folder.startswith(ours):
            return theirs + folder[len(ours):].lstrip("/")
    return folder


def _store(folder: str) -> tuple[FileSystem, str]:
    try:
        return FileSystem.from_uri(arrow_path(folder))
    except pa.ArrowInvalid as error:
        raise ValueError(f"an archive can't be kept in {folder}: Arrow doesn't know this kind of store") from error


def url_key(url: str | None) -> str:
    """The URL with its host reversed: ``com,example,www)/path``."""
    if url is None:
        return ""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url)
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="%/:=&?~#+!$,;'@()*[]")


def _capture(url: str | None, page_id: int | None) -> str:
    """A capture's line in the index begins with its URL's key and, so that none is twice there, its page."""
    return f"{url_key(url)} {'-' if page_id is None else page_id}"


@F.arrow_udf(StringType())
def _captures(urls: pa.Array, pages: pa.Array) -> pa.Array:
    return pa.array([_capture(u, p) for u, p in zip(urls.to_pylist(), pages.to_pylist())], pa.string())


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id % _NO_ID)}>"


def _page_id(record_id: str) -> int | None:
    number = uuid.UUID(record_id[10:-1]).int
    return None if number == _NO_ID else number - _NO_ID * (number >= _NO_ID // 2)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, response: int | None, date: str) -> bytes:
    """A WARC record; one that repeats the payload of ``response`` leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if response is not None else http + payload
    head = {"WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": _record_id(page_id),
            "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if response is not None:
        head |= {"WARC-Refers-To": _record_id(response), "WARC-Profile": IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of a record; a revisit has no payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload": None if revisit else payload,
            "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest,
            "refers_to": _page_id(fields["WARC-Refers-To"]) if revisit else None}


def _gzip(data: bytes) -> bytes:
    return (z := zlib.compressobj(wbits=31)).compress(data) + z.flush()


def _write_records(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to a file of its own; yield where each one is."""
    store, path = _store(folder)
    file, position = f"{uuid.uuid4().hex}.warc.gz", 0
    with store.open_output_stream(f"{path}/{file}", compression=None) as out:
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                out.write(data := _gzip(record(page["page_id"], page["url"], page["payload"], page["digest"],
                                               page["response"], date)))
                rows.append((_capture(page["url"], page["page_id"]), file, position, len(data)))
                position += len(data)
            yield pa.RecordBatch.from_pylist([dict(zip(("capture", "file", "position", "bytes"), r)) for r in rows],
                                             pa.schema([("capture", pa.string()), ("file", pa.string()),
                                                        ("position", pa.int64()), ("bytes", pa.int64())]))


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted lines in compressed blocks, then their directory; yield the first line."""
    store, path = _store(folder)
    file, position, lines, directory = f"{uuid.uuid4().hex}.cdx.gz", 0, [], []
    with store.open_output_stream(f"{path}/{file}", compression=None) as out:
        def write_block() -> None:
            nonlocal position
            data = _gzip("\n".join(lines).encode())
            directory.append(f"{lines[0].split(chr(9))[0]}\t{position}\t{len(data)}")
            out.write(data)
            position += len(data)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                lines.append("\t".join(map(str, row.values())))
                if len(lines) == BLOCK_LINES:
                    write_block()
        if lines:
            write_block()
        out.write(data := _gzip("\n".join(directory).encode()))
    if directory:
        yield pa.RecordBatch.from_pydict({"first": [directory[0].split("\t")[0]], "file": [file],
                                          "position": [position], "bytes": [len(data)]})


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return its table of index files.

    Of pages with equal html of at least ``LEAST_REVISIT`` bytes the one with the
    largest id holds the payload and the others refer to it. A null html is an
    empty page. The folder must be one that all executors share. A task that runs
    again writes new files; the index names only those of the tasks that finished.
    """
    spark = pages.sparkSession
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    read = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = (read.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy(F.col("digest").alias("_digest"))
             .agg(F.max("page_id").alias("_response"), F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    response = F.when(~F.col("page_id").eqNullSafe(F.col("_response")), F.col("_response"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = stage(read.join(first, F.col("digest") == F.col("_digest"), "left")
                     .select("page_id", "url", "payload", "digest", response.alias("response"))
                     .mapInArrow(lambda b: _write_records(b, folder, date), _CAPTURES), "warc_captures")
    return stage(captures.repartitionByRange("capture").sortWithinPartitions("capture")
                 .mapInArrow(lambda b: _write_index(b, folder), _BLOCKS), "warc_index")


class _Archive:
    """Reads captures of one archive; keeps the directory and block used last."""

    def __init__(self, folder: str, index: list[tuple[str, str, int, int]]):
        self.store, self.path = _store(folder)
        self.index, self.starts = index, [i[0] for i in index]
        self.file = functools.lru_cache(16)(lambda name: self.store.open_input_file(f"{self.path}/{name}"))
        self.lines = functools.lru_cache(4)(self._lines)

    def _range(self, file: str, position: int, size: int) -> bytes:
        return zlib.decompress(self.file(file).read_at(size, position), wbits=31)

    def _lines(self, file: str, position: int, size: int) -> tuple[list[str], list[list[str]]]:
        rows = [line.split("\t") for line in self._range(file, position, size).decode().split("\n")]
        return [row[0] for row in rows], rows

    def read(self, capture: str) -> dict | None:
        _, file, position, size = self.index[max(bisect_right(self.starts, capture) - 1, 0)]
        keys, rows = self.lines(file, position, size)
        _, position, size = rows[max(bisect_right(keys, capture) - 1, 0)]
        keys, rows = self.lines(file, int(position), int(size))
        at = bisect_right(keys, capture) - 1
        if at < 0 or keys[at] != capture:
            return None
        return parse_record(self._range(rows[at][1], int(rows[at][2]), int(rows[at][3])))


def read_captures(wanted: DataFrame, folder: str, index: DataFrame) -> DataFrame:
    """The archived records of the pages in ``wanted`` (page_id, url); unknown ones are left out.

    ``index`` comes from :func:`write_archive`. It has a row for each index file, as
    many as the session has shuffle partitions at most, and is sent to every task.
    """
    files = sorted(tuple(row) for row in index.collect())
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Archive(folder, files)
        for batch in batches:
            captures = batch["capture"].to_pylist() if files else []
            for k in range(0, len(captures), 500):
                found = (archive.read(c) for c in captures[k:k + 500])
                yield pa.RecordBatch.from_pylist([r for r in found if r], schema)

    # Short rows stand for whole records, so their number of tasks is set instead of left to their size.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (wanted.select(_captures("url", F.col("page_id").cast("long")).alias("capture"))
            .repartitionByRange(tasks, "capture").sortWithinPartitions("capture").mapInArrow(read, _RECORDS))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then look each one up again."""
    pages, folder = table(spark, tables_dir, "pages"), new_output_path(spark, "warc")
    index = write_archive(pages, folder)
    return read_captures(pages, folder, index).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                      "refers_to")
