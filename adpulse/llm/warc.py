"""WARC archives: a writer that stores repeated payloads once, and a splittable reader.

Every record is a gzip member of its own, so readers can start at any member.
The reader deals byte ranges of the archives to its tasks.  A task scans its
range for the gzip magic, takes a candidate as a member only if it decompresses
to a WARC header, and owns the records that start inside its range, reading
past its end to finish the last one.  A lost task repeats only its own range.

A null payload counts as empty.  Rows that share the largest page id of their
payload are all responses.  A null page id makes a record that reads back with
a null id; no other record refers to it.  An empty table gives an empty
archive, which reads back as no rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import broadcast_if_small, store
from adpulse.plans.tables import load
from adpulse.sources.workspace import new_run_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_SIZE = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    record = "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"
    member = zlib.compress(record, 6, 31)
    # Spark's text writer ends each row with the zero byte that closes a member
    # of less than 16 MB; after a larger one, an empty member supplies it.
    if member[-1]:
        member += zlib.compress(b"", 6, 31)
    return member[:-1]


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, max_broadcast_rows: int = 200_000) -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to WARC files under ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest page id is stored and the others refer to it.  The files are
    written and committed by Spark, so a retried task leaves no second copy.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    large = F.octet_length("payload") >= min_revisit_bytes
    digest = F.unhex(F.sha1("payload"))
    repeated = (
        rows.where(large)
        .groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("stored_in"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "stored_in")
    )
    repeated = broadcast_if_small(store(repeated, "payloads"), max_broadcast_rows)
    marked = rows.withColumn("digest", F.when(large, digest)).join(repeated, "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_in")), F.col("stored_in"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                columns = [c.to_pylist() for c in batch.slice(at, 256).columns]
                records = [encode_record(i, u, p, r, date) for i, u, p, r in zip(*columns)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = marked.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(encode, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


class _Range:
    """The bytes of an open file from ``start`` on, with a window that moves forward."""

    def __init__(self, file, start: int):
        self.file, self.at, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        block = self.file.read(READ_SIZE)
        self.data += block
        return bool(block)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _member(source: _Range) -> tuple[bytes, int] | None:
    """The content and length of the member at the window's start; None if it is no WARC record."""
    inflate, out, fed = zlib.decompressobj(31), [], 0
    size = 0
    while not inflate.eof:
        if fed == len(source.data) and not source.more():
            return None
        try:
            out.append(inflate.decompress(source.data[fed:]))
        except zlib.error:
            return None
        fed = len(source.data)
        size += len(out[-1])
        if size >= 5 and not b"".join(out[:2] if len(out[0]) < 5 else out[:1]).startswith(b"WARC/"):
            return None
    return b"".join(out), fed - len(inflate.unused_data)


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The WARC records whose gzip members start in bytes ``start`` to ``end`` of an open file."""
    source = _Range(file, start)
    while source.at < end:
        found = source.data.find(GZIP_MAGIC)
        if found < 0:
            source.skip(max(0, len(source.data) - 2))
            if not source.more():
                return
            continue
        source.skip(found)
        if source.at >= end:
            return
        member = _member(source)
        if member is None:
            source.skip(1)
            continue
        source.skip(member[1])
        if member[0]:
            yield member[0]


def parse_record(record: bytes) -> tuple:
    """Page id, record type, url, referred page id, payload length, digest and payload of a record.

    Header names may be in any case.  A revisit that names no SHA-1 digest has none.
    """
    head, _, body = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, value in re.findall(r"(?m)^([^:\r\n]+):([^\r\n]*)", head.decode("utf-8", "replace"))}
    http, _, payload = body[: int(fields.get("content-length") or 0)].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name.lower(), ""))) else None
    kind = fields.get("warc-type")
    if kind == "revisit":
        length = int((re.search(rb"(?i)content-length: *(\d+)", http) or [0, 0])[1])
        named = re.fullmatch(r"(?i)sha1:([a-z2-7]{32})", fields.get("warc-payload-digest", ""))
        digest, payload = base64.b32decode(named[1].upper()).hex() if named else None, None
    else:
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return page("WARC-Record-ID"), kind, fields.get("warc-target-uri"), page("WARC-Refers-To"), length, digest, payload


RECORD = (
    "page_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def read_archives(spark: SparkSession, path: str, range_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``.

    A revisit has no payload of its own; its length and digest are those of
    the payload it refers to.  Files are opened through Arrow's file systems
    (local, HDFS, S3, GCS).
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select(
        "path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    )
    tasks = max(1, min(100_000, ranges.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
                with system.open_input_file(inner) as file:
                    rows, held = [], 0
                    for record in records_in_range(file, start, start + range_bytes):
                        row = parse_record(record)
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(record) if with_payload else 200
                        if held > 4 << 20:
                            yield _as_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _as_batch(rows)

    return ranges.repartition(tasks).mapInArrow(read, RECORD)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    path = new_run_dir(spark, "warc")
    write_archives(load(spark, data_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
