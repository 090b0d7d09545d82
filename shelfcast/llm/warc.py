"""WARC archives as chunked record tables.

A payload is written as chunks, each a row of (record id, chunk number) and, in the archive, a segment of
the standard's own kind (WARC-Segment-Number, continuation records), and is read back the same way, so no shuffle
and no Python step after the page table holds an oversized payload whole. Equal payloads are stored once; later ones
become revisit records that name the first.

Spark's text writer and reader move the archives, so they may lie in any store that Spark reaches. The
writer ends a chunk inside any payload text that looks like the start of a record, so that records are
found by that marker alone; lengths and digests are checked on reading.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import slices, small_batches

MARKER = b"WARC/1.1\r\n"
CHUNK_BYTES = 1 << 20
CHUNKS = "record_id string, chunk int, last boolean, payload_bytes long, payload_digest string, record_type string, refers_to string, url string, data binary"
RECORDS = "record_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string"


class DamagedArchive(ValueError):
    """A record's length or digest differs from what its header states."""


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def between_markers(data: bytes) -> Iterator[memoryview]:
    """The parts of ``data``, cut where the record marker would stand whole in a record, its closing line end included."""
    start, whole, closed = 0, memoryview(data), data + b"\r\n"
    while (mark := closed.find(MARKER, start)) >= 0:
        yield whole[start:mark + 1]
        start = mark + 1
    yield whole[start:]


@dataclass
class RecordWriter:
    """The archive records of one page, made from its chunks in turn; each is short of the line feed that Spark's writer adds."""

    page_id: int | None
    url: str | None
    sha1: str
    first_id: int | None
    size: int
    date: str

    def __post_init__(self):
        self.revisit = self.first_id is not None and self.page_id != self.first_id
        self.name = f"urn:page:{self.page_id}:{self.sha1[:16]}"
        self.http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % self.size
        self.number, self.written, self.running = 0, 0, hashlib.sha1()

    def records(self, chunk: bytes) -> Iterator[bytes]:
        for data in between_markers(chunk):
            self.written += len(data)
            yield self._record(data, self.revisit or self.written == self.size)
            self.number += 1

    def _record(self, data: memoryview, last: bool) -> bytes:
        number, http = self.number, b"" if self.number else self.http
        digest = _base32(bytes.fromhex(self.sha1))
        head = [f"WARC-Type: {'continuation' if number else 'revisit' if self.revisit else 'response'}",
                f"WARC-Record-ID: <{self.name}{f':{number}' if number else ''}>", f"WARC-Date: {self.date}"]
        if self.url is not None:
            head.append("WARC-Target-URI: " + quote(self.url, safe="!#$%&'()*+,/:;=?@[]~"))
        if self.revisit:
            head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <urn:page:{self.first_id}:{self.sha1[:16]}>"]
        if number or not last:
            self.running.update(data)
            digest = _base32(self.running.digest())
            head += [f"WARC-Segment-Number: {number + 1}", f"WARC-Segment-Origin-ID: <{self.name}>"]
            if last:
                head.append(f"WARC-Segment-Total-Length: {len(self.http) + self.size}")
        head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
                 f"Content-Length: {len(http) + len(data)}"]
        return b"".join((MARKER, "\r\n".join(head).encode(), b"\r\n\r\n", http, data, b"\r\n\r"))


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES,
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to gzip archives under ``path``.

    Among equal payloads the page with the smallest page_id (null last) is the response and the others revisit
    it. Rows that repeat a page_id and its payload are one page given twice and are treated alike. A null html
    is an empty payload; a null url leaves the target out; other columns are ignored; an empty table gives an empty
    archive. The payload digest of a segment covers the payload so far, that of the last segment all of it.

    Which page is the response is found from ids and digests alone. Payloads are cut to chunks where they are read, and
    only chunks are shuffled and handed to Python, by page, so a payload that many pages share is no hot key.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")).withColumn(
        "key", F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), "sha1"))
    firsts = keyed.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    decided = keyed.select("key", "sha1").distinct().join(firsts, "sha1").select("key", "first_id")
    size = F.octet_length("payload")
    chunks = (keyed.withColumns({"row": F.monotonically_increasing_id(), "size": size})
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(chunk_bytes))))
              .select("key", "row", "start", "page_id", "url", "sha1", "size", F.expr(f"substring(payload, start + 1, {chunk_bytes})").alias("data")))
    first = F.col("first_id").isNull() | F.col("page_id").eqNullSafe(F.col("first_id"))
    ordered = (chunks.join(decided.hint("shuffle_hash"), "key").where(first | (F.col("start") == 0))
               .withColumn("data", F.when(first, F.col("data")).otherwise(F.lit(b"")))
               .repartition("key").sortWithinPartitions("key", "row", "start"))  # the join's own partitions, which it then may not split

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in slices(batches, "data"):
            records = []
            for start, data, *page in zip(*(batch.column(c) for c in ("start", "data", "page_id", "url", "sha1", "first_id", "size"))):
                if start.as_py() == 0:
                    writer = RecordWriter(*(x.as_py() for x in page), date)
                records += writer.records(data.as_py())
            yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    with small_batches(pages.sparkSession, 100):
        (ordered.select("start", "data", "page_id", "url", "sha1", "first_id", "size").mapInArrow(render, "record binary")
         .select(F.col("record").cast("string")).write.option("compression", "gzip").text(path))


def _parse(record: bytes) -> dict | None:
    if not record.strip():
        return None  # what stands before the first marker of a file
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    length = int(fields["Content-Length"])
    name = fields["WARC-Record-ID"][1:-1]
    if block[length:] != b"\r\n\r\n":
        raise DamagedArchive(f"{name}: its length is not {length}")
    chunk = int(fields.get("WARC-Segment-Number", 1)) - 1
    kind, data = fields["WARC-Type"], block[:length]
    if not chunk:
        http, _, data = data.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if "WARC-Segment-Number" not in fields and kind == "response" and _base32(hashlib.sha1(data).digest()) != digest:
        raise DamagedArchive(f"{name}: its payload does not have the digest {digest}")
    return {"record_id": fields.get("WARC-Segment-Origin-ID", f"<{name}>")[1:-1], "chunk": chunk,
            "last": "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if not chunk else None,
            "payload_digest": digest, "record_type": kind, "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
            "url": fields.get("WARC-Target-URI"), "data": data}


def read_chunks(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunk table of archives that ``write_archives`` wrote: a row for each segment, unsegmented ones checked."""
    schema = CHUNKS if with_data else CHUNKS.removesuffix(", data binary")
    names = [column.split()[0] for column in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"chunk": pa.int32(), "last": pa.bool_(), "payload_bytes": pa.int64(), "data": pa.binary()}
        for batch in slices(batches, "value"):
            rows = [row for value in batch.column("value") if (row := _parse(value.as_py()))]
            yield pa.record_batch([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names)

    lines = spark.read.option("lineSep", MARKER.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page in the archives, its payload's length and digest checked against its bytes.

    Segmented payloads are streamed through a running digest in chunk order; nothing joins their chunks.
    """
    names = [column.split()[0] for column in RECORDS.split(", ")]
    whole = read_chunks(spark, path, with_data=False).where("chunk = 0 and last").select(*names)
    segments = (read_chunks(spark, path).where("chunk > 0 or not last")
                .repartition("record_id").sortWithinPartitions("record_id", "chunk"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, chunk, copies, size, running = {}, -1, 0, 0, hashlib.sha1()
        for batch in batches:
            done = []
            for row in (dict(zip(batch.schema.names, (value.as_py() for value in values))) for values in zip(*batch.columns)):
                if row["chunk"] == 0 and row["record_id"] != first.get("record_id"):
                    first, chunk, copies, size, running = row, -1, 0, 0, hashlib.sha1()
                copies += row["chunk"] == 0
                if row["chunk"] == chunk:
                    continue  # a page that was given twice
                chunk, size = row["chunk"], size + len(row["data"])
                running.update(row["data"])
                if row["payload_digest"] != _base32(running.digest()):
                    raise DamagedArchive(f"{row['record_id']}: chunk {chunk} does not have its digest")
                if row["last"]:
                    if size != first["payload_bytes"]:
                        raise DamagedArchive(f"{row['record_id']}: its length is not {first['payload_bytes']}")
                    done += [first | {"payload_digest": row["payload_digest"]}] * copies
            yield pa.record_batch([pa.array([r[n] for r in done], pa.int64() if n == "payload_bytes" else pa.string())
                                   for n in names], names)

    return whole.unionByName(segments.mapInArrow(check, RECORDS))
