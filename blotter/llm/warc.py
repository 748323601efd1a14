"""Web pages to WARC archives and back.

Writing: pages with equal payloads are stored once, the others become revisit
records. A payload travels as a chunked HTTP response; a response longer than
one segment is cut into a first record and continuation records. Spark's own
text writer stores the records, so a task that is lost and run again leaves no
half-written archive.

Reading: records are parsed by their stated length. Segments are grouped by
the record they continue, put in order, checked against the total length, and
the chunked framing is taken off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import settled
from blotter.session import fresh_subdir

VERSION = b"WARC/1.1"
#: Longest block of one record, and records per archive: archives stay under 64 MB,
#: so that one can be read as a single row.
SEGMENT_BYTES, RECORDS_PER_ARCHIVE = 64 << 10, 1_000
CHUNK_BYTES = 8 << 10
#: Shortest payload, in bytes, that later copies refer to instead of storing it again.
SMALLEST_REVISIT = 0
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, origin_id string, segment int, "
                 "total_length long, payload_digest string, block binary")


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parts_of(text: bytes, size: int) -> list[bytes]:
    """Cut UTF-8 text into parts of about ``size`` bytes, never inside a character."""
    parts, start = [], 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        parts.append(text[start:end])
        start = end
    return parts


def chunked(payload: bytes) -> bytes:
    """Frame a payload for chunked transfer."""
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts_of(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Take the chunked framing off; an error if it is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size
        if len(out[-1]) != size or body[at:at + 2] != b"\r\n":
            raise ValueError("broken chunked framing")
        at += 2


def payload_of(block: bytes) -> bytes:
    """Payload of an HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(fields: dict[str, object], block: bytes) -> str:
    head = b"".join(f"{k}: {v}\r\n".encode() for k, v in (fields | {"Content-Length": len(block)}).items()
                    if v is not None)
    return (VERSION + b"\r\n" + head + b"\r\n" + block).decode("utf-8")


def page_records(name: str, url: str | None, html: str, first: str) -> Iterator[str]:
    """The records of one page: a revisit of the page named ``first``, or a response in segments."""
    payload = html.encode("utf-8")
    head = {"WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": "".join((url or "").splitlines()) or None,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response"}
    if first != name:
        yield _record({"WARC-Type": "revisit", **head, "WARC-Refers-To": f"<urn:page:{first}>"}, b"")
        return
    block = _HTTP_HEAD + chunked(payload)
    segments = parts_of(block, SEGMENT_BYTES)
    yield _record({"WARC-Type": "response", **head, "WARC-Segment-Number": 1 if len(segments) > 1 else None},
                  segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{number}>",
                       "WARC-Date": head["WARC-Date"], "WARC-Segment-Origin-ID": head["WARC-Record-ID"],
                       "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(segments) else None}, segment)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, size = [], 0
        for row in zip(*(batch.column(c) for c in ("name", "url", "html", "first"))):
            for record in page_records(*(v.as_py() for v in row)):
                out.append(record)
                size += len(record)
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])
                out, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC archives under ``path``.

    Of pages with equal payloads the one with the smallest id (null last) is
    stored; of its repeated rows, one is. A null html is an empty payload. A
    record is named after the page and its row, so that no two share a name.
    """
    number = F.monotonically_increasing_id()
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), number.alias("row"))
    rows = rows.withColumn("name", F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), "row"))
    digest = F.sha1(F.encode("html", "utf-8"))
    first = settled(rows.where(F.octet_length("html") >= SMALLEST_REVISIT).groupBy(digest.alias("digest"))
                        .agg(F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row", "name")).alias("first"),
                             F.count(F.lit(1)).alias("copies"))
                        .where("copies > 1").select("digest", F.col("first.name").alias("first")), "first-pages")
    (rows.withColumn("digest", digest).join(first, "digest", "left")
         .withColumn("first", F.coalesce("first", "name"))
         .mapInArrow(_records, "value string")
         .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def parse_archive(content: bytes) -> Iterator[tuple]:
    """Records of one archive, plain or gzipped, in the order of ``RECORD_SCHEMA``."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        fields = {k.strip().lower(): v.strip() for k, _, v in
                  (line.partition(":") for line in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
        at = end + 4 + int(fields["content-length"])
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
               fields.get("warc-segment-origin-id"), int(number) if number else None, int(total) if total else None,
               fields.get("warc-payload-digest"), content[end + 4:at])


_TYPES = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.string(), pa.binary()]
_NAMES = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            columns = list(zip(*parse_archive(content.as_py()))) or [[]] * len(_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; each archive must fit in one row (2 GB)."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD_SCHEMA)


def reassembled(records: DataFrame) -> DataFrame:
    """Put segmented records together again; whole records pass without a shuffle.

    A record whose segments are missing or don't add up to the stated total
    length keeps ``complete`` false and a null block. Repeated segments count
    once.
    """
    whole = records.where("segment is null").withColumn("complete", F.lit(True))
    keys = [c for c in _NAMES if c not in ("origin_id", "segment", "total_length", "block")]
    first = F.struct(*keys)
    parts = F.sort_array(F.collect_set(F.struct("segment", "block")))
    grouped = (records.where("segment is not null")
               .groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
               .agg(F.min(F.when(F.col("segment") == 1, first)).alias("first"), parts.alias("parts"),
                    F.max("total_length").alias("total_length"))
               .withColumn("block", F.expr("aggregate(parts, X'', (joined, p) -> concat(joined, p.block))"))
               .withColumn("complete", F.coalesce((F.octet_length("block") == F.col("total_length"))
                                                  & (F.col("parts")[F.size("parts") - 1]["segment"] == F.size("parts"))
                                                  & F.col("first").isNotNull(), F.lit(False))))
    return whole.select(*keys, "block", "complete").unionByName(grouped.select(
        F.col("origin").alias("record_id"), *(F.col(f"first.{k}").alias(k) for k in keys if k != "record_id"),
        F.when(F.col("complete"), F.col("block")).alias("block"), "complete"))


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [payload_of(b.as_py()) if t.as_py() == "response" and b.is_valid else None
                    for t, b in zip(batch.column("record_type"), batch.column("block"))]
        yield batch.append_column("payload", pa.array(payloads, pa.binary())).append_column(
            "digest", pa.array([None if p is None else payload_digest(p) for p in payloads], pa.string()))


def with_payloads(records: DataFrame) -> DataFrame:
    """Add the decoded ``payload`` of complete responses and its ``digest``."""
    schema = records.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    return records.mapInArrow(_payloads, f"{schema}, payload binary, digest string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and list what each record holds.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and, for revisits, ``refers_to``. A revisit shows the length
    of the payload it refers to. Repeated rows are revisits of the first of them.
    """
    path = fresh_subdir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+):", 1).try_cast("long").alias(column)

    rows = settled(with_payloads(reassembled(read_records(spark, path))).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce("digest", F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", "refers_to"), "archived")
    stored = settled(rows.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"),
                                                                   F.col("payload_bytes").alias("stored_bytes")), "stored")
    revisits = rows.where("record_type = 'revisit'").join(stored, "refers_to", "left")
    both = rows.where("record_type = 'response'").unionByName(
        revisits.withColumn("payload_bytes", F.col("stored_bytes")).drop("stored_bytes"))
    return both.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"))
