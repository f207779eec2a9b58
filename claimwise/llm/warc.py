"""WARC archives: writing pages as segmented records and putting them together again.

A response is an HTTP message whose body is sent in chunks. A message longer than
a segment goes into a first record and continuation records, which name the first
one and count on from it. The reader groups the records by origin, orders them by
segment number, verifies the total length, removes the chunk framing and checks
the digest of the payload.

Archives are gzip-compressed WARC 1.1 files of bounded size, written by Spark's
text writer: all segments end between two characters, so a record is text, and a
lost task leaves no half file behind.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from hashlib import sha1
from zlib import MAX_WBITS, decompressobj

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.session import read_table, shared_dir

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 4000
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "origin string, segment int, total_length long, record_type string, page_id long, refers_to long,"
    " payload_digest string, block binary"
)
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def cut(data: bytes, most: int) -> list[bytes]:
    """Pieces of at most ``most`` bytes that end between two UTF-8 characters."""
    pieces, at = [], 0
    while at < len(data):
        end = at + most
        while at < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        end = end if end > at else at + most
        pieces.append(data[at:end])
        at = end
    return pieces


def chunked(body: bytes) -> bytes:
    """The body in HTTP chunks."""
    parts = [b"%x\r\n%b\r\n" % (len(piece), piece) for piece in cut(body, CHUNK_BYTES)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The body without chunk framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]+', ' ', str(value))}" for name, value in fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def records(row: int, page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> list[bytes]:
    """The records of a page: a response in one or more segments, or a revisit without the payload."""
    identity = f"<urn:uuid:{uuid.UUID(int=row)}>"
    revisit = refers_to is not None
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        message = head + b"Content-Length: %d\r\n\r\n" % len(html.encode())
    else:
        message = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(html.encode())
    segments = cut(message, SEGMENT_BYTES)
    out = []
    for number, block in enumerate(segments, 1):
        fields = [
            ("WARC-Type", "continuation" if number > 1 else "revisit" if revisit else "response"),
            ("WARC-Record-ID", identity if number == 1 else f"<urn:uuid:{uuid.UUID(int=(number << 64) + row)}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Target-URI", url),
            ("Page-ID", page_id if number == 1 else None),
            ("WARC-Profile", REVISIT_PROFILE if revisit else None),
            ("Refers-To-Page-ID", refers_to),
            ("WARC-Payload-Digest", f"sha1:{digest}" if number == 1 else None),
            ("WARC-Segment-Number", number if len(segments) > 1 else None),
            ("WARC-Segment-Origin-ID", identity if number > 1 else None),
            ("WARC-Segment-Total-Length", len(message) if number == len(segments) > 1 else None),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(block)),
        ]
        out.append(_header(fields) + block + b"\r\n\r\n")
    return out


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found = [x[:-1] for x in records(**row)]  # the text writer ends each record with the last line feed
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string())], names=["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages (page_id, url, html) as WARC files into the folder ``path``.

    The payload is the html in UTF-8, null being empty. Of equal payloads of at
    least ``REVISIT_BYTES`` bytes, the page with the largest page_id is a response
    and the others revisit it. Pages without an id revisit one that has an id.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    payload = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256)).alias("payload")
    stored = rows.select("page_id", payload).where("payload is not null").groupBy("payload")
    stored = stored.agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id")).alias("refers_to")
    rows = rows.withColumn("payload", payload).join(stored, "payload", "left")
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html", "digest", refers_to)
    lines = rows.mapInArrow(_written, "value string")
    lines.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", "\n").text(path, compression="gzip")


def parse(archive: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive, in the columns of ``RECORD``."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        number = lambda name: int(fields[name]) if name in fields else None
        yield {
            "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
            "segment": number("WARC-Segment-Number") or 1,
            "total_length": number("WARC-Segment-Total-Length"),
            "record_type": fields["WARC-Type"],
            "page_id": number("Page-ID"),
            "refers_to": number("Refers-To-Page-ID"),
            "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
            "block": archive[end + 4 : end + 4 + size],
        }
        at = end + 4 + size + 4


def _gunzip(data: bytes) -> bytes:
    parts = []
    while data:
        member = decompressobj(MAX_WBITS | 16)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("record_type", pa.string())]
        + [("page_id", pa.int64()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("block", pa.binary())]
    )
    for batch in batches:
        for content in batch.column("content"):
            rows: list[dict] = []
            for record in parse(_gunzip(content.as_py())):
                rows.append(record)
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def decode(message: bytes, total_length: int | None, digest: str, record_type: str) -> tuple[int, bytes | None]:
    """Length and payload of a reassembled message; a revisit has no payload."""
    if total_length is not None and total_length != len(message):
        raise ValueError(f"segments hold {len(message)} bytes of {total_length}")
    head, _, body = message.partition(b"\r\n\r\n")
    if record_type == "revisit":
        return int(re.search(rb"Content-Length: (\d+)", head)[1]), None
    payload = unchunked(body) if b"\r\nTransfer-Encoding: chunked" in head else body
    if sha1(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    return len(payload), payload


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.select(["total_length", "payload_digest", "record_type"]).to_pylist()
        found = [
            decode(b"".join(x["block"] for x in parts.as_py()), row["total_length"], row["payload_digest"], row["record_type"])
            for parts, row in zip(batch.column("parts"), rows, strict=True)
        ]
        size, payload = pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        columns = [batch.column(c) for c in ("page_id", "payload_digest", "record_type", "refers_to")]
        yield pa.RecordBatch.from_arrays([columns[0], size, *columns[1:], payload], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the WARC files of a folder: the columns of ``PAGE``; payload is null for a revisit.

    A missing segment, a wrong length or a wrong digest is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(_parsed, RECORD)
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    whole = found.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        *map(first, ("record_type", "page_id", "refers_to", "payload_digest")),
    )
    return whole.drop("origin").mapInArrow(_decoded, PAGE)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    path = f"{shared_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload")
