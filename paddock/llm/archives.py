"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block that declares the fields of its header lines; each record
is one such line, then as many bytes as the line declares. The converter parses these, and makes
up what a WARC record needs and ARC lacks: an identifier derived from the record and its place, a
timestamp in ISO form, a record type, and digests. Captures whose payload was archived before
become revisit records that refer to the first.

Archives are written and read as files of the session's file system, each by one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Header fields by ARC version, for files whose version block doesn't list them.
ARC_FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
CAPTURE = pa.schema(
    [
        ("record_id", pa.string()),
        ("uri", pa.string()),
        ("date", pa.string()),
        ("ip", pa.string()),
        ("media_type", pa.string()),
        ("http", pa.binary()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)
CAPTURE_DDL = (
    "record_id string, uri string, date string, ip string, media_type string, http binary, "
    "payload_digest string, payload_bytes long, payload binary"
)


#: Bytes of records that are handed on together.
BATCH_BYTES = 8_000_000
#: The end of an HTTP head; old servers sent bare line feeds.
HEAD_END = re.compile(rb"\r?\n\r?\n")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message with its blank line, and the body; no head if it isn't one."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = HEAD_END.search(block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, in batches of about BATCH_BYTES or one longer row."""
    held, size = [], 0

    def ready() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if size > BATCH_BYTES:
            yield ready()
            held, size = [], 0
    if held:
        yield ready()


def unzipped(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(stream: BinaryIO) -> Iterator[tuple[dict[bytes, bytes], bytes, bytes]]:
    """The records of an ARC file after its version block: fields, header line, content.

    Blank lines between records are skipped, and so are lines that don't end in a length.
    """
    fields: list[bytes] = ARC_FIELDS[b"1"].split()
    while line := stream.readline():
        parts = line.split()
        if not parts or not parts[-1].isdigit():
            continue
        content = stream.read(int(parts[-1]))
        if line.startswith(b"filedesc:"):
            version, _, names = content.partition(b"\n")
            fields = names.split() or ARC_FIELDS.get(version[:1], ARC_FIELDS[b"1"]).split()
            continue
        values = line.strip().rsplit(b" ", len(fields) - 1)  # only a URL may hold blanks
        if len(values) == len(fields):
            yield dict(zip(fields, values)), line, content


def iso_date(stamp: bytes) -> str:
    """YYYYMMDDhhmmss, or a prefix of it, in WARC's form."""
    d = stamp.decode("ascii", "replace")
    d += "00000101000000"[len(d) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def captures(archives: DataFrame) -> DataFrame:
    """The records of ARC files, as WARC fields and payload; `archives` has their bytes in `content`.

    The payload of an HTTP response is its body. Null contents and files without records give
    no rows. A record that is shorter than declared counts as far as it goes. A record's id comes
    from its file's `path`, if there is such a column, its number in the file and its bytes, so
    that repeated captures have ids of their own; a file that is given twice needs two paths.
    """

    def records(path: str | None, content: bytes | None) -> Iterator[tuple]:
        for number, (fields, line, body) in enumerate(arc_records(unzipped(content or b""))):
            http, payload = split_http(body)
            digest = hashlib.sha1(f"{path or ''} {number} ".encode() + line)
            digest.update(body)
            yield (
                f"<urn:uuid:{uuid.UUID(bytes=digest.digest()[:16], version=5)}>",
                fields[b"URL"].decode("utf-8", "replace"),
                iso_date(fields[b"Archive-date"]),
                fields[b"IP-address"].decode("ascii", "replace"),
                fields[b"Content-type"].decode("ascii", "replace"),
                http,
                sha1_digest(payload),
                len(payload),
                payload,
            )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield from in_batches(records(path.as_py(), content.as_py()), CAPTURE)

    path = F.col("path") if "path" in archives.columns else F.lit(None)
    return archives.select(path.cast("string").alias("path"), "content").mapInArrow(convert, CAPTURE_DDL)


def http_header(http: bytes, name: bytes) -> str | None:
    """The value of a field in the head of an HTTP message."""
    for line in http.split(b"\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower():
            return value.strip().decode("utf-8", "replace")
    return None


def with_originals(found: DataFrame, order: str, least_bytes: int = 0) -> DataFrame:
    """Captures with `original`: the record_id, uri and date of the first one with the same payload.

    It is null for the first itself, and for payloads under `least_bytes`. `order` is an
    expression over the captures; equal values are ordered by record_id. A capture that occurs
    again under an id of its own is a revisit like any other.
    """
    light = found.where(F.col("payload_bytes") >= least_bytes).drop("payload")
    first = F.min(F.struct(F.expr(order).alias("order"), "record_id", "uri", "date"))
    firsts = light.groupBy("payload_digest").agg(first.alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = light.join(firsts.drop("n"), "payload_digest").where("record_id <> original.record_id")
    revisits = revisits.select("record_id", F.struct("original.record_id", "original.uri", "original.date").alias("original"))
    return found.join(revisits.dropDuplicates(["record_id"]), "record_id", "left")


def write_warc(found: DataFrame, path: str) -> None:
    """Write captures with originals as gzipped WARC files: responses, and revisits without payload."""

    def header(*fields: tuple[str, str]) -> F.Column:
        lines = [F.concat(F.lit(f"{name}: "), F.expr(value), F.lit("\r\n")) for name, value in fields]
        return F.concat(*(F.coalesce(line, F.lit("")) for line in lines))

    block = F.concat("http", F.when(F.col("original").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        header(
            ("WARC-Type", "if(original IS NULL, 'response', 'revisit')"),
            ("WARC-Record-ID", "record_id"),
            ("WARC-Date", "date"),
            ("WARC-Target-URI", "uri"),
            ("WARC-IP-Address", "ip"),
            ("WARC-Payload-Digest", "payload_digest"),
            ("WARC-Refers-To", "original.record_id"),
            ("WARC-Refers-To-Target-URI", "original.uri"),
            ("WARC-Refers-To-Date", "original.date"),
            ("WARC-Profile", "if(original IS NULL, NULL, 'http://netpreserve.org/warc/1.1/revisit/identical-payload-digest')"),
            ("Content-Type", "if(length(http) > 0, 'application/http; msgtype=response', media_type)"),
        ),
    )
    size = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    # A record ends in two line ends; the writer adds the last character of them.
    record = F.concat(F.encode(F.concat("head", size), "UTF-8"), F.col("block"), F.lit(b"\r\n\r"))
    records = found.select(head.alias("head"), block.alias("block")).select(record.cast("string").alias("value"))
    records.write.option("lineSep", "\n").option("compression", "gzip").text(path)


def read_warc(archives: DataFrame, http_fields: tuple[str, ...] = ()) -> DataFrame:
    """The records of WARC files, whose bytes are in `content`: type, ids, digest, payload.

    Each of `http_fields` adds a column with that field of the HTTP head.
    """
    names = ["record_type", "record_id", "refers_to", "uri", "date", "payload_digest", "payload"]
    fields = [b"warc-type", b"warc-record-id", b"warc-refers-to", b"warc-target-uri", b"warc-date", b"warc-payload-digest"]
    extra = [name.lower().replace("-", "_") for name in http_fields]
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names + extra])

    def records(content: bytes | None) -> Iterator[tuple]:
        stream = unzipped(content or b"")
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = {}
            while (line := stream.readline().strip()) and line:
                key, _, value = line.partition(b":")
                head[key.lower()] = value.strip()
            http, body = split_http(stream.read(int(head[b"content-length"])))
            values = [head[f].decode("utf-8", "replace") if f in head else None for f in fields]
            yield (*values, body, *(http_header(http, f.encode()) for f in http_fields))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from in_batches(records(content.as_py()), schema)

    ddl = ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names + extra)
    return archives.select("content").mapInArrow(parse, ddl)
