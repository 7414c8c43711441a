"""Convert legacy ARC archives to WARC and read WARC archives back.

An ARC file holds records that follow one another: a header line, as many bytes
as it declares, and a line break. Its first record names the version, which
decides the fields of all header lines. Converted records get what the older
format lacks: a record id derived from the capture, a full timestamp, a record
type, and digests. A capture whose payload was already captured earlier is
written as a revisit of the earliest one.

Archives are read a file per row and parsed as a stream by declared lengths, so
content may hold anything. They are written through Spark's text writer, which
puts raw bytes on any file system: each record ends with a line break, and the
writer supplies that last byte.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.session import materialise

# Fields of an ARC header line by version of the format.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
MIN_REVISIT_BYTES = 100
BATCH_BYTES = 8_000_000

CAPTURES = ("record_id string, url string, date string, ip string, record_type string, content_type string, "
            "payload_bytes long, payload_digest string, content binary")
CAPTURE_TYPES = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("date", pa.string()), ("ip", pa.string()),
                           ("record_type", pa.string()), ("content_type", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("content", pa.binary())])
RECORDS = ("record_id string, record_type string, url string, date string, payload_bytes long, payload_digest string, "
           "refers_to_id string, refers_to_url string, refers_to_date string")
RECORD_TYPES = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in RECORDS.split(", ")])


class BadArchive(ValueError):
    """An archive that does not follow its format."""


def open_stream(data: bytes) -> io.BufferedIOBase:
    """A plain or gzip-compressed archive as a stream of its bytes; gzip members follow one another."""
    return gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _exactly(stream: io.BufferedIOBase, length: int, what: str) -> bytes:
    data = stream.read(length)
    if len(data) != length:
        raise BadArchive(f"{what} declares {length} bytes and has {len(data)}")
    return data


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of every capture, by the header fields of the file's version."""
    fields: tuple[str, ...] | None = None
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if fields is None:
            if not values[0].startswith("filedesc:") or not values[-1].isdigit():
                raise BadArchive(f"no version record but {line[:80]!r}")
            version = _exactly(stream, int(values[-1]), "the version record").split(b" ", 1)[0].decode("ascii", "replace").strip()
            if version not in ARC_FIELDS:
                raise BadArchive(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        # Only the first field may hold blanks, as some crawlers left them in addresses.
        extra = len(values) - len(fields)
        if extra < 0 or not values[-1].isdigit():
            raise BadArchive(f"header line {line[:80]!r} does not have the fields {fields}")
        header = dict(zip(fields, [" ".join(values[:extra + 1]), *values[extra + 1:]]))
        yield header, _exactly(stream, int(header["length"]), header["url"])


def warc_date(date: str) -> str:
    """An ARC date of 4 to 14 digits as a WARC timestamp; missing parts are the earliest."""
    digits = re.sub(r"\D", "", date)
    full = (digits + "00000101000000"[len(digits):])[:14] if len(digits) >= 4 else "19700101000000"
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def http_payload(content: bytes) -> int:
    """Where the payload begins: after the HTTP header, or at 0 for other content."""
    if not content.startswith(b"HTTP/"):
        return 0
    ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := content.find(gap)) >= 0]
    return min(ends, default=len(content))


def capture_row(header: dict[str, str], content: bytes, with_content: bool) -> tuple:
    """A capture with the id, type, time and digest that WARC asks for."""
    start = http_payload(content)
    digest = hashlib.sha256(memoryview(content)[start:]).hexdigest()
    date = warc_date(header["date"])
    name = f"{header['url']} {date} {hashlib.sha256(content[:start]).hexdigest()} {digest}"
    record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}"
    is_http = content.startswith(b"HTTP/")
    kind = "application/http; msgtype=response" if is_http else header["mime"]
    return (record_id, header["url"], date, header["ip"], "response" if is_http else "resource", kind,
            len(content) - start, digest, content if with_content else None)


def in_batches(rows: Iterator[tuple], types: pa.Schema, size_of: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, size = [], 0
    as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), types)], schema=types)
    for row in rows:
        held.append(row)
        size += 200 + size_of(row)
        if size >= BATCH_BYTES:
            yield as_batch()
            held, size = [], 0
    if held:
        yield as_batch()


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def read_arc(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """The captures of all ARC files in a folder, with what a WARC record of them needs."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (capture_row(header, content, with_content) for batch in batches for file in batch.column(0)
                for header, content in arc_records(open_stream(file.as_py())))
        return in_batches(rows, CAPTURE_TYPES, lambda row: len(row[-1] or b""))

    return _files(spark, path).mapInArrow(parse, CAPTURES)


@dataclass(frozen=True)
class Original:
    """The earlier capture that a revisit refers to."""

    record_id: str
    url: str
    date: str


def warc_record(capture: dict, original: Original | None) -> bytes:
    """A capture as a WARC record; with an original, as its revisit: the HTTP header without the payload."""
    content = capture["content"]
    fields = {
        "WARC-Type": "revisit" if original else capture["record_type"], "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": capture["date"], "WARC-Target-URI": capture["url"], "WARC-IP-Address": capture["ip"],
        "WARC-Payload-Digest": f"sha256:{capture['payload_digest']}", "X-Payload-Length": capture["payload_bytes"],
        "Content-Type": capture["content_type"]}
    if original:
        content = content[:http_payload(content)]
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{original.record_id}>", "WARC-Refers-To-Target-URI": original.url,
                   "WARC-Refers-To-Date": original.date}
    fields |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(content).hexdigest()}", "Content-Length": len(content)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + content + b"\r\n\r\n"


def write_records(records: DataFrame, path: str) -> None:
    """Write a column of records, each ending with a line break, as gzip files; tasks write a file each."""
    last = F.octet_length("record") - 1
    (records.select(F.substring("record", F.lit(1), last).cast("string").alias("value"))
     .write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("lineSep", "\n").text(path))


def convert(spark: SparkSession, arc_path: str, warc_path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Convert a folder of ARC files to WARC files in a new folder.

    Among captures with equal payloads of at least ``min_revisit_bytes``, the
    earliest (then the one of the least address and id) keeps its payload and the
    others become its revisits. A capture that the archives hold twice, with
    equal address, time and content, is converted twice.
    """
    captured = materialise(read_arc(spark, arc_path, with_content=False).drop("content"), "archives")
    originals = materialise(
        captured.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
        .agg(F.min(F.struct("date", "url", "record_id")).alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "archives")
    joined = read_arc(spark, arc_path).join(originals, "payload_digest", "left")

    def as_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                    first = row.pop("original")
                    again = first is not None and first["record_id"] != row["record_id"]
                    yield (warc_record(row, Original(first["record_id"], first["url"], first["date"]) if again else None),)
        return in_batches(records(), pa.schema([("record", pa.binary())]), lambda row: len(row[0]))

    write_records(joined.mapInArrow(as_records, "record binary"), warc_path)


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, content) of every record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise BadArchive(f"no record but {line[:80]!r}")
        header: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, _exactly(stream, int(header["content-length"]), header.get("warc-record-id", "a record"))


def record_row(header: dict[str, str], content: bytes) -> tuple:
    """What a record says about its capture. A stored payload is measured anew and must match its digest."""
    get = lambda name: header.get(name, "").strip("<>") or None
    digest, size = (get("warc-payload-digest") or "").removeprefix("sha256:"), int(header.get("x-payload-length", 0))
    if header["warc-type"] != "revisit":
        payload = memoryview(content)[http_payload(content):]
        size, found = len(payload), hashlib.sha256(payload).hexdigest()
        if digest and found != digest:
            raise BadArchive(f"{get('warc-record-id')} does not match its digest")
        digest = found
    return (get("warc-record-id"), header["warc-type"], get("warc-target-uri"), get("warc-date"), size, digest,
            get("warc-refers-to"), get("warc-refers-to-target-uri"), get("warc-refers-to-date"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all WARC files in a folder: ids, type, address, time, full payload size and digest."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record_row(header, content) for batch in batches for file in batch.column(0)
                for header, content in warc_records(open_stream(file.as_py())))
        return in_batches(rows, RECORD_TYPES, lambda row: 0)

    return _files(spark, path).mapInArrow(parse, RECORDS)
