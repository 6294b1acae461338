"""Convert legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC archive opens with a version block that names the fields of its record
lines: five in version 1, ten in version 2. Every record is such a line, a
body of the declared length and a newline. The converter reads both versions,
gives each record the identifier, timestamp, type and digests that WARC asks
for, and writes archives through Spark, so any storage it can write will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are stored each: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
# Records of one written file; readers hold a file in memory.
RECORDS_PER_FILE = 2000

RESPONSE, REVISIT = "response", "revisit"
_END = b"\r\n\r\n"
# WARC has no field for the size of a payload that a revisit leaves out; readers skip names they don't know.
_PAYLOAD_LENGTH = "Payload-Length"
_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArcRecord:
    """One record of an ARC archive: its line's fields by name, and its body."""

    fields: dict[str, str]
    body: bytes


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC archive of either version, without its version block.

    Fields follow the names in the version block; an address may hold spaces.
    A body shorter than declared, or a line that doesn't fit, raises
    ``ValueError`` with its place.
    """
    names: list[str] = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    at = 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        if not line:
            at = end + 1 if end >= 0 else len(content)
            continue
        opening = line.startswith("filedesc:")
        # The version block's own line has the fields of the version it declares.
        parts = line.rsplit(" ", 4 if opening and line.count(" ") < 9 else 9 if opening else len(names) - 1)
        if end < 0 or not parts[-1].isdigit() or (not opening and len(parts) != len(names)):
            raise ValueError(f"no record line at byte {at}: {line[:80]!r}")
        body = content[end + 1 : end + 1 + int(parts[-1])]
        if len(body) != int(parts[-1]):
            raise ValueError(f"the record at byte {at} ends early")
        if opening:
            names = body.decode("utf-8", "replace").splitlines()[1].split(" ")
        else:
            yield ArcRecord(dict(zip(names, parts)), body)
        at = end + 1 + len(body)


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its closing blank line, and payload; a body without a head is all payload."""
    cut = body.find(_END) if body.startswith(b"HTTP/") else -1
    return (body[: cut + 4], body[cut + 4 :]) if cut >= 0 else (b"", body)


def http_field(head: bytes, name: str) -> str | None:
    found = re.search(rb"\r\n" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", head, re.IGNORECASE)
    return found[1].decode("utf-8", "replace") if found else None


def capture_number(head: bytes, name: str) -> int | None:
    """The number in an HTTP field, if it holds one."""
    number = http_field(head, name) or ""
    return int(number) if re.fullmatch(r"-?\d{1,18}", number) else None


def warc_date(arc_date: str) -> str:
    """``20240131235959`` as ``2024-01-31T23:59:59Z``; missing digits are the earliest moment."""
    digits = arc_date + "00000101000000"[len(arc_date) :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def record_id(url: str, date: str, key: int | None, digest: str) -> str:
    """An identifier that a repeated conversion gives again."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {key} {digest}')}"


CAPTURES = "capture_key long, record_id string, url string, ip string, date string, head binary, payload binary, digest string, n_bytes long"


def captures(archives: DataFrame, key_field: str) -> DataFrame:
    """One row for each record of the ARC archives in the binary column ``content``.

    ``key_field`` names an HTTP field with the capture's number; records
    without it have none. A null archive holds no records.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in read_arc(content.as_py() or b""):
                    head, payload = split_http(record.body)
                    key = capture_number(head, key_field)
                    digest, date = hashlib.sha1(payload).hexdigest(), warc_date(record.fields["Archive-date"])
                    url = record.fields["URL"]
                    rows.append((key, record_id(url, date, key, digest), url, record.fields["IP-address"], date, head, payload, digest, len(payload)))
                columns = list(zip(*rows)) or [[]] * len(types)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*((name, kinds[kind]) for name, kind in (x.split(" ") for x in CAPTURES.split(", "))))
    return archives.select("content").mapInArrow(parse, CAPTURES)


def with_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the identifier of the latest capture of the same payload, for all earlier ones.

    The latest capture is the one with the largest ``capture_key``. Payloads
    shorter than ``min_bytes`` refer to nothing.
    """
    latest = (
        records.where(F.col("n_bytes") >= min_bytes)
        .groupBy("digest", "n_bytes")
        .agg(F.max(F.struct("capture_key", "record_id")).alias("latest"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select(F.col("digest").alias("latest_digest"), F.col("latest.record_id").alias("latest_id"))
    )
    # Short payloads get a key of their own, so that the many equal ones don't meet.
    key = F.when(F.col("n_bytes") >= min_bytes, F.col("digest")).otherwise(F.col("record_id"))
    joined = records.join(latest, key == F.col("latest_digest"), "left").drop("latest_digest")
    return joined.withColumn("refers_to", F.when(F.col("latest_id") != F.col("record_id"), F.col("latest_id"))).drop("latest_id")


def warc_record(row: dict) -> bytes:
    """A WARC 1.1 record without the two line ends that close it."""
    revisit = row["refers_to"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    sha1 = b"sha1:" + base64.b32encode(bytes.fromhex(row["digest"]))
    fields = [
        (b"WARC-Type", (REVISIT if revisit else RESPONSE).encode()),
        (b"WARC-Record-ID", b"<%s>" % row["record_id"].encode()),
        (b"WARC-Date", row["date"].encode()),
        (b"WARC-Target-URI", quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~").encode()),
        (b"WARC-IP-Address", row["ip"].encode()),
        (b"WARC-Payload-Digest", sha1),
        (b"WARC-Block-Digest", b"sha1:" + base64.b32encode(hashlib.sha1(block).digest())),
        (b"Content-Type", b"application/http; msgtype=response" if row["head"] else b"application/octet-stream"),
        (b"Content-Length", b"%d" % len(block)),
    ]
    if revisit:
        fields[2:2] = [(b"WARC-Refers-To", b"<%s>" % row["refers_to"].encode()), (b"WARC-Profile", _PROFILE), (_PAYLOAD_LENGTH.encode(), b"%d" % row["n_bytes"])]
    return b"WARC/1.1\r\n" + b"".join(b"%s: %s\r\n" % field for field in fields) + b"\r\n" + block


def write_warc(records: DataFrame, path: str, per_file: int = RECORDS_PER_FILE) -> None:
    """Write the rows of :func:`with_revisits` as compressed WARC files below ``path``, which must not exist."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.record_batch({"value": pa.array([warc_record(row) for row in rows], pa.binary())})

    # The text writer stores bytes as they are and closes each record with two line ends.
    lines = records.mapInArrow(build, "value binary").select(F.col("value").cast("string"))
    lines.write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=per_file).text(path)


def read_warc(spark: SparkSession, path: str, key_field: str) -> DataFrame:
    """The records of all WARC files below ``path``, found by their declared lengths.

    ``n_bytes`` is the length of the full payload, also for a revisit.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield pa.RecordBatch.from_pylist(list(_warc_rows(gzip.decompress(content.as_py()), key_field)), schema=schema)

    schema = pa.schema(
        [("capture_key", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("n_bytes", pa.int64())]
    )
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "capture_key long, record_id string, record_type string, refers_to string, digest string, n_bytes long")


def _warc_rows(content: bytes, key_field: str) -> Iterator[dict]:
    at = 0
    while at < len(content):
        cut = content.index(_END, at)
        lines = content[at:cut].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = cut + 4 + int(fields["Content-Length"])
        if not lines[0].startswith("WARC/") or content[end : end + 4] != _END:
            raise ValueError(f"no WARC record at byte {at}")
        head, payload = split_http(content[cut + 4 : end])
        revisit = fields["WARC-Type"] == REVISIT
        yield {
            "capture_key": capture_number(head, key_field),
            "record_id": fields["WARC-Record-ID"][1:-1],
            "record_type": fields["WARC-Type"],
            "refers_to": fields["WARC-Refers-To"][1:-1] if revisit else None,
            "digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "n_bytes": int(fields[_PAYLOAD_LENGTH]) if revisit else len(payload),
        }
        at = end + 4


def convert_archives(archives: DataFrame, path: str, key_field: str) -> DataFrame:
    """Write the ARC archives in ``content`` as WARC files below ``path`` and return what the files hold.

    Returns ``capture_key``, ``n_bytes``, ``digest`` (SHA-1 of the payload),
    ``record_type`` and ``refers_to``, the key of the capture that a revisit
    stands for. A capture that is there twice comes back twice.
    """
    write_warc(with_revisits(captures(archives, key_field)), path)
    found = read_warc(archives.sparkSession, path, key_field)
    revisited = found.where(F.col("refers_to").isNotNull())
    targets = found.where(F.col("refers_to").isNull()).select(F.col("record_id").alias("target"), F.col("capture_key").alias("target_key")).dropDuplicates(["target"])
    named = revisited.join(targets, F.col("refers_to") == F.col("target"), "left")
    columns = ["capture_key", "n_bytes", "digest", "record_type"]
    plain = found.where(F.col("refers_to").isNull()).select(*columns, F.lit(None).cast("long").alias("refers_to"))
    return plain.union(named.select(*columns, F.col("target_key").alias("refers_to")))
