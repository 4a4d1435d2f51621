"""Converting legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC file starts with a version block whose first line declares the file
format, and whose last line names the fields of the record headers that follow:
five for version 1, ten for version 2. Each record header declares the length
of its content, so contents may hold anything, blank lines and further header
lines included.

Each record becomes a WARC record: the date and address carry over, the record
id is derived from the archive's name and the record's offset (so a repeated
conversion yields equal ids), the type follows the content, and payload and
block digests are computed. Of the records with equal payloads one keeps the
payload and the others become revisits that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import sys
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import fresh_folder, written
from stationlake.sources.files import open_input, open_output

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header fields of ARC records, by file version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A written archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 64 << 20
# Records are handed on in Arrow batches of about this many bytes.
BATCH_BYTES = 8 << 20


def arc_records(content: bytes, name: str) -> Iterator[dict]:
    """Header fields, offset and content of every record of one ARC file.

    Raises ValueError where the file breaks the format: no version block, a
    header with the wrong number of fields, or a length beyond the file's end.
    """
    end = content.find(b"\n")
    first = content[: max(end, 0)].split(b" ")
    if not content.startswith(b"filedesc://") or len(first) not in (5, 10):
        raise ValueError(f"{name} has no ARC version block")
    at = end + 1 + int(first[-1])
    version = int(content[end + 1 : content.find(b" ", end + 1)])
    if version not in ARC_FIELDS:
        raise ValueError(f"{name} has ARC version {version}")
    fields = ARC_FIELDS[version]
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.find(b"\n", at)
        # A URL may hold spaces; the other fields never do.
        values = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if end < 0 or len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"{name} has a faulty record header at byte {at}")
        record = dict(zip(fields, values))
        start, length = end + 1, int(record["length"])
        if start + length > len(content):
            raise ValueError(f"{name} ends inside the record at byte {at}")
        yield record | {"offset_in_archive": at, "content": content[start : start + length]}
        at = start + length


def _parts(record: dict) -> tuple[bytes, bytes]:
    """HTTP header and payload; anything but an HTTP response is all payload."""
    content = record["content"]
    if content.startswith(b"HTTP/"):
        # Some servers end their header lines with a bare line feed.
        gap = re.search(rb"\r?\n\r?\n", content)
        if gap:
            return content[: gap.end()], content[gap.end() :]
    return b"", content


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, the form of digests in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(archive: str, offset: int) -> str:
    """An id that depends only on where the record was stored."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}"


def warc_date(date: str) -> str:
    """ARC dates have 14 digits, or fewer in old files; WARC has ISO 8601."""
    digits = (re.sub(r"\D", "", date) + "00000101000000"[len(re.sub(r"\D", "", date)) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def _member(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    fields = [*fields, ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields if v)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


_RECORDS = pa.schema([("record_id", pa.string()), ("payload_digest", pa.string()), ("key", pa.int64())])
_MEMBERS = pa.schema(
    [(c, pa.string()) for c in ("record_id", "uri", "date", "payload_digest")] + [("http", pa.binary()), ("member", pa.binary())]
)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("member") or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _unpacked(content: bytes, name: str) -> bytes:
    """The content of an ARC file that may be compressed, as a whole or record by record."""
    if not content.startswith(b"\x1f\x8b"):
        return content
    try:
        return gzip.decompress(content)
    except (EOFError, OSError, zlib.error) as err:
        raise ValueError(f"{name} can't be unpacked: {err}") from err


def _each_record(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict]]:
    for batch in batches:
        paths, contents = batch.columns
        for i in range(batch.num_rows):
            name = paths[i].as_py()
            for record in arc_records(_unpacked(contents[i].as_py() or b"", name), name):
                yield record_id(name, record["offset_in_archive"]), record


def _rank_header(name: bytes, http: bytes) -> int | None:
    """The number in a response's header field; the least possible one without the field, NULL for other records."""
    if not http:
        return None
    found = re.search(rb"(?im)^" + re.escape(name) + rb":[ \t]*(-?\d+)[ \t]*\r?$", http)
    return int(found[1]) if found else -(1 << 63)


def _digests(rank_header: str, min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for rid, record in _each_record(batches):
                http, payload = _parts(record)
                if len(payload) >= min_bytes:
                    yield {"record_id": rid, "payload_digest": digest(payload), "key": _rank_header(rank_header.encode(), http)}

        yield from _batches(rows(), _RECORDS)

    return run


def _responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record as a complete WARC record that keeps its payload."""

    def rows():
        for rid, record in _each_record(batches):
            http, payload = _parts(record)
            if http and not re.search(rb"(?im)^content-length:", http):
                http = http[:-2] + b"Content-Length: %d\r\n\r\n" % len(payload)
            row = {
                "record_id": rid, "uri": record["url"], "date": warc_date(record["date"]),
                "payload_digest": digest(payload), "http": http,
            }
            fields = [
                ("WARC-Type", "response" if http else "resource"), ("WARC-Record-ID", f"<{rid}>"),
                ("WARC-Date", row["date"]), ("WARC-Target-URI", row["uri"]), ("WARC-IP-Address", record["ip"]),
                ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
                ("Content-Type", "application/http; msgtype=response" if http else record["mime"]),
            ]
            yield row | {"member": _member(fields, http + payload)}

    yield from _batches(rows(), _MEMBERS)


def _write_archives(folder: str):
    """Store records in archives under `folder`; a retried task writes files of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, size, count = None, "", 0, 0
        for batch in batches:
            for row in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                member = row["member"]
                if row["refers_to"]:
                    fields = [
                        ("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row["date"]),
                        ("WARC-Target-URI", row["uri"]), ("WARC-Refers-To", f"<{row['refers_to']}>"),
                        ("WARC-Profile", REVISIT_PROFILE), ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
                        ("Content-Type", "application/http; msgtype=response"),
                    ]
                    member = _member(fields, row["http"])
                if out is None:
                    path, size, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = open_output(path)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})

    return run


def convert(archives: DataFrame, folder: str, rank_header: str = "Content-Length", min_bytes: int = 0) -> DataFrame:
    """Convert ARC files to WARC archives under `folder`; returns (path, records, bytes) of each.

    `archives` holds (path, content), as the `binaryFile` source reads them; files
    may be gzipped.
    Of HTTP records with equal payloads of at least `min_bytes` bytes, the one
    with the largest number in the response header `rank_header` keeps the
    payload (then the one with the larger record id; responses without it come last); the others become revisits.
    Records other than HTTP responses always keep their content. Only files in
    the returned list belong to the result: a stopped or repeated task may leave
    others behind. Damaged archives fail the job with their name and position.
    """
    files = archives.select("path", "content")
    seen = written(
        files.mapInArrow(_digests(rank_header, min_bytes), "record_id string, payload_digest string, key long"), "digests"
    ).filter("key IS NOT NULL")
    heads = seen.groupBy("payload_digest").agg(F.max(F.struct("key", "record_id")).alias("head"), F.count(F.lit(1)).alias("n"))
    revisits = seen.join(heads.filter("n > 1"), "payload_digest").filter("record_id != head.record_id").select(
        "record_id", F.col("head.record_id").alias("refers_to")
    )
    members = files.mapInArrow(
        _responses, "record_id string, uri string, date string, payload_digest string, http binary, member binary"
    )
    return written(
        members.join(revisits, "record_id", "left").mapInArrow(_write_archives(folder), "path string, records long, bytes long"),
        "archive-list",
    )


READ_SCHEMA = (
    "record_id string, record_type string, uri string, date string, payload_digest string, refers_to string, "
    "http binary, payload_bytes long, payload_intact boolean"
)
_READ = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "uri", "date", "payload_digest", "refers_to")]
    + [("http", pa.binary()), ("payload_bytes", pa.int64()), ("payload_intact", pa.bool_())]
)


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a gzipped WARC stream, one record in memory at a time."""
    unpacker, buffer = zlib.decompressobj(31), b""
    parts: list[bytes] = []
    while True:
        if not buffer:
            buffer = stream.read(1 << 20)
            if not buffer:
                break
        parts.append(unpacker.decompress(buffer))
        buffer = unpacker.unused_data
        if unpacker.eof:
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")[1:]
            fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            yield fields, rest[: int(fields["content-length"])]
            unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_input(path) as stream:
                    for fields, block in warc_records(stream):
                        http, payload = _parts({"content": block})
                        kept = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        yield {
                            "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
                            "uri": fields.get("warc-target-uri"), "date": fields["warc-date"], "payload_digest": kept,
                            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "http": http,
                            # A revisit has the payload's length only in its HTTP header.
                            "payload_bytes": _rank_header(b"Content-Length", http) if revisit else len(payload),
                            "payload_intact": None if revisit else digest(payload) == kept,
                        }

    yield from _batches(rows(), _READ)


def read_archives(paths: DataFrame) -> DataFrame:
    """Records of the WARC archives listed in `paths` (path), without their payloads.

    `payload_intact` tells whether a stored payload still has its digest.
    """
    count = max(1, paths.count())
    return paths.select("path").repartition(count, "path").mapInArrow(_read_archives, READ_SCHEMA)


def converted_pages(archives: DataFrame, id_header: str) -> DataFrame:
    """Convert archives whose responses carry a page id in `id_header`, and report the stored records by page.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page that holds the payload of a revisit), as read back from the new archives.
    """
    spark: SparkSession = archives.sparkSession
    listed = convert(archives, fresh_folder(spark, "warc"), id_header)
    page = F.regexp_extract(F.decode("http", "utf-8"), rf"(?im)^{id_header}: *(-?\d+)", 1).cast("long")
    records = written(
        read_archives(listed).select("record_id", page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"),
        "archived-pages",
    )
    pointed = records.filter("refers_to IS NOT NULL").select(F.col("refers_to").alias("record_id")).distinct()
    heads = records.join(pointed, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("head_id")
    )
    return records.join(heads, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("head_id").alias("refers_to")
    )
