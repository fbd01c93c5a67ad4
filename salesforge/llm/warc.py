"""Web archives packaged in ZIP files, written and read by Spark tasks.

Each archive holds one stored (uncompressed) member ``archive/data.warc.gz``,
whose records are separate gzip members, and one stored index that names the
position of each record.  A reader therefore parses the ZIP directories, finds
where the members lie, and reads single records by range; nothing is extracted.

Pages with equal payloads are stored once: the one with the largest page id
is a ``response`` record and the others are ``revisit`` records that refer to
it.  Rows that share the largest page id of their payload are all responses.
A NULL html counts as an empty payload, a NULL url gives a record without
``WARC-Target-URI``, and a NULL page id is kept as NULL.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.files import create_file, open_file, scratch_folder, stored

RECORDS_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.txt"
READ_BYTES = 4 << 20  # neighbouring records are fetched together up to this size

RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
RECORD_COLUMNS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary"
)


# -- one record -----------------------------------------------------------
def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, so the length of
    the full payload stays known, and leaves the payload out."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def _page_of(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """The fields of one record as a row of :data:`RECORD_SCHEMA`."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and sha1_base32(payload) != digest:
        raise ValueError(f"payload of record {warc['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page_of(warc["WARC-Record-ID"]),
        "url": warc.get("WARC-Target-URI"),
        "payload_bytes": int(_headers(http)["Content-Length"]),
        "payload_digest": digest,
        "record_type": warc["WARC-Type"],
        "refers_to": _page_of(warc["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# -- one archive ----------------------------------------------------------
def write_archive(out, records: Iterable[bytes]) -> int:
    """Write ``records`` as one archive to the stream ``out``; returns their
    number.  Only the index lines are held in memory."""
    index, position = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS_MEMBER, "w", force_zip64=True) as member:
            for record in records:
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                data = packer.compress(record) + packer.flush()
                member.write(data)
                index.append(f"{position} {len(data)}\n")
                position += len(data)
        package.writestr(INDEX_MEMBER, "".join(index))
    return len(index)


@dataclass
class Member:
    """Where a stored member's bytes lie in its archive."""

    start: int
    size: int


def find_members(file) -> dict[str, Member]:
    """The stored members of the ZIP archive ``file``, from its central
    directory.  Sizes and positions beyond 32 bits come from the ZIP64
    directory and extra fields."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)  # longest comment, end record and ZIP64 locator
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    count, length, offset = struct.unpack_from("<10xHII", tail, end)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<8xQ", tail, end - 20)
        file.seek(end64)
        count, length, offset = struct.unpack("<32xQQQ", file.read(56))
    file.seek(offset)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        signature, method, packed, full, name_n, extra_n, comment_n, local = struct.unpack_from(
            "<4s6xH8xIIHHH8xI", directory, at
        )
        if signature != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        wide = _zip64_values(extra)
        full = next(wide) if full == 0xFFFFFFFF else full
        packed = next(wide) if packed == 0xFFFFFFFF else packed
        local = next(wide) if local == 0xFFFFFFFF else local
        if method == zipfile.ZIP_STORED:
            file.seek(local)
            own_name_n, own_extra_n = struct.unpack("<26xHH", file.read(30))
            members[name] = Member(local + 30 + own_name_n + own_extra_n, packed)
        at += 46 + name_n + extra_n + comment_n
    return members


def _zip64_values(extra: bytes) -> Iterator[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, at + 4)
        at += 4 + length


def read_index(file, members: dict[str, Member]) -> list[tuple[int, int]]:
    """Position in the file and length of every record."""
    index, start = members[INDEX_MEMBER], members[RECORDS_MEMBER].start
    file.seek(index.start)
    lines = file.read(index.size).decode().splitlines()
    return [(start + int(at), int(length)) for at, length in map(str.split, lines)]


def read_records(file, entries: list[tuple[int, int]]) -> Iterator[bytes]:
    """The records at ``entries``, by range.  Neighbours share one read."""
    group: list[tuple[int, int]] = []
    for entry in [*entries, None]:
        if group and (entry is None or entry[0] != sum(group[-1]) or sum(entry) - group[0][0] > READ_BYTES):
            file.seek(group[0][0])
            data = file.read(sum(group[-1]) - group[0][0])
            for at, length in group:
                yield zlib.decompress(data[at - group[0][0] :][:length], 31)
            group = []
        if entry is not None:
            group.append(entry)


# -- Spark ----------------------------------------------------------------
def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html), one archive
    per task, and return the archives: path, records.

    Payloads under ``min_revisit_bytes`` are never shared.  Only digests and
    ids are aggregated to find equal payloads."""
    spark = pages.sparkSession
    folder = scratch_folder(spark, "archives")
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    repeated = (
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    records = pages.join(stored(repeated, "payloads"), "digest", "left").select(
        "page_id", "url", "html", "digest", refers_to.alias("refers_to")
    )

    def rows(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                for page_id, url, html, digest, keeper in zip(*(c.to_pylist() for c in part.columns)):
                    base32 = base64.b32encode(bytes.fromhex(digest)).decode()
                    yield record_bytes(page_id, url, html.encode(), base32, keeper, date)

    def write(batches):
        out, address = create_file(folder, ".wacz")
        with out:
            count = write_archive(out, rows(batches))
        yield pa.RecordBatch.from_pydict({"path": [address], "records": [count]})

    return stored(records.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of ``archives`` (path, records), as written by
    :func:`write_archives`: page_id, url, payload_bytes, payload_digest,
    record_type, refers_to and payload (NULL for a revisit)."""
    filled = archives.where("records > 0").select("path")

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as file:
                    rows, size = [], 0
                    for record in read_records(file, read_index(file, find_members(file))):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    return filled.repartition(max(1, filled.count())).mapInArrow(read, RECORD_COLUMNS)
