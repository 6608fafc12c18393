"""Web pages as WARC records inside ZIP packages, and reading them back by
byte ranges.

A package holds `archive/data.warc.gz`, each record compressed on its own, and
`indexes/index.cdxj` with the place of each record. Both members are stored
without further compression, so a record's bytes lie at a fixed place in the
package. The reader needs the package's directory and index only, then fetches
single records. Packages of any size work: places and sizes beyond 4 GB and
more than 65,535 members are read from the ZIP64 fields.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.session import intermediate_folder, write_intermediate

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"
#: Payload bytes that a reading task hands on at once.
BATCH_BYTES = 16 << 20
RECORD = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


class Member(NamedTuple):
    offset: int  # of the member's header
    size: int
    stored: bool


def _zip64(extra: bytes, fields: list[int]) -> list[int]:
    """Replace the fields that are all ones by those of the ZIP64 extra
    field, which has them in the same order."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [next(wide) if x == 0xFFFFFFFF else x for x in fields]
        extra = extra[4 + size :]
    return fields


def read_directory(package: BinaryIO) -> dict[str, Member]:
    """The members of a ZIP package by name, from its central directory."""
    size = package.seek(0, 2)
    package.seek(max(0, size - 65_557))  # the end record and the longest comment
    tail = package.read()
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP package")
    count, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        package.seek(size - len(tail) + at - 20)
        (end,) = struct.unpack_from("<Q", package.read(20), 8)
        package.seek(end)
        count, length, offset = struct.unpack_from("<QQQ", package.read(56), 32)
    package.seek(offset)
    directory, members, at = package.read(length), {}, 0
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        place = struct.unpack_from("<I", directory, at + 42)[0]
        label = directory[at + 46 : at + 46 + name].decode()
        full, packed, place = _zip64(directory[at + 46 + name : at + 46 + name + extra], [full, packed, place])
        members[label] = Member(place, packed, method == 0)
        at += 46 + name + extra + comment
    return members


def content_offset(package: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if not member.stored:
        raise ValueError("only stored members can be read by ranges")
    package.seek(member.offset + 26)
    return member.offset + 30 + sum(struct.unpack("<HH", package.read(4)))


def read_range(package: BinaryIO, start: int, length: int) -> bytes:
    package.seek(start)
    return package.read(length)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of the page `refers_to`, which keeps
    the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED_AT,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url)
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of a record."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_package(out: BinaryIO, rows: Iterator[tuple], package_bytes: int) -> int:
    """Write (page_id, url, html, refers_to) rows until the package is full;
    returns how many records it holds."""
    places, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
            for page_id, url, html, refers_to in rows:
                data = gzip.compress(make_record(page_id, url, (html or "").encode(), refers_to), 4, mtime=0)
                member.write(data)
                places.append((page_id, at, len(data)))
                at += len(data)
                if at >= package_bytes:
                    break
        with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
            for page_id, offset, length in places:
                member.write((json.dumps({"page": page_id, "offset": offset, "length": length}) + "\n").encode())
    return len(places)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) into packages
    under `folder`; returns (package, records), which must be evaluated once.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    smallest page_id is stored and the others refer to it. Rows repeated under
    that id, and rows without an id, are stored in full. A null html is an
    empty payload. A task that runs again writes new packages; those of the
    lost attempt are in nobody's list.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.filter(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("sha1"))
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("n")).filter("n > 1")
    revisits = keyed.join(first, "sha1").filter("page_id != refers_to").select("page_id", "sha1", "refers_to").distinct()
    rows = pages.withColumn("sha1", F.sha1(payload)).join(revisits, ["page_id", "sha1"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        stream = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))
        for first_row in stream:
            name = f"{root}/{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(name) as out:
                records = write_package(out, _with_first(first_row, stream), package_bytes)
            yield pa.RecordBatch.from_pydict({"package": [name.removeprefix(root)], "records": pa.array([records], pa.int64())})

    return rows.select("page_id", "url", "html", "refers_to").mapInArrow(run, "package string, records long")


def _with_first(row: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield row
    yield from rest


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """A row per record of the listed packages: page_id, url, payload,
    payload_bytes, payload_digest, record_type and refers_to.

    The url is null where the page had none, and has blanks and control
    characters percent-encoded. A revisit has a null payload, and the size and
    digest of the page it refers to; `restore_pages` fills the payload in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("package").to_pylist():
                with store.open_input_file(root + name) as package:
                    members = read_directory(package)
                    index = members[INDEX]
                    lines = read_range(package, content_offset(package, index), index.size).splitlines()
                    yield from _records(package, content_offset(package, members[RECORDS]), lines)

    return packages.select("package").mapInArrow(run, RECORD)


def restore_pages(records: DataFrame) -> DataFrame:
    """page_id, url and html of every record that `read_archives` gave, with
    revisits filled from the page they refer to."""
    stored = records.filter("record_type = 'response'").groupBy(
        F.col("page_id").alias("refers_to"), "payload_digest"
    ).agg(F.first("payload").alias("_stored"))
    pages = records.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return pages.join(stored, ["refers_to", "payload_digest"], "left").select(
        "page_id", "url", F.coalesce("payload", "_stored").cast("string").alias("html")
    )


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _records(package: BinaryIO, start: int, lines: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The records that index lines name, in batches of bounded size."""
    rows, size = [], 0
    for line in lines:
        place = json.loads(line)
        record = gzip.decompress(read_range(package, start + place["offset"], place["length"]))
        fields, http, payload = parse_record(record)
        revisit = fields["WARC-Type"] == "revisit"
        rows.append((
            _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), None if revisit else payload,
            int(http["Content-Length"]) if revisit else len(payload),
            fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
            fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
        ))
        size += len(payload)
        if size >= BATCH_BYTES or len(rows) == 1000:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in RECORD.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder and describe every record as it
    is read back: page_id, payload_bytes, payload_digest, record_type and
    refers_to."""
    folder = intermediate_folder(pages.sparkSession)
    if "://" not in folder:
        folder = f"file://{folder}"
    packages, _ = write_intermediate(write_archives(pages, folder))
    tasks = max(1, packages.count())
    return read_archives(packages.repartition(tasks), folder).drop("url", "payload")
