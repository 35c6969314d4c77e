"""WARC archives inside ZIP packages: writing them, and reading records by range.

A package is a ZIP file with two stored members, the archive
``archive/data.warc.gz`` (one gzip member per record) and its index
``indexes/index.jsonl`` (place and length of each record). Nothing in a package
is compressed twice, so a reader that knows where a member begins can fetch any
record with one range request. :class:`Package` parses the central directory,
with its ZIP64 parts for large packages, and never extracts a member.

Of pages with equal payloads of ``least_shared`` bytes or more, the one with the
largest id is stored and the others are revisit records that refer to it.
Payloads are UTF-8; a null payload is empty. Pages with equal ids and payloads
are all stored. Null ids are kept as such. An empty table gives no packages.

Each task writes packages under names of its own and reports them once it has
finished, and only reported packages are read. So a repeated task leaves unread
files at most. Packages lie in any store that Arrow's file systems reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of compressed records after which a task begins a new package.
PACKAGE_BYTES = 1 << 26
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop writes local ones as ``file:/path``."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def record(page_id: str | None, url: str, payload: bytes, digest: str, refers_to: str | None, revisit: bool,
           date: str) -> bytes:
    """One WARC record; its HTTP header tells the payload's size, also where a revisit leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if revisit:
        head += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _name(page_id: str | None) -> str:
    return "<urn:page>" if page_id is None else f"<urn:page:{quote(page_id, safe='')}>"


def _page_id(name: str | None) -> str | None:
    return unquote(name[len("<urn:page:"):-1]) if name and name.startswith("<urn:page:") else None


def parse_record(raw: bytes) -> dict:
    """Fields of a WARC record, with the payload where it is there."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length:"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "payload": payload if stored else None}


class Package:
    """Stored members of a ZIP file, found through its central directory and read by range."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, start = struct.unpack("<HII", tail[end + 10: end + 20])
        if 0xFFFF == count or 0xFFFFFFFF in (length, start):
            locator = tail[end - 20: end]
            if locator[:4] != b"PK\x06\x07":
                raise ValueError("the ZIP64 directory is missing")
            where, = struct.unpack("<Q", locator[8:16])
            length, start = struct.unpack("<QQ", file.read_at(56, where)[40:56])
        self.members = dict(self._entries(file.read_at(length, start)))

    @staticmethod
    def _entries(directory: bytes) -> Iterator[tuple[str, tuple[int, int]]]:
        """Name, header offset and size of each stored member."""
        at = 0
        while directory[at: at + 4] == b"PK\x01\x02":
            method, = struct.unpack("<H", directory[at + 10: at + 12])
            size, full = struct.unpack("<II", directory[at + 20: at + 28])
            name, extra, comment = struct.unpack("<HHH", directory[at + 28: at + 34])
            offset, = struct.unpack("<I", directory[at + 42: at + 46])
            more, i = directory[at + 46 + name: at + 46 + name + extra], 0
            while i + 4 <= len(more):
                tag, length = struct.unpack("<HH", more[i: i + 4])
                if tag == 1:  # the 64-bit values of those fields that hold their maximum, in this order
                    values = iter(struct.unpack(f"<{length // 8}Q", more[i + 4: i + 4 + length // 8 * 8]))
                    full = next(values) if full == 0xFFFFFFFF else full
                    size = next(values) if size == 0xFFFFFFFF else size
                    offset = next(values) if offset == 0xFFFFFFFF else offset
                i += 4 + length
            if method == 0:
                yield directory[at + 46: at + 46 + name].decode(), (offset, size)
            at += 46 + name + extra + comment

    def read(self, member: str, start: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes of a member from ``start`` on."""
        offset, size = self.members[member]
        name, extra = struct.unpack("<HH", self.file.read_at(4, offset + 26))
        return self.file.read_at(size - start if length is None else length, offset + 30 + name + extra + start)


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
          least_shared: int = 1000, date: datetime | None = None) -> DataFrame:
    """The plan that writes all pages below ``folder``; running it once gives the packages: package, records."""
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(pages[id_col].alias("id"), F.coalesce(pages[url_col], F.lit("")).alias("url"),
                        F.coalesce(pages[payload_col], F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (rows.filter(F.octet_length("payload") >= least_shared).groupBy("digest")
              .agg(F.max("id").alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
              .select(F.col("digest").alias("shared_digest"), "kept"))
    planned = rows.join(shared, rows["digest"] == shared["shared_digest"], "left").select(
        F.col("id").cast("string"), "url", "payload", "digest", F.col("kept").cast("string"),
        (F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))).alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _located(folder)
        system.create_dir(path, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name, index, size = f"{uuid.uuid4().hex}.zip", [], 0
            with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and size < PACKAGE_BYTES:
                        page_id, url, payload, digest, kept, revisit = row
                        packed = gzip.compress(record(page_id, url, payload.encode(), digest, kept, revisit, stamp), 6, mtime=0)
                        archive.write(packed)
                        index.append((page_id, size, len(packed)))
                        size += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(map(json.dumps, index)))
            yield pa.RecordBatch.from_pydict({"package": pa.array([f"{folder}/{name}"]),
                                              "records": pa.array([len(index)], pa.int64())})

    return planned.mapInArrow(run, "package string, records long")


def read(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """Every record of the packages, with ids as strings; the payload of a revisit is null.

    ``packages`` is the stored result of :func:`write`. It is counted first, to
    read each package in a task of its own: the list is so small that Spark would
    otherwise put all of it into one task.
    """
    names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch.column("package").to_pylist()):
            system, path = _located(uri)
            with system.open_input_file(path) as file:
                package = Package(file)
                places = [json.loads(line) for line in package.read(INDEX).splitlines()]
                for first in range(0, len(places), 500):
                    found = [parse_record(gzip.decompress(package.read(ARCHIVE, start, length)))
                             for _, start, length in places[first: first + 500]]
                    yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], t) for n, t in zip(names, types)], names)

    return packages.select("package").repartition(max(1, packages.count())).mapInArrow(
        run, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, "
             "payload binary")
