"""Web archives packaged as ZIP files: a writer, and a reader that fetches ranges only.

Each package holds two stored members: ``archive/data.warc.gz`` with one gzip member per WARC
record, and ``indexes/index.cdx`` with a line of offset and length for each.  The reader parses the
central directory (with its ZIP64 parts), finds both members, and then reads byte ranges of
records; nothing is extracted.  Files are reached through Arrow's file systems, so packages
can lie in any shared store that those support.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.session import cut_lineage

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdx"
#: A package is closed when its records take this many bytes, so that many tasks can read.
PACKAGE_BYTES = 64 << 20
#: Neighbouring records are fetched together up to this many bytes.
READ_BYTES = 4 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    name = uuid.uuid4() if page_id is None else f"page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    lines.append("WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())
    if refers_to is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, payload bytes, payload SHA-1 (hex), record type and the page a revisit refers to."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    if fields["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest() != stated or len(payload) != length):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return _page(fields["WARC-Record-ID"]), length, stated, fields["WARC-Type"], _page(fields.get("WARC-Refers-To", ""))


def _page(name: str) -> int | None:
    return int(name[len("<urn:page:") : -1]) if name.startswith("<urn:page:") else None


class _Package:
    """A package being written; records go to the store as they come."""

    def __init__(self, path: str):
        system, inner = _open(path)
        system.create_dir(posixpath.dirname(inner), recursive=True)
        self.path, self.size, self.index = path, 0, []
        self.out = system.open_output_stream(inner)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.member.write(packed)
        self.index.append(f"{self.size} {len(packed)}\n")
        self.size += len(packed)

    def close(self) -> dict:
        self.member.close()
        self.zip.writestr(INDEX, "".join(self.index))
        self.zip.close()
        self.out.close()
        return {"path": self.path, "records": len(self.index)}


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000) -> DataFrame:
    """Write all ``pages`` into packages below ``folder``; returns their ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are ignored.  Null html is an
    empty payload.  Of equal payloads of at least ``revisit_bytes``, the one with the largest
    ``page_id`` is written in full and the others as revisits of it.  Files that a failed task
    leaves behind are in no list and are never read.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    slim = pages.where(F.octet_length("payload") >= revisit_bytes).select("page_id", "digest")
    repeated = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    revisits = slim.join(repeated, "digest").where("page_id < refers_to").distinct()
    pages = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package, task = None, TaskContext.get().partitionId()
        for frame in frames:
            for page_id, url, payload, refers_to in zip(*(frame[c] for c in frame.columns)):
                if package is None:
                    package = _Package(f"{folder}/part-{task:05d}-{uuid.uuid4().hex}.zip")
                package.add(warc_record(None if pd.isna(page_id) else int(page_id), url, payload, None if pd.isna(refers_to) else int(refers_to), date))
                if package.size >= PACKAGE_BYTES:
                    yield pd.DataFrame([package.close()])
                    package = None
        if package is not None:
            yield pd.DataFrame([package.close()])

    return cut_lineage(spark, pages.mapInPandas(write, "path string, records long"))


def central_directory(read, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data.  ``read(offset, length)`` gives bytes."""
    tail_at = max(0, size - 65557 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        at = struct.unpack("<Q", tail[end - 12 : end - 4])[0]
        count, length, start = struct.unpack("<QQQ", read(at, 56)[32:56])
    directory, members, at = read(start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, plain, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        offset, = struct.unpack("<I", directory[at + 42 : at + 46])
        title = directory[at + 46 : at + 46 + name].decode("utf-8")
        more = directory[at + 46 + name : at + 46 + name + extra]
        while len(more) >= 4:
            kind, n = struct.unpack("<HH", more[:4])
            if kind == 1:  # the ZIP64 values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", more[4 : 4 + n // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            more = more[4 + n :]
        if method == zipfile.ZIP_STORED:
            local = struct.unpack("<HH", read(offset + 26, 4))
            members[title] = (offset + 30 + sum(local), packed)
        at += 46 + name + extra + comment
    return members


def package_records(path: str) -> Iterator[bytes]:
    """The records of one package, fetched by ranges in the order of its index."""
    system, inner = _open(path)
    with system.open_input_file(inner) as file:

        def read(offset: int, length: int) -> bytes:
            return file.read_at(length, offset)

        members = central_directory(read, file.size())
        lines = io.StringIO(read(*members[INDEX]).decode())
        ranges = [tuple(map(int, line.split())) for line in lines]
        base, k = members[RECORDS][0], 0
        while k < len(ranges):
            first, end = ranges[k][0], k + 1
            while end < len(ranges) and sum(ranges[end]) - first <= READ_BYTES and ranges[end][0] == sum(ranges[end - 1]):
                end += 1
            data = read(base + first, sum(ranges[end - 1]) - first)
            for offset, length in ranges[k:end]:
                yield gzip.decompress(data[offset - first : offset - first + length])
            k = end


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per record of the packages listed in ``path``.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload,
    ``record_type`` (response or revisit) and ``refers_to`` (the revisited page).  A record whose
    payload does not match its digest ends the job.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                rows = [parse_record(record) for record in package_records(path)]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return packages.select("path").mapInPandas(parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
