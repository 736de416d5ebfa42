"""WARC archives as a Spark data source, for reading and writing.

``spark.read.format("warc").load(folder)`` after :func:`register`.  Large archives are read in pieces.  Filters on the
header columns are applied before a record's payload is touched, and a read whose schema lacks ``payload`` never
decodes one.  Each record is a gzip member of its own; members written here carry their compressed length in the ``sl``
field that the WARC standard proposes, so unwanted records are stepped over without inflating them.

Options: ``path`` (a folder or a file, on any file system that Arrow opens), ``split_bytes`` (size of a piece) and
``verify`` (compare each payload with its digest and fail if they differ).

Defined cases: a null payload is written as an empty one, except that a ``revisit`` record keeps none and states the
length of the payload it stands for; an empty folder has no records; other columns of the written rows are refused.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Columns of a record and the header each one is kept in.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
#: Columns whose values stand in angle brackets in an archive.
IDENTIFIERS = ("record_id", "refers_to")
#: What a revisit record says about itself: its payload is that of the record it refers to.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Each completed write lists its archives in a file of its own, whose name begins with this.
LISTING = "_archives-"
_MEMBER = b"\x1f\x8b\x08"
_BATCH_BYTES = 16_000_000


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))  # Arrow knows one name for what Spark calls s3a


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("WARC archives are never overwritten; write to a new folder")
        return WarcWriter(self.options["path"], schema)


@dataclass
class Piece(InputPartition):
    """The records of an archive that begin within a range of bytes."""

    path: str
    begin: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.split = int(options.get("split_bytes", 64_000_000))
        self.verify = str(options.get("verify", "false")).lower() == "true"
        self.schema = schema
        self.conditions: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, EqualTo):
                self.conditions.append((column, "in", {f.value}))
            elif column in HEADERS and isinstance(f, In):
                self.conditions.append((column, "in", set(f.value)))
            elif column in HEADERS and isinstance(f, StringStartsWith):
                self.conditions.append((column, "starts", f.value))
            elif column in HEADERS and isinstance(f, IsNotNull):
                self.conditions.append((column, "known", None))
            else:
                yield f

    def partitions(self) -> list[Piece]:
        system, path = _open(self.path)
        info = system.get_file_info(path)
        if info.type == fs.FileType.File:
            files = [info]
        else:
            found = system.get_file_info(fs.FileSelector(path, recursive=True))
            files = [f for f in found if f.path.endswith(".warc.gz")]
            listings = [f.path for f in found if f.base_name.startswith(LISTING)]
            if listings:  # of archives written here, only those of completed writes count
                names = set()
                for listing in listings:
                    with system.open_input_stream(listing) as stream:
                        names.update(json.loads(stream.read()))
                files = [f for f in files if f.base_name in names]
        pieces = [
            Piece(f.path, at, min(at + self.split, f.size)) for f in files for at in range(0, f.size, self.split)
        ]
        return pieces or [Piece("", 0, 0)]

    def read(self, partition: Piece) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        kind = to_arrow_schema(self.schema)
        rows: list[dict] = []
        size = 0
        with _open(self.path)[0].open_input_file(partition.path) as file:
            for row in self._records(file, partition):
                rows.append(row)
                size += 500 + len(row.get("payload") or b"")
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kind)

    def _records(self, file: pa.NativeFile, piece: Piece) -> Iterator[dict]:
        wants_payload = self.verify or "payload" in self.schema.names
        at = _next_record(file, piece.begin, piece.end)
        while at is not None and at < piece.end:
            member = Member(file, at)
            headers = _parse(member.until(b"\r\n\r\n"))
            row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
            for column in IDENTIFIERS:
                row[column] = row[column] and row[column].strip("<>")
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            if self._wanted(row):
                length = int(headers.get("content-length", 0))
                if headers.get("content-type", "").startswith("application/http"):
                    http = member.until(b"\r\n\r\n")
                    row["payload_length"] = int(_parse(http).get("content-length", length - len(http)))
                    length -= len(http)
                else:
                    row["payload_length"] = length
                if wants_payload and row["record_type"] != "revisit":
                    row["payload"] = member.take(length)
                    if self.verify and row["payload_digest"] not in (None, _digest(row["payload"])):
                        raise ValueError(f"the payload of {row['record_id']} in {piece.path} is damaged")
                yield row
            at = member.end()

    def _wanted(self, row: dict) -> bool:
        for column, test, value in self.conditions:
            have = row[column]
            if have is None or test == "in" and have not in value or test == "starts" and not have.startswith(value):
                return False
        return True


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse(block: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in block.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _next_record(file: pa.NativeFile, begin: int, end: int) -> int | None:
    """Place of the first record that begins in the range."""
    while begin < end:
        file.seek(begin)
        data = file.read(min(1 << 20, end - begin) + 2)
        at = data.find(_MEMBER)
        while at >= 0:
            try:
                if Member(file, begin + at).take(5) == b"WARC/":
                    return begin + at
            except zlib.error:
                pass  # these bytes only look like the start of a record
            at = data.find(_MEMBER, at + 1)
        begin += max(1, len(data) - 2)
    return None


class Member:
    """One gzip member of an archive, inflated only as far as it is asked for."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at = file, at
        file.seek(at)
        self.raw = file.read(4096)
        self.next = at + len(self.raw)
        known = len(self.raw) >= 24 and self.raw[3] & 4 and self.raw[12:16] == b"sl\x08\x00"
        self.length = struct.unpack("<I", self.raw[16:20])[0] if known else None
        self.inflate = zlib.decompressobj(31)
        self.ready = b""

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        if not self.raw:
            self.file.seek(self.next)
            self.raw = self.file.read(1 << 18)
            self.next += len(self.raw)
            if not self.raw:
                raise EOFError(f"the record at byte {self.at} is cut off")
        self.ready += self.inflate.decompress(self.raw, 1 << 20)
        self.raw = self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready and self._more():
            pass
        found, _, self.ready = self.ready.partition(mark)
        return found + mark

    def take(self, length: int) -> bytes:
        parts = [self.ready]
        have = len(self.ready)
        self.ready = b""
        while have < length and self._more():
            parts.append(self.ready)
            have += len(self.ready)
            self.ready = b""
        data = b"".join(parts)
        self.ready = data[length:]
        return data[:length]

    def end(self) -> int:
        """Where the next record begins."""
        if self.length:
            return self.at + self.length
        while not self.inflate.eof:
            self.ready = b""
            self._more()
        return self.next - len(self.inflate.unused_data)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes an archive per task; a listing of the finished ones makes them visible together."""

    def __init__(self, path: str, schema: StructType):
        self.path = path
        unknown = set(schema.names) - set(HEADERS) - {"payload_length", "payload"}
        if unknown:
            raise ValueError(f"WARC records have no {', '.join(sorted(unknown))}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        name = None
        file = None
        try:
            for batch in iterator:
                if not batch.num_rows:
                    continue
                if file is None:
                    name = f"part-{uuid.uuid4().hex}.warc.gz"
                    system.create_dir(folder, recursive=True)
                    file = system.open_output_stream(f"{folder}/{name}", compression=None)
                for at in range(0, batch.num_rows, 256):
                    for row in batch.slice(at, 256).to_pylist():
                        file.write(_member(_record(row)))
        finally:
            if file is not None:
                file.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{LISTING}{uuid.uuid4().hex}.json") as listing:
            listing.write(json.dumps(sorted(m.name for m in messages if m and m.name)).encode())


def _record(row: dict) -> bytes:
    payload = b"" if row["record_type"] == "revisit" else row.get("payload") or b""
    length = row.get("payload_length")
    length = len(row.get("payload") or b"") if length is None else length
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {length}\r\n\r\n".encode()
    lines = ["WARC/1.1"]
    for column, name in HEADERS.items():
        value = row.get(column)
        if value is not None:
            value = " ".join(value.split()) if column == "target_uri" else value
            value = f"<{value}>" if column in IDENTIFIERS else value
            lines.append(f"{name}: {'sha1:' * (column == 'payload_digest')}{value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = 12 + 12 + len(body) + 8
    known = length < 1 << 32 and len(record) < 1 << 32
    head = _MEMBER + bytes([4 if known else 0]) + bytes(5) + b"\xff"
    extra = struct.pack("<H2sHII", 12, b"sl", 8, length, len(record)) if known else b""
    return head + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def archived_pages(pages: DataFrame, date: str, min_bytes: int = 0) -> DataFrame:
    """Records for web pages, ready to write: a payload that several pages share is stored once.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest ``page_id`` is a response and
    the others revisit it.  ``date`` is the time of capture.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", payload_digest(F.col("payload")).alias("payload_digest"), F.octet_length("payload").alias("bytes")
    )
    shared = (
        pages.filter(F.col("bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    revisit = (F.col("bytes") >= min_bytes) & (F.col("holder") != F.col("page_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    return pages.join(shared.hint("merge"), "payload_digest", "left").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        "payload_digest",
        F.when(revisit, F.concat(F.lit("urn:page:"), "holder")).alias("refers_to"),
        F.col("bytes").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
