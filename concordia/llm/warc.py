"""Read and write web archives (WARC 1.1) as a Spark data source.

Each record is a gzip member of its own.  Its gzip header carries the
member's length (the ``sl`` field that the WARC standard suggests), so a
reader inflates just the record's headers, tests the filters on them, and
jumps over payloads that nobody asked for.  Members without that field are
inflated to their end.

    write_archives(records, folder)
    read_archives(spark, folder, payload=False).filter("record_type = 'revisit'")
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualNullSafe, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

FIELDS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Target-URI": "uri",
    "WARC-Date": "date",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Refers-To": "refers_to",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS.values()) + ", payload_bytes long, payload binary"
_GZIP = struct.Struct("<4sIBBH2sHII")  # magic and flags, time, hints, system, extra length, field name, its length, member, content
_END = b"\r\n\r\n"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(fields: dict[str, str | None], payload: bytes) -> bytes:
    """One record as a gzip member.  A revisit keeps the headers of its response and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if fields["WARC-Type"] == "revisit" else payload)
    lines = [f"{k}: {' '.join(v.split())}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"])
    content = head.encode() + _END + block + _END
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    size = _GZIP.size + len(body) + 8
    start = _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(content) & 0xFFFFFFFF)
    return start + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


class _Member:
    """One gzip member, inflated only as far as it is read."""

    def __init__(self, file: BinaryIO, start: int) -> None:
        self.file, self.start, self.inflate, self.text = file, start, zlib.decompressobj(31), b""
        file.seek(start)
        self.ahead = file.read(_GZIP.size)
        known = len(self.ahead) == _GZIP.size and self.ahead[3] & 4 and self.ahead[12:14] == b"sl"
        self.size = _GZIP.unpack(self.ahead)[7] if known else None

    def more(self, most: int = 1 << 16) -> bool:
        if self.inflate.eof:
            return False
        given = self.inflate.unconsumed_tail or self.ahead or self.file.read(most)
        self.ahead = b""
        if not given:
            raise EOFError("a record of the archive is cut off")
        self.text += self.inflate.decompress(given, most)
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        while (at := self.text.find(mark, start)) < 0:
            if not self.more(1 << 10):
                raise ValueError("a record of the archive has no end of headers")
        return at

    def end(self) -> int:
        """Where the next member starts."""
        if self.size:
            return self.start + self.size
        while self.more():
            self.text = b""
        return self.file.tell() - len(self.inflate.unused_data)


def read_records(file: BinaryIO, size: int, wanted: list[tuple[str, frozenset]], payload: bool) -> Iterator[tuple]:
    """Records whose header fields hold one of the wanted values each."""
    start = 0
    while start < size:
        member = _Member(file, start)
        head = member.until(_END)
        fields = _headers(member.text[:head])
        row = {column: fields.get(name.lower()) for name, column in FIELDS.items()}
        if all(row[column] in values for column, values in wanted):
            http = member.until(_END, head + 4)
            length = int(_headers(member.text[head + 4 : http]).get("content-length", 0))
            data = None
            if payload and row["record_type"] != "revisit":
                rest = int(fields["content-length"]) - (http - head)
                parts, member.text = [member.text[http + 4 :]], b""
                while member.more():
                    parts.append(member.text)
                    member.text = b""
                data = b"".join(parts)[:rest]
            yield (*row.values(), length, data)
        start = member.end()


@dataclass
class _File(InputPartition):
    path: str
    size: int


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payload = options["path"], options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality tests of header fields; Spark does the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, EqualNullSafe, In)) else None
            if column in FIELDS.values():
                self.wanted.append((column, frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> list[_File]:
        files, place = _folder(self.path)
        found = files.get_file_info(fs.FileSelector(place, recursive=True))
        return [_File(f.path, f.size) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(".warc.gz")]

    def read(self, partition: _File) -> Iterator[tuple]:
        if partition is None:
            return
        with _folder(self.path)[0].open_input_file(partition.path) as file:
            yield from read_records(file, partition.size, self.wanted, self.payload)


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _Writer(DataSourceWriter):
    """Writes files under temporary names; only those of tasks that Spark commits get their final ones."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.most = options["path"], int(options.get("file_bytes", 256 << 20))

    def write(self, rows: Iterator[Row]) -> _Written:
        files, place = _folder(self.path)
        files.create_dir(place)
        names, out = [], None
        for row in rows:
            if out is None:
                names.append(f"{place}/{uuid.uuid4().hex}.open")
                out = files.open_output_stream(names[-1])
            payload = bytes(row["payload"] or b"")
            fields = {name: row[column] for name, column in FIELDS.items()}
            fields["WARC-Payload-Digest"] = fields["WARC-Payload-Digest"] or digest(payload)
            out.write(record(fields, payload))
            if out.tell() >= self.most:
                out.close()
                out = None
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        files = _folder(self.path)[0]
        for name in (n for m in messages if m for n in m.files):
            files.move(name, name.removesuffix(".open") + ".warc.gz")

    def abort(self, messages: list[_Written | None]) -> None:
        files = _folder(self.path)[0]
        for name in (n for m in messages if m for n in m.files):
            files.delete_file(name)


class WarcSource(DataSource):
    """Format ``warc``: a folder of ``.warc.gz`` files, a partition each."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return _Writer(dict(self.options))


def write_archives(records: DataFrame, folder: str) -> None:
    """Add records to a folder of archives."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of a folder; without ``payload``, that column is NULL and payloads are skipped."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")  # the reader takes filters
    return spark.read.format("warc").option("payload", str(payload)).load(folder)
