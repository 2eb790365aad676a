"""WARC archives as a Spark data source named ``warc``.

Reading: each partition takes a range of files.  For each record the headers
are parsed first; the payload is read only if the record passes the filters
on type and identity that Spark pushed down, and decoded only if the query
asks for it.  Unwanted payloads are skipped by a seek.

Writing: each task writes one file of uncompressed WARC/1.1 records, which
keeps that seek possible.  A revisit record holds the HTTP headers of its
response but not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from frostline.llm.files import open_folder
from frostline.session import materialize, sized_broadcast

READ_SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
WRITE_SCHEMA = "record_id string, target_uri string, refers_to string, payload binary"
HEADER_OF = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
             "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES_PER_PARTITION_BYTES = 128 << 20
ROWS_PER_BATCH = 256
MAX_BROADCAST_REVISITS = 200_000  # rows of about 60 bytes; above it the pages are shuffled to them


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip(): value.strip() for name, value in pairs}


def _uri(text: str | None) -> str:
    """A header value on one line."""
    return " ".join((text or "").split())


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, target_uri: str | None, refers_to: str | None, payload: bytes | None) -> bytes:
    """One record: a revisit if it refers to another, else a response."""
    payload = payload or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Target-URI: {_uri(target_uri)}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(file: fs.FileSystem, wanted: dict[str, set[str]], with_payload: bool, measured: bool = False) -> Iterator[tuple]:
    """Rows of ``READ_SCHEMA`` from an open file, for records whose headers have a wanted value.

    ``measured`` takes size and digest of a response from the bytes of its payload, not from headers.
    """

    def head() -> tuple[bytes, int]:
        """The bytes up to the next blank line, and where what follows begins."""
        start, size, data = file.tell(), 1024, b""
        while b"\r\n\r\n" not in data:
            more = file.read(size)
            if not more:
                return data, start + len(data)
            data, size = data + more, size * 2
        found, _, _ = data.partition(b"\r\n\r\n")
        return found, start + len(found) + 4

    while True:
        found, begin = head()
        if not found.strip():
            return
        headers = _headers(found)
        end = begin + int(headers["Content-Length"])
        row = {name: (headers.get(key) or None) for name, key in HEADER_OF.items()}
        row |= {name: row[name].strip("<>") for name in ("record_id", "refers_to") if row[name]}
        if row["payload_digest"]:
            row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
        if all(row[name] in values for name, values in wanted.items()):
            file.seek(begin)
            http, payload_at = head()
            size = int(_headers(http).get("Content-Length", end - payload_at))
            payload = None
            if measured and row["record_type"] == "response":
                file.seek(payload_at)
                payload = file.read(end - payload_at)
                size, row["payload_digest"] = len(payload), payload_digest(payload)
                payload = payload if with_payload else None
            elif with_payload and payload_at < end:
                file.seek(payload_at)
                payload = file.read(end - payload_at)
            elif with_payload and row["record_type"] == "response":
                payload = b""
            yield (*row.values(), size, payload)
        file.seek(end + 4)


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str | None
    size: int


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.with_payload = options["path"], options.get("payload", "true") == "true"
        self.measured = options.get("measured", "false") == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes over equality and IN on header columns; Spark applies the rest."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if name in HEADER_OF:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, at = open_folder(self.path)
        files = [f for f in system.get_file_info(fs.FileSelector(at, recursive=True)) if f.path.endswith(".warc")]
        plan: list[Files] = []
        room = 0
        for f in sorted(files, key=lambda f: f.path):
            if not plan or f.size > room:
                plan.append(Files([]))
                room = FILES_PER_PARTITION_BYTES
            plan[-1].paths.append(f.path)
            room -= f.size
        return plan or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(self.path)
        rows: list[tuple] = []
        held = 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row in read_records(file, self.wanted, self.with_payload, self.measured):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) == ROWS_PER_BATCH or held > 16 << 20:
                        yield self._batch(rows)
                        rows, held = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


class WarcWriter(DataSourceArrowWriter):
    """Files are complete once the write commits; those of failed attempts are removed or ignored by the reader."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, at = open_folder(self.path)
        name, out, size = f"{at}/{uuid.uuid4().hex}", None, 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("record_id", "target_uri", "refers_to", "payload"))):
                if out is None:
                    system.create_dir(at)
                    out = system.open_output_stream(f"{name}.part")
                size += out.write(format_record(*row)) or 0
        if out is None:
            return WrittenFile(None, 0)
        out.close()
        return WrittenFile(name, size)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        system, at = open_folder(self.path)
        system.create_dir(at)
        for m in messages:
            if m and m.path:
                system.move(f"{m.path}.part", f"{m.path}.warc")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        system, _ = open_folder(self.path)
        for m in messages:
            if m and m.path:
                system.delete_file(f"{m.path}.part")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves payloads out, ``measured=true`` takes their size and digest from their bytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def read_archives(spark: SparkSession, folder: str, payload: bool = True, measured: bool = False) -> DataFrame:
    """Records of all archives in a folder; filters on header columns are applied while reading."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).option("measured", str(measured).lower()).load(folder)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8, empty if null.  Of equal payloads of at
    least ``min_revisit_bytes`` bytes the one with the smallest page_id is a
    response and the others revisit it; rows that repeat this id are responses
    as well.  A null page_id never is the one revisited.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = pages.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 AND first IS NOT NULL")
    revisits = materialize(
        digests.join(first, "digest").where("page_id IS NULL OR page_id > first")
        .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first").distinct(), "revisits")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.sha1("payload") == F.col("_digest"))
    (
        pages.join(sized_broadcast(revisits, MAX_BROADCAST_REVISITS), same, "left")
        .select(_record_id("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                F.when(F.col("first").isNotNull(), _record_id("first")).alias("refers_to"), "payload")
        .write.format("warc").mode("append").save(folder)
    )


def _record_id(page_id: str):
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))


def page_of(record_id: str):
    """The page_id in a record's id, null if it has none."""
    return F.nullif(F.regexp_replace(record_id, "^urn:page:", ""), F.lit("")).cast("long")
