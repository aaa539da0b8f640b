"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, and each bundle ends
with a seek table of its frames, in a frame that ordinary decompressors skip.
An index maps every record to its frame and its place inside it, so one record
is read without the rest of the bundle.  Of pages with equal content only the
first is stored; the others are `revisit` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sinks.staging import stage

#: Bytes of records in a frame and of compressed frames in a bundle, from which on the next one begins.
FRAME_BYTES = 512 << 10
BUNDLE_BYTES = 256 << 20

#: Pages with fewer bytes are stored again instead of referring to an earlier one.
REVISIT_BYTES = 0

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "bundle string, frame long, offset long, length long, page_id {id}"
RECORD = "page_id {id}, payload_bytes long, payload_digest string, record_type string, refers_to {id}"


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder that all executors share, such as one in spark.checkpoint.dir."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class BundleWriter:
    """Writes frames one after the other, and their seek table at the end."""

    def __init__(self, fs: pyarrow.fs.FileSystem, path: str):
        self.path, self.file, self.frames, self.size = path, fs.open_output_stream(path, compression=None), [], 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def write_frame(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.file.write(packed)
        self.frames.append(struct.pack("<II", len(packed), len(content)))
        self.size += len(packed)

    def close(self) -> None:
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, fs: pyarrow.fs.FileSystem, path: str):
        self.file = fs.open_input_file(path)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.frames, at = [], 0
        for packed, _ in struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count)):
            self.frames.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at))


def _line(value: object) -> str:
    return " ".join(str(value).split())


def write_record(page_id: object, url: str | None, payload: bytes, digest: str, first: object, date: str) -> bytes:
    """One WARC record; `first` is the page to refer to, or None for a response with the payload."""
    name = f"urn:page:{'' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Target-URI: {_line(url) if url else name}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[str, int, str, str, str | None]:
    """Page, payload bytes, payload digest, record type and the page referred to.

    A response's size and digest are taken from its payload, a revisit's from its headers.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    if fields["WARC-Type"] == "response":
        return page, len(payload), payload_digest(payload), "response", None
    size = int(http.decode().rpartition("Content-Length: ")[2])
    return page, size, fields["WARC-Payload-Digest"][5:], "revisit", fields["WARC-Refers-To"][len("<urn:page:"):-1]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, date: datetime.datetime, html_col: str = "html", id_col: str = "page_id",
                   url_col: str = "url", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Writes all pages into bundles in `folder` and returns the index of their records.

    Bundles carry a name of their own for each attempt, and the index only
    knows those of tasks that ended, so a lost executor leaves no broken entry.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    # only contents that occur more than once are looked up; the join splits a content with very many pages
    repeated = (rows.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).filter("pages > 1").drop("pages"))
    when = date.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        fs.create_dir(path)
        bundle, frame, size, waiting = None, [], 0, []
        for batch in batches:
            for page_id, url, content, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle is None:
                    bundle = BundleWriter(fs, f"{path}/{uuid.uuid4().hex}.warc.zst")
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                record = write_record(page_id, url, content, digest, None if first == page_id else first, when)
                waiting.append((bundle.path, len(bundle.frames), size, len(record), page_id))
                frame.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    bundle.write_frame(b"".join(frame))
                    frame, size = [], 0
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
            if waiting:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*waiting, strict=True)], names=columns)
                waiting = []
        if bundle is not None:
            if frame:
                bundle.write_frame(b"".join(frame))
            bundle.close()

    kind = pages.schema[id_col].dataType.simpleString()
    columns = ["bundle", "frame", "offset", "length", "page_id"]
    placed = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "first")
    return stage(pages.sparkSession, placed.mapInArrow(write, INDEX.format(id=kind)), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Reads the indexed records back, each frame once."""
    kind = index.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = open_folder(folder)
        bundle, reader, number, content = None, None, None, b""
        for batch in batches:
            rows = []
            for path, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != bundle:
                    bundle, reader, number = path, BundleReader(fs, path), None
                if frame != number:
                    number, content = frame, reader.frame(frame)
                rows.append(read_record(content[offset:offset + length]))
            if rows:
                page, size, digest, record, first = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(page), pa.array(size, pa.int64()), pa.array(digest), pa.array(record),
                                                  pa.array(first, pa.string())], names=names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    ordered = index.select("bundle", "frame", "offset", "length").repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame", "offset")
    return ordered.mapInArrow(read, RECORD.format(id="string")).select(
        F.nullif("page_id", F.lit("")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def archive_round_trip(pages: DataFrame, folder: str, date: datetime.datetime | None = None) -> DataFrame:
    """Archives all pages in `folder` and returns what the archives hold, one row for each page.

    Columns: `page_id`, `payload_bytes`, `payload_digest` (base32 SHA-1),
    `record_type` and `refers_to`.  A null page counts as empty.  Of pages with
    equal content that with the smallest id is the response; rows that repeat
    its id are responses too, and pages with a null id refer to it like any
    other.  Other columns are ignored; an empty table gives no rows.
    """
    return read_archives(write_archives(pages, folder, date or datetime.datetime.now(datetime.timezone.utc)), folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page into WARC bundles in the cluster's shared folder and reads them back."""
    return archive_round_trip(spark.read.parquet(f"{folder}/pages.parquet"), run_folder(spark, "warc"))
