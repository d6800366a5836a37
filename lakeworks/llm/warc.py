"""Web archives as ``.warc.zst`` files, written and read by the executors.

An archive begins with a skippable frame that holds the compression dictionary of
its records; every record is a Zstandard frame of its own.  Payloads that another
record already has are stored as revisits.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.tables import read_table, stored
from lakeworks.session import fresh_folder

SKIPPABLE = 0x184D2A5D  # the frame type set aside for dictionaries
FRAME = b"\x28\xb5\x2f\xfd"
REVISIT_BYTES = 100  # smaller payloads are always stored
ARCHIVE_BYTES = 64 << 20
SAMPLE_BYTES, SAMPLE_RECORDS = 1 << 20, 256  # the first records of an archive, to fit its dictionary on
DICTIONARY_BYTES = 16 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    headers: dict[str, str]  # names in lower case
    http: dict[str, str]
    payload: bytes


class BadArchive(ValueError):
    """An archive that doesn't keep to the format."""


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1)) if "://" in path else (fs.LocalFileSystem(), path)


def _open(path: str, mode: str) -> BinaryIO:
    store, at = _place(path)
    return store.open_output_stream(at, compression=None) if mode == "w" else store.open_input_stream(at, compression=None)


def encode(record_id: str, url: str | None, date: str, payload: bytes, digest: str, length: int, refers_to: str | None) -> bytes:
    """One record: a response with its payload, or a revisit of another one with none."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:record:{record_id}>",
        f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Target-URI: {' '.join(url.split())}"] if url else []),
        *([f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode(data: bytes) -> Record:
    """A record, with its headers, lengths and digest checked."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = _headers(lines)
    if not gap or not version.startswith("WARC/1."):
        raise BadArchive(f"no WARC record: {data[:40]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise BadArchive(f"a record lacks {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise BadArchive(f"{headers['warc-record-id']}: {len(rest) - 4} bytes, not {headers['content-length']}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    record = Record(headers, _headers(http.decode("utf-8", "replace").split("\r\n")[1:]), payload)
    if headers["warc-type"] == "response":
        if record.http.get("content-length", str(len(payload))) != str(len(payload)):
            raise BadArchive(f"{headers['warc-record-id']}: a payload of {len(payload)} bytes, not {record.http['content-length']}")
        kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
        if kind == "sha256" and hashlib.sha256(payload).hexdigest() != digest:
            raise BadArchive(f"{headers['warc-record-id']}: the payload doesn't have its digest")
    return record


def _headers(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """The records of one archive, with only one of them in memory at a time."""
    data = source.read(8)
    context = zstandard.ZstdDecompressor()
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == SKIPPABLE:
        size = struct.unpack("<I", data[4:])[0]
        dictionary = source.read(size)
        if len(dictionary) != size:
            raise BadArchive("the dictionary is cut off")
        if dictionary[:4] == FRAME:  # it may be compressed itself
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        context = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        data = b""
    while data := data or source.read(1 << 20):
        frame, parts = context.decompressobj(), []
        while True:
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as e:
                raise BadArchive(f"a broken frame: {e}") from e
            if frame.eof:
                data = frame.unused_data
                break
            if not (data := source.read(1 << 20)):
                raise BadArchive("the last record is cut off")
        yield decode(b"".join(parts))


def write_archive(target: BinaryIO, records: Iterator[bytes]) -> tuple[int, bool]:
    """Write records until the archive is full; their number, and whether any may be left."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES or len(sample) >= SAMPLE_RECORDS:
            break
    compressor = zstandard.ZstdCompressor()
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:64 << 10] for r in sample])
        target.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary.as_bytes())
        compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    except zstandard.ZstdError:  # too few records to fit one
        pass
    n = written = 0
    for record in sample:
        written += target.write(compressor.compress(record))
        n += 1
    for record in records if written < ARCHIVE_BYTES else ():
        written += target.write(compressor.compress(record))
        n += 1
        if written >= ARCHIVE_BYTES:
            break
    return n, written >= ARCHIVE_BYTES


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder``; returns the archives' paths and record counts.

    Of pages with equal payloads of ``REVISIT_BYTES`` and more, those with the
    smallest page_id are responses and the others revisit it.  A null html is an
    empty payload.  Only files of finished tasks are listed.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    pages = pages.join(first, "digest", "left").withColumn("first", F.expr("IF(first = page_id, NULL, first)"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            encode(str(r["page_id"]), r["url"], date, r["payload"], r["digest"], len(r["payload"]),
                   None if r["first"] is None else str(r["first"]))
            for batch in batches for at in range(0, batch.num_rows, 256) for r in batch.slice(at, 256).to_pylist())
        more = True
        while more:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            with _open(path, "w") as target:
                n, more = write_archive(target, records)
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    store, at = _place(folder)
    store.create_dir(at)
    return stored(pages.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of ``archives`` (path), checked; a revisit has no payload, but its length and digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        bare = lambda uri: uri and uri.strip("<>").removeprefix("urn:record:")
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with _open(path, "r") as source:
                    for r in read_archive(source):
                        kind = r.headers["warc-type"]
                        rows.append({
                            "record_id": bare(r.headers["warc-record-id"]), "url": r.headers.get("warc-target-uri"), "record_type": kind,
                            "refers_to": bare(r.headers.get("warc-refers-to")), "payload_bytes": int(r.http.get("content-length", len(r.payload))),
                            "payload_digest": r.headers.get("warc-payload-digest", "").rpartition(":")[2],
                            "payload": r.payload if kind == "response" else None})
                        size += len(r.payload)
                        if size > 4 << 20 or len(rows) >= 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    dealt = archives.select("path").repartition(max(1, archives.count()))  # one task for each
    return dealt.mapInArrow(read, "record_id string, url string, record_type string, refers_to string, "
                                  "payload_bytes long, payload_digest string, payload binary")


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    archives = write_archives(read_table(spark, data_dir, "pages", "page_id", "url", "html"), fresh_folder(spark, "warc"))
    return read_archives(archives).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
