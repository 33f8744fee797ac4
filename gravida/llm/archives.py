"""Write web pages to Zstandard-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds the compression dictionary;
every record after it is a frame of its own. A page whose payload another page
has too is written as a revisit record, which refers to that page's response
and leaves the payload out. Reading checks each record's headers, lengths and
digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.frames import checkpoint_dir, read, small_side, stored

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: About so many pages train the dictionary, each with its first characters.
TRAINED_ON, TRAINED_CHARS = 400, 8_000
#: A task begins a new archive after so many compressed bytes.
ARCHIVE_BYTES = 256 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20


class ArchiveError(ValueError):
    """An archive does not hold what its headers say."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """A response record, or a revisit record with the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(head: bytes, first_line: bytes) -> dict[str, str]:
    first, *lines = head.split(b"\r\n")
    if not first.startswith(first_line):
        raise ArchiveError(f"a record begins with {first[:40]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines)}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(data: bytes) -> dict:
    """The page, type, reference, size and digest of a record, checked against its content."""
    head, found, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head, b"WARC/1.")
    length = int(headers.get("content-length", -1))
    if not found or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record {headers.get('warc-record-id')} has {len(rest) - 4} bytes instead of {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http, b"HTTP/1.")["content-length"])
    kind, stated = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or digest(payload) != stated):
        raise ArchiveError(f"the payload of {headers['warc-record-id']} does not match its length or digest")
    return {
        "page": _page(headers["warc-record-id"]),
        "record_type": kind,
        "refers_to": _page(headers.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": stated,
        "payload": payload.decode() if kind == "response" else None,
    }


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder if ":" in folder else f"file://{folder}"))


def train_dictionary(pages: DataFrame, payload: str) -> bytes:
    """A dictionary from a sample of pages chosen by a hash; empty if they are too few to train one."""
    chance = F.pmod(F.xxhash64(payload), F.lit(1_000_000)) < int(1e6 * TRAINED_ON / max(pages.count(), 1)) + 1
    rows = pages.filter(chance).select(F.substring(payload, 1, TRAINED_CHARS).alias("x")).limit(2 * TRAINED_ON).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["x"].encode() for r in rows if r["x"]]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(
    pages: DataFrame, folder: str, payload: str = "html", page: str = "page_id", url: str = "url",
    least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per row into new files of `folder`; return their table (path, records).

    Of pages with equal payloads of at least `least_bytes` bytes, the one with
    the largest id is the response and the others revisit it. A null payload is
    empty. Rows with a null id are never referred to unless all copies have
    none, and then all are responses; rows that repeat the response's id are
    responses too. Files of failed task attempts stay unlisted.
    """
    pages = pages.select(
        F.col(page).cast("long").alias("page"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    )
    key = F.sha1(F.col("payload").cast("binary"))
    shared = (
        pages.select("page", key.alias("key"), F.octet_length("payload").alias("size"))
        .filter(F.col("size") >= least_bytes)
        .groupBy("key")
        .agg(F.max("page").alias("response"), F.count("*").alias("n"))
        .filter((F.col("n") > 1) & F.col("response").isNotNull())
        .select("key", "response")
    )
    dictionary = train_dictionary(pages, "payload")
    joined = pages.withColumn("key", key).join(small_side(shared), "key", "left").drop("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=True)
        out, path, records = None, "", 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
                    out = files.open_output_stream(path)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                again = row["response"] is not None and row["response"] != row["page"]
                data = record(row["page"], row["url"], row["payload"].encode(), row["response"], again, date)
                out.write(packer.compress(data))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((path, records))
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"]
        )

    return stored(joined.mapInArrow(write, "path string, records long"))


def frames(source) -> Iterator[bytes]:
    """The records of an archive, one per frame."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ArchiveError("the archive does not begin with a dictionary frame")
    dictionary = source.read(size)
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    unpacker = zstandard.ZstdDecompressor(dict_data=known)
    rest = source.read(_READ_BYTES)
    while rest:
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            rest = source.read(_READ_BYTES)
            if not rest:
                raise ArchiveError("the archive ends within a record")
        rest = frame.unused_data or source.read(_READ_BYTES)
        yield b"".join(parts)


_RECORD = "page long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """A row per record of the archives listed in (path, records): see parse for the columns.

    A damaged archive, or one with another number of records than listed, raises
    ArchiveError.
    """
    fields = pa.schema(
        [
            ("page", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string()),
        ]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(folder)
        for batch in batches:
            for listed in batch.to_pylist():
                rows, held, n = [], 0, 0
                with files.open_input_stream(listed["path"]) as source:
                    for data in frames(source):
                        rows.append(parse(data))
                        held, n = held + len(data), n + 1
                        if held > 8 * _READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows, held = [], 0
                if n != listed["records"]:
                    raise ArchiveError(f"{listed['path']} has {n} records instead of {listed['records']}")
                yield pa.RecordBatch.from_pylist(rows, fields)

    return archives.repartition(max(archives.count(), 1), "path").mapInArrow(records, _RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page in a new shared folder and tell what the archives hold."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    archives = write_archives(read(spark, sf_dir, "pages"), folder)
    return read_archives(archives, folder).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
