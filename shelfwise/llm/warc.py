"""WARC archives as seekable Zstandard bundles.

Each task writes its records into files of its own: records are grouped into
Zstandard frames that decompress on their own, and a skippable frame at the end
holds the seek table (the sizes of all frames), as in the Zstandard seekable
format. An index table maps every record to its file, its frame and its offset
in the decompressed frame, so one record is read without unpacking the rest.

A file is complete when the index names it. A task that is lost and repeated
writes new files under new names, and Spark commits the index rows of the
attempt that succeeded only.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.workspace import ship_package

FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30
MIN_SHARED_BYTES = 100

# Numbers of the Zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

_ID = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, file string, frame_start long, frame_bytes long, frame int, offset int, length int"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if it refers to one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, the payload's full size and the payload held in one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    return headers, size, payload


class _BundleWriter:
    """Writes frames to one file and the seek table when closed."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.out, self.frames, self.at = store.open_output_stream(path, compression=None), [], 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int]:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.frames.append((len(frame), len(data)))
        self.at += len(frame)
        return self.at - len(frame), len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def with_originals(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Add the payload's size and digest, and ``refers_to``: for a page whose
    payload of at least ``min_shared_bytes`` another page has too, the smallest
    page_id of those, unless it is the page's own."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("payload_bytes", F.octet_length("payload").cast("long")) \
        .withColumn("payload_digest", F.sha2("payload", 256))
    first = marked.where(F.col("payload_bytes") >= min_shared_bytes).groupBy("payload_digest") \
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return marked.join(first, "payload_digest", "left").withColumn("refers_to", refers_to).drop("first_id")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) below ``folder``, which must be new.

    ``folder/data`` gets the bundles and ``folder/index`` the index table. A
    null html is an empty payload, a null url an empty one, and a null page_id
    an empty record id. Of pages with equal payloads (see ``with_originals``)
    one is kept in full and the others become revisits of it; rows that repeat
    the smallest page_id are kept in full too. All other columns are ignored.
    """
    ship_package(pages.sparkSession)
    data = f"{folder.rstrip('/')}/data"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(data)
        store.create_dir(root, recursive=True)
        writer, name, held, size = None, "", [], 0

        def flush() -> pa.RecordBatch:
            nonlocal held, size
            start, length = writer.add(b"".join(r for _, r in held))
            rows, offset = [], 0
            for page_id, record in held:
                rows.append((page_id, name, start, length, len(writer.frames) - 1, offset, len(record)))
                offset += len(record)
            held, size = [], 0
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            names = ["page_id", "file", "frame_start", "frame_bytes", "frame", "offset", "length"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = _BundleWriter(store, f"{root}/{name}")
                record = record_bytes(row["page_id"], row["url"], row["payload"], row["payload_digest"], row["payload_bytes"], row["refers_to"], date)
                held.append((row["page_id"], record))
                size += len(record)
                if size >= frame_bytes:
                    yield flush()
                    if writer.at >= file_bytes:
                        writer.close()
                        writer = None
        if held:
            yield flush()
        if writer:
            writer.close()

    with_originals(pages).mapInArrow(run, _INDEX).write.parquet(f"{folder.rstrip('/')}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: page_id, url, record_type, refers_to,
    payload_bytes and payload_digest of the full payload, and payload (null for
    revisits, whose payload the page ``refers_to`` has).

    Frames are dealt out over the tasks and each is read once. The digest of a
    payload that is present is computed from it and compared with the record's.
    """
    ship_package(spark)
    data = f"{folder.rstrip('/')}/data"
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    frames = index.groupBy("file", "frame_start", "frame_bytes").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        store, root = fs.FileSystem.from_uri(data)
        number = lambda text: int(text[1:-1].removeprefix(_ID)) if text and text[1:-1] != _ID else None
        for batch in batches:
            for frame in batch.to_pylist():
                with store.open_input_file(f"{root}/{frame['file']}") as source:
                    source.seek(frame["frame_start"])
                    text = zstandard.ZstdDecompressor().decompress(source.read(frame["frame_bytes"]))
                rows = []
                for at in frame["records"]:
                    headers, size, payload = parse_record(text[at["offset"] : at["offset"] + at["length"]])
                    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {frame['file']}")
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                                 number(headers.get("WARC-Refers-To")), size, digest, None if revisit else payload))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return frames.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def read_record(index: DataFrame, folder: str, page_id: int) -> bytes:
    """One record, by seeking to its frame: only that frame is decompressed."""
    at = index.where(F.col("page_id") == page_id).first()
    store, root = fs.FileSystem.from_uri(f"{folder.rstrip('/')}/data")
    with store.open_input_file(f"{root}/{at.file}") as source:
        source.seek(at.frame_start)
        frame = zstandard.ZstdDecompressor().decompress(source.read(at.frame_bytes))
    return frame[at.offset : at.offset + at.length]
