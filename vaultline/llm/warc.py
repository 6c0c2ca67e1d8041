"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames. A bundle ends with a
skippable frame that holds a seek table (the sizes of all frames) in the
Zstandard seekable format, so any plain Zstandard reader can read a bundle whole
and a seeking reader can fetch one frame. The index maps each record to its
bundle, frame and offset within the frame's content.

Pages with equal contents are stored once: the page with the largest id keeps
the response, the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.session import new_work_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Bytes of records in a frame and of a bundle, before one more record is added.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit keeps size and digest of its payload, not the payload."""
    block = b"" if refers_to is not None else HTTP + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", "", url or ""),
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record in a frame's content."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in content[at:body - 4].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield at, fields, content[body:body + size]
        at = body + size + 4


class BundleWriter:
    """Writes one bundle under a name of its own, so that a repeated task overwrites nothing."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open, self.written = bytearray(), 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        """Append a record; returns bundle, frame, offset and length."""
        place = (self.name, len(self.frames), len(self.open), len(data))
        self.open += data
        self.written += len(data)
        if len(self.open) >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
            self.out.write(packed)
            self.frames.append((len(packed), len(self.open)))
            self.open = bytearray()

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and packed size of each frame of a bundle."""
    size = file.size()
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * n)
    sizes = struct.unpack(f"<{2 * n}I", file.read(8 * n))[::2]
    return [(sum_, packed) for sum_, packed in zip([0, *_running(sizes)], sizes)]


def _running(sizes: tuple[int, ...]) -> list[int]:
    total, out = 0, []
    for size in sizes:
        total += size
        out.append(total)
    return out


def with_referrals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, html as bytes) with ``refers_to``: the page that stores the same payload, if another does."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    prints = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("print"))
    shared = prints.groupBy("print").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    referred = prints.join(shared, "print").where(F.col("page_id") != F.col("refers_to")).select("page_id", "refers_to")
    return pages.join(referred.dropDuplicates(["page_id"]), "page_id", "left")


def write_bundles(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> tuple[DataFrame, str]:
    """Write one record per page under ``folder``; returns the index of records and the folder.

    The folder may be any URI that pyarrow opens. Null html is empty; pages without an id are never referred to.
    Only bundles in the index count: those of lost tasks stay unused beside them.
    """
    spark = pages.sparkSession
    folder = folder or new_work_dir(spark, "warc")
    target = folder if "://" in folder or folder.startswith("/") else folder.replace(":/", ":///", 1)
    store, path = fs.FileSystem.from_uri(f"{target}/bundles")
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                writer = writer or BundleWriter(f"{target}/bundles")
                places.append((page_id.as_py(), *writer.add(
                    record(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py()))))
                if writer.written >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in places], t) for i, t in enumerate(
                    (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["page_id", "bundle", "frame", "offset", "length"])
        if writer:
            writer.close()
    with_referrals(pages, least_bytes).mapInArrow(run, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index"), target


def read_records(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """Every record of the indexed bundles, parsed from the archives frame by frame.

    Responses are checked against their digests. Tasks share the frames, whatever the bundles' sizes.
    """
    frames = index.groupBy("bundle", "frame").agg(F.count("*").alias("records"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/bundles")
        tables: dict[str, list[tuple[int, int]]] = {}
        for batch in batches:
            for bundle, frame, records in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "records"))):
                with store.open_input_file(f"{path}/{bundle}") as file:
                    if bundle not in tables:
                        tables = {bundle: seek_table(file)}
                    at, size = tables[bundle][frame]
                    file.seek(at)
                    content = zstandard.ZstdDecompressor().decompress(file.read(size))
                rows = [_row(fields, block) for _, fields, block in parse_records(content)]
                if len(rows) != records:
                    raise ValueError(f"{bundle}, frame {frame}: {len(rows)} records, {records} in the index")
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))
    return frames.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(run, RECORD)


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _row(fields: dict[str, str], block: bytes) -> dict:
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(block[len(HTTP):]) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    return {"page_id": _number(fields["WARC-Record-ID"]), "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": _number(fields.get("WARC-Refers-To"))}


def fetch(folder: str, bundle: str, frame: int, offset: int, length: int) -> bytes:
    """One record by its place in the index, reading only its frame."""
    store, path = fs.FileSystem.from_uri(f"{folder}/bundles/{bundle}")
    with store.open_input_file(path) as file:
        at, size = seek_table(file)[frame]
        file.seek(at)
        return zstandard.ZstdDecompressor().decompress(file.read(size))[offset:offset + length]


def archive_report(pages: DataFrame) -> DataFrame:
    """Write all pages to bundles and read each page's record back from them."""
    index, folder = write_bundles(pages)
    return read_records(pages.sparkSession, index, folder)
