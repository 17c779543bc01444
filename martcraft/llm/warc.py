"""Web archives as seekable Zstandard files: WARC records in independent frames.

A file holds frames of whole records; a skippable frame with an index that maps
record ids to frame number, offset in the unpacked frame and length; and the
seek table of the Zstandard seekable format.  Any Zstandard tool unpacks a file
to a plain WARC file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterable

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.binary_files import read_files, write_files
from martcraft.llm.scratch import Scratch

SKIPPABLE = 0x184D2A5E
INDEX_FRAME = 0x184D2A50
TRAILER = struct.pack("<I", 0x8F92EAB1)
FRAME_BYTES = 1 << 20
FILE_BYTES = 16 << 20
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def page_record(page: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the record with the same payload and has no payload itself."""
    payload = (html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = head.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', url or '')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and body of the record at ``at``, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    first = end + 4
    last = first + int(headers["Content-Length"])
    return headers, data[first:last], last + 4


class Bundle:
    """Collects records for one file."""

    def __init__(self, level: int = 3):
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: dict[str, list[int]] = {}
        self.open: list[bytes] = []
        self.fill = self.total = 0

    def add(self, name: str, record: bytes) -> None:
        self.index[name] = [len(self.frames), self.fill, len(record)]
        self.open.append(record)
        self.fill += len(record)
        if self.fill >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.packer.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.fill))
            self.total += len(self.frames[-1])
            self.open, self.fill = [], 0

    def bytes(self) -> bytes:
        """The file without its last four bytes, which are ``TRAILER``."""
        self.close_frame()
        index = self.packer.compress(json.dumps(self.index).encode())
        framed = struct.pack("<II", INDEX_FRAME, len(index)) + index
        sizes = [*self.sizes, (len(framed), 0)]
        table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IB", len(sizes), 0)
        return b"".join([*self.frames, framed, struct.pack("<II", SKIPPABLE, len(table) + 4), table])


class Archive:
    """Reads the bytes of one file."""

    def __init__(self, data: bytes):
        self.data = data
        count, _, magic = struct.unpack("<IB4s", data[-9:])
        if magic != TRAILER:
            raise ValueError("not a seekable Zstandard file")
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", data[-9 - 8 * count:-9]):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, full = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.data[at:at + packed], max_output_size=full)

    def record(self, name: str) -> tuple[dict[str, str], bytes]:
        """Headers and body of one record; only its frame is unpacked."""
        at, packed, _ = self.frames[-1]
        index = json.loads(zstandard.ZstdDecompressor().decompress(self.data[at + 8:at + packed]))
        frame, offset, _ = index[name]
        return parse_record(self.frame(frame), offset)[:2]

    def records(self) -> Iterable[tuple[dict[str, str], bytes]]:
        for k in range(len(self.frames) - 1):
            data, at = self.frame(k), 0
            while at < len(data):
                headers, body, at = parse_record(data, at)
                yield headers, body


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html; others are ignored).

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest page_id is a response and the others revisit it.  Shorter
    payloads are always responses, and so are pages without an id or rows that
    repeat the largest one.  A null html is an empty payload, a null url an
    empty one.  The largest ids are map-side maxima, saved before they are
    joined back, so a payload that a third of all pages share is split.
    """
    payloads = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    first = Scratch(pages.sparkSession, "warc").save(
        payloads.filter(F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("largest"), F.min("page_id").alias("least")).filter("least < largest").drop("least"),
        "largest")
    linked = payloads.join(first, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("largest"), F.col("largest")).alias("refers_to"))

    def build(batches):
        bundle = Bundle()
        for batch in batches:
            for page, url, html, refers in zip(*(c.to_pylist() for c in batch.columns)):
                bundle.add("" if page is None else str(page), page_record(page, url, html, refers, date))
                if bundle.total >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": pa.array([bundle.bytes()], pa.binary())})
                    bundle = Bundle()
        if bundle.index:
            yield pa.RecordBatch.from_pydict({"file": pa.array([bundle.bytes()], pa.binary())})

    write_files(linked.mapInArrow(build, "file binary"), "file", path, TRAILER)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of archives.

    page_id, url, record_type, payload_bytes and payload_digest (of the full
    payload, also for a revisit), refers_to and html (null for a revisit).
    """
    def number(uri: str | None) -> int | None:
        digits = (uri or "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    def parse(batches):
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for headers, body in Archive(data.as_buffer().to_pybytes()).records():
                    head, _, payload = body.partition(b"\r\n\r\n")
                    kind = headers["WARC-Type"]
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind,
                                 int(head.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 number(headers.get("WARC-Refers-To")), payload.decode() if kind == "response" else None))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    def batch_of(rows):
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
        names = ("page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return read_files(spark, path).mapInArrow(parse, "page_id long, url string, record_type string, payload_bytes long, "
                                                     "payload_digest string, refers_to long, html string")
