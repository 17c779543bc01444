"""Token-id files: one id array per file with Elias-Fano coded document boundaries.

A file holds, in this order: the ids of its documents one after another (16-bit
if the vocabulary fits, else 32-bit, little-endian); the document ids and the
boundaries, both Elias-Fano coded; and a footer of big-endian fields: writing
task, ids of that task in earlier files, ids in the file, documents without an
id (they stand first), bytes per id.  The last four bytes are ``EFT1``.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.binary_files import read_files, write_files
from martcraft.llm.elias_fano import EliasFano, encode
from martcraft.llm.tokens import SLICE_CHARS, word_tokenizer
from martcraft.llm.words import slices

TRAILER = b"EFT1"
FILE_IDS = 4_000_000
FOOTER = ">QQQQB"
FOOTER_BYTES = struct.calcsize(FOOTER)


def _file(task: int, before: int, docs: list, ids: list[np.ndarray], width: int) -> bytes:
    joined = np.concatenate(ids)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
    known = np.array([d for d in docs if d is not None], np.int64)
    return b"".join([joined.astype(f"<u{width}").tobytes(), encode(known), encode(bounds),
                     struct.pack(FOOTER, task, before, len(joined), len(docs) - len(known), width)])


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
                      file_ids: int = FILE_IDS) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending doc_id order.

    Documents are range-partitioned by doc_id (equal ids by text as well), so
    each task writes the files of one stretch, of about ``file_ids`` ids each.
    Null texts count as empty; documents without an id come first.  Other
    columns are not read.
    """
    def build(batches):
        encoder, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        before = size = 0
        names, ids = [], []

        def flush():
            return pa.RecordBatch.from_pydict({"file": pa.array([_file(task, before, names, ids, encoder.width)], pa.binary())})

        for whole in batches:
            for batch in slices(whole, "text", SLICE_CHARS):
                found, offsets = encoder.encode(batch.column("text"))
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    names.append(doc)
                    ids.append(np.append(found[a:b], np.uint32(end_id)))
                    size += len(ids[-1])
                    if size >= file_ids:
                        yield flush()
                        before, size, names, ids = before + size, 0, [], []
        if names:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    write_files(ordered.mapInArrow(build, "file binary"), "file", path, TRAILER)


def token_ids(data: bytes, place: int) -> tuple[int | None, np.ndarray]:
    """The doc_id and ids of one document of a file's content, by its place from 0.

    Only this document's bounds and ids are decoded.
    """
    *_, n, nameless, width = struct.unpack_from(FOOTER, data, len(data) - len(TRAILER) - FOOTER_BYTES)
    names = EliasFano(data, n * width)
    bounds = EliasFano(data, names.end)
    if not 0 <= place < len(bounds) - 1:
        raise IndexError(place)
    first, end = bounds[place], bounds[place + 1]
    return (None if place < nameless else names[place - nameless]), np.frombuffer(data, f"<u{width}", end - first, first * width)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` are little-endian unsigned 32-bit numbers.  Only one number for
    each writing task passes the driver.
    """
    files = read_files(spark, path)

    def field(at: int):
        tail = FOOTER_BYTES + len(TRAILER)
        return F.conv(F.hex(F.substring("content", at - tail, 8)), 16, 10).cast("long")

    totals = files.select(field(0).alias("task"), field(16).alias("ids")).groupBy("task").agg(
        F.sum("ids").alias("ids")).orderBy("task").collect()
    starts, total = {}, 0
    for r in totals:
        starts[r["task"]] = total
        total += r["ids"]

    def parse(batches):
        for batch in batches:
            for data in batch.column("content"):
                data = data.as_buffer().to_pybytes()
                task, before, n, nameless, width = struct.unpack_from(FOOTER, data, len(data) - len(TRAILER) - FOOTER_BYTES)
                names = EliasFano(data, n * width)
                bounds = EliasFano(data, names.end).decode()
                ids = np.frombuffer(data, f"<u{width}", n).astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None] * nameless + names.decode().tolist(), pa.int64()),
                    "start": pa.array(bounds[:-1] + starts[task] + before, pa.int64()),
                    "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    return files.mapInArrow(parse, "doc_id long, start long, n_tokens long, ids binary")
