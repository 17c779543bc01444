"""Pack token sequences: cut documents into pieces and fill fixed-length sequences with them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft.llm.scratch import Scratch
from martcraft.llm.tokens import SLICE_CHARS, word_tokenizer
from martcraft.llm.words import slices

PIECE_FIELDS = [("doc_id", T.LongType()), ("piece", T.IntegerType()), ("start", T.LongType()),
                ("length", T.LongType()), ("ids", T.BinaryType())]
GROUP_PIECES = 200_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document and its end id, cut every ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids (little-endian unsigned 32-bit).  A null or empty
    text gives one piece with the end id alone.  Only doc_id and text are read,
    so other columns cannot clash; repeated rows give repeated pieces.
    """
    def cut(batches):
        encoder = word_tokenizer(tokenizer_path)
        for whole in batches:
            for batch in slices(whole, "text", SLICE_CHARS):
                ids, offsets = encoder.encode(batch.column("text"))
                rows = []
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    rows += [(doc, k, at, len(own[at:at + capacity]), own[at:at + capacity].tobytes())
                             for k, at in enumerate(range(0, len(own), capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in
                     enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=[n for n, _ in PIECE_FIELDS])

    schema = T.StructType([T.StructField(n, t) for n, t in PIECE_FIELDS])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


class _Lengths:
    """A multiset of lengths from 0 to ``most`` that finds the largest one up to a limit."""

    def __init__(self, most: int):
        self.items: list[list[int]] = [[] for _ in range(most + 1)]
        self.present = 0

    def add(self, length: int, item: int) -> None:
        self.items[length].append(item)
        self.present |= 1 << length

    def pop(self, length: int) -> int:
        item = self.items[length].pop()
        if not self.items[length]:
            self.present ^= 1 << length
        return item

    def largest(self, limit: int) -> int:
        """The largest length up to ``limit``, or -1."""
        return (self.present & ((2 << limit) - 1)).bit_length() - 1 if limit >= 0 else -1

    def smallest(self, least: int) -> int:
        """The smallest length of at least ``least``, or -1."""
        above = self.present >> least
        return least + (above & -above).bit_length() - 1 if above else -1


def _reduce(items: _Lengths, capacity: int) -> list[list[int]]:
    """Take out the sets that dominate every alternative for their longest item.

    From the longest item down, ``j`` is fixed with a set that provably belongs
    to an optimal packing: alone if nothing fits beside it, or with the longest
    fitting item ``k`` if ``k`` fills the sequence, if no two items fit beside
    ``j``, or if at most two fit and no two are together longer than ``k``.
    Items without such a set stay in ``items``.
    """
    fixed, j = [], items.largest(capacity)
    while j >= 0:
        first, room = items.pop(j), capacity - j
        k = items.largest(room)
        if k < 0:
            fixed.append([first])
        elif k == room or _dominates(items, room, k):
            fixed.append([first, items.pop(k)])
        else:
            items.add(j, first)
            j -= 1
        j = items.largest(j)
    return fixed


def _dominates(items: _Lengths, room: int, k: int) -> bool:
    """Whether one item of length ``k`` is at least as good as all else that fits in ``room``."""
    least, at = [], items.smallest(0)
    while at >= 0 and len(least) < 3:
        least += [at] * min(3 - len(least), len(items.items[at]))
        at = items.smallest(at + 1)
    if len(least) < 2 or least[0] + least[1] > room:
        return True
    if len(least) == 3 and sum(least) <= room:
        return False
    a = k
    while 2 * a > k:  # the longer of two items that together exceed k
        b = items.largest(min(room - a, a))
        if b == a and len(items.items[a]) < 2:
            b = items.largest(min(room - a, a - 1))
        if b >= 0 and a + b > k:
            return False
        a = items.largest(a - 1)
    return True


def pack_lengths(lengths: list[int] | np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of indices into ``lengths``; no sequence is longer than ``capacity``.

    Dominance reduction fixes what is provably right, best-fit decreasing
    packs the remainder, also into room left in the fixed sequences.
    """
    items = _Lengths(capacity)
    for i, n in enumerate(lengths):
        items.add(int(n), i)
    sequences = _reduce(items, capacity)
    rest = [i for same in reversed(items.items) for i in same]
    room = _Lengths(capacity)
    for s, members in enumerate(sequences):
        room.add(capacity - sum(int(lengths[i]) for i in members), s)
    for i in rest:
        n = int(lengths[i])
        left = room.smallest(n)
        if left < 0:
            sequences.append([i])
            room.add(capacity - n, len(sequences) - 1)
        else:
            s = room.pop(left)
            sequences[s].append(i)
            room.add(left - n, s)
    return sequences


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and its place there: adds sequence_id and offset.

    ``pieces`` needs a column length (1 to ``capacity``); its other columns are
    carried along, except that earlier sequence_id and offset columns are
    replaced.  Pieces are dealt evenly to groups of about ``group_pieces``,
    whatever their documents or lengths, and each group is packed by itself, so
    at most the last sequence or two of each group stay part empty.  Only
    lengths go through the groups; the other columns, however large, are joined
    to the places found.  The pieces are saved first, so that a retried task
    deals them alike.  No pieces give an empty table.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    saved = Scratch(spark, "packing").save(
        pieces.select(*kept, F.monotonically_increasing_id().alias("__place")), "pieces")
    groups = max(1, -(-saved.count() // group_pieces))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("__place", "ascending")])
        lengths = table.column("length").to_numpy()
        group = table.column("__group")[0].as_py()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for s, members in enumerate(pack_lengths(lengths, capacity)):
            sequence[members] = (group << 32) + s
            offset[members] = np.cumsum([0, *lengths[members][:-1]])
        return pa.table({"__place": table.column("__place"), "sequence_id": sequence, "offset": offset})

    places = (saved.select("__place", "length", F.pmod(F.xxhash64("__place"), F.lit(groups)).alias("__group"))
              .groupBy("__group").applyInArrow(fill, "__place long, sequence_id long, offset long"))
    return saved.join(places, "__place").select(*kept, "sequence_id", "offset")
