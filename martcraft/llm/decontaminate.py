"""Find benchmark passages in documents with a multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Set

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft.llm.scratch import Scratch
from martcraft.llm.words import slices, split_words

WINDOW_WORDS = 10
BLOCK_BYTES = 2 << 20  # the index takes about 90 times that much memory


class WordSearch:
    """Wu-Manber search for word sequences of one length.

    ``shift`` says for a block of two words how far the next possible end of a
    pattern lies; blocks in no pattern skip nearly a whole pattern.  Where a
    block ends some pattern, only the patterns of its bucket are compared.
    """

    def __init__(self, patterns: dict[tuple[bytes, ...], Set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], Set[str]]] = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.skip), length - end)
            self.buckets.setdefault(words[-self.block:], {})[words] = items

    def find(self, words: list[bytes]) -> Iterable[tuple[int, Set[str]]]:
        """Start of each occurrence and the items that have the pattern."""
        end, size, block = self.length, len(words), self.block
        shift, skip = self.shift.get, self.skip
        while end <= size:
            last = tuple(words[end - block:end])
            step = shift(last, skip)
            if step == 0:
                items = self.buckets[last].get(tuple(words[end - self.length:end]))
                if items:
                    yield end - self.length, items
                step = 1
            end += step


def build_search(items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS) -> list[WordSearch]:
    """One search for each pattern length: all windows of the items, and whole items that are shorter."""
    patterns: dict[int, dict[tuple[bytes, ...], Set[str]]] = {}
    same: dict[bytes, bytes] = {}
    for item, text in items:
        words = [same.setdefault(word, word) for word in split_words(text)]
        own = frozenset(["" if item is None else str(item)])
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            found = patterns.setdefault(size, {})
            passage = tuple(words[k:k + size])
            known = found.setdefault(passage, own)
            if known is not own:  # several items have it
                found[passage] = known = known if isinstance(known, set) else set(known)
                known |= own
    return [WordSearch(p, size) for size, p in sorted(patterns.items())]


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[tuple[Broadcast, bool]]:
    """The searches for one block of items after another, and whether the block is the last."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield (spark.sparkContext.broadcast(build_search(((r["item_id"], r["text"]) for r in part), window)),
               block == blocks - 1)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark items occur in documents, word by word.

    Per row of ``docs``: doc_id, n_words, hits (positions of the words inside an
    occurrence, from 0) and items (ids of the items found, as
    strings, sorted).  Words are lower-cased runs of ASCII letters, digits and
    non-ASCII characters.  An item's patterns are its windows of ``window``
    consecutive words; a shorter item is one pattern.  Null and empty texts
    have no words, on either side.  An item without an id has the id "".

    The items are broadcast in blocks of about ``block_bytes`` of text, one
    after another, and every block meets every document; a benchmark of any
    size gives whole results in bounded memory.
    """
    scratch = Scratch(docs.sparkSession, "decontaminate")
    state = docs.select("doc_id", "text", F.lit(None).cast("array<int>").alias("marks"),
                        F.lit(None).cast("array<string>").alias("items"))
    for searches, last in _blocks(benchmark, window, block_bytes):
        def search(batches, searches=searches, last=last):
            for whole in batches:
                for batch in slices(whole, "text"):
                    lengths, marks, found = [], [], []
                    for text, before, known in zip(*(batch.column(c).to_pylist() for c in ("text", "marks", "items"))):
                        words = split_words(text)
                        hit, ids = set(before or ()), set(known or ())
                        for s in searches.value:
                            for start, names in s.find(words):
                                hit.update(range(start, start + s.length))
                                ids |= names
                        lengths.append(len(words)), marks.append(sorted(hit)), found.append(sorted(ids))
                    columns = {"doc_id": batch.column("doc_id"), "marks": pa.array(marks, pa.list_(pa.int32())),
                               "items": pa.array(found, pa.list_(pa.string()))}
                    columns |= {"n_words": pa.array(lengths, pa.int64())} if last else {"text": batch.column("text")}
                    yield pa.RecordBatch.from_pydict(columns)

        schema = docs.select("doc_id").schema.add("marks", T.ArrayType(T.IntegerType())).add(
            "items", T.ArrayType(T.StringType()))
        state = state.mapInArrow(search, schema.add("n_words", T.LongType()) if last else schema.add("text", T.StringType()))
        if not last:
            state = scratch.save(state, "block")
    return state.select("doc_id", "n_words", F.col("marks").alias("hits"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents in which no benchmark item occurs; rows are judged one by one and columns stay as they are."""
    scratch = Scratch(docs.sparkSession, "decontaminate")
    for searches, last in _blocks(benchmark, window, block_bytes):
        def keep(batches, searches=searches):
            for whole in batches:
                for batch in slices(whole, "text"):
                    words = [split_words(t) for t in batch.column("text").to_pylist()]
                    clean = [not any(next(iter(s.find(w)), None) for s in searches.value) for w in words]
                    yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
        if not last:
            docs = scratch.save(docs, "block")
    return docs
