"""Near-duplicate texts: a Jaccard join on word shingles by banded MinHash."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.components import components
from martcraft.llm.scratch import Scratch
from martcraft.llm.words import mix, shingles, slices, word_hashes

TREES = 16
LABEL_LENGTH = 12
BLOCK_TEXTS = 500
BLOCK_BYTES = 16 * 1024 * 1024
COLUMNS_AT_ONCE = 4096


def matched_prefix(similarity: float, recall: float, trees: int = TREES, longest: int = LABEL_LENGTH) -> int:
    """Length of the label prefix that two texts must share in some tree to be compared.

    Starts at whole labels and shortens the prefix until a pair just at
    ``similarity`` shares it in at least one tree with probability ``recall``.
    """
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def _version() -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64("text")


def _signatures(docs: DataFrame, size: int, prefix: int) -> DataFrame:
    """doc_id, version and bytes of the text, same (two hashes that equal shingle lists share), nodes (one per tree)."""
    keys = mix(np.arange(1, TREES * prefix + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                found, offsets = shingles(*word_hashes(batch.column("text")), size)
                full = np.flatnonzero(np.diff(offsets))
                starts = offsets[full]
                nodes = np.zeros((len(full), TREES), np.uint64)
                same = np.zeros((2, len(full)), np.uint64)
                if len(full):
                    for i, key in enumerate(keys):
                        least = np.minimum.reduceat(found * key, starts)
                        tree = i // prefix
                        nodes[:, tree] = mix(nodes[:, tree] + least + np.uint64(tree + 1))
                    same[0] = np.add.reduceat(mix(found + np.uint64(1)), starts)
                    same[1] = np.add.reduceat(mix(found ^ np.uint64(0x5DEECE66D)), starts)
                row = np.full(batch.num_rows, -1)
                row[full] = np.arange(len(full))
                at, none = np.maximum(row, 0), row < 0
                pick = (lambda x: pa.array(x[at].view(np.int64), mask=none)) if len(full) else (
                    lambda x: pa.nulls(batch.num_rows, pa.int64()))
                lists = pa.array([None if r < 0 else nodes[r].view(np.int64) for r in row], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "version", "bytes")), pick(same[0]), pick(same[1]), lists],
                    names=["doc_id", "version", "bytes", "same_1", "same_2", "nodes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _version().alias("version"),
                       F.octet_length("text").cast("long").alias("bytes"), "text").mapInArrow(
        sign, "doc_id long, version long, bytes long, same_1 long, same_2 long, nodes array<long>")


def _linked(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Exact test of every pair: a matrix that is true where the sets are similar enough."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes)]
    shared = np.intersect1d(*map(np.unique, values))
    common = np.zeros((len(left), len(right)), np.float32)
    places = [np.searchsorted(shared, v) for v in values]
    inside = [(p < len(shared)) & (shared[np.minimum(p, len(shared) - 1)] == v) if len(shared)
              else np.zeros(len(v), bool) for p, v in zip(places, values)]
    for first in range(0, len(shared), COLUMNS_AT_ONCE):
        grids = []
        for side, p, r, ok in zip((left, right), places, rows, inside):
            use = ok & (p >= first) & (p < first + COLUMNS_AT_ONCE)
            grid = np.zeros((len(side), min(COLUMNS_AT_ONCE, len(shared) - first)), np.float32)
            grid[r[use], p[use] - first] = 1
            grids.append(grid)
        common += grids[0] @ grids[1].T
    return common >= similarity * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-6


def _compare(similarity: float, size: int):
    """Compares the texts of two blocks of one cluster; see :func:`near_duplicates`."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found, offsets = shingles(*word_hashes(table.column("text").combine_chunks()), size)
        sets = [np.unique(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        key, copies, block = (table.column(c).to_numpy() for c in ("key", "copies", "block"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = _linked([sets[i] for i in left], [sets[i] for i in right], similarity)
        if low == high:
            np.fill_diagonal(links, False)
        count = pd.Series(links @ copies[right], index=key[left])
        if low != high:
            count = pd.concat([count, pd.Series(links.T @ copies[left], index=key[right])])
        # Of the links only a spanning forest leaves the task: each text with the least text it reaches.
        least = {int(k): int(k) for k in key}

        def root(k):
            while least[k] != k:
                least[k] = k = least[least[k]]
            return k

        for i, row in zip(left, links):
            for j in right[row]:
                a, b = root(int(key[i])), root(int(key[j]))
                if a != b:
                    least[max(a, b)] = min(a, b)
        keys = count.index.to_numpy()
        return pa.table({"key": pa.array(keys, pa.int64()), "links": pa.array(count.to_numpy(), pa.int64()),
                         "least": pa.array([root(int(k)) for k in keys], pa.int64())})

    return compare


def _classes(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, recall: float = 0.998) -> DataFrame:
    """doc_id, version, head (doc_id and version of the first text of the class) and n_links of every row.

    A text without words has no head.  See :func:`near_duplicates`.
    """
    scratch = Scratch(docs.sparkSession, "near")
    prefix = matched_prefix(similarity, recall)
    signed = scratch.save(_signatures(docs, shingle_words, prefix), "signed")
    texts = scratch.save(
        signed.filter("same_1 is not null and doc_id is not null").groupBy("same_1", "same_2")
        .agg(F.min(F.struct("doc_id", "version", "bytes", "nodes")).alias("first"), F.count("*").alias("copies"))
        .select("same_1", "same_2", "copies", "first.*", F.monotonically_increasing_id().alias("key")), "texts")
    under = texts.select("key", F.posexplode("nodes").alias("tree", "node"))
    crowded = scratch.save(under.groupBy("tree", "node").agg(F.min("key").alias("b"), F.count("*").alias("n"))
                           .filter("n > 1").drop("n"), "crowded")
    clusters = scratch.save(components(
        under.join(crowded, ["tree", "node"]).select(F.col("key").alias("a"), "b"), scratch)
        .withColumnRenamed("node", "key").join(texts.select("key", "copies", "doc_id", "version", "bytes"), "key"), "clusters")

    blocks = clusters.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    members = clusters.drop("bytes").join(blocks, "root").withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    # The merge join deals texts by document, as the removal of repeated rows needs, whatever the size.
    row = ["doc_id", "version"]
    bodies = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _version().alias("version"), "text")
              .join(scratch.save(members, "members").hint("merge"), row).dropDuplicates(row))
    dealt = bodies.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "root", "key", "copies", "block", "text", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    compared = scratch.save(dealt.groupBy("root", "low", "high").applyInArrow(
        _compare(similarity, shingle_words), "key long, links long, least long"), "compared")

    linked = scratch.save(
        components(compared.select(F.col("key").alias("a"), F.col("least").alias("b")), scratch)
        .withColumnRenamed("node", "key").join(texts.select("key", *row), "key"), "linked")
    heads = scratch.save(linked.groupBy("root").agg(F.min(F.struct(*row)).alias("head")), "heads")
    counts = compared.groupBy("key").agg(F.sum("links").alias("links"))
    found = scratch.save(
        texts.select("same_1", "same_2", "key", "copies", F.struct(*row).alias("own"))
        .join(linked.join(heads, "root").select("key", "head"), "key", "left").join(counts, "key", "left")
        .select("same_1", "same_2", F.coalesce("head", "own").alias("head"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "found")
    return signed.join(found, ["same_1", "same_2"], "left").select(*row, "head", "n_links")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                    recall: float = 0.998) -> DataFrame:
    """Classes of texts whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    One row per document: doc_id, class_id (the least doc_id of all documents
    that it is linked to, directly or through others) and n_links (other
    documents at least that similar, copies included).  Words are lower-cased
    runs of letters and digits; a text of fewer than ``shingle_words`` words is
    one shingle.  Texts without words, null ones included, have no links and
    are a class each; so are documents without an id if nothing resembles them.
    Rows that share a doc_id but not their text are documents of their own;
    each gets the class of its text.

    1. Equal texts are folded to one first, by a map-side aggregate, so a text
       that fills a third of the table costs no more than any other.
    2. Each of ``TREES`` trees labels a text with MinHash values.  Texts under
       one trie node, that is with a common label prefix, are candidates; see
       :func:`matched_prefix`.  A node links its texts to its least one, not
       all to each other.
    3. Candidates that hang together form a cluster.  Clusters are cut into
       blocks of bounded number and size, and each two blocks are compared
       exactly in one task.  Pairs are counted there and never become rows.
    """
    return _classes(docs, similarity, shingle_words, recall).select(
        "doc_id", F.coalesce("head.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each class of :func:`near_duplicates`, the one with the least doc_id.

    Columns stay as they are.  Documents without an id all stay.  Of repeated
    rows, with one doc_id and one text, one stays.
    """
    kept = _classes(docs, **settings).filter(
        "doc_id is not null and (head is null or (doc_id = head.doc_id and version = head.version))").select(
        F.col("doc_id").alias("__kept"), F.col("version").alias("__version")).distinct()
    known = docs.withColumn("__text", _version()).join(
        kept.hint("merge"), (F.col("doc_id") == F.col("__kept")) & (F.col("__text") == F.col("__version")))
    return known.dropDuplicates(["doc_id", "__text"]).select(*docs.columns).unionByName(docs.filter("doc_id is null"))
