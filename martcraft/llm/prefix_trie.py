"""The prefix trie of conversations: which openings they share, and the bytes that sharing saves."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.scratch import Scratch
from martcraft.llm.words import slices
from martcraft.operators.joins import skew_safe_left_join

# The node before any turn.  Every other node is a digest of its last turn and the node before it.
ROOT = bytes(16)
STEP = "struct<node:binary,parent:binary,before:bigint,size:bigint>"


@dataclass
class PrefixTrie:
    """``nodes``: node, depth, parent, conv_id, parent_conv_id, n_convs, n_children, n_leaves and
    saved_bytes.  ``ends``: the node at which each conversation ends (conv_id, node)."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, with the bytes of its texts: conv_id, path.

    Turns stream through sorted, so a conversation of any length needs memory for its digests alone.
    """
    def follow(batches):
        conv, path = None, []
        for whole in batches:
            done = []
            for batch in slices(whole, "text"):
                for c, role, text in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "role", "text")]):
                    if path and c != conv:
                        done.append({"conv_id": conv, "path": path})
                        path = []
                    conv = c
                    last = path[-1] if path else {"node": ROOT, "before": 0, "size": 0}
                    said = last["node"] + b"%d:" % len(role) + role + text
                    path.append({"node": hashlib.sha256(said).digest()[:16], "parent": last["node"],
                                 "before": last["before"] + last["size"], "size": len(text)})
            yield pa.RecordBatch.from_pylist(done, schema)
        if path:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "path": path}], schema)

    step = pa.struct([("node", pa.binary()), ("parent", pa.binary()), ("before", pa.int64()), ("size", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("path", pa.list_(step))])
    said = [F.coalesce(c, F.lit("")).cast("binary").alias(c) for c in ("role", "text")]
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *said)
    return (ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(follow, f"conv_id long, path array<{STEP}>"))


def _sequences(paths: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once: conv_id, n_convs, path, total (bytes) and shared.

    ``shared`` is how many first turns the sequence has in common with any
    other one.  Copies are counted map-side, so a very common conversation is
    one row per task.
    """
    end = F.coalesce(F.try_element_at("path", F.lit(-1))["node"], F.lit(ROOT))
    distinct = paths.groupBy(end.alias("end")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("path").alias("path"))
    own = (distinct.select("end", F.posexplode("path").alias("at", "step"))
           .groupBy("step.node").agg(F.count(F.lit(1)).alias("n"), F.min("end").alias("end"), F.min("at").alias("at"))
           .filter("n = 1").groupBy("end").agg(F.min("at").alias("shared")))
    last = F.try_element_at("path", F.lit(-1))
    return distinct.join(own, "end", "left").select(
        "conv_id", "n_convs", "path", F.coalesce(last["before"] + last["size"], F.lit(0)).alias("total"),
        F.coalesce("shared", F.size("path")).alias("shared"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations, built from its deepest level upwards.

    ``turns`` has conv_id, turn, role and text, sorted by turn, then role and
    text, nulls first; null roles and texts count as empty and other columns
    are ignored.  Turns without a conv_id form one conversation, which has no
    number to name a node.  ``conversations`` adds the conv_ids of those
    without turns, which end at the root.  No conversation, no node.

    Each level joins the conversations that end there with the nodes left from
    below, stripped of their last turn, and groups them again; children, leaves
    and saved bytes are summed on the way.  What a conversation shares with no
    other is stripped at once, so there are as many rounds as turns that two
    different conversations share.  Each round is saved in the shared folder.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    paths = _paths(turns)
    if conversations is not None:
        spoken = turns.select(F.col("conv_id").cast("long").alias("_spoken")).distinct()
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = ids.join(spoken, F.col("conv_id").eqNullSafe(F.col("_spoken")), "left_anti")
        paths = paths.unionByName(silent.withColumn("path", F.array().cast(f"array<{STEP}>")))
    paths = scratch.save(paths, "paths")
    sequences = scratch.save(_sequences(paths).repartitionByRange("shared", "conv_id"), "sequences")

    # What only one sequence passes.
    tail = sequences.select("conv_id", "n_convs", "total", "shared", F.size("path").alias("turns"),
                            F.posexplode("path").alias("at", "step")).filter("at >= shared")
    levels = [tail.select(
        "step.node", (F.col("at") + 1).alias("depth"), "step.parent", "conv_id", "n_convs",
        (F.col("at") + 1 < F.col("turns")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * (F.col("total") - F.col("step.before"))).alias("saved_bytes"))]

    above = None
    for depth in range((sequences.agg(F.max("shared")).first()[0] or 0), -1, -1):
        below = F.get("path", F.lit(depth))  # the first turn that is stripped; none if the sequence ends here
        going = below.isNotNull().cast("long")
        merged = sequences.filter(F.col("shared") == depth).select(
            "conv_id", "n_convs", going.alias("n_children"), going.alias("n_leaves"),
            F.coalesce((F.col("n_convs") - 1) * (F.col("total") - below["before"]), F.lit(0)).alias("saved_bytes"),
            F.slice("path", 1, depth).alias("path"))
        if above is not None:
            merged = merged.unionByName(above.select(
                "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_bytes",
                F.slice("path", 1, depth).alias("path")))
        last = F.get("path", F.lit(depth - 1))
        grouped = merged.groupBy(F.coalesce(last["node"], F.lit(ROOT)).alias("node")).agg(
            F.min("conv_id").alias("conv_id"), F.first("path").alias("path"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
        above = scratch.save(grouped.select(
            "node", F.lit(depth).alias("depth"), last["parent"].alias("parent"), "conv_id", "n_convs", "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_bytes") + (F.col("n_convs") - 1) * F.coalesce(last["size"], F.lit(0))).alias("saved_bytes"),
            "path"), f"depth-{depth}")
        levels.append(above.drop("path"))

    nodes = scratch.save(reduce(DataFrame.unionByName, levels), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    end = F.coalesce(F.try_element_at("path", F.lit(-1))["node"], F.lit(ROOT))
    return PrefixTrie(skew_safe_left_join(nodes, parents, "parent", "node"), paths.select("conv_id", end.alias("node")))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas: node, ids_sha256.

    Tasks join stretches of ids first; the task that hashes a node reads these
    stretches one by one, so a node of very many conversations fits in memory.
    """
    def join(batches):
        for batch in batches:
            rows = [{"node": node, "first": same[0][1], "ids": ",".join(str(i) for _, i in same)}
                    for node, same in ((n, list(g)) for n, g in groupby(
                        zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()), itemgetter(0)))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches):
        node, state = None, None
        schema = pa.schema([("node", pa.binary()), ("ids_sha256", pa.string())])
        for batch in batches:
            done = []
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if n == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append({"node": node, "ids_sha256": state.hexdigest()})
                node, state = n, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ids_sha256": state.hexdigest()}], schema)

    listed = (ends.filter("conv_id is not null").repartitionByRange("node", "conv_id")
              .sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string"))
    return (listed.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ids_sha256 string"))
