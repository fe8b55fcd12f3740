"""A prefix trie over conversations, to train shared openings once.

Equal conversations are first collapsed into one weighted sequence with a list
of the conversations that end there. Sequences that are proper prefixes of
others are dropped by an anti-join, which leaves the leaves of the trie. All
nodes then come from aggregating the weighted prefixes of the distinct
sequences. Turns are compared by 128-bit fingerprints, so texts are read once
and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.common import stored

NODE = ["depth", "a", "b"]
LIST_BITS = 12  # a part of an end list covers 4096 consecutive conversation ids


class Trie(NamedTuple):
    """``nodes``, one row per node, and ``ends``: per node (depth, a, b) sorted parts of the list of its ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth from 1, the fingerprint a, b of all turns so far, bytes, the bytes before
    it, and whether it is the last.

    Turns are ordered by ``turn``, null first, ties by content. Null roles and texts
    count as empty; turns without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(7), role, text).alias("y"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select("*", F.row_number().over(order).cast("long").alias("depth"), F.lead("x").over(order).isNull().alias("last"))
    return placed.select(
        "conv_id", "depth", F.bit_xor(F.xxhash64("depth", "x")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("depth", "y")).over(so_far).alias("b"), "bytes",
        (F.sum("bytes").over(so_far) - F.col("bytes")).alias("before"), "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text); ``conversations`` may add conv_ids without turns.

    A node is a distinct sequence of first turns; the root has depth 0 and no
    turns. ``nodes`` has its smallest conversation (conv_id), depth, the parent's
    conv_id, n_convs that start with it, n_children, n_leaves below or at it, and
    saved_tokens: the bytes that needn't be read again if each turn below or at it
    is read once per node instead of once per conversation. A repeated conversation
    counts each time. No conversations give no nodes.
    """
    paths = stored(conversation_paths(turns), "paths")
    ended = paths.filter("last").select("conv_id", *NODE, (F.col("before") + F.col("bytes")).alias("total"))
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
                  .join(ended, "conv_id", "left_anti"))
        ended = ended.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*NODE, "total")]))
    ends = stored(ended.groupBy(*NODE, F.shiftright("conv_id", LIST_BITS).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"), F.first("total").alias("total")), "ends")
    sequences = stored(ends.groupBy(*NODE).agg(
        F.min(F.element_at("conv_ids", 1)).alias("conv_id"), F.sum(F.size("conv_ids")).alias("weight"),
        F.first("total").alias("total")).withColumnRenamed("depth", "length"), "sequences")

    about = sequences.select("conv_id", "length", "weight", "total")
    zero = F.lit(0).cast("long")
    roots = about.select("*", *[zero.alias(c) for c in (*NODE, "before")])
    prefixes = stored(about.join(paths.select("conv_id", *NODE, "before"), "conv_id").unionByName(roots), "prefixes")
    inner = prefixes.filter("depth < length").select(*NODE).distinct()
    leaves = (sequences.withColumnRenamed("length", "depth").join(inner, NODE, "left_anti")
              .select("conv_id", F.lit(1).alias("leaf")))

    # A node belongs to its smallest conversation, which then owns all its deeper nodes as well.
    # Written first, so that Spark can split the join where many conversations share an opening.
    owners = stored(prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("owner")), "owners")
    path = Window.partitionBy("conv_id")
    owned = prefixes.join(owners, NODE).join(leaves, "conv_id", "left").select(
        "*", F.lag("owner").over(path.orderBy("depth")).alias("parent"),
        F.min(F.when(F.col("owner") == F.col("conv_id"), F.col("before"))).over(path).alias("own_before"))
    once = F.coalesce(F.col("total") - F.greatest("before", "own_before"), zero)
    nodes = stored(owned.withColumn("once", F.when(F.col("own_before").isNotNull(), once).otherwise(zero)).groupBy(*NODE).agg(
        F.min("owner").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        (F.sum(F.col("weight") * (F.col("total") - F.col("before"))) - F.sum("once")).alias("saved_tokens")), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    return Trie(nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", zero)),
                ends.select(*NODE, "part", "conv_ids"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """depth, a, b and the SHA-256 of each node's whole list, from its parts in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for *place, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if place == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = place, hashlib.sha256(ids.encode())
        if done:
            yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*NODE, "ends_sha256"])


def trie_nodes(trie: Trie) -> DataFrame:
    """All nodes, each with the SHA-256 of its ends: their conv_ids in decimal, ascending, joined by commas."""
    lists = trie.ends.select(*NODE, "part", F.array_join("conv_ids", ",").alias("ids"))
    digests = lists.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(
        _list_digests, "depth long, a long, b long, ends_sha256 string")
    return trie.nodes.join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
