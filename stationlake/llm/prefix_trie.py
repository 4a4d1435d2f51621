"""A trie of conversations: how many of them begin alike, and what sharing those beginnings saves.

A node stands for one distinct sequence of first turns. It is named by 128 bits:
the XOR of its turns' hashes, each taken together with its depth.

Sums over subtrees are rolled up in bands of a fixed height. A node adds its
values to its ancestors within its band only. The tops of the bands then add
theirs to the tops above them, which completes the tops, and a complete top adds
its sum to its ancestors in the band above. With bands as high as the root of
the greatest depth, three aggregations do for any depth, and no node is repeated
more often than a band is high.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"
MIN_BAND = 16
# Turn numbers, and conversation ids, that are handled together.
TURN_BLOCK = 1024
ID_BLOCK = 65_536
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words): every turn's place in its conversation from 1, two hashes and its number of words.

    Places are counted inside blocks of turn numbers and then moved by the size
    of the blocks before, so a very long conversation is numbered in many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.coalesce(F.expr(f"turn DIV {TURN_BLOCK}"), F.lit(-(1 << 60))).alias("block"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = hashed.groupBy("conv_id", "block").count().select("conv_id", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "a", "b")
    return hashed.withColumn("at", F.row_number().over(inside)).join(starts, ["conv_id", "block"]).select(
        "conv_id", (F.col("start") + F.col("at")).alias("depth"), "a", "b", "words"
    )


def _node(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def _root() -> Column:
    return F.struct(*[F.lit(0).cast("long").alias(c) for c in "ab"])


def conversation_nodes(turns: DataFrame, height: int) -> DataFrame:
    """The node of every turn of `numbered_turns`.

    Columns: conv_id, depth, words, node, parent, path (the node and its ancestors
    within its band), tops (for the top of a band: the tops of this and all
    earlier bands but the first) and length (turns of the conversation).
    """
    placed = turns.select(
        "conv_id", "depth", "words", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "a", "depth").alias("b"),
        F.expr(f"(depth - 1) DIV {height}").alias("band"), (F.pmod(F.col("depth") - 1, F.lit(height)) == 0).alias("top"),
    )
    bands = Window.partitionBy("conv_id").orderBy("band")
    before = bands.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("conv_id", "band")
        .agg(*[F.bit_xor(c).alias(c) for c in "ab"], *[F.max(F.when(F.col("top"), F.col(c))).alias(f"top_{c}") for c in "ab"], F.count(F.lit(1)).alias("n"))
        .select("*", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in "ab"])
        .select(
            "conv_id", "band", "before_a", "before_b",
            F.sum("n").over(Window.partitionBy("conv_id")).alias("length"),
            F.collect_list(F.when(F.col("band") > 0, F.struct(
                F.col("before_a").bitwiseXOR(F.col("top_a")).alias("a"), F.col("before_b").bitwiseXOR(F.col("top_b")).alias("b")
            ))).over(bands.rowsBetween(Window.unboundedPreceding, 0)).alias("tops"),
        )
    )
    inside = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = placed.join(offsets, ["conv_id", "band"]).select(
        "*", *[F.col(f"before_{c}").bitwiseXOR(F.bit_xor(c).over(inside)).alias(f"node_{c}") for c in "ab"]
    )
    # Without its last turn's hash a node's name is its parent's.
    parent = F.struct(*[F.col(f"node_{c}").bitwiseXOR(F.col(c)).alias(c) for c in "ab"])
    return named.select(
        "conv_id", "depth", "words", "length", _node("node_a", "node_b").alias("node"), parent.alias("parent"),
        F.collect_list(_node("node_a", "node_b")).over(inside).alias("path"),
        F.when(F.col("top") & (F.col("band") > 0), F.col("tops")).alias("tops"),
    )


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): each node's values summed over its subtree, for nodes (node, parent, path, tops, *values)."""
    sums = [F.sum(v).alias(v) for v in values]
    inside = nodes.select(F.explode("path").alias("node"), *values).groupBy("node").agg(*sums)
    tops = nodes.filter("tops IS NOT NULL")
    if tops.isEmpty():
        return inside
    inside = written(inside, "band-sums")
    complete = tops.select("node", "tops").join(inside, "node").select(F.explode("tops").alias("node"), *values).groupBy("node").agg(*sums)
    above = nodes.select(F.col("node").alias("parent"), F.col("path").alias("above"))
    spread = tops.select("node", "parent").join(complete, "node").join(above, "parent").select(F.explode("above").alias("node"), *values)
    return inside.union(spread).groupBy("node").agg(*sums)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, which arrive sorted in pieces; only one piece is held at a time."""

    def row(node, digest):
        return pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})

    node, digest = None, None
    for batch in batches:
        for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    yield row(node, digest)
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield row(node, digest)


def ended_conversations(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of rows (node, conv_id): the hash of the node's ids in ascending order, joined by commas."""
    pieces = ends.groupBy("node", F.expr(f"conv_id DIV {ID_BLOCK}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    hashed = (
        pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")
        .mapInArrow(_digests, "a long, b long, ends_sha256 string")
    )
    return hashed.select(_node("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations `turns` (conv_id, turn, role, text).

    conv_id is the smallest conversation that begins so and `depth` its number of
    turns; the root has none and no parent. n_convs counts the conversations that
    begin so, n_children the beginnings that are one turn longer, n_leaves those
    at or below the node that no conversation continues. saved_tokens are the
    words that need not be stored twice at or below the node. ends_sha256 is the
    hash of the conversations that end here.

    Turns are ordered by `turn`, NULL first, and equal numbers by content.
    NULL roles and texts count as empty, repeated rows as turns of their own, and
    rows without conv_id don't count. `conversations` (conv_id) adds those without
    turns. Without any conversation the result is empty.
    """
    numbered = written(numbered_turns(turns), "numbered-turns")
    deepest = numbered.agg(F.max("depth")).first()[0] or 0
    members = written(conversation_nodes(numbered, max(MIN_BAND, math.isqrt(deepest) + 1)), "conversation-nodes")
    same = [F.first(c).alias(c) for c in ("depth", "words", "parent", "path", "tops")]
    nodes = written(
        members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("length"), *same)
        .select(
            "node", "conv_id", "depth", "n_convs", "parent", "path", "tops",
            (F.col("length") == F.col("depth")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "trie-nodes",
    )
    ids = members.filter("depth = 1").select("conv_id")
    silent = None
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(ids, "conv_id", "left_anti")
        ids = ids.union(silent)
    first, n_convs = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    sums = nodes.agg(F.sum("n_leaves"), F.sum("saved_tokens"), F.count(F.when(F.col("depth") == 1, 1))).first()
    ends = members.filter("depth = length").select("node", "conv_id")
    if silent is not None:
        ends = ends.union(silent.select(_root().alias("node"), "conv_id"))

    totals = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Every conversation's first turn has the root as parent, so the root is left out of the join.
    below = F.when(F.col("depth") > 1, F.col("parent"))
    rows = (
        nodes.select("node", "conv_id", "depth", "n_convs", below.alias("parent")).join(totals, "node").join(children, "node", "left")
        .join(parents, "parent", "left")
        .withColumn("parent_conv_id", F.when(F.col("depth") > 1, F.col("parent_conv_id")).otherwise(F.lit(first)))
    )
    root = turns.sparkSession.range(1 if n_convs else 0).select(
        _root().alias("node"), F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(n_convs).cast("long").alias("n_convs"),
        F.lit(sums[2]).cast("long").alias("n_children"), F.lit(sums[0] or 1).cast("long").alias("n_leaves"),
        F.lit(sums[1] or 0).cast("long").alias("saved_tokens"),
    )
    every = rows.select("node", *COLUMNS).union(root.select("node", *COLUMNS))
    none = F.lit(hashlib.sha256().hexdigest())
    return every.join(ended_conversations(ends), "node", "left").select(
        *[F.coalesce(c, F.lit(0)).alias(c) if c == "n_children" else F.col(c).cast("long").alias(c) for c in COLUMNS],
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
