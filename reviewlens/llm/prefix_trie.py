"""The tree of common beginnings of conversations, and what sharing them would save.

Conversations are cut into blocks of a few turns. Each block has a digest of everything up to its end, so
conversations are grouped by whole blocks first: however many share a beginning, it's a few rows from then on.
Single turns are looked at only where the blocks after a common beginning differ.

Sums over subtrees need no walk through the tree. A node belongs to the smallest conversation that passes it.
Hence a subtree holds just the nodes that belong to the conversations through its top, without those above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import checkpointed, map_batches, stored

#: Turns of a block, the start of a conversation counting as one.
BLOCK_TURNS = 4
#: A node with more than this share of all nodes for children is joined with them by broadcast.
HOT_SHARE = 1 / 1000


def blocks_of_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and path, one row per block: the depth, node, parent and n_bytes of its turns in order.

    ``node`` is a 128-bit digest of all turns up to that one. The start of a conversation has depth 0.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("part"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    starts = conversations.where("conv_id is not null").select("conv_id").distinct().selectExpr(
        "conv_id", "0 as part", "null as turn", "0L as a", "0L as b", "0L as n_bytes")
    order = Window.partitionBy("conv_id").orderBy("part", "turn", "a", "b")
    placed = starts.unionByName(said).withColumn("depth", F.row_number().over(order) - 1)
    node = F.struct(*[F.bit_xor(F.xxhash64("depth", c)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in "ab"])
    linked = placed.withColumn("node", node).withColumn("parent", F.lag("node").over(order))
    path = F.array_sort(F.collect_list(F.struct("depth", "node", "parent", "n_bytes")))
    return linked.groupBy("conv_id", F.expr(f"depth div {BLOCK_TURNS}").alias("block")).agg(path.alias("path")).drop("block")


def nodes_of_blocks(blocks: DataFrame) -> DataFrame:
    """depth, node, parent, n_bytes, conv_id (the smallest) and n_convs of every node."""
    distinct = checkpointed(blocks.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
                            .withColumn("end", F.element_at("path", -1)["node"]))
    alone = distinct.groupBy(F.get("path", F.lit(0))["parent"].alias("before")).agg(
        F.count("*").alias("blocks"), *[F.min(f"end.{c}").alias(c) for c in "ab"]).where("blocks = 1").select(F.struct("a", "b").alias("end"))
    same = distinct.join(alone, "end", "left_semi").select("conv_id", "n_convs", F.inline("path"))
    split = distinct.join(alone, "end", "left_anti").select("conv_id", "n_convs", F.inline("path"))
    merged = split.groupBy("depth", "node", "parent", "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return same.unionByName(merged)


def with_parent(nodes: DataFrame, parents: DataFrame, hot: int) -> DataFrame:
    """``nodes`` with the conv_id of their parent, where it isn't their own. ``parents`` with more than ``hot``
    children are few, so these are broadcast and a common beginning doesn't end up in one task."""
    owner = parents.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    common, rare = F.broadcast(owner.where(F.col("n_children") > hot)), owner.where(F.col("n_children") <= hot)
    found = nodes.join(common, "parent").unionByName(nodes.join(common, "parent", "left_anti").join(rare, "parent"))
    return found.select("node", "parent_conv_id")


def member_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the digest of the sorted conv_ids that end at a node, joined by commas.

    The ids pass by in order and are hashed as they come, so a node's ids never lie in memory together.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(node: tuple, digest: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest])], ["a", "b", "ends_sha256"])

        last, state = None, None
        for rows in batches:
            for a, b, conv_id in zip(*(rows[c].to_pylist() for c in ("a", "b", "conv_id"))):
                if (a, b) == last:
                    state.update(b",%d" % conv_id)
                    continue
                if last:
                    yield batch(last, state.hexdigest())
                last, state = (a, b), hashlib.sha256(b"%d" % conv_id)
        if last:
            yield batch(last, state.hexdigest())

    ordered = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return map_batches(ordered, digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation: the smallest conv_id that has it, its depth in turns,
    the parent_conv_id of the beginning that is one turn shorter, n_convs that have it, n_children, n_leaves
    below it, saved_tokens (UTF-8 bytes that its subtree would save if shared turns were kept once) and
    ends_sha256, a digest of the conversations that end there.

    ``turns`` has conv_id, turn, role and text; ``conversations`` names conversations by conv_id that may have
    no turns at all. Turns are taken by number, a missing one first, equal ones in an order that depends on
    their content only, so repeated rows are turns that follow each other. A null role or text is empty. Rows
    without a conv_id are left out, other columns ignored. Without conversations there are no rows.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    blocks = stored(blocks_of_turns(turns, ids))
    nodes = nodes_of_blocks(blocks)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({
        "saved": saved, "saved_above": F.coalesce(F.sum(saved).over(above), F.lit(0)), "is_top": F.count("*").over(above) == 0}))

    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved_tokens"), F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves"))
    sums = [F.sum(c).alias(c) for c in ("saved_tokens", "n_leaves")]
    below = (blocks.join(own, "conv_id").groupBy("path").agg(*sums)
             .select(F.inline("path"), "saved_tokens", "n_leaves").groupBy("node").agg(*sums))
    parents = with_parent(nodes.where("depth > 0 and is_top").select("node", "parent"), nodes.where("n_children > 0"),
                          int(nodes.count() * HOT_SHARE))
    last = blocks.select("conv_id", F.element_at("path", -1).alias("end")).groupBy("conv_id").agg(F.max_by("end.node", "end.depth").alias("node"))
    own_parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return (nodes.join(below, "node").join(parents, "node", "left").join(member_digests(last), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), own_parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("saved_tokens") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
