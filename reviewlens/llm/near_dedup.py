"""Near-duplicate documents by min-max hashing.

A document's set holds its distinct runs of four words. Every permutation of the hashes gives two
signature values, the smallest and the largest, so half as many permutations are needed as with
minima alone. Signatures are cut into bands; documents that agree on a band share a bucket, and pairs
from a bucket are linked if their whole sets are similar enough.

Texts with equal sets are reduced to one node before any pair is made. Nodes are first compared with
one other each, chosen so that most groups of copies are joined up at once. Members of a bucket that
are still in different components are then compared with growing numbers of its members until all
pairs across components have been seen or ruled out. Pairs inside a component can change nothing and
are not made, nor are pairs that the first comparisons have shown to be too far apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import map_batches, mix, small_batches, stored
from reviewlens.llm.components import connected_components
from reviewlens.llm.word_hashes import run_hashes, split_words

#: Two values from each permutation, cut into bands: a pair at 0.8 shares none of 28 bands of
#: four values with a probability of (1 - 0.8**4) ** 28, below one in a million.
BAND_VALUES = 4
BANDS = 28
PERMUTATIONS = BANDS * BAND_VALUES // 2
FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
#: Members of a bucket that the others are compared with in the first pass across components.
FIRST_PIVOTS = 8


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``length`` words, A-Z in lower case.
    A shorter text is one run; one without words has none."""
    words = split_words(texts, ignore_case=True)
    runs = run_hashes(words.hashes, length)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= length:
            own = np.sort(runs[start:end - length + 1])  # np.unique takes five times as long
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield run_hashes(words.hashes[start:end], int(end - start)) if end > start else np.empty(0, np.uint64)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each set with the hashes of the bands of its min-max signature."""
    low = np.full((len(sets), PERMUTATIONS), np.iinfo(np.uint64).max)
    high = np.zeros((len(sets), PERMUTATIONS), np.uint64)
    for shingles, least, most in zip(sets, low, high):
        for at in range(0, len(shingles), 2048):
            permuted = FACTORS[:, None] * shingles[None, at:at + 2048]
            permuted ^= permuted >> np.uint64(32)
            np.minimum(least, permuted.min(axis=1), out=least)
            np.maximum(most, permuted.max(axis=1), out=most)
    bands = np.concatenate([low, high], axis=1).reshape(len(sets), BAND_VALUES, BANDS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def signatures(documents: DataFrame, length: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ``carry``, n_shingles, set_id (equal for equal sets, null for empty ones) and bands of each row."""
    own = ["doc_id", *carry]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch["text"], length))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in own), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([keys if len(s) else None for s, keys in zip(sets, band_keys(sets))], pa.list_(pa.int64()))],
                [*own, "n_shingles", "set_id", "bands"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in documents.select(*own).dtypes)
    return map_batches(documents.select(*own, "text"), signed,
                       f"{kinds}, n_shingles long, set_id binary, bands array<long>")


def sets_of_nodes(documents: DataFrame, nodes: DataFrame, length: int) -> DataFrame:
    """node and shingles of the given nodes; nodes has node and set_id."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in small_batches(batches):
            sets, right = list(shingle_sets(batch["text"], length)), []
            for shingles, node, set_id in zip(sets, batch["node"].to_pylist(), batch["set_id"].to_pylist()):
                # Another text of the same doc_id is left out, and so are repeated rows, which the join puts side by side.
                right.append((node, set_id) != last and hashlib.blake2b(shingles, digest_size=16).digest() == set_id)
                last = (node, set_id) if right[-1] else last
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"]).filter(pa.array(right))

    own = documents.select("doc_id", "text").join(nodes, F.col("doc_id") == F.col("node")).select("node", "set_id", "text")
    return map_batches(own, hashed, "node long, shingles array<long>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their sets and of what the sets have in common."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes = [(len(x.values), len(y.values), len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True)))
                     for x, y in zip(batch["one"], batch["other"])]
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], *(pa.array([row[k] for row in sizes], pa.int64()) for k in range(3))],
                ["a", "b", "size_a", "size_b", "common"])

    of_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    of_b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return map_batches(pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "one", "other"), counted,
                       "a long, b long, size_a long, size_b long, common long")


def linked(pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the compared pairs that have ``percent`` or more of their union in common."""
    return pairs.where(f"100 * common >= {percent} * (size_a + size_b - common)").select("a", "b")


def first_partners(members: DataFrame) -> DataFrame:
    """For each node (a) the bucket-mate (b) that shares buckets with most others.

    The text that a group was copied from is closer to all copies than they are to each other, so it
    stands out by its company, and a comparison with it joins up most of the group at once.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    company = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("company"))
    ranked = members.join(company, "node").select("bucket", "node", F.struct(-F.col("company"), F.col("node")).alias("rank"))
    best = ranked.groupBy("bucket").agg(F.min("rank").alias("best"))
    return (ranked.join(best, "bucket").where("best < rank").groupBy(F.col("node").alias("a"))
            .agg(F.min("best").alias("best")).select("a", F.col("best.node").alias("b")))


def across_components(members: DataFrame) -> DataFrame:
    """The members (bucket, node, component and more) of buckets with two components or more."""
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
             .where("low < high").select("bucket", "members"))
    return members.drop("members").join(mixed, "bucket")


def could_link(one: str, other: str, percent: int) -> str:
    """Condition that two members may be similar enough, judged without their sets.

    What a set has in common with another lies in its core, the part that occurs in other sets at all.
    Members compared with the same reference have a second bound: they differ at least by what either
    has of its own among its differences (``delta``) from the reference. ``slack`` allows for rounding.
    """
    common = f"least({one}core, {other}core)"
    apart = f"{one}delta + {other}delta - 2 * least({one}shared, {other}shared)"
    return (f"100 * {common} >= {percent} * ({one}size + {other}size - {common}) and ({one}reference != {other}reference or "
            f"{100 + percent} * ({apart}) <= {100 - percent} * ({one}size + {other}size + {other}slack))")


def with_chances(members: DataFrame, sets: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """``members`` with what ``could_link`` asks for, without those that can be linked with nothing in
    their bucket. ``first`` has the first comparison of the nodes.

    Copies that were edited in different places are all similar to their source, but need not be to
    each other; there may be thousands in a bucket, and the bounds tell them apart without pairing them.
    Buckets are summed up by rounded figures, whose number is bounded however many members there are;
    rounding only ever raises the chances.
    """
    own = sets.join(members.select("node").distinct(), "node")
    alone = (own.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count("*").alias("alone")))
    known = first.selectExpr("a as node", "b as reference", "size_a + size_b - 2 * common as delta")
    figures = own.select("node", F.size("shingles").alias("size")).join(alone, "node", "left").join(known, "node", "left").selectExpr(
        "node", "size", "size - coalesce(alone, 0) as core", "coalesce(reference, node) as reference", "coalesce(delta, 0) as delta",
        "greatest(0, coalesce(delta - alone, delta, 0)) as shared", "greatest(1, shiftleft(1, length(bin(size)) - 8)) as step")
    members = stored(members.join(figures, "node"))
    profile = members.groupBy("bucket").agg(F.collect_set(F.struct(
        "reference", *[F.expr(f"{c} div step * step").alias(c) for c in ("size", "delta")],
        *[F.expr(f"({c} + step - 1) div step * step").alias(c) for c in ("core", "shared")],
        (F.col("step") - 1).alias("slack"))).alias("profile"))
    chance = F.expr(f"exists(profile, x -> {could_link('', 'x.', percent)})")
    return members.drop("step").join(profile, "bucket").where(chance).drop("profile")


def pairs_across(members: DataFrame, pivots: int, percent: int) -> DataFrame:
    """Pairs (node, pivot_node) of different components that could be linked, where about ``pivots``
    members of each bucket are compared with all of it. A pair that shares several buckets is made in
    the first of them only."""
    def with_buckets(rows: DataFrame, node: str) -> DataFrame:
        return rows.join(rows.groupBy(node).agg(F.collect_list("bucket").alias(f"{node}_buckets")), node)

    # A member is a pivot by its hash, so no bucket has to be ranked.
    chosen = (members.where((F.col("members") <= pivots) | (F.pmod(F.xxhash64("node"), F.col("members")) < pivots))
              .select("bucket", *[F.col(c).alias(f"pivot_{c}") for c in members.columns if c not in ("bucket", "members")])
              .withColumn("pivot_slack", F.lit(0)))
    first_common = F.array_min(F.array_intersect("node_buckets", "pivot_node_buckets"))
    return (with_buckets(members, "node").join(with_buckets(chosen, "pivot_node"), "bucket")
            .where("component != pivot_component").where(could_link("", "pivot_", percent)).where(F.col("bucket") == first_common))


def merge_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """node and component of all nodes linked through the buckets; members has bucket and node."""
    first = stored(compared(first_partners(members), sets))
    links = linked(first, percent)
    found = stored(connected_components(links))
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    left = stored(across_components(with_chances(across_components(placed), sets, first, percent)))
    pivots = FIRST_PIVOTS
    while largest := left.agg(F.max("members")).first()[0]:
        pairs = pairs_across(left, pivots, percent)
        if pivots >= largest:  # each pair has come from both of its members
            pairs = pairs.where("node > pivot_node")
        new = pairs.select(F.greatest("node", "pivot_node").alias("a"), F.least("node", "pivot_node").alias("b")).distinct()
        links = stored(links.union(linked(compared(new, sets), percent)))
        found = stored(connected_components(links))
        if pivots >= largest:
            break
        left = stored(across_components(left.drop("component").join(found, "node", "left")
                                              .withColumn("component", F.coalesce("component", "node"))))
        pivots *= 16
    return found


def find_near_duplicates(documents: DataFrame, length: int = 4, percent: int = 80, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and the columns named in ``carry``.

    Documents are linked if the runs of ``length`` words that they share are ``percent`` or more of
    those that either has; component_id is the smallest doc_id reachable over links, and the document
    that bears it is kept. Texts without words are linked with nothing. Repeated rows share their
    component. A row without a doc_id has no component and is kept. Other columns are ignored.
    """
    signed = stored(signatures(documents, length, carry))
    nodes = stored(signed.where("doc_id is not null and set_id is not null").groupBy("set_id")
                         .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    buckets = nodes.select(F.explode("bands").alias("bucket"), "node")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(buckets.join(shared, "bucket"))
    sets = stored(sets_of_nodes(documents, nodes.select("node", "set_id").join(members.select("node").distinct(), "node"), length))
    found = merge_buckets(members, sets, percent)
    components = (nodes.select("set_id", "node").join(found, "node", "left")
                  .select("set_id", F.coalesce("component", "node").alias("component")))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.drop("bands").join(components, "set_id", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"), *carry)
