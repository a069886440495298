"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. The distinct blocks of the corpus are sorted and numbered,
which turns every text into a short sequence of integer names. Then neighbouring names are paired and
the distinct pairs numbered in the same way, until each document has a single name. Two texts have the
same name exactly if they are equal: names are given to contents, never to hashes of them.

Blocks travel to their names by a short key in place of their text. The key is a hash, but one that is
first shown to differ for all distinct blocks, so it decides nothing by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import SPACE, checkpointed

#: Characters of a block. Longer ones mean fewer rounds of pairing.
BLOCK_CHARS = 8192


def normalized(text: Column) -> Column:
    """The text without ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", "")


def blocks_of(text: Column, block_chars: int) -> Column:
    """The text in blocks; an empty text is one empty block."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))


def block_key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("k1"), F.xxhash64(block, F.lit(seed)).alias("k2"))


def numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Distinct rows with integer names in sorted order: the partition in the high bits, the place there below."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_blocks(documents: DataFrame, block_chars: int, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """One row per document (row, doc_id, ``carry``, chars, text_sha256, keys) and the names of all blocks by key."""
    text = documents.select("doc_id", *carry, F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"), normalized(F.col("text")).alias("text"))
    blocks = text.select(F.explode(blocks_of(F.col("text"), block_chars)).alias("block"))
    seed = 0
    while True:
        names = checkpointed(numbered(blocks.distinct(), "block").select(block_key(F.col("block"), seed).alias("key"), "name")
                             .select("key.k1", "key.k2", "name"))
        if names.groupBy("k1", "k2").count().where("count > 1").isEmpty():
            break
        seed += 1  # two blocks share a key: try another hash
    rows = text.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *carry, "chars", F.sha2("text", 256).alias("text_sha256"),
        F.transform(blocks_of(F.col("text"), block_chars), lambda b: block_key(b, seed)).alias("keys"))
    return checkpointed(rows), names


def name_documents(rows: DataFrame, names: DataFrame) -> DataFrame:
    """row, level and name; level and name together are equal exactly for equal texts."""
    parts = (rows.select("row", F.size("keys").alias("parts"), F.posexplode("keys").alias("at", "key"))
             .select("row", "parts", "at", "key.*").join(names, ["k1", "k2"]).select("row", "parts", "at", "name"))
    level, done = 0, None
    while True:
        parts = checkpointed(parts)
        single = parts.where("parts = 1").select("row", F.lit(level).alias("level"), "name")
        done = single if done is None else done.union(single)
        parts = parts.where("parts > 1")
        if parts.isEmpty():
            return done
        half = F.shiftright("at", 1)
        pairs = parts.groupBy("row", F.shiftright(F.col("parts") + 1, 1).alias("parts"), half.alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = checkpointed(pairs)
        names = checkpointed(numbered(pairs.select("left", "right").distinct(), "left", "right"))
        parts = pairs.join(names, ["left", "right"]).select("row", "parts", "at", "name")
        level += 1


def find_exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``documents``: doc_id, keep_id, group_size, kept, text_sha256 and the columns
    named in ``carry``.

    Texts are equal if they are the same without ASCII white space; a null text counts as empty. Of
    equal texts the row with the longest original text stays, then the one with the smallest doc_id.
    Repeated rows are copies like others, and one of them stays. A row without a doc_id stays only
    where its text is the longest or no row has a doc_id; keep_id is null then. Other columns are ignored.
    """
    rows, names = name_blocks(documents, block_chars, carry)
    named = checkpointed(rows.drop("keys").join(name_documents(rows, names), "row"))
    best = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("row"))
    groups = checkpointed(named.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.min(best).alias("best")))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", *carry)
