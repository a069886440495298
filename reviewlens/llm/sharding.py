"""Sharding documents along a Hilbert curve.

Several metadata columns are quantised to coordinates and each document takes its place on the
space-filling curve through them. Shards are runs of that order, so a shard covers a small box in all
dimensions at once and a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import stored

BITS = 8
#: Column that names a row's shard in written files.
FOLDER = "hilbert_shard"


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows``, stored, with the place of each in that order (``rank``, from 0) and their number (``total``)."""
    # Sorted across partitions; the id's high bits are the partition, its low 33 bits the row there.
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("at", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("at", 33)))
    # One row per partition: how many rows lie before it, and in all.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(F.broadcast(parts), "part").withColumn("rank", rank).drop("part", "at", "before")


def category_coordinate(documents: DataFrame, column: str, bits: int = BITS) -> Column:
    """Names by their sorted order, cut into runs of equally many; a missing name comes first."""
    runs = (1 << bits) - 1
    names = documents.select(F.col(column).cast("string").alias("name")).where("name is not null").distinct()
    run = ranked(names, "name").withColumn("run", F.expr(f"rank * {runs} div total"))
    firsts = [row.first for row in run.groupBy("run").agg(F.min("name").alias("first")).collect()]
    return F.size(F.filter(F.lit(firsts).cast("array<string>"), lambda first: first <= F.col(column).cast("string")))


def size_coordinate(size: Column, bits: int = BITS) -> Column:
    """Sizes by ratio: eight steps for each doubling, the last for all beyond."""
    return F.least(F.floor(8 * F.log2(size + 1)), F.lit((1 << bits) - 1)).cast("long")


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve through a grid of ``2**bits`` cells along each coordinate.

    From the highest bit down, the part of the grid that a cell lies in turns or mirrors the lower
    bits of its coordinates; the Gray code of what results, read across the coordinates, is the place.
    """
    n = len(coordinates)

    one = F.lit(1).cast("long")

    def turned(x: Column, step: Column) -> Column:
        axis = step % n
        bit = F.call_function("shiftleft", one, (bits - 1 - F.floor(step / n)).cast("int"))
        first, own = F.get(x, F.lit(0)), F.get(x, axis)
        swapped = first.bitwiseXOR(own).bitwiseAND(bit - 1)
        set_here = own.bitwiseAND(bit) != 0
        return F.transform(x, lambda v, i: (
            F.when(set_here & (i == 0), v.bitwiseXOR(bit - 1))
            .when(~set_here & ((i == 0) | (i == axis)), v.bitwiseXOR(swapped)).otherwise(v)))

    def place(x: Column) -> Column:
        def next_bit(code: Column, step: Column) -> Column:
            own = F.call_function("shiftright", F.get(x, step % n), (bits - 1 - F.floor(step / n)).cast("int"))
            return code * 2 + own.bitwiseXOR(code).bitwiseAND(one)

        return F.aggregate(F.sequence(F.lit(0), F.lit(n * bits - 1)), F.lit(0).cast("long"), next_bit)

    start = F.array(*[F.coalesce(c.cast("long"), F.lit(0).cast("long")) for c in coordinates])
    steps = F.sequence(F.lit(0), F.lit(n * (bits - 1) - 1))
    # The one-element array makes the turned coordinates a value that is computed once.
    return F.get(F.transform(F.array(F.aggregate(steps, start, turned)), place), F.lit(0))


def place_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Every row of ``documents`` whole, as the struct ``document``, with its curve_place, shard and slot there.

    The order is by source, language and size on the curve, then by doc_id; shards differ by one row at
    most. Rows are dealt one by one, so repeated rows and rows without a doc_id take slots of their own;
    a null text counts as empty. With fewer rows than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    place = hilbert_index([category_coordinate(documents, "source"), category_coordinate(documents, "lang"),
                           size_coordinate(F.octet_length(text).cast("long") + 8)])
    rows = documents.select(F.struct("*").alias("document"), place.alias("curve_place"), F.col("doc_id").alias("id"),
                            F.crc32(text.cast("binary")).alias("crc"))
    shard = F.expr(f"rank * {shards} div total")
    return ranked(rows, "curve_place", "id", "crc").withColumn("shard", shard).select(
        "document", "curve_place", F.col("shard").cast("int").alias("shard"),
        # The first rank of a shard is the smallest that its number can come from.
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = 24) -> None:
    """Writes all columns of ``documents`` as Parquet, a folder for each shard and its rows in curve order.

    ``path`` must not exist yet. Each file holds one run of the curve, so its minima and maxima of source,
    lang and n_chars let readers skip it. A column ``hilbert_shard`` of an earlier run is replaced.
    """
    (place_documents(documents.drop(FOLDER), shards).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("document.*", F.col("shard").alias(FOLDER)).write.partitionBy(FOLDER).parquet(path))


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """The rows of ``place_documents`` with digests in place of their documents.

    Returns doc_id, size (bytes of the text in UTF-8, and 8 for the id), text_crc32, law, shard, slot,
    grown_shard and curve_place.
    """
    text = F.coalesce("document.text", F.lit(""))
    return place_documents(documents, shards).select(
        "document.doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_place")
