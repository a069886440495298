"""Preparing raw review rows: one row per review, typed time, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import review_time


# Columns holding free text that can run to tens of thousands of characters.
LONG_TEXT = frozenset({"text"})


def distinct_reviews(reviews: DataFrame, *cols: str, where: Column | None = None) -> DataFrame:
    """One row per ``review_id`` with the chosen columns.

    Rows sharing a review_id are identical copies, so row filters are applied
    before the de-duplication (they keep or drop all copies alike; this keeps
    them next to the scan). For narrow projections the de-duplication is a
    ``distinct`` over the chosen columns: a hash aggregate that drops copies
    map-side without sorting. When long review text is carried, hashing and
    comparing whole texts as grouping keys costs more than sorting by
    review_id, so copies are dropped per review_id instead.
    """
    df = reviews if where is None else reviews.where(where)
    keep = ["review_id", *[c for c in cols if c != "review_id"]]
    projected = df.select(*keep)
    if any(c in LONG_TEXT for c in keep):
        return projected.dropDuplicates(["review_id"])
    return projected.distinct()


def timed_reviews(reviews: DataFrame, *cols: str, where: Column | None = None) -> DataFrame:
    """Distinct reviews whose date parses, with ``review_ts`` and ``review_date`` added."""
    cond = review_time("date").isNotNull()
    if where is not None:
        cond = cond & where
    df = distinct_reviews(reviews, *cols, "date", where=cond)
    return (df.withColumn("review_ts", review_time("date"))
              .withColumn("review_date", F.to_date("review_ts")))


def three_class_label(stars: str | Column = "stars") -> Column:
    """1 for stars >= 4, 0 for stars <= 2, 2 strictly between; null stays null."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return (F.when(s >= 4, F.lit(1)).when(s <= 2, F.lit(0))
             .when(s.isNotNull(), F.lit(2)).cast("int"))


def binary_label(stars: str | Column = "stars") -> Column:
    """1 for stars >= 4, 0 below (callers drop null and 3-star reviews first)."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s >= 4, F.lit(1)).otherwise(F.lit(0)).cast("int")


def materialize_distinct_reviews(reviews: DataFrame, columns: tuple[str, ...], path: str, table: str, buckets: int) -> DataFrame:
    """Write one row per review_id with the chosen columns as a table bucketed by review_id, and return it.

    Jobs that run several analyses over the same reviews read this table: the
    lineage to the raw input is cut, and because the table is bucketed by
    review_id, each analysis's own de-duplication finds its input already
    clustered and needs no shuffle. Each bucket is one file.
    """
    spark = reviews.sparkSession
    (reviews.select("review_id", *columns).distinct().repartition(buckets, "review_id").write.mode("overwrite")
            .bucketBy(buckets, "review_id").sortBy("review_id").option("path", path).saveAsTable(table))
    return spark.table(table)


def conform_columns(df: DataFrame, columns: list[tuple[str, str]], types: dict[str, str] | None = None,
                    skip_absent: bool = False) -> DataFrame:
    """Select, rename and reorder to ``columns`` = [(source, target), ...].

    A source column the input lacks becomes a typed null (``types[target]``,
    string by default), or is left out with ``skip_absent``.
    """
    present = set(df.columns)
    out = []
    for source, target in columns:
        if source in present:
            out.append(F.col(source).alias(target))
        elif not skip_absent:
            out.append(F.lit(None).cast((types or {}).get(target, "string")).alias(target))
    return df.select(*out)
