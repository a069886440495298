"""Relational helpers: business attributes, category rows, per-business statistics, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_items

BIZ = ["business_id", "name", "city", "state", "categories"]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """First k rows in ``order``; planned as a distributed partial top-k."""
    return df.orderBy(*order).limit(k)


def with_business(facts: DataFrame, businesses: DataFrame, cols: Sequence[str] = BIZ,
                  how: str = "inner") -> DataFrame:
    """Attach business columns to per-business rows.

    Callers aggregate facts to one row per business first, so the join has no
    hot key; the join strategy (broadcast or sort-merge) is left to adaptive
    execution, which measures the business side at run time.
    """
    return facts.join(businesses.select(*cols), "business_id", how)


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per (business_id, category) with the business's category_count."""
    items = businesses.select("business_id", category_items("categories").alias("items"))
    return (items.where(F.size("items") > 0)
                 .select("business_id", F.explode("items").alias("category"),
                         F.size("items").cast("long").alias("category_count")))


def review_stats(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mergeable per-key statistics: n (reviews), n_rated, stars_sum and useful_sum.

    Sums and counts combine map-side, so a key holding a large share of the
    rows costs one partial row per task before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.count("stars").alias("n_rated"),
            F.sum("stars").alias("stars_sum")]
    if "useful" in reviews.columns:
        aggs.append(F.sum(F.coalesce(F.col("useful"), F.lit(0))).alias("useful_sum"))
    return reviews.groupBy(*keys).agg(*aggs)


def mean_stars(prefix: str = "") -> Column:
    return F.try_divide(F.col(prefix + "stars_sum"), F.col(prefix + "n_rated"))


def salted_stats(reviews: DataFrame, key: str, id_col: str = "review_id", salts: int = 10) -> DataFrame:
    """Per-key n, n_rated and stars_sum in two steps: per (key, salt), then per key.

    Built-in aggregation already combines map-side; this form additionally
    spreads a hot key over ``salts`` reducers in the first shuffle, for
    aggregates that cannot combine map-side. The result equals the plain one.
    """
    salt = F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts))
    partial = reviews.groupBy(key, salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("n_rated"), F.sum("stars").alias("stars_sum"))
    return partial.groupBy(key).agg(F.sum("n").alias("n"), F.sum("n_rated").alias("n_rated"),
                                    F.sum("stars_sum").alias("stars_sum"))


def filter_members(df: DataFrame, **allowed: Sequence[str] | DataFrame) -> DataFrame:
    """Rows whose columns take allowed values: a list becomes IN, a one-column table a semi-join."""
    for col_name, values in allowed.items():
        if isinstance(values, DataFrame):
            df = df.join(values.select(F.col(values.columns[0]).alias(col_name)), col_name, "left_semi")
        else:
            df = df.where(F.col(col_name).isin(list(values)))
    return df


def head_rows(df: DataFrame, n: int = 100, key: str = "review_id") -> DataFrame:
    """The first n rows by key: a reproducible trial slice of a table."""
    return df.orderBy(key).limit(n)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def join_group_figures(rows: DataFrame, figures: DataFrame, size: str, share: float = 0.001) -> DataFrame:
    """``rows`` joined with ``figures``, which has one row per group and the group's rows in column ``size``.

    Groups with more than ``share`` of all rows can't be many, so their figures are broadcast; a group that
    holds most rows then doesn't end up in one task.
    """
    key = figures.columns[0]
    limit = int(rows.count() * share)
    large = F.broadcast(figures.where(F.col(size) > limit))
    rest = rows.join(large, key, "left_anti").join(figures.where(F.col(size) <= limit), key)
    return rows.join(large, key).unionByName(rest)
