"""Exploration tables behind the review charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import rounded
from reviewlens.operators.prepare import timed_reviews
from reviewlens.operators.relational import BIZ, business_categories, top_k

CHOSEN_NAMES = ("Grand Harbor Market Hall", "Café Lumière", "Phở Hạnh Phúc")


def _popular(businesses: DataFrame, min_stars: float, min_reviews: int) -> DataFrame:
    return businesses.where((F.col("stars") >= min_stars) & (F.col("review_count") > min_reviews))


def popular_top_rated(businesses: DataFrame, min_stars: float = 4.5, min_reviews: int = 200,
                      n: int = 20) -> DataFrame:
    ranked = top_k(_popular(businesses, min_stars, min_reviews),
                   [F.desc("review_count"), F.asc("business_id")], n)
    return ranked.select(*BIZ, "stars", "review_count")


def top_rated_categories(businesses: DataFrame, min_stars: float = 4.5, min_reviews: int = 200,
                         n: int = 15) -> DataFrame:
    cats = business_categories(_popular(businesses, min_stars, min_reviews))
    counts = cats.groupBy("category").agg(F.count(F.lit(1)).alias("business_count"))
    return top_k(counts, [F.desc("business_count"), F.asc("category")], n)


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Yearly review counts without the first and last year present (a table of a few rows)."""
    years = (timed_reviews(reviews).groupBy(F.year("review_ts").alias("year"))
             .agg(F.count(F.lit(1)).alias("review_count")))
    everything = Window.partitionBy(F.lit(1))
    bounded = years.withColumn("lo", F.min("year").over(everything)).withColumn("hi", F.max("year").over(everything))
    return (bounded.where((F.col("year") > F.col("lo")) & (F.col("year") < F.col("hi")))
                   .select(F.col("year").cast("int"), "review_count").orderBy("year"))


def business_reviews_per_year(reviews: DataFrame, businesses: DataFrame,
                              names: Sequence[str] = CHOSEN_NAMES) -> DataFrame:
    """Yearly review counts of businesses with the given exact names (same names pooled)."""
    chosen = businesses.where(F.col("name").isin(list(names))).select("business_id", "name")
    per_by = (timed_reviews(reviews, "business_id").groupBy("business_id", F.year("review_ts").alias("year"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (per_by.join(chosen, "business_id").groupBy("name", "year")
                  .agg(F.sum("n").cast("long").alias("review_count"))
                  .select("name", F.col("year").cast("int"), "review_count").orderBy("name", "year"))


def bad_review_categories(reviews: DataFrame, businesses: DataFrame, n: int = 15,
                          below: float = 2) -> DataFrame:
    """Top categories among businesses with a review under ``below`` stars, one business per name."""
    bad = reviews.where(F.col("stars") < below).select("business_id").distinct()
    hit = businesses.join(bad, "business_id", "left_semi").where(F.col("name").isNotNull())
    one_per_name = hit.groupBy("name").agg(F.min("business_id").alias("business_id"))
    kept = businesses.join(one_per_name.select("business_id"), "business_id", "left_semi")
    counts = business_categories(kept).groupBy("category").agg(F.count(F.lit(1)).alias("business_count"))
    top = top_k(counts, [F.desc("business_count"), F.asc("category")], n)
    total = F.sum("business_count").over(Window.partitionBy(F.lit(1)))
    return (top.select("category", "business_count",
                       rounded(F.col("business_count") * 100.0 / total, 2).alias("share_pct"))
               .orderBy(F.desc("business_count"), "category"))
