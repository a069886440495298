"""The core review analyses: rankings, activity and business statistics.

Every analysis counts each review once (rows with the same review_id are
copies), aggregates reviews to one row per business before joining business
attributes, and ranks with a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_items, on_or_after, ratio, review_time, rounded, since
from reviewlens.operators.prepare import distinct_reviews
from reviewlens.operators.relational import BIZ, business_categories, mean_stars, review_stats, top_k, with_business


def top_selling(reviews: DataFrame, businesses: DataFrame, as_of: str = "2024-12-31",
                days: int = 90, top_n: int = 10) -> DataFrame:
    """Businesses with the most reviews from ``as_of - days`` on, with their mean rating."""
    recent = distinct_reviews(reviews, "business_id", "stars",
                              where=on_or_after("date", since(as_of, days)))
    stats = review_stats(recent, ["business_id"]).withColumn("mean", mean_stars())
    ranked = top_k(with_business(stats, businesses),
                   [F.desc("n"), F.desc_nulls_last("mean"), F.asc("business_id")], top_n)
    return ranked.select(*BIZ, F.col("n").alias("recent_review_count"),
                         rounded(F.col("mean"), 2).alias("avg_rating"))


def diverse_stores(businesses: DataFrame, top_n: int = 10) -> DataFrame:
    """Businesses listing the most distinct categories, then the highest listed review count."""
    counted = businesses.withColumn("category_count", F.size(category_items("categories")).cast("long"))
    ranked = top_k(counted.where(F.col("category_count") > 0),
                   [F.desc("category_count"), F.desc_nulls_last("review_count"), F.asc("business_id")], top_n)
    return ranked.select(*BIZ, "category_count", "review_count", "stars")


def best_rated(businesses: DataFrame, reviews: DataFrame, min_reviews: int = 50,
               top_n: int = 10) -> DataFrame:
    """Highest mean review rating among businesses with at least ``min_reviews`` rated reviews."""
    rated = distinct_reviews(reviews, "business_id", "stars", "useful", where=F.col("stars").isNotNull())
    stats = (review_stats(rated, ["business_id"]).where(F.col("n") >= min_reviews)
             .withColumn("mean", mean_stars()))
    joined = with_business(stats, businesses, [*BIZ, "stars"])
    ranked = top_k(joined, [F.desc("mean"), F.desc("n"), F.asc("business_id")], top_n)
    return ranked.select(*BIZ, F.col("n").alias("total_reviews"),
                         rounded(F.col("mean"), 2).alias("avg_review_stars"),
                         F.col("useful_sum").alias("total_useful"),
                         F.col("stars").alias("business_avg_stars"))


def positive_stats(reviews: DataFrame, keys: list[str], threshold: float = 4) -> DataFrame:
    """Per key: total, positive count, mean positive stars and useful votes of positive reviews."""
    pos = F.col("stars") >= threshold
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(pos).alias("positive"),
        F.avg(F.when(pos, F.col("stars"))).alias("positive_mean"),
        F.sum(F.when(pos, F.coalesce(F.col("useful"), F.lit(0)))).alias("positive_useful"))


def most_positive(businesses: DataFrame, reviews: DataFrame, threshold: float = 4,
                  top_n: int = 10) -> DataFrame:
    """Businesses with the most reviews of ``threshold`` stars or more."""
    stats = (positive_stats(distinct_reviews(reviews, "business_id", "stars", "useful"),
                            ["business_id"], threshold)
             .where(F.col("positive") > 0)
             .withColumn("share", ratio(F.col("positive"), F.col("total"))))
    ranked = top_k(with_business(stats, businesses),
                   [F.desc("positive"), F.desc("share"), F.asc("business_id")], top_n)
    return ranked.select(*BIZ, F.col("positive").alias("positive_review_count"),
                         F.col("total").alias("total_review_count"),
                         rounded(F.col("share"), 3).alias("positive_ratio"),
                         rounded(F.col("positive_mean"), 2).alias("avg_positive_rating"),
                         F.col("positive_useful").alias("total_useful_votes"))


def monthly_activity(reviews: DataFrame) -> DataFrame:
    """Reviews per calendar (year, month) of the review time, chronologically."""
    timed = distinct_reviews(reviews, "date", where=review_time("date").isNotNull())
    ts = review_time("date")
    return (timed.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
                 .agg(F.count(F.lit(1)).alias("review_count"))
                 .orderBy("year", "month"))


def top_categories(businesses: DataFrame, reviews: DataFrame, top_n: int = 20) -> DataFrame:
    """Categories whose businesses received the most reviews.

    Reviews are counted per business first, so the category explode and join
    work on one row per business instead of one per review.
    """
    per_business = distinct_reviews(reviews, "business_id").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_category = (per_business.join(business_categories(businesses), "business_id")
                    .groupBy("category").agg(F.sum("n").alias("total_reviews")))
    return top_k(per_category, [F.desc("total_reviews"), F.asc("category")], top_n)


def store_stats(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed rating and review count of each reviewed business beside the observed figures."""
    stats = review_stats(distinct_reviews(reviews, "business_id", "stars"), ["business_id"])
    joined = with_business(stats, businesses, [*BIZ, "stars", "review_count"])
    return (joined.select(*BIZ, "stars", "review_count",
                          F.col("n").alias("actual_review_count"),
                          rounded(mean_stars(), 2).alias("actual_avg_stars"))
                  .orderBy(F.desc("actual_review_count"), F.asc("business_id")))


def store_stats_all_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every business with coordinates and listed figures; no reviews gives null statistics."""
    stats = review_stats(distinct_reviews(reviews, "business_id", "stars"), ["business_id"])
    cols = [*BIZ, "latitude", "longitude", "stars", "review_count"]
    joined = businesses.select(*cols).join(stats, "business_id", "left")
    return (joined.select(*cols, F.col("n").alias("actual_review_count"),
                          rounded(mean_stars(), 2).alias("actual_avg_stars"))
                  .orderBy("business_id"))


def business_category_rows(businesses: DataFrame) -> DataFrame:
    """One row per business and distinct category item."""
    return business_categories(businesses)
