"""Streaming review analytics: per-window aggregates in the stream, rankings on the result.

Each analysis has two halves. ``*_state`` is the streaming part: a stateful
aggregation over event-time windows with a watermark, emitting mergeable
figures. ``*_final`` turns the aggregated rows (from the changelog, or from
the same aggregation run in batch) into the published result: joins with
business attributes and per-window top-k. Ranking needs a window's complete
set of businesses, so it is done on the aggregated state, not per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_items, ratio, rounded
from reviewlens.operators.relational import BIZ, business_categories
from reviewlens.streaming.events import deduplicated

DAY = "1 day"


def _windowed(events: DataFrame, length: str, *keys: str, aggs: list) -> DataFrame:
    grouped = events.groupBy(F.window("event_time", length).alias("w"), *keys).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *keys, *[a for a in grouped.columns if a not in ("w", *keys)])


def _rank(df: DataFrame, order: list, n: int) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def business_window_state(events: DataFrame, length: str = DAY, delay: str | None = DAY) -> DataFrame:
    """Per (window, business): n, n_rated, stars_sum, useful_sum, positive, positive_stars, positive_useful."""
    pos = F.col("stars") >= 4
    return _windowed(deduplicated(events, delay), length, "business_id", aggs=[
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("n_rated"), F.sum("stars").alias("stars_sum"),
        F.sum(F.coalesce(F.col("useful"), F.lit(0))).alias("useful_sum"),
        F.count_if(pos).alias("positive"), F.sum(F.when(pos, F.col("stars"))).alias("positive_stars"),
        F.sum(F.when(pos, F.coalesce(F.col("useful"), F.lit(0)))).alias("positive_useful"),
        F.count_if(F.col("stars").isNotNull()).alias("rated"),
        F.sum(F.when(F.col("stars").isNotNull(), F.coalesce(F.col("useful"), F.lit(0)))).alias("rated_useful")])


KEYS = ["window_start", "business_id"]


def top_selling_final(state: DataFrame, businesses: DataFrame, top_n: int = 10) -> DataFrame:
    mean = F.try_divide(F.col("stars_sum"), F.col("n_rated"))
    joined = state.join(businesses.select(*BIZ), "business_id").withColumn("mean", mean)
    ranked = _rank(joined, [F.desc("n"), F.desc_nulls_last("mean"), F.asc("business_id")], top_n)
    return ranked.select("window_start", "window_end", *BIZ, F.col("n").alias("review_count"),
                         rounded(F.col("mean"), 2).alias("avg_rating"), F.col("rank").cast("int"))


def best_rated_final(state: DataFrame, businesses: DataFrame, min_reviews: int = 2, top_n: int = 10) -> DataFrame:
    rated = state.where(F.col("rated") >= min_reviews).withColumn("mean", F.col("stars_sum") / F.col("rated"))
    joined = rated.join(businesses.select(*BIZ, F.col("stars").alias("business_avg_stars")), "business_id")
    ranked = _rank(joined, [F.desc("mean"), F.desc("rated"), F.asc("business_id")], top_n)
    return ranked.select("window_start", "window_end", *BIZ, F.col("rated").alias("total_reviews"),
                         rounded(F.col("mean"), 2).alias("avg_review_stars"),
                         F.col("rated_useful").alias("total_useful"), "business_avg_stars", F.col("rank").cast("int"))


def most_positive_final(state: DataFrame, businesses: DataFrame, top_n: int = 10) -> DataFrame:
    pos = state.where(F.col("positive") > 0).withColumn("share", ratio(F.col("positive"), F.col("n")))
    known = pos.join(businesses.select("business_id"), "business_id", "left_semi")
    ranked = _rank(known, [F.desc("positive"), F.desc("share"), F.asc("business_id")], top_n)
    return ranked.select("window_start", "window_end", "business_id", F.col("positive").alias("positive_review_count"),
                         F.col("n").alias("total_review_count"), rounded(F.col("share"), 3).alias("positive_ratio"),
                         rounded(F.col("positive_stars") / F.col("positive"), 2).alias("avg_positive_rating"),
                         F.col("positive_useful").alias("total_useful_votes"), F.col("rank").cast("int"))


def category_counts_final(state: DataFrame, businesses: DataFrame) -> DataFrame:
    per = state.join(business_categories(businesses), "business_id")
    return (per.groupBy("window_start", "window_end", "category").agg(F.sum("n").cast("long").alias("review_count"))
               .orderBy("window_start", "category"))


def store_stats_final(state: DataFrame, businesses: DataFrame) -> DataFrame:
    joined = state.join(businesses.select("business_id", "name", "city", "state", "stars", "review_count"),
                        "business_id")
    return joined.select("window_start", "window_end", "business_id", "name", "city", "state", "stars",
                         "review_count", F.col("n").alias("actual_review_count"),
                         rounded(F.try_divide(F.col("stars_sum"), F.col("n_rated")), 2).alias("actual_avg_stars"))


def monthly_state(events: DataFrame) -> DataFrame:
    """Per (year, month) of event time, each review_id counted once however late it or a copy of
    it arrives. The de-duplication keeps every seen review_id in state (spread over the state
    store's partitions), because copies can be redelivered weeks later."""
    once = events.dropDuplicates(["review_id"])
    return once.groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"))


def city_sentiment_state(events: DataFrame, businesses: DataFrame, reviewers: DataFrame,
                         length: str = "10 minutes", delay: str = DAY) -> DataFrame:
    """Per (10-minute window, city) counts by sentiment class; businesses and reviewers are static.

    Spark broadcasts the static sides if their size allows it; otherwise the join shuffles each micro-batch.
    """
    cities = businesses.where(F.col("city").isNotNull()).select("business_id", "city")
    users = reviewers.select("user_id")
    known = deduplicated(events, delay).join(cities, "business_id").join(users, "user_id", "left_semi")
    s = F.col("stars")
    return _windowed(known, length, "city", aggs=[
        F.count(F.lit(1)).alias("total_reviews"), F.sum("stars").alias("stars_sum"), F.count("stars").alias("n_rated"),
        F.count_if(s >= 4).alias("Positive"), F.count_if((s > 2) & (s < 4)).alias("Neutral"),
        F.count_if(s <= 2).alias("Negative")])


def city_sentiment_final(state: DataFrame) -> DataFrame:
    return state.select("window_start", "window_end", "city", "total_reviews",
                        rounded(F.try_divide(F.col("stars_sum"), F.col("n_rated")), 2).alias("avg_stars"),
                        F.col("total_reviews").alias("business_events"), F.col("total_reviews").alias("user_events"),
                        "Positive", "Neutral", "Negative")


def diverse_stores_rows(business_records: DataFrame) -> DataFrame:
    """Stateless: category count of every arriving business record that has categories."""
    counted = business_records.withColumn("category_count", F.size(category_items("categories")).cast("long"))
    return counted.where(F.col("category_count") > 0).select(
        *BIZ, "category_count", "review_count", "stars")


def review_user_pairs(reviews: DataFrame, users: DataFrame, within: str = "1 hour") -> DataFrame:
    """Stream-stream join of review and user records of the same user arriving within ``within``."""
    r = reviews.where(F.col("user_id").isNotNull()).select(
        "review_id", F.col("user_id").alias("r_user"), F.col("arrival").alias("review_arrival")
    ).withWatermark("review_arrival", within)
    u = users.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("name").alias("user_name"), F.col("fans").alias("user_fans"),
        F.col("arrival").alias("user_arrival")).withWatermark("user_arrival", within)
    cond = ((F.col("r_user") == F.col("user_id"))
            & (F.col("review_arrival") >= F.col("user_arrival") - F.expr(f"INTERVAL {within}"))
            & (F.col("review_arrival") <= F.col("user_arrival") + F.expr(f"INTERVAL {within}")))
    return r.join(u, cond).select("review_id", "user_id", "user_name", "user_fans", "review_arrival", "user_arrival")
