"""Dashboard analyses: reviewers, category trends, hidden gems, geography, seasons, terms.

As elsewhere, reviews are aggregated to one row per business (or per business
and period) with mergeable sums before they meet business attributes.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_items, review_time, rounded
from reviewlens.operators.prepare import distinct_reviews, timed_reviews
from reviewlens.operators.relational import BIZ, business_categories, mean_stars, review_stats, top_k
from reviewlens.session import checkpointed


def top_users(reviews: DataFrame, reviewers: DataFrame, min_reviews: int = 50, top_n: int = 10) -> DataFrame:
    """Reviewers with at least ``min_reviews`` reviews, vote totals and votes per review."""
    votes = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"{c}_votes") for c in ("useful", "funny", "cool")]
    per_user = (distinct_reviews(reviews, "user_id", "useful", "funny", "cool")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"), *votes)
                .where(F.col("review_count") >= min_reviews))
    profile = reviewers.select("user_id", "name", "average_stars", "yelping_since", "fans")
    ranked = top_k(per_user.join(profile, "user_id"),
                   [F.desc("review_count"), F.desc("useful_votes"), F.asc("user_id")], top_n)
    score = (F.col("useful_votes") + F.col("funny_votes") + F.col("cool_votes")) / F.col("review_count")
    return ranked.select("user_id", "name", "review_count", "average_stars", "useful_votes",
                         "funny_votes", "cool_votes", "yelping_since", "fans",
                         score.cast("double").alias("engagement_score"))


def category_trends(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Monthly review count and mean rating per category, with growth over its previous active month."""
    timed = timed_reviews(reviews, "business_id", "stars")
    monthly = review_stats(
        timed.withColumn("year", F.year("review_ts")).withColumn("month", F.month("review_ts")),
        ["business_id", "year", "month"])
    per_cat = (monthly.join(business_categories(businesses), "business_id")
               .groupBy("category", "year", "month").agg(
                   F.sum("n").alias("review_count"), F.sum("n_rated").alias("n_rated"),
                   F.sum("stars_sum").alias("stars_sum")))
    w = Window.partitionBy("category").orderBy("year", "month")
    prev = F.lag("review_count").over(w)
    return (per_cat.select(
        "category", "year", "month", F.col("review_count").cast("long"),
        rounded(mean_stars(), 2).alias("avg_stars"),
        rounded(F.try_divide((F.col("review_count") - prev) * 100.0, prev), 2).alias("growth_pct"))
        .orderBy("category", "year", "month"))


def hidden_gems(businesses: DataFrame, min_stars: float = 4.0, min_reviews: int = 10,
                max_reviews: int = 50) -> DataFrame:
    """Well-rated businesses with few listed reviews, scored by stars and review volume."""
    kept = businesses.where((F.col("stars") >= min_stars)
                            & F.col("review_count").between(min_reviews, max_reviews))
    score = F.col("stars") * F.log10(F.col("review_count") + 1) * 10
    return (kept.select(*BIZ, "stars", "review_count", score.alias("gem_score"))
                .orderBy(F.desc("gem_score"), F.asc("business_id")))


def geographic_distribution(businesses: DataFrame, top_n: int = 10) -> DataFrame:
    """City-state pairs with the most businesses, with listed rating and review totals."""
    groups = (businesses.where(F.col("city").isNotNull()).groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("business_count"), F.avg("stars").alias("mean"),
        F.sum(F.coalesce(F.col("review_count"), F.lit(0))).alias("total_reviews")))
    ranked = top_k(groups, [F.desc("business_count"), F.asc("city"), F.asc_nulls_last("state")], top_n)
    return ranked.select("city", "state", "business_count", rounded(F.col("mean"), 2).alias("avg_stars"),
                         F.col("total_reviews").cast("long"),
                         rounded(F.col("total_reviews") / F.col("business_count"), 2).alias("reviews_per_business"))


def season_of(month: F.Column) -> F.Column:
    return (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
             .when(month.isin(6, 7, 8), "Summer").otherwise("Fall"))


def seasonal_trends(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews per month of the year with the season's top category and a seasonality index.

    The month table has at most 12 rows and the season table 4, so the
    windows over them (which have no partition key) stay tiny.
    """
    timed = timed_reviews(reviews, "business_id", "stars").withColumn("month", F.month("review_ts"))
    per_bm = review_stats(timed, ["business_id", "month"]).withColumn("season", season_of(F.col("month")))
    months = (per_bm.groupBy("month").agg(F.sum("n").alias("review_count"), F.sum("n_rated").alias("n_rated"),
                                          F.sum("stars_sum").alias("stars_sum"))
              .withColumn("season", season_of(F.col("month"))))
    per_cat = (per_bm.groupBy("business_id", "season").agg(F.sum("n").alias("n"))
               .join(business_categories(businesses), "business_id")
               .groupBy("season", "category").agg(F.sum("n").alias("n")))
    best = (per_cat.withColumn("rn", F.row_number().over(
        Window.partitionBy("season").orderBy(F.desc("n"), F.asc("category"))))
        .where(F.col("rn") == 1).select("season", F.col("category").alias("top_category")))
    season_total = F.sum("review_count").over(Window.partitionBy("season"))
    with_totals = months.withColumn("season_total", season_total)
    everything = Window.partitionBy(F.lit(1))
    hi, lo = F.max("season_total").over(everything), F.min("season_total").over(everything)
    return (with_totals.join(F.broadcast(best), "season", "left").select(
        "season", F.col("month").cast("int"), F.col("review_count").cast("long"),
        rounded(mean_stars(), 2).alias("avg_stars"), "top_category",
        rounded((hi - lo) * 100.0 / lo, 2).alias("seasonality_index"))
        .orderBy("month"))


def dashboard_terms(reviews: DataFrame, businesses: DataFrame, buckets: int = 10) -> DataFrame:
    """Top states by review count, split by star value, with count and mean useful votes."""
    rated = distinct_reviews(reviews, "business_id", "stars", "useful", where=F.col("stars").isNotNull())
    per_bs = rated.groupBy("business_id", "stars").agg(
        F.count(F.lit(1)).alias("n"), F.sum("useful").alias("u"), F.count("useful").alias("k"))
    cells = (per_bs.join(businesses.where(F.col("state").isNotNull()).select("business_id", "state"),
                         "business_id")
             .groupBy("state", "stars").agg(F.sum("n").alias("review_count"), F.sum("u").alias("u"),
                                            F.sum("k").alias("k")))
    totals = cells.groupBy("state").agg(F.sum("review_count").alias("bucket_count"))
    top_states = top_k(totals, [F.desc("bucket_count"), F.asc("state")], buckets)
    return (cells.join(F.broadcast(top_states), "state").select(
        "state", "stars", F.col("bucket_count").cast("long"), F.col("review_count").cast("long"),
        F.try_divide(F.col("u").cast("double"), F.col("k")).alias("avg_useful"))
        .orderBy(F.desc("bucket_count"), "state", "stars"))


class Panel(NamedTuple):
    """A table grouped by one field and split by another: name, city, state, category or month.
    A size of None keeps all values."""

    name: str
    group: str
    group_size: int | None
    split: str
    split_size: int | None


# Metrics of a panel, from the sums that review_stats keeps.
PANEL_METRICS = {"review_count": "n", "avg_stars": "try_divide(stars_sum, n_rated)", "useful_votes": "useful_sum"}


def dashboard_panels(reviews: DataFrame, businesses: DataFrame, panels: list[Panel],
                     metrics: dict[str, str] | None = None) -> DataFrame:
    """The most reviewed groups of each panel, with the most reviewed splits of each group.

    ``metrics`` are SQL expressions over n, n_rated, stars_sum and useful_sum. Reviews are summed up by business
    and month before anything else and these sums stored, so further panels read no reviews. Groups are ranked
    in the whole before splits are made.
    """
    month = F.date_format(review_time("date"), "yyyy-MM")
    monthly = review_stats(distinct_reviews(reviews, "business_id", "stars", "useful", "date").withColumn("month", month), ["business_id", "month"])
    facts = checkpointed(monthly.join(businesses.select("business_id", "name", "city", "state", "categories"), "business_id"))
    sums = [F.sum(c).alias(c) for c in ("n", "n_rated", "stars_sum", "useful_sum")]

    def valued(df: DataFrame, field: str, to: str) -> DataFrame:
        values = F.explode(F.array_distinct(category_items("categories"))) if field == "category" else F.col(field)
        return df.withColumn(to, values).where(F.col(to).isNotNull())

    out = []
    for panel in panels:
        grouped = valued(facts, panel.group, "group_value")
        groups = grouped.groupBy("group_value").agg(F.sum("n").alias("group_count"))
        if panel.group_size is not None:
            groups = top_k(groups, [F.desc("group_count"), F.asc("group_value")], panel.group_size)
        cells = valued(grouped, panel.split, "split_value").groupBy("group_value", "split_value").agg(*sums).join(groups, "group_value")
        if panel.split_size is not None:
            order = Window.partitionBy("group_value").orderBy(F.desc("n"), F.asc("split_value"))
            cells = cells.withColumn("place", F.row_number().over(order)).where(F.col("place") <= panel.split_size)
        out.append(cells.select(F.lit(panel.name).alias("panel"), "group_value", "split_value", "group_count",
                                *[F.expr(metric).alias(name) for name, metric in (metrics or PANEL_METRICS).items()]))
    return functools.reduce(DataFrame.unionByName, out)


def distinct_reviewers_approx(reviews: DataFrame, businesses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business city, from mergeable HLL sketches.

    One sketch per business is built map-side (repeats and copies do not
    change a sketch), the per-business sketches meet the business table, and
    sketches of a city are unioned. Small sets stay exact in the sketch's list
    mode; with lg_k=14 the relative standard error at scale is about 0.8%.
    The per-business sketches can be stored and re-unioned for any grouping.
    """
    sketches = (reviews.where(F.col("user_id").isNotNull())
                .groupBy("business_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    cities = businesses.where(F.col("city").isNotNull()).select("business_id", "city")
    per_city = sketches.join(cities, "business_id").groupBy("city").agg(
        F.hll_union_agg("sketch").alias("sketch"))
    return per_city.select("city", F.hll_sketch_estimate("sketch").cast("long").alias("approx_reviewers"))
