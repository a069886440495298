"""Advanced analyses: weekly trends, the category-by-city matrix and reviewer behaviour.

Window functions run only over pre-aggregated rows (a business's weeks, a
user's distinct review days, a matrix's cells), so no window partition grows
with the number of reviews of one hot business or reviewer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import on_or_after, rounded, since, week_start
from reviewlens.operators.prepare import distinct_reviews, timed_reviews
from reviewlens.operators.relational import BIZ, business_categories, mean_stars, review_stats, top_k
from reviewlens.operators.windows import dense_rank_top, growth, series_window
from reviewlens.session import checkpointed

UNBOUNDED = Window.unboundedPreceding


# --- weekly series -----------------------------------------------------------------

def weekly_counts(timed: DataFrame) -> DataFrame:
    """Per business and 7-day bucket: weekly_count, weekly_stars_sum, weekly_rated."""
    return timed.groupBy("business_id", week_start("review_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("weekly_count"),
        F.sum("stars").alias("weekly_stars_sum"),
        F.count("stars").alias("weekly_rated"))


def with_series_features(weekly: DataFrame) -> DataFrame:
    """Previous/next week, growth, 4-week moving mean, running total and position."""
    w = series_window("business_id", "week_start")
    count = F.col("weekly_count")
    return (weekly
            .withColumn("prev_week_count", F.lag(count).over(w))
            .withColumn("next_week_count", F.lead(count).over(w))
            .withColumn("growth", growth(count, F.col("prev_week_count")))
            .withColumn("avg_last_4_weeks", F.avg(count).over(w.rowsBetween(-3, 0)))
            .withColumn("cumulative_reviews", F.sum(count).over(w.rowsBetween(UNBOUNDED, 0)))
            .withColumn("week_number", F.row_number().over(w)))


def trending_businesses(reviews: DataFrame, businesses: DataFrame, as_of: str = "2024-12-31",
                        window_days: int = 90, recent_days: int = 30, top_n: int = 10) -> DataFrame:
    """Business-weeks of the last ``recent_days`` that grew over 10% on the previous non-empty week."""
    timed = timed_reviews(reviews, "business_id", "stars", where=on_or_after("date", since(as_of, window_days)))
    series = with_series_features(weekly_counts(timed))
    recent_start = dt.date.fromisoformat(as_of) - dt.timedelta(days=recent_days)
    candidates = (series.where((F.col("week_start") >= F.lit(recent_start))
                               & F.col("prev_week_count").isNotNull() & (F.col("growth") > 0.1))
                  .join(businesses.select(*BIZ), "business_id"))
    ranked = dense_rank_top(candidates, "growth", top_n, "trend_rank")
    return (ranked.select(*BIZ, "week_start", "weekly_count", "prev_week_count",
                          rounded(F.col("growth"), 3).alias("growth_rate"),
                          rounded(F.col("avg_last_4_weeks"), 1).alias("avg_last_4_weeks"),
                          "cumulative_reviews", F.col("trend_rank").cast("int").alias("trend_rank"))
                  .orderBy("trend_rank", "business_id", "week_start"))


def business_weekly_series(reviews: DataFrame) -> DataFrame:
    """Full weekly review series of every business with its window features."""
    series = with_series_features(weekly_counts(timed_reviews(reviews, "business_id", "stars")))
    return series.select(
        "business_id", "week_start", "weekly_count",
        F.try_divide(F.col("weekly_stars_sum"), F.col("weekly_rated")).alias("weekly_avg_stars"),
        "prev_week_count", "next_week_count",
        F.coalesce(F.col("growth"), F.lit(0.0)).alias("growth_rate"),
        "avg_last_4_weeks", "cumulative_reviews", F.col("week_number").cast("int"))


# --- category by city ----------------------------------------------------------------

def top_category_names(businesses: DataFrame, n: int = 10) -> DataFrame:
    """The n categories carried by most businesses (ties by name)."""
    counts = business_categories(businesses).groupBy("category").agg(F.count(F.lit(1)).alias("nb"))
    return top_k(counts, [F.desc("nb"), F.asc("category")], n).select("category")


def top_city_names(businesses: DataFrame, n: int = 5) -> DataFrame:
    """The n stored city values with most businesses (ties by name)."""
    counts = (businesses.where(F.col("city").isNotNull())
              .groupBy("city").agg(F.count(F.lit(1)).alias("nb")))
    return top_k(counts, [F.desc("nb"), F.asc("city")], n).select("city")


def category_city_cell_stats(businesses: DataFrame, reviews: DataFrame, top_categories: int = 10,
                             top_cities: int = 5) -> DataFrame:
    """Unrounded cells: category, city, mean, review_count, business_count.

    Reviews are reduced to one row per business before the category explode,
    and the top lists (at most 10 and 5 rows) are broadcast.
    """
    cats = business_categories(businesses).join(
        F.broadcast(top_category_names(businesses, top_categories)), "category")
    cities = businesses.select("business_id", "city").join(
        F.broadcast(top_city_names(businesses, top_cities)), "city")
    stats = review_stats(distinct_reviews(reviews, "business_id", "stars"), ["business_id"])
    cells = (cats.join(cities, "business_id").join(stats, "business_id")
             .groupBy("category", "city").agg(
                 F.sum("n").alias("review_count"), F.sum("n_rated").alias("n_rated"),
                 F.sum("stars_sum").alias("stars_sum"), F.count(F.lit(1)).alias("business_count")))
    return cells.select("category", "city", mean_stars().alias("mean"), "review_count", "business_count")


def category_city_cells(businesses: DataFrame, reviews: DataFrame, top_categories: int = 10,
                        top_cities: int = 5) -> DataFrame:
    cells = category_city_cell_stats(businesses, reviews, top_categories, top_cities)
    return (cells.select("category", "city", rounded(F.col("mean"), 1).alias("avg_stars"),
                         "review_count", "business_count")
                 .orderBy("category", "city"))


def category_city_matrix(businesses: DataFrame, reviews: DataFrame, top_categories: int = 10,
                         top_cities: int = 5) -> DataFrame:
    """Top categories as rows, top cities as columns, cells 'mean (count)' or 'N/A'.

    The column names are the top cities; that list (at most ``top_cities``
    values) is the only thing brought to the driver, so the pivot needs no
    extra discovery pass. Column names ignore case, so a city that differs
    from an earlier one in case only has its rank behind its name.
    """
    cities = [r.city for r in top_city_names(businesses, top_cities).collect()]
    ranks = F.array_position(F.array(*map(F.lit, cities)).cast("array<string>"), F.col("city"))
    cells = category_city_cell_stats(businesses, reviews, top_categories, top_cities).select(
        "category", ranks.alias("rank"),
        F.when(F.col("mean").isNull(), F.lit("N/A"))
         .otherwise(F.format_string("%.1f (%d)", rounded(F.col("mean"), 1), F.col("review_count")))
         .alias("cell"))
    rows = F.broadcast(top_category_names(businesses, top_categories))
    places = list(range(1, len(cities) + 1))
    wide = rows.join(cells, "category", "left").groupBy("category").pivot("rank", places).agg(F.first("cell"))
    seen: set[str] = {"category"}
    names = []
    for place, city in zip(places, cities):
        names.append(f"{city} ({place})" if city.lower() in seen else city)
        seen.add(city.lower())
    return wide.fillna("N/A").orderBy("category").toDF("category", *names)


def category_city_summary(businesses: DataFrame, reviews: DataFrame, top_categories: int = 10,
                          top_cities: int = 5) -> DataFrame:
    cells = category_city_cell_stats(businesses, reviews, top_categories, top_cities)
    return cells.agg(
        F.count_distinct("category").alias("total_categories"),
        F.count_distinct("city").alias("total_cities"),
        F.avg("mean").alias("overall_avg_stars"),
        F.sum("review_count").cast("long").alias("total_reviews"),
        F.sum("business_count").cast("long").alias("total_businesses"))


def _best_cell(cells: DataFrame, per: str, pick: str, out: str) -> DataFrame:
    w = Window.partitionBy(per).orderBy(F.desc_nulls_last("mean"), F.asc(pick))
    best = cells.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return best.select(per, F.col(pick).alias(out), rounded(F.col("mean"), 2).alias("avg_stars"),
                       "review_count").orderBy(per)


def best_category_per_city(businesses: DataFrame, reviews: DataFrame, top_categories: int = 10,
                           top_cities: int = 5) -> DataFrame:
    cells = category_city_cell_stats(businesses, reviews, top_categories, top_cities)
    return _best_cell(cells, "city", "category", "best_category")


def best_city_per_category(businesses: DataFrame, reviews: DataFrame, top_categories: int = 10,
                           top_cities: int = 5) -> DataFrame:
    cells = category_city_cell_stats(businesses, reviews, top_categories, top_cities)
    return _best_cell(cells, "category", "city", "best_city")


# --- reviewers ---------------------------------------------------------------------------

def engagement_level(total: F.Column) -> F.Column:
    return (F.when(total >= 20, "Power User").when(total >= 10, "Active User")
             .when(total >= 5, "Regular User").otherwise("Casual User"))


def user_engagement(reviews: DataFrame, as_of: str = "2024-12-31", lookback_days: int = 180) -> DataFrame:
    """Per reviewer over the look-back period: volume, rating, spacing, peak frequency, tier.

    Reviews are first counted per (user, day). The mean gap between a user's
    sorted reviews telescopes to (last - first) / (n - 1); gaps of at most one
    day are the same-day pairs plus neighbouring days one apart; the peak
    frequency is a running count over the user's distinct days. So the only
    window runs over at most ``lookback_days + 1`` rows per user, however many
    reviews a single user writes.
    """
    timed = timed_reviews(reviews, "user_id", "stars", where=on_or_after("date", since(as_of, lookback_days)))
    daily = timed.groupBy("user_id", "review_date").agg(
        F.count(F.lit(1)).alias("c"), F.sum("stars").alias("s"), F.count("stars").alias("k"))
    w = series_window("user_id", "review_date")
    whole = Window.partitionBy("user_id")
    days = (daily
            .withColumn("first_day", F.min("review_date").over(whole))
            .withColumn("running", F.sum("c").over(w.rowsBetween(UNBOUNDED, 0)))
            .withColumn("step", F.datediff("review_date", F.lag("review_date").over(w)))
            .withColumn("freq", F.col("running") / (F.datediff("review_date", "first_day") / 7.0 + 1)))
    per_user = days.groupBy("user_id").agg(
        F.sum("c").alias("total_reviews"),
        F.try_divide(F.sum("s"), F.sum("k")).alias("avg_rating"),
        F.min("review_date").alias("first"), F.max("review_date").alias("last"),
        F.max("freq").alias("peak_frequency"),
        (F.sum(F.col("c") - 1) + F.count_if(F.col("step") <= 1)).alias("consecutive_review_days"))
    return per_user.select(
        "user_id", "total_reviews", "avg_rating",
        F.when(F.col("total_reviews") > 1,
               F.datediff("last", "first") / (F.col("total_reviews") - 1)).alias("avg_days_between_reviews"),
        "peak_frequency", F.col("consecutive_review_days").cast("long"),
        engagement_level(F.col("total_reviews")).alias("engagement_level"))


def review_cadence(reviews: DataFrame, last_n: int = 5) -> DataFrame:
    """Per review: days since the user's previous review, position, frequency, recent mean.

    A user's reviews are ordered by (time, review_id). Work is split by (user,
    day): one window over each user-day gives positions, the day's count and
    the in-day part of the recent mean; the day table built from the same rows
    (already clustered by user and day) carries each day's count, its last
    ``last_n - 1`` ratings and its offset and gap, via a window over the
    user's distinct days. No window partition holds more than one user-day of
    reviews.
    """
    carry_n = last_n - 1
    timed = checkpointed(timed_reviews(reviews, "user_id", "stars"))  # read once for both uses
    in_day = Window.partitionBy("user_id", "review_date").orderBy("review_ts", "review_id")
    whole_day = Window.partitionBy("user_id", "review_date")
    rows = (timed.withColumn("pos", F.row_number().over(in_day))
                 .withColumn("day_count", F.count(F.lit(1)).over(whole_day))
                 .withColumn("s_in", F.sum("stars").over(in_day.rowsBetween(-carry_n, 0)))
                 .withColumn("k_in", F.count("stars").over(in_day.rowsBetween(-carry_n, 0))))
    tail_item = F.when(F.col("pos") > F.col("day_count") - carry_n,
                       F.struct("review_ts", "review_id", "stars"))
    daily = rows.groupBy("user_id", "review_date").agg(
        F.first("day_count").alias("c"), F.array_sort(F.collect_list(tail_item)).alias("tail"))
    w = series_window("user_id", "review_date")
    days = daily.select(
        "user_id", "review_date",
        F.lag("review_date").over(w).alias("prev_day"),
        F.min("review_date").over(Window.partitionBy("user_id")).alias("first_day"),
        F.coalesce(F.sum("c").over(w.rowsBetween(UNBOUNDED, -1)), F.lit(0)).alias("before"),
        F.flatten(F.collect_list("tail").over(w.rowsBetween(-carry_n, -1))).alias("carry"))

    joined = rows.join(days, ["user_id", "review_date"])
    need = F.greatest(F.lit(last_n) - F.col("pos"), F.lit(0))
    carry_sorted = F.array_sort(F.col("carry"))
    take = F.slice(carry_sorted, F.greatest(F.size(carry_sorted) - need + 1, F.lit(1)), need)
    borrowed = F.filter(F.when(need > 0, take).otherwise(F.array()), lambda x: x["stars"].isNotNull())
    b_sum = F.aggregate(borrowed, F.lit(0.0), lambda acc, x: acc + x["stars"])
    stars_sum = F.coalesce(F.col("s_in"), F.lit(0.0)) + b_sum
    stars_n = F.col("k_in") + F.size(borrowed)
    gap = F.when(F.col("pos") > 1, F.lit(0)).otherwise(F.datediff("review_date", "prev_day"))
    number = F.col("before") + F.col("pos")
    return joined.select(
        "review_id", "user_id", "review_date",
        gap.cast("int").alias("days_since_previous"),
        number.cast("long").alias("review_number"),
        (number / (F.datediff("review_date", "first_day") / 7.0 + 1)).alias("review_frequency"),
        F.when(stars_n > 0, stars_sum / stars_n).alias("avg_rating_last_5"),
        F.coalesce(gap <= 1, F.lit(False)).alias("is_consecutive"))


def frequency_tier(total: F.Column) -> F.Column:
    return F.when(total >= 100, "High").when(total >= 20, "Medium").otherwise("Low")


def user_patterns(reviews: DataFrame, min_reviews: int = 10, top_n: int = 10) -> DataFrame:
    """The most active reviewers with at least ``min_reviews`` reviews."""
    timed = timed_reviews(reviews, "user_id", "stars")
    per_user = (timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_reviews"), F.avg("stars").alias("mean"),
        F.min("review_ts").alias("first_review"), F.max("review_ts").alias("last_review"))
        .where(F.col("total_reviews") >= min_reviews))
    ranked = top_k(per_user, [F.desc("total_reviews"), F.asc("user_id")], top_n)
    return ranked.select(
        "user_id", "total_reviews", rounded(F.col("mean"), 2).alias("avg_stars"),
        "first_review", "last_review",
        F.datediff(F.to_date("last_review"), F.to_date("first_review")).alias("days_active"),
        frequency_tier(F.col("total_reviews")).alias("review_frequency"))


def parse_metric_cell(cell: F.Column) -> tuple[F.Column, F.Column]:
    """(mean, count) from a 'mean (count)' cell; 'N/A' gives nulls."""
    mean = F.regexp_extract(cell, r"^(-?[0-9.]+) \(", 1)
    count = F.regexp_extract(cell, r"\(([0-9]+)\)$", 1)
    return (F.when(mean != "", mean.cast("double")), F.when(count != "", count.cast("long")))


def matrix_long(wide: DataFrame) -> DataFrame:
    """Back from the wide matrix to (category, city, avg_stars, review_count); empty cells dropped."""
    cities = wide.columns[1:]
    cells = F.array(*[F.struct(F.lit(city).alias("city"), F.col(f"`{city.replace('`', '``')}`").alias("cell")) for city in cities])
    long = wide.select("category", F.inline(cells)).where(F.col("cell") != "N/A")
    mean, count = parse_metric_cell(F.col("cell"))
    return long.select("category", "city", mean.alias("avg_stars"), count.alias("review_count"))
