"""Businesses that reviewers may like, learned from everyone's ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.prepare import distinct_reviews
from reviewlens.session import checkpointed


def numbered(ids: DataFrame, buckets: int = 1024) -> DataFrame:
    """The distinct ids of a one-column table with a ``number`` from 0 on, without gaps.

    Ids are counted by bucket of their hash, so no task has to number them all.
    """
    name = ids.columns[0]
    spread = ids.distinct().withColumn("bucket", F.pmod(F.xxhash64(name), F.lit(buckets)))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))  # of few rows
    starts = spread.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(name)) - 1
    return spread.withColumn("place", place).join(F.broadcast(starts), "bucket").select(
        name, (F.col("start") + F.col("place")).cast("int").alias("number"))


def mean_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """user_id, business_id and rating: how far a reviewer's mean stars lie from the mean of all reviews.

    A reviewer who gave no stars counts as agreeing with the others on that business.
    """
    pairs = (distinct_reviews(reviews, "user_id", "business_id", "stars").groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
             .join(businesses.select("business_id"), "business_id", "left_semi"))
    pairs = checkpointed(pairs)
    overall = pairs.agg(F.avg("stars")).first()[0] or 0.0
    usual = pairs.groupBy("business_id").agg(F.avg("stars").alias("usual"))
    return pairs.join(usual, "business_id").select(
        "user_id", "business_id", (F.coalesce("stars", "usual", F.lit(overall)) - overall).alias("rating"))


def fit_tastes(ratings: DataFrame, rank: int = 8, strictness: float = 0.1, seed: int = 42) -> ALSModel:
    """Factors of users and businesses (columns ``user`` and ``business``) whose products are close to the ratings."""
    return ALS(rank=rank, maxIter=8, regParam=strictness, userCol="user", itemCol="business", ratingCol="rating", seed=seed).fit(ratings)


def recommend_businesses(reviews: DataFrame, businesses: DataFrame, top_n: int = 10) -> DataFrame:
    """user_id, rank, business_id and score: for every reviewer the ``top_n`` businesses that suit them best among
    those that others have reviewed and they haven't. The score is the expected distance from mean stars.

    To have enough left without the ones already reviewed, reviewers with many reviews get more candidates:
    they are dealt into classes, each for up to four times as many reviews as the one before.
    """
    ratings = mean_ratings(reviews, businesses)
    users, items = (checkpointed(numbered(ratings.select(c)).withColumnRenamed("number", name))
                    for c, name in (("user_id", "user"), ("business_id", "business")))
    ratings = checkpointed(ratings.join(users, "user_id").join(items, "business_id").select("user", "business", F.col("rating").cast("float")))
    if ratings.isEmpty():
        return users.join(items, F.lit(False)).selectExpr("user_id", "0 as rank", "business_id", "0D as score")
    model = fit_tastes(ratings)
    classes = checkpointed(ratings.groupBy("user").agg(F.ceil(F.log2(F.count("*")) / 2).cast("int").alias("size")))
    sizes = sorted(r["size"] for r in classes.select("size").distinct().collect())  # a dozen or so at most
    candidates = reduce(DataFrame.union, [  # stored one by one, so that no single plan holds them all
        checkpointed(model.recommendForUserSubset(classes.where(F.col("size") == size), top_n + 4 ** size).select("user", F.inline("recommendations")))
        for size in sizes])
    unseen = candidates.join(ratings.select("user", "business"), ["user", "business"], "left_anti")
    best = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "business"))
    chosen = unseen.withColumn("rank", best).where(F.col("rank") <= top_n)
    return chosen.join(users, "user").join(items, "business").select("user_id", "rank", "business_id", F.col("rating").cast("double").alias("score"))
