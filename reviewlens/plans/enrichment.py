"""Review enrichment: tier, weekend flag, sentiment, keywords, quality, hashtags, locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions import review_text as R
from reviewlens.functions.sql_functions import register_review_functions
from reviewlens.operators.prepare import distinct_reviews


def enrich_reviews(reviews: DataFrame) -> DataFrame:
    once = distinct_reviews(reviews, "stars", "date", "text")
    return once.select(
        "review_id", R.rating_tier("stars").alias("rating_category"),
        R.weekend_flag("date").alias("is_weekend"), R.lexicon_sentiment("text").alias("sentiment"),
        R.top_keywords("text").alias("keywords"), R.length_score("text").alias("text_quality"))


def review_hashtags(reviews: DataFrame) -> DataFrame:
    return distinct_reviews(reviews, "text").select("review_id", R.hashtags("text").alias("hashtags"))


def normalize_city_state(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", "city", R.city_state("city").alias("location"))


REVIEW_FUNCTIONS_QUERY = """
SELECT review_id, rating_tier(stars) AS rating_category, weekend_flag(date) AS is_weekend,
       lexicon_sentiment(text) AS sentiment, top_keywords(text) AS keywords,
       length_score(text) AS text_quality, hashtags(text) AS hashtags
FROM {view}
"""


def sql_review_functions(spark: SparkSession, reviews: DataFrame, view: str = "review_view") -> DataFrame:
    """The review functions applied through SQL to a view of distinct reviews."""
    register_review_functions(spark)
    distinct_reviews(reviews, "stars", "date", "text").createOrReplaceTempView(view)
    return spark.sql(REVIEW_FUNCTIONS_QUERY.format(view=view))
