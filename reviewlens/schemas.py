"""Fixed schemas of the service's tables; every source is conformed to them."""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BUSINESS = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", I), ("attributes", S), ("categories", S), ("hours", S))

REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
    ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", S))

COMPLIMENTS = ("hot", "more", "profile", "cute", "list", "note", "plain", "cool",
               "funny", "writer", "photos")

USER = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("yelping_since", S),
    ("useful", L), ("funny", L), ("cool", L), ("elite", S), ("friends", S),
    ("fans", L), ("average_stars", D), *[("compliment_" + c, L) for c in COMPLIMENTS])

# Records as they travel on the message bus: businesses without attributes and
# hours, users with nine profile fields.
BUSINESS_MESSAGE = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", I), ("categories", S))

USER_MESSAGE = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("yelping_since", S),
    ("useful", L), ("funny", L), ("cool", L), ("fans", L), ("average_stars", D))

MESSAGE = T.StructType([
    T.StructField("topic", S), T.StructField("partition", I), T.StructField("offset", L),
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.BinaryType())])

TOPIC_SCHEMAS = {"review": REVIEW, "business": BUSINESS_MESSAGE, "user": USER_MESSAGE}

REVIEW_EXPORT = _struct(
    ("row_index", L), ("business_id", S), ("business_name", S), ("business_city", S),
    ("business_state", S), ("business_stars", S), ("business_categories", S),
    ("reviewer_id", S), ("reviewer_name", S), ("review_id", S), ("review_stars", S),
    ("review_date", S), ("review_useful", S), ("review_text", S))

API_ITEM = _struct(
    ("event_id", S), ("kind", S), ("business_id", S), ("user_id", S),
    ("created_at", S), ("likes", L), ("text", S))

TABLE_SCHEMAS = {"businesses": BUSINESS, "reviews": REVIEW, "reviewers": USER,
                 "review_export": REVIEW_EXPORT}
