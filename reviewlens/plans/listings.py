"""Business listings: as search documents, beside each streamed review, and with live review figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.functions.columns import category_items, review_time
from reviewlens.operators.as_of import with_state
from reviewlens.plans.core import store_stats_all_businesses
from reviewlens.plans.related import valid_position
from reviewlens.schemas import BUSINESS_MESSAGE, REVIEW
from reviewlens.session import checkpointed
from reviewlens.sinks import search
from reviewlens.sources.json_lines import as_object, parse_whole
from reviewlens.sources.messages import decode_records

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
HOUR, MINUTE = "([0-9]|1[0-9]|2[0-3])", "([0-9]|[1-5][0-9])"
OPENING = f"^{HOUR}:{MINUTE}-{HOUR}:{MINUTE}$"
#: An entry of a dictionary written as Python text: its quoted name, and its value, quoted or bare.
ENTRY = r"""['"]([^'"]*)['"]\s*:\s*(u?'[^']*'|u?"[^"]*"|[^,}]*)"""

REVIEW_FIGURES = ("review_id", "business_id", "stars", "date")
LISTING_FIGURES = ("business_id", "name", "city", "state", "stars", "review_count")
REVIEW_FIELDS = StructType([REVIEW[name] for name in REVIEW_FIGURES])
LISTING_FIELDS = StructType([BUSINESS_MESSAGE[name] for name in LISTING_FIGURES])


def _plain(value: Column) -> Column:
    """A value's text without the single quotes around it and a u before them."""
    return F.regexp_replace(F.trim(value), r"(?s)^u?'(.*)'$", "$1")


def attribute_list(attributes: Column) -> Column:
    """Sorted 'name=value' texts of a JSON object of attributes; empty if it is none.

    A value that is a dictionary written as text gives one 'name.part=value' for each of its entries.
    Values None and null are left out.
    """
    def texts(entry: Column) -> Column:
        name, value = entry["key"], F.try_variant_get(entry["value"], "$", "string")
        parts = F.zip_with(F.regexp_extract_all(value, F.lit(ENTRY), F.lit(1)), F.regexp_extract_all(value, F.lit(ENTRY), F.lit(2)),
                           lambda part, inner: F.struct(F.concat(name, F.lit("."), part).alias("name"), _plain(inner).alias("value")))
        single = F.array(F.struct(name.alias("name"), _plain(value).alias("value")))
        return F.when(F.trim(value).rlike(r"(?s)^\{.*\}$"), parts).otherwise(single)

    pairs = F.flatten(F.transform(F.map_entries(as_object(parse_whole(attributes))), texts))
    known = F.filter(pairs, lambda pair: ~F.coalesce(pair["value"], F.lit("null")).isin("None", "null"))
    return F.coalesce(F.array_sort(F.transform(known, lambda pair: F.concat(pair["name"], F.lit("="), pair["value"]))),
                      F.array().cast("array<string>"))


def open_minutes(hours: Column) -> Column:
    """Minutes open in a week by a JSON object of weekday to 'H:M-H:M'; null if it is anything else.

    A closing time that isn't after the opening one is on the next day, so 0:0-0:0 is a whole day.
    """
    def minutes(entry: Column) -> Column:
        text = F.try_variant_get(entry["value"], "$", "string")

        def part(group: int) -> Column:
            return F.regexp_extract(text, OPENING, group).try_cast("long")

        length = part(3) * 60 + part(4) - part(1) * 60 - part(2)
        return F.when(entry["key"].isin(*WEEKDAYS), F.when(length > 0, length).otherwise(length + 24 * 60))

    days = F.transform(F.map_entries(as_object(parse_whole(hours))), minutes)
    return F.aggregate(days, F.lit(0).cast("long"), lambda total, day: total + day)


def listing_documents(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per business with its position, categories, attributes, weekly opening time and review figures."""
    placed = valid_position(F.col("latitude"), F.col("longitude"))
    stats = store_stats_all_businesses(businesses, reviews).select("business_id", "actual_review_count", "actual_avg_stars")
    return businesses.select(
        "business_id", "name", "city", "state", *[F.when(placed, F.col(c)).alias(c) for c in ("latitude", "longitude")],
        F.coalesce(F.array_sort(category_items("categories")), F.array().cast("array<string>")).alias("categories"),
        attribute_list(F.col("attributes")).alias("attributes"), open_minutes(F.col("hours")).alias("open_minutes"), "stars",
    ).join(stats, "business_id", "left")


def publish_listings(businesses: DataFrame, reviews: DataFrame, sink, index: str = "listings") -> DataFrame:
    """Upserts the listing documents by business_id into ``index``, whose mapping has the position as a geo point,
    and returns them. A document that the index rejects fails the job."""
    listings = checkpointed(listing_documents(businesses, reviews))
    sink.create(index, search.mapping_for(listings.schema, more=("categories", "attributes")))
    sink.send(search.bulk_lines(search.keyed_documents(listings, index, "business_id")))
    return listings


def review_listing_history(messages: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each streamed review with its business's listing as it stood when the review was written.

    The first record of a review counts; without a valid date it has no place in time and is left out. A business
    record holds from its arrival until the next one; before the first, the row of ``businesses`` does.
    """
    place = F.struct("arrival", "partition", "offset", "position")
    first = (decode_records(messages, "review", REVIEW_FIELDS).where("review_id is not null")
             .groupBy("review_id").agg(F.min_by(F.struct("business_id", "stars", "date"), place).alias("first")))
    reviews = first.select("review_id", "first.business_id", review_time("first.date").alias("event_time"), "first.stars").where("event_time is not null")

    def listing(since: Column) -> Column:
        return F.struct(since.alias("listed_since"), "name", "city", F.col("stars").alias("listed_stars"), F.col("review_count").alias("listed_reviews"))

    changes = decode_records(messages, "business", LISTING_FIELDS).where("business_id is not null").select(
        "business_id", F.col("arrival").alias("since"), place.alias("place"), listing(F.col("arrival")).alias("state"))
    loaded = businesses.select("business_id", listing(F.lit(None).cast("timestamp")).alias("loaded"))
    return (with_state(reviews, changes, "business_id", "event_time").join(loaded, "business_id", "left")
            .withColumn("listing", F.coalesce("state", "loaded"))
            .select("review_id", "business_id", "event_time", "stars", "listing.*"))


def live_store_stats(reviews: DataFrame, businesses: DataFrame, new_reviews: DataFrame, new_listings: DataFrame) -> DataFrame:
    """One row per listing with the figures of its reviews, from the loaded tables and the current tables of the stream.

    A streamed record takes the place of the loaded row with its id, as sent, even where that moves a review to
    another business.
    """
    def brought_up_to_date(loaded: DataFrame, new: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        old = loaded.select(*columns).join(new.select(columns[0]), columns[0], "left_anti").distinct()
        return old.withColumn("streamed", F.lit(False)).union(new.select(*columns).withColumn("streamed", F.lit(True)))

    stats = brought_up_to_date(reviews, new_reviews, REVIEW_FIGURES).groupBy("business_id").agg(
        F.count_if(~F.col("streamed")).alias("batch_reviews"), F.count_if("streamed").alias("streamed_reviews"),
        F.avg("stars").alias("avg_stars"), F.max(review_time("date")).alias("last_review"))
    none = F.lit(0).cast("long")
    return brought_up_to_date(businesses, new_listings, LISTING_FIGURES).join(stats, "business_id", "left").select(
        "business_id", "name", "city", "state", F.col("stars").alias("listed_stars"), F.col("review_count").alias("listed_reviews"),
        *[F.coalesce(c, none).alias(c) for c in ("batch_reviews", "streamed_reviews")], "avg_stars", "last_review")
