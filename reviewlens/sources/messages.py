"""Message-bus records: decoding JSON payloads into typed rows, for batch and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.sources.json_lines import OBJECT, as_object, parse_whole, typed_fields


def json_objects(payload: Column) -> Column:
    """The JSON objects of a parsed payload, each as a map of its fields.

    An array gives its elements, with null in place of those that aren't objects; an object gives itself;
    anything else (malformed, truncated, text beside the value, a bare string or number) gives null.
    """
    single = as_object(payload)
    return F.coalesce(F.when(single.isNotNull(), F.array(single)), F.try_variant_get(payload, "$", f"array<{OBJECT}>"))


def explode_documents(df: DataFrame, text: Column, schema: T.StructType, keep: list[str]) -> DataFrame:
    """One row per JSON object of ``text`` with ``position`` and the typed fields of ``schema``."""
    parsed = df.select(*keep, parse_whole(text).alias("payload"))
    found = parsed.select(*keep, F.posexplode(json_objects(F.col("payload"))).alias("position", "record"))
    return found.where("record is not null").select(*keep, "position", *typed_fields(F.col("record"), schema))


def decode_records(messages: DataFrame, topic: str = "review", schema: T.StructType | None = None) -> DataFrame:
    """Typed records of one topic with partition, offset, position and arrival; works on streams too."""
    schema = schema or schemas.TOPIC_SCHEMAS[topic]
    msgs = (messages.where(F.col("topic") == topic)
            .select("partition", "offset", F.col("timestamp").alias("arrival"),
                    F.try_validate_utf8(F.col("value").cast("string")).alias("payload")))
    rows = explode_documents(msgs, F.col("payload"), schema, ["partition", "offset", "arrival"])
    return rows.select("partition", "offset", "position", "arrival", *[f.name for f in schema.fields])


# The id that names a record of each topic.
TOPIC_KEYS = {"business": "business_id", "user": "user_id", "review": "review_id"}


def table_state(messages: DataFrame, topic: str, schema: T.StructType | None = None) -> DataFrame:
    """The latest record of each id with its place in the log, and how many records it has had.
    Records have the fields of ``schema``, by default all of the topic.

    The state can be stored and merged with that of messages landed later (``merge_states``); the order
    in which messages are read doesn't matter.
    """
    key = TOPIC_KEYS[topic]
    schema = schema or schemas.TOPIC_SCHEMAS[topic]
    records = decode_records(messages, topic, schema).where(F.col(key).isNotNull())
    place = F.struct("arrival", "partition", "offset", "position")
    fields = F.struct(*[f.name for f in schema.fields if f.name != key])
    return records.groupBy(key).agg(F.max_by(fields, place).alias("latest"), F.max(place).alias("place"), F.count("*").alias("record_count"),
                                    F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"))


def merge_states(one: DataFrame, other: DataFrame) -> DataFrame:
    key = one.columns[0]
    return one.unionByName(other).groupBy(key).agg(
        F.max_by("latest", "place").alias("latest"), F.max("place").alias("place"), F.sum("record_count").alias("record_count"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))


def current_table(state: DataFrame) -> DataFrame:
    """The records of a state as a table, each with its count and its first and last arrival."""
    return state.select(state.columns[0], "latest.*", "record_count", "first_arrival", "last_arrival")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed messages (topic, partition, offset, timestamp, value) from Parquet."""
    from reviewlens.session import set_parsing_rules

    set_parsing_rules(spark)
    return spark.read.schema(schemas.MESSAGE).parquet(path)


def encode_messages(df: DataFrame, topic: str) -> DataFrame:
    """One JSON message per row for ``topic``: the row's columns, null columns omitted."""
    return df.select(F.lit(topic).alias("topic"),
                     F.encode(F.to_json(F.struct(*df.columns)), "UTF-8").alias("value"))


def publish(encoded: DataFrame, servers: str | None = None, path: str | None = None) -> None:
    """Send encoded (topic, value) rows to the message bus, or land them as Parquet files."""
    if servers:
        encoded.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif path:
        encoded.write.mode("append").parquet(path)
    else:
        raise ValueError("give the bus servers or a landing path")
