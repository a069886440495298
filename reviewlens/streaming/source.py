"""Message-feed sources for streaming jobs: a Kafka subscription or landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.session import set_parsing_rules


def kafka_messages(spark: SparkSession, servers: str, topics: str = "review,business,user") -> DataFrame:
    """Subscribe from the earliest offset; lost offsets fail the query instead of skipping data."""
    set_parsing_rules(spark)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", "earliest")
           .option("failOnDataLoss", "true").load())
    return raw.select("topic", "partition", "offset", "timestamp", "value")


def file_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed messages (Parquet with topic, partition, offset, timestamp, value) read as a stream.

    ``path`` is a folder or a glob of files; new files are picked up as they land.
    """
    set_parsing_rules(spark)
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"), "value")
