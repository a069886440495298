"""Raw archive of decoded feed records, partitioned by ingest hour.

The file sink with a checkpoint is exactly-once: a stop and restart at any
point neither loses nor repeats records. Partition columns are named
``ingest_*`` so they never clash with a record's own fields.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens import schemas
from reviewlens.sources.messages import decode_records

PARTS = ("ingest_year", "ingest_month", "ingest_day", "ingest_hour")


def stamped(records: DataFrame) -> DataFrame:
    now = F.current_timestamp()
    return (records.withColumn("created_date", now).withColumn("updated_date", now)
            .withColumn("ingest_year", F.year("created_date")).withColumn("ingest_month", F.month("created_date"))
            .withColumn("ingest_day", F.dayofmonth("created_date")).withColumn("ingest_hour", F.hour("created_date")))


def archive_topic(messages: DataFrame, topic: str, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    rows = stamped(decode_records(messages, topic))
    return (rows.writeStream.format("parquet").outputMode("append").partitionBy(*PARTS)
            .option("path", path).option("checkpointLocation", checkpoint).option("compression", "snappy")
            .queryName(f"archive_{topic}_{uuid.uuid4().hex[:8]}")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_archive(spark: SparkSession, path: str, topic: str = "review",
                 partition_filter: str | None = None) -> DataFrame:
    """Archived records of a topic; ``partition_filter`` (on ingest_*) prunes folders."""
    df = spark.read.parquet(path)
    if partition_filter:
        df = df.where(partition_filter)
    fields = [f.name for f in schemas.TOPIC_SCHEMAS[topic].fields]
    return df.select("partition", "offset", "position", "arrival", *fields, "created_date",
                     *[F.col(p).cast("int").alias(p) for p in PARTS])


def results_archive_hook(path: str):
    """A micro-batch hook archiving emitted result rows with ingest-time stamps, partitioned by
    ``ingest_*`` below ``batch_id=<id>``; a retried batch overwrites its own folder."""
    def hook(batch: DataFrame, batch_id: int) -> None:
        (stamped(batch).write.mode("overwrite").partitionBy(*PARTS)
         .option("compression", "snappy").parquet(f"{path}/batch_id={batch_id}"))
    return hook
