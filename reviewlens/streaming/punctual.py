"""Leaving out streamed reviews that come too late, record by record.

A record is too late if its event time lies more than the allowed delay behind that of any record that arrived
earlier. A stream's watermark moves only between micro-batches, so whether it drops a record depends on how
messages happen to be split. Here the latest event time so far goes from batch to batch and is followed within
each, so every split gives the same events. The batches themselves must come in the order of arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.session import path_exists
from reviewlens.streaming.events import high_water

EVENT = "review_id string, user_id string, business_id string, stars double, useful long, arrival timestamp, event_time timestamp"
#: Watermark for aggregations over punctual events: beyond the allowed delay, so it drops none of them.
WATERMARK = "2 days"


def punctual(events: DataFrame, latest_before: object, delay: str = "1 day") -> DataFrame:
    """The events that aren't too late; ``latest_before`` is the greatest event time of earlier batches, or None."""
    latest = F.greatest("high_water", F.lit(latest_before).cast("timestamp"))
    in_time = F.coalesce(F.col("event_time") >= latest - F.expr(f"INTERVAL {delay}"), F.lit(True))
    return high_water(events).where(in_time).drop("high_water")


def start_punctual_events(events: DataFrame, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Writes the punctual ones of ``events`` below ``path``, from where ``punctual_events`` streams them on."""
    spark = events.sparkSession
    columns = [part.split()[0] for part in EVENT.split(", ")]
    if not path_exists(spark, f"{path}/events"):
        spark.createDataFrame([], EVENT).write.mode("overwrite").parquet(f"{path}/events/batch=none")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = f"{path}/latest/batch={batch_id - 1}"
        latest = spark.read.parquet(before).first()[0] if path_exists(spark, before) else None
        batch.persist()
        try:
            # One read stores the whole batch. The reads of ``punctual`` run side by side, and if they came first,
            # several executors would decode the same messages.
            (batch.agg(F.greatest(F.max("event_time"), F.lit(latest).cast("timestamp")).alias("latest"))
             .write.mode("overwrite").parquet(f"{path}/latest/batch={batch_id}"))
            punctual(batch, latest).write.mode("overwrite").parquet(f"{path}/events/batch={batch_id}")
        finally:
            batch.unpersist()

    return (events.select(*columns).writeStream.foreachBatch(write).queryName(f"punctual_{uuid.uuid4().hex[:8]}")
            .option("checkpointLocation", f"{path}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())


def punctual_events(spark: SparkSession, path: str) -> DataFrame:
    """The events written so far and from now on, as a stream. Copies of a review are still among them."""
    return spark.readStream.schema(EVENT).parquet(f"{path}/events/*")
