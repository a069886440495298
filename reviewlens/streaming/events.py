"""Review events shared by the streaming jobs and their batch counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import review_time
from reviewlens.sources.messages import decode_records


def review_events(messages: DataFrame) -> DataFrame:
    """Decoded review records with ``event_time`` (records whose date does not parse are dropped)."""
    records = decode_records(messages, "review")
    return records.withColumn("event_time", review_time("date")).where(F.col("event_time").isNotNull())


def once_per_review(events: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    """Each review_id once: within the watermark on ``time_col`` for a stream, outright in batch or
    where ``delay`` is None. Without a delay every id stays in the stream's state."""
    if events.isStreaming and delay:
        return events.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(["review_id"])
    return events.dropDuplicates(["review_id"])


def deduplicated(events: DataFrame, delay: str | None = "1 day") -> DataFrame:
    """Events with an event-time watermark of ``delay``, each review_id kept once."""
    return once_per_review(events, "event_time", delay)


def high_water(records: DataFrame, arrival: str = "arrival", event: str = "event_time") -> DataFrame:
    """Adds ``high_water``: the greatest event time among records that arrived strictly earlier.

    A running maximum over every record would be one global ordered window.
    Here records are reduced to one row per distinct arrival time, the
    maximum is carried across minute buckets (one row per minute of the
    feed) and within each minute only over that minute's arrival times.
    """
    per_ts = records.groupBy(arrival).agg(F.max(event).alias("_m")).withColumn(
        "_minute", F.date_trunc("minute", arrival))
    per_minute = per_ts.groupBy("_minute").agg(F.max("_m").alias("_bm"))
    carried = per_minute.select("_minute", F.max("_bm").over(
        Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = per_ts.select(arrival, "_minute", F.max("_m").over(
        Window.partitionBy("_minute").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)).alias("_inside"))
    marks = within.join(carried, "_minute").select(
        arrival, F.greatest("_before", "_inside").alias("high_water"))
    return records.join(marks, arrival, "left")


def late_review_events(messages: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Review records whose event time trails the high water of earlier arrivals by more than the delay."""
    marked = high_water(review_events(messages))
    late = marked.where(F.col("event_time") < F.col("high_water") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    return late.select("partition", "offset", "review_id", "arrival", "event_time", "high_water",
                       (F.unix_timestamp("high_water") - F.unix_timestamp("event_time")).cast("long")
                       .alias("lag_seconds"))
