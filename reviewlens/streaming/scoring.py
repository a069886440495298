"""Scoring arriving reviews with the saved binary sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_stream(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Each review_id scored once: seen ids stay in state, so a copy redelivered weeks later is
    not scored again (and a restart from the checkpoint does not rescore)."""
    once = records.where(F.col("text").isNotNull()).select("review_id", "arrival", "text").dropDuplicates(["review_id"])
    return model.transform(once).select(
        "review_id", "arrival", F.when(F.col("prediction") == 1.0, "Positive").otherwise("Negative").alias("prediction"))


def first_arrivals(records: DataFrame) -> DataFrame:
    """Per review_id (with text), the arrival of the first message carrying it.

    A streaming aggregate in update mode: copies landing in the same
    micro-batch or weeks later only lower or keep the minimum, so the latest
    value per id is exact whichever copy the de-duplicated scoring kept.
    """
    return (records.where(F.col("text").isNotNull()).groupBy("review_id")
            .agg(F.min("arrival").alias("arrival")))
