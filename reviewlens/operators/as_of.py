"""As-of joins: each event with the state that held at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_state(events: DataFrame, changes: DataFrame, key: str, at: str) -> DataFrame:
    """``events`` with ``state``, that of the last change at or before the time ``at`` of the same ``key``; null if none.

    ``changes`` has ``key``, ``since`` (a timestamp), ``state`` and ``place``, which orders changes of the same time.
    Events and changes are put in order within days, and each day starts with the state that the days before have
    left. So no task gets the whole history of a key, however many events it has.
    """
    def day(time: str) -> Column:
        return F.to_date(time).alias("day")

    changes = changes.select(key, day("since"), F.col("since").alias("time"), "place", "state")
    left = changes.groupBy(key, "day").agg(F.max_by("state", F.struct("time", "place")).alias("state"))
    days = left.unionByName(events.select(key, day(at)).distinct(), allowMissingColumns=True)
    before = F.last("state", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("day").rangeBetween(Window.unboundedPreceding, -1))
    numbered = days.withColumn("day", F.unix_date("day"))
    carried = (numbered.withColumn("state", before).where("state is not null").distinct()
               .select(key, F.date_from_unix_date("day").alias("day"), "state").withColumn("time", F.col("day").cast("timestamp")))
    happened = events.select(key, day(at), F.col(at).alias("time"), F.struct(*events.columns).alias("event"))
    line = (carried.withColumn("kind", F.lit(0)).unionByName(changes.withColumn("kind", F.lit(1)), allowMissingColumns=True)
            .unionByName(happened.withColumn("kind", F.lit(2)), allowMissingColumns=True))
    so_far = Window.partitionBy(key, "day").orderBy("time", "kind", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (line.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("kind = 2")
            .select("event.*", "state"))
