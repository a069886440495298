"""The current state of a streamed aggregation by day, kept as one snapshot per day.

A micro-batch brings the new figures of some keys. Only the days that these lie in are read and written anew,
and a small index says in which batch each day was written last. So the work of a batch depends on its days and
not on how many batches came before. Every batch has a folder of its own: if it is repeated after a failure, it
starts from the same state and replaces what it has written.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.session import path_exists

#: Called after each batch with its days as they were, as they are now, and the batch's number.
DayHook = Callable[[DataFrame, DataFrame, int], None]


class DaySnapshots:
    """``keys`` name a row of the state; the first one is the start of its window, which gives the day."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType):
        self.spark, self.path, self.keys, self.schema = spark, path, keys, schema

    def _batches(self, batch_id: int) -> dict[str, int]:
        """The batch that wrote each day last, as of ``batch_id``."""
        path = f"{self.path}/index/batch={batch_id}"
        return json.loads(self.spark.read.text(path).first().value) if path_exists(self.spark, path) else {}

    def _read(self, batches: dict[str, int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], self.schema).limit(0)  # from a limit Spark sees that there is nothing to join
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/days/batch={batch}/day={day}" for day, batch in batches.items()])

    def update(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Puts ``rows`` in place of those with the same keys; returns the days they lie in, before and after."""
        batches = self._batches(batch_id - 1)
        dated = rows.withColumn("day", F.to_date(self.keys[0]).cast("string"))
        days = [r.day for r in dated.select("day").distinct().collect()]  # a calendar's worth at most
        before = self._read({day: batches[day] for day in days if day in batches})
        kept = before.join(rows.select(*self.keys), self.keys, "left_anti").select(*rows.columns)
        after = kept.withColumn("day", F.to_date(self.keys[0]).cast("string")).unionByName(dated)
        # Rows are spread by business. Brought together by day, they make few files; Spark splits a day that is too large for one task.
        after.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/days/batch={batch_id}")
        index = json.dumps({**batches, **dict.fromkeys(days, batch_id)}, sort_keys=True)
        self.spark.createDataFrame([(index,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.path}/index/batch={batch_id}")
        return before, self._read(dict.fromkeys(days, batch_id))

    def current(self) -> DataFrame:
        """The newest state of all days."""
        path = f"{self.path}/index"
        written = self.spark.read.text(path).agg(F.max("batch")).first()[0] if path_exists(self.spark, path) else -1
        return self._read(self._batches(written))

    def writer(self, *hooks: DayHook) -> Callable[[DataFrame, int], None]:
        """For ``foreachBatch`` of an update-mode aggregation."""
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                before, after = self.update(batch, batch_id)
                for hook in hooks:
                    hook(before, after, batch_id)
            finally:
                batch.unpersist()
        return write
