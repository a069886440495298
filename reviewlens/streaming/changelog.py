"""Running a streaming aggregation into a changelog and reading its latest state.

Update-mode output of a stateful aggregation is appended per micro-batch to
``<path>/_batch=<id>``; a retried batch overwrites its own folder, so the
log is exactly-once with the query's checkpoint. The current result is the
newest version of every key, which at any moment equals the aggregate over
all records accepted so far (open windows included).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchHook = Callable[[DataFrame, int], None]


def _writer(path: str, hooks: Sequence[BatchHook] = ()):
    def write(batch: DataFrame, batch_id: int) -> None:
        """Computes the batch once: the hooks read what was written."""
        folder = f"{path}/_batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.schema(batch.schema).parquet(folder)
        if hooks and not written.isEmpty():
            for hook in hooks:
                hook(written, batch_id)
    return write


def start_changelog(stream: DataFrame, path: str, checkpoint: str, name: str, mode: str = "update",
                    hooks: Sequence[BatchHook] = (), trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` writing its output batches to the changelog at ``path``."""
    writer = (stream.writeStream.outputMode(mode).queryName(f"{name}_{uuid.uuid4().hex[:8]}")
              .option("checkpointLocation", checkpoint).foreachBatch(_writer(path, hooks)))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_changelog(stream: DataFrame, path: str, checkpoint: str, name: str, mode: str = "update",
                  hooks: Sequence[BatchHook] = ()) -> None:
    """Process everything available now, then stop."""
    start_changelog(stream, path, checkpoint, name, mode, hooks).awaitTermination()


def latest(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The newest row per key of a changelog (all rows when ``keys`` is empty)."""
    from reviewlens.session import path_exists

    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c != "_batch"]
    if not keys:
        return log.select(*cols)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "_batch").alias("_row"))
    return newest.select("_row.*")


def docstore_hook(fmt: str, options: dict[str, str], keys: Sequence[str]) -> BatchHook:
    """A batch hook writing each micro-batch to a document store through its data source
    (``fmt`` and ``options`` name the connector, e.g. a MongoDB collection).

    Documents get an ``_id`` made of ``keys``, so those of a repeated batch replace themselves.
    """
    doc_id = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])

    def hook(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_id", doc_id).write.format(fmt).mode("append").options(**options).save()
    return hook
