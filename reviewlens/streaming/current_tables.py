"""Current tables kept from the message log: the latest record of every id, brought up to date by new messages.

The log is read as a stream, so its checkpoint knows which messages have been read. Each micro-batch is reduced
to one row per id and merged with the tables as they were. A table has two places, written in turn: a batch that
is repeated after a failure finds the other one as it left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.schemas import TOPIC_SCHEMAS
from reviewlens.session import path_exists
from reviewlens.sources.messages import current_table, merge_states, table_state


def _place(path: str, batch_id: int) -> str:
    return f"{path}/{'odd' if batch_id % 2 else 'even'}"


def update_tables(messages: DataFrame, path: str, trigger: dict | None = None, fields: dict[str, StructType] | None = None) -> None:
    """Merges the messages of a stream that are new since the last call into the tables below ``path``.

    ``fields`` gives the topics to keep a table of and the fields to keep, by default all.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        before, now = _place(path, batch_id - 1), _place(path, batch_id)
        batch.persist()
        try:
            for topic, schema in (fields or TOPIC_SCHEMAS).items():
                state = table_state(batch, topic, schema)
                if batch_id:
                    state = merge_states(state, spark.read.schema(state.schema).parquet(f"{before}/{topic}"))
                state.write.mode("overwrite").parquet(f"{now}/{topic}")
        finally:
            batch.unpersist()
        spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{now}/written")

    (messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{path}/checkpoint")
     .trigger(**(trigger or {"availableNow": True})).start().awaitTermination())


def read_current(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The current table of a topic, each record with its count and its first and last arrival."""
    written = {place: spark.read.parquet(f"{place}/written").first().batch
               for place in (_place(path, 0), _place(path, 1)) if path_exists(spark, f"{place}/written")}
    return current_table(spark.read.parquet(f"{max(written, key=written.get)}/{topic}"))
