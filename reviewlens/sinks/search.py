"""Search-index documents: stable ids, typed mappings and bounded bulk requests.

Documents carry a deterministic id, so sending the same result again
replaces documents instead of adding copies. An index is a cluster's, which gets requests in bounded
chunks from the executors, or a shared folder, which Spark writes.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.session import path_exists


class BulkRejected(RuntimeError):
    """Raised when the index rejects any item of a bulk request."""


def documents(df: DataFrame, index: str, doc_id: Column, extra: dict[str, Column] | None = None,
              stamp: Column | None = None) -> DataFrame:
    """(index, doc_id, doc): doc is the row as a JSON object plus ``extra`` fields and a timestamp."""
    fields = [F.col(c) for c in df.columns] + [v.alias(k) for k, v in (extra or {}).items()]
    fields.append((stamp if stamp is not None else F.current_timestamp()).alias("timestamp"))
    return df.select(F.lit(index).alias("index"), doc_id.cast("string").alias("doc_id"),
                     F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("doc"))


def monthly_documents(monthly: DataFrame, index: str = "reviews_monthly") -> DataFrame:
    y, m = F.col("year"), F.col("month")
    return documents(monthly, index, F.concat_ws("-", y, m),
                     {"date_string": F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))})


def keyed_documents(df: DataFrame, index: str, key: str) -> DataFrame:
    """Documents keyed by a result column; rows with coordinates also get a geo-point ``location``."""
    extra = None
    if {"latitude", "longitude"} <= set(df.columns):
        extra = {"location": F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                                    F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))}
    return documents(df, index, F.col(key), extra)


def bulk_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, action_line, source_line, index): one action line and one document line per row."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return docs.select("doc_id", action.alias("action_line"), F.col("doc").alias("source_line"), "index")


def delete_lines(rows: DataFrame, index: str, doc_id: Column) -> DataFrame:
    """Like ``bulk_lines`` for documents that are to be deleted; these have an action line only."""
    named = rows.select(doc_id.cast("string").alias("doc_id"), F.lit(index).alias("index"))
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("delete")))
    return named.select("doc_id", action.alias("action_line"), F.lit(None).cast("string").alias("source_line"), "index")


def mapping_for(schema: T.StructType, more: Iterable[str] = (), text_fields: Iterable[str] = ("text", "categories", "name")) -> dict:
    """A typed index mapping derived from a result schema (keyword, text, numeric, date, geo point);
    ``more`` names keyword fields that the documents have beside the result's columns."""
    props: dict[str, dict] = {name: {"type": "keyword"} for name in more}
    names = {f.name for f in schema.fields}
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            props[f.name] = {"type": "text" if f.name in text_fields else "keyword"}
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
            props[f.name] = {"type": "long"}
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            props[f.name] = {"type": "double"}
        elif isinstance(t, (T.TimestampType, T.DateType, T.TimestampNTZType)):
            props[f.name] = {"type": "date"}
        elif isinstance(t, T.BooleanType):
            props[f.name] = {"type": "boolean"}
    if {"latitude", "longitude"} <= names:
        props["location"] = {"type": "geo_point"}
    props["timestamp"] = {"type": "date"}
    return {"mappings": {"properties": props}}


class FolderIndex:
    """Offline search index: a folder on any file system that Spark can write to.

    Each export is one folder of documents, written by Spark's committer, so a lost task leaves no
    partial chunk and a repeated export replaces itself. Readers see the newest document of each id.
    """

    SCHEMA = "doc_id string, action_line string, source_line string, index string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _settings(self, index: str) -> dict:
        path = f"{self.root}/settings/{index}"
        return json.loads(self.spark.read.text(path).first().value) if path_exists(self.spark, path) else {"since": ""}

    def create(self, index: str, mapping: dict, overwrite: bool = False) -> None:
        """Sets the mapping; with ``overwrite`` documents of earlier exports no longer count."""
        since = export_stamp() if overwrite else self._settings(index)["since"]
        settings = json.dumps({"since": since, **mapping}, sort_keys=True)
        self.spark.createDataFrame([(settings,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.root}/settings/{index}")

    def mapping(self, index: str) -> dict:
        return self._settings(index)["mappings"]

    def send(self, lines: DataFrame, export: str | None = None) -> dict[str, int]:
        """Adds ``lines`` (with their index) as one export; returns the documents written per index."""
        export = export or export_stamp()
        path = f"{self.root}/documents/export={export}"
        lines.select("doc_id", "action_line", "source_line", "index").write.mode("overwrite").partitionBy("index").parquet(path)
        written = self.spark.read.schema(self.SCHEMA).parquet(path).groupBy("index").count()
        return {row["index"]: row["count"] for row in written.collect()}

    def read(self, index: str) -> DataFrame:
        """(index, doc_id, doc) of the documents that the index holds now."""
        documents = self.spark.read.schema(f"{self.SCHEMA}, export string").parquet(f"{self.root}/documents")
        current = documents.where((F.col("index") == index) & (F.col("export") >= self._settings(index)["since"]))
        return current.groupBy("index", "doc_id").agg(F.max_by("source_line", "export").alias("doc")).where("doc is not null")


def send_bulk(lines: DataFrame, transport_factory: Callable[[], object], chunk_docs: int = 500) -> int:
    """Send (index, action_line, source_line) rows in chunks of ``chunk_docs`` per partition and index.

    Empty partitions send nothing; any
    rejected item raises ``BulkRejected`` and fails the task (Spark retries
    it; ids make the retry harmless). Returns the number of documents sent.
    """
    sent = lines.sparkSession.sparkContext.accumulator(0)

    def ship(rows):
        transport, chunks = None, {}

        def flush(target):
            nonlocal transport
            chunk = chunks.get(target)
            if not chunk:
                return
            transport = transport or transport_factory()
            response = transport.send(target, "".join(chunk))
            results = [next(iter(item.items())) for item in response.get("items", [])]
            # A document that is already gone can't be deleted again.
            if any(r.get("status", 200) >= 300 and (action, r["status"]) != ("delete", 404) for action, r in results) or (
                    response.get("errors") and not results):
                raise BulkRejected(f"index {target} rejected documents")
            sent.add(len(chunk))
            chunk.clear()

        for row in rows:
            target = row["index"]
            chunk = chunks.setdefault(target, [])
            chunk.append("".join(f"{line}\n" for line in (row.action_line, row.source_line) if line is not None))
            if len(chunk) >= chunk_docs:
                flush(target)
        for target in list(chunks):
            flush(target)

    lines.select("index", "action_line", "source_line").foreachPartition(ship)
    return sent.value


def export_stamp() -> str:
    """Names exports in the order they are made."""
    return f"{time.time_ns():020d}"


class HttpBulkTransport:
    """Bulk requests to a search cluster's ``_bulk`` endpoint (standard library HTTP)."""

    def __init__(self, base_url: str, timeout: float = 60.0):
        self.base_url, self.timeout = base_url.rstrip("/"), timeout

    def _request(self, method: str, path: str, body: str) -> dict:
        import urllib.request

        req = urllib.request.Request(f"{self.base_url}{path}", data=body.encode("utf-8"), method=method,
                                     headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    def create_index(self, index: str, mapping: dict) -> None:
        """Creates the index; one that exists stays as it is, any other refusal is raised."""
        import urllib.error

        try:
            self._request("PUT", f"/{index}", json.dumps(mapping))
        except urllib.error.HTTPError as err:
            if err.code != 400 or b"resource_already_exists" not in err.read():
                raise

    def delete_index(self, index: str) -> None:
        import urllib.error

        try:
            self._request("DELETE", f"/{index}", "")
        except urllib.error.HTTPError as err:
            if err.code != 404:
                raise

    def send(self, index: str, payload: str) -> dict:
        return self._request("POST", f"/{index}/_bulk", payload)


class ClusterIndex:
    """The indexes of a search cluster, reached through a bulk transport on the executors.

    An overwritten index is deleted and created anew; to spare readers the gap, fill another index
    and move an alias.
    """

    def __init__(self, transport_factory: Callable[[], object], chunk_docs: int = 500):
        self.transport_factory, self.chunk_docs = transport_factory, chunk_docs

    def create(self, index: str, mapping: dict, overwrite: bool = False) -> None:
        transport = self.transport_factory()
        if overwrite:
            transport.delete_index(index)
        transport.create_index(index, mapping)

    def send(self, lines: DataFrame, export: str | None = None) -> dict[str, int]:
        counts = {row["index"]: row["count"] for row in lines.groupBy("index").count().collect()}
        send_bulk(lines, self.transport_factory, self.chunk_docs)
        return counts


def connector_upsert(df: DataFrame, index: str, id_col: str, options: dict[str, str] | None = None,
                     fmt: str = "org.elasticsearch.spark.sql") -> None:
    """Upsert through a search connector's data source when its jar is on the classpath
    (documents keyed by ``id_col``, so a rewrite replaces them)."""
    (df.write.format(fmt).mode("append").option("es.resource", index).option("es.mapping.id", id_col)
       .option("es.write.operation", "upsert").options(**(options or {})).save())
