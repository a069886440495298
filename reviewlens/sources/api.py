"""Polled activity-API responses: splitting payloads into stamped, routed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.sources.json_lines import parse_whole
from reviewlens.sources.messages import explode_documents, json_objects

ISO_FORMATS = ("yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def iso_instant(c: F.Column) -> F.Column:
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in ISO_FORMATS])


def ingest_api_payloads(payloads: DataFrame, index_prefix: str = "api-logs-") -> DataFrame:
    """One document per activity item of successful responses, routed to a daily index."""
    ok = payloads.where(F.col("status_code") == 200)
    docs = explode_documents(ok, F.col("body"), schemas.API_ITEM, ["request_id", "fetched_at"])
    return docs.select(
        "request_id", F.col("position").cast("int"),
        F.concat(F.lit(index_prefix), F.date_format("fetched_at", "yyyy.MM.dd")).alias("index_name"),
        F.col("fetched_at").alias("stamped_at"), "event_id", "kind", "business_id", "user_id",
        iso_instant(F.col("created_at")).alias("created_at"), "likes")


def skipped_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that give no document, counted by reason."""
    body = F.trim(F.coalesce(F.col("body"), F.lit("")))
    items = F.filter(json_objects(parse_whole(body)), lambda item: item.isNotNull())
    reason = (F.when(F.col("status_code") != 200, "error_status")
               .when(body == "", "empty_body")
               .when(body == "null", "null_body")
               .when(F.coalesce(F.size(items), F.lit(0)) <= 0, "no_json_items"))
    return (payloads.select(reason.alias("reason")).where(F.col("reason").isNotNull())
                    .groupBy("reason").agg(F.count(F.lit(1)).alias("responses")))


def route_to_daily_indexes(docs: DataFrame, sink) -> dict[str, int]:
    """Send each ingested document to its daily index; ids are (request_id, position), so a
    re-ingest of the same responses replaces documents. Returns the documents sent per index."""
    from reviewlens.sinks import search

    payload = docs.drop("index_name")
    as_docs = docs.select(F.col("index_name").alias("index"),
                          F.concat_ws("-", "request_id", "position").alias("doc_id"),
                          F.to_json(F.struct(*[F.col(c) for c in payload.columns])).alias("doc"))
    return sink.send(search.bulk_lines(as_docs))
