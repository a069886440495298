"""Streaming jobs over a folder of landed messages (or, in production, a Kafka subscription).

Each job runs its Structured Streaming query with a stable checkpoint under
the shared folder and ``availableNow``, so a re-run resumes where the last
one stopped and a crash loses nothing. The published result is read back
from the query's sink.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens import __version__
from reviewlens.session import dataset_tag, path_exists, work_path
from reviewlens.sinks import search
from reviewlens.sources import tables as T
from reviewlens.sources.messages import decode_records
from reviewlens.streaming import analytics as A
from reviewlens.streaming.archive import archive_topic, read_archive, results_archive_hook
from reviewlens.streaming.changelog import latest, run_changelog, start_changelog
from reviewlens.streaming.events import review_events
from reviewlens.streaming.punctual import WATERMARK, punctual_events, start_punctual_events
from reviewlens.streaming.snapshots import DayHook, DaySnapshots
from reviewlens.streaming.source import file_messages, kafka_messages


def messages_path(folder: str) -> str:
    """The landed-message files of a table folder, as a pattern the file stream source accepts."""
    return f"{folder.rstrip('/')}/review_messages*.parquet"


def _paths(spark: SparkSession, folder: str, name: str, stream: DataFrame | None = None) -> tuple[str, str]:
    """Changelog and checkpoint folders of a stream for an input folder.

    The folder name carries a fingerprint of the library version and the
    stream's output schema, so a changed query starts a fresh checkpoint
    instead of failing on state written by an older one; an unchanged query
    resumes where it stopped.
    """
    tag = ""
    if stream is not None:
        digest = hashlib.sha1(f"{__version__}|{stream.schema.json()}".encode("utf-8")).hexdigest()[:8]
        tag = f"-{digest}"
    base = work_path(spark, "streams", dataset_tag(folder), f"{name}{tag}")
    return f"{base}/log", f"{base}/checkpoint"


def archive_path(spark: SparkSession, folder: str, topic: str) -> str:
    """Base folder of a topic's raw archive (data and checkpoint), per library version."""
    return work_path(spark, "archive", dataset_tag(folder), f"v{__version__}", topic)


def _punctual_events(spark: SparkSession, folder: str, reader: str) -> DataFrame:
    """The landed reviews without those that came over a day late, as a stream."""
    path = work_path(spark, "streams", dataset_tag(folder), f"{reader}_events-v{__version__}")
    start_punctual_events(review_events(file_messages(spark, messages_path(folder))), path).awaitTermination()
    return punctual_events(spark, path)


def start_business_windows(spark: SparkSession, state: DataFrame, paths: tuple[str, str], *hooks: DayHook,
                           trigger: dict | None = None) -> tuple[DaySnapshots, StreamingQuery]:
    """Start the per-day, per-business aggregation ``state`` into day snapshots."""
    log, checkpoint = paths
    snapshots = DaySnapshots(spark, log, A.KEYS, state.schema)
    query = (state.writeStream.outputMode("update").foreachBatch(snapshots.writer(*hooks))
             .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    return snapshots, query


def _business_windows(spark: SparkSession, folder: str, reader: str, late_too: bool = False) -> DataFrame:
    """Run (or resume) the per-day, per-business window aggregation; returns its current state.

    Each ``reader`` has a checkpoint of its own, so that the jobs can run at the same time.
    """
    if late_too:
        state = A.business_window_state(review_events(file_messages(spark, messages_path(folder))), delay=None)
    else:
        state = A.business_window_state(_punctual_events(spark, folder, reader), delay=WATERMARK)
    snapshots, query = start_business_windows(spark, state, _paths(spark, folder, reader, state))
    query.awaitTermination()
    return snapshots.current()


def stream_top_selling(spark: SparkSession, folder: str) -> DataFrame:
    """Counts every record, however late it arrives."""
    return A.top_selling_final(_business_windows(spark, folder, "top_selling", late_too=True), T.businesses(spark, folder))


def stream_best_rated(spark: SparkSession, folder: str, min_reviews: int = 2) -> DataFrame:
    return A.best_rated_final(_business_windows(spark, folder, "best_rated"), T.businesses(spark, folder), min_reviews)


def stream_most_positive(spark: SparkSession, folder: str) -> DataFrame:
    return A.most_positive_final(_business_windows(spark, folder, "most_positive"), T.businesses(spark, folder))


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_counts_final(_business_windows(spark, folder, "category_counts"), T.businesses(spark, folder))


def stream_store_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.store_stats_final(_business_windows(spark, folder, "store_stats"), T.businesses(spark, folder))


def stream_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    state = A.monthly_state(review_events(file_messages(spark, messages_path(folder))))
    log, ckpt = _paths(spark, folder, "monthly_activity", state)
    run_changelog(state, log, ckpt, "monthly_activity")
    return latest(spark, log, ["year", "month"], state.schema).orderBy("year", "month")


def stream_city_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    state = A.city_sentiment_state(_punctual_events(spark, folder, "city_sentiment"), T.businesses(spark, folder),
                                   T.reviewers(spark, folder), delay=WATERMARK)
    log, ckpt = _paths(spark, folder, "city_sentiment", state)
    run_changelog(state, log, ckpt, "city_sentiment")
    return A.city_sentiment_final(latest(spark, log, ["window_start", "city"], state.schema))


def stream_diverse_stores(spark: SparkSession, folder: str) -> DataFrame:
    rows = A.diverse_stores_rows(decode_records(file_messages(spark, messages_path(folder)), "business"))
    log, ckpt = _paths(spark, folder, "diverse_stores", rows)
    run_changelog(rows, log, ckpt, "diverse_stores", mode="append")
    return latest(spark, log, [], rows.schema)


def stream_review_user_join(spark: SparkSession, folder: str) -> DataFrame:
    source = messages_path(folder)
    pairs = A.review_user_pairs(decode_records(file_messages(spark, source), "review"),
                                decode_records(file_messages(spark, source), "user"))
    log, ckpt = _paths(spark, folder, "review_user_join", pairs)
    run_changelog(pairs, log, ckpt, "review_user_join", mode="append")
    return latest(spark, log, [], pairs.schema).distinct()


def stream_raw_archive(spark: SparkSession, folder: str, topics: tuple[str, ...] = ("review", "business", "user")
                       ) -> DataFrame:
    """Archive every topic's decoded records, partitioned by ingest hour; returns the review archive."""
    queries = []
    for topic in topics:
        base = archive_path(spark, folder, topic)
        queries.append(archive_topic(file_messages(spark, messages_path(folder)), topic, f"{base}/data",
                                     f"{base}/checkpoint"))
    for q in queries:
        q.awaitTermination()
    return read_archive(spark, f"{archive_path(spark, folder, 'review')}/data", "review")


def score_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score each arriving review once with the saved binary model; report its first arrival."""
    from reviewlens import jobs
    from reviewlens.streaming.scoring import first_arrivals, score_stream

    model = jobs.binary_model(spark, folder)
    scored = score_stream(model, decode_records(file_messages(spark, messages_path(folder)), "review"))
    log, ckpt = _paths(spark, folder, "scored_reviews", scored)
    run_changelog(scored, log, ckpt, "scored_reviews", mode="append")
    arrivals = first_arrivals(decode_records(file_messages(spark, messages_path(folder)), "review"))
    a_log, a_ckpt = _paths(spark, folder, "first_arrivals", arrivals)
    run_changelog(arrivals, a_log, a_ckpt, "first_arrivals")
    predictions = latest(spark, log, [], scored.schema).groupBy("review_id").agg(
        F.first("prediction").alias("prediction"))
    return latest(spark, a_log, ["review_id"], arrivals.schema).join(predictions, "review_id").select(
        "review_id", "arrival", "prediction")


def stream_analytics_fanout(spark: SparkSession, folder: str, servers: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Start every streaming analysis and raw archive against Parquet and index sinks, run until
    any stops, and report the rows in each result.

    ``folder`` holds the static tables (and, without ``servers``, the landed
    messages). With ``servers`` the queries subscribe to the message bus; with
    ``trigger`` (e.g. ``{"processingTime": "3 minutes"}``) they run continuously, and when one stops
    the others are stopped, too. Without it they process what is available and stop by themselves.

    Of the daily business results, top sellers count every record and the others leave out late ones, so
    two aggregations give all five. After each micro-batch the days that it has changed are ranked anew, and
    businesses that have left a ranking are deleted from its index.
    """
    source = messages_path(folder)

    def feed() -> DataFrame:
        """The message feed: a bus subscription, or the landed files."""
        return kafka_messages(spark, servers) if servers else file_messages(spark, source)

    def events() -> DataFrame:
        return review_events(feed())

    businesses, reviewers = T.businesses(spark, folder), T.reviewers(spark, folder)
    sink = search.FolderIndex(spark, work_path(spark, "stream_index", dataset_tag(folder)))
    results: dict[str, str] = {}

    def publish(name: str, keys: list[str]) -> Callable[..., None]:
        """Archives a result's rows by ingest hour and sends them to its index, from which ``gone`` rows vanish."""
        results[name] = archive_path(spark, folder, f"results_{name}")
        archive = results_archive_hook(results[name])
        doc_id = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])

        def hook(rows: DataFrame, batch_id: int, gone: DataFrame | None = None) -> None:
            archive(rows, batch_id)
            lines = search.bulk_lines(search.documents(rows, f"stream_{name}", doc_id))
            if gone is not None:
                lines = lines.unionByName(search.delete_lines(gone, f"stream_{name}", doc_id))
            sink.send(lines, f"{name}-{batch_id:012d}")
        return hook

    def daily_results(finals: dict[str, Callable[[DataFrame, DataFrame], DataFrame]]) -> DayHook:
        keys = {name: ["window_start", "category" if name == "category_counts" else "business_id"] for name in finals}
        hooks = {name: publish(name, keys[name]) for name in finals}

        def hook(before: DataFrame, after: DataFrame, batch_id: int) -> None:
            for name, final in finals.items():
                rows = final(after, businesses)
                gone = final(before, businesses).select(*keys[name]).join(rows.select(*keys[name]), keys[name], "left_anti")
                hooks[name](rows, batch_id, gone)
        return hook

    in_time = work_path(spark, "streams", dataset_tag(folder), f"fanout_events-v{__version__}")
    queries = [start_punctual_events(events(), in_time, trigger)]
    if trigger is None:
        queries[0].awaitTermination()  # the others process what it has written
    plans = {
        "monthly_activity": (A.monthly_state(events()), "update", ["year", "month"]),
        "city_sentiment": (A.city_sentiment_state(punctual_events(spark, in_time), businesses, reviewers, delay=WATERMARK), "update", ["window_start", "city"]),
        "diverse_stores": (A.diverse_stores_rows(decode_records(feed(), "business")), "append", ["business_id"]),
        "review_user_join": (A.review_user_pairs(decode_records(feed(), "review"), decode_records(feed(), "user")),
                             "append", ["review_id", "user_arrival"]),
    }
    daily = {
        "all_records": (A.business_window_state(events(), delay=None), {"top_selling": A.top_selling_final}),
        "punctual": (A.business_window_state(punctual_events(spark, in_time), delay=WATERMARK), {
            "best_rated": A.best_rated_final, "most_positive": A.most_positive_final,
            "category_counts": A.category_counts_final, "store_stats": A.store_stats_final}),
    }
    for name, (state, finals) in daily.items():
        log = _paths(spark, folder, f"fanout_{name}", state)
        queries.append(start_business_windows(spark, state, log, daily_results(finals), trigger=trigger)[1])
    for name, (stream, mode, keys) in plans.items():
        log, checkpoint = _paths(spark, folder, f"fanout_{name}", stream)
        queries.append(start_changelog(stream, log, checkpoint, f"fanout_{name}", mode, hooks=[publish(name, keys)], trigger=trigger))
    for topic in ("review", "business", "user"):
        base = archive_path(spark, folder, f"fanout_{topic}")
        results[f"raw_{topic}"] = f"{base}/data"
        queries.append(archive_topic(feed(), topic, f"{base}/data", f"{base}/checkpoint", trigger))
    run_until_any_stops(queries, continuous=trigger is not None)
    def written(path: str) -> int:
        files = spark.read.schema("created_date timestamp").option("recursiveFileLookup", "true")  # with a schema there may be none
        return files.parquet(path).count() if path_exists(spark, path) else 0

    rows = [(name, path, written(path)) for name, path in results.items()]
    return spark.createDataFrame(rows, "query string, sink string, rows long")


def run_until_any_stops(queries: list[StreamingQuery], continuous: bool) -> None:
    """Waits for the queries. Continuous ones end together: when one stops or fails, so do the others."""
    try:
        if continuous:
            while all(query.isActive for query in queries):
                time.sleep(1)
        for query in queries:
            if not continuous or not query.isActive:
                query.awaitTermination()  # raises if the query has failed
    finally:
        for query in queries:
            query.stop()
