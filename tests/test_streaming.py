"""Streaming jobs: stream results equal the same functions run in batch; restarts add nothing."""

import datetime as dt
import json
import os

import pytest

from reviewlens.session import dataset_tag, work_path
from reviewlens.sinks import search
from reviewlens.sources import messages as M
from reviewlens.sources import tables as T
from reviewlens.streaming import analytics as A
from reviewlens.streaming import jobs as SJ
from reviewlens.streaming.events import late_review_events, review_events


@pytest.fixture(scope="module")
def batch_messages(spark, folder):
    return M.read_messages(spark, T.table_path(folder, "review_messages"))


def _same(a, b):
    rows_a = sorted((tuple(r) for r in a.collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.select(*a.columns).collect()), key=repr)
    assert rows_a == rows_b


def test_window_analyses_equal_batch(spark, folder, batch_messages):
    businesses = T.businesses(spark, folder)
    state = A.business_window_state(review_events(batch_messages))
    _same(SJ.stream_top_selling(spark, folder), A.top_selling_final(state, businesses))
    _same(SJ.stream_best_rated(spark, folder), A.best_rated_final(state, businesses))
    _same(SJ.stream_most_positive(spark, folder), A.most_positive_final(state, businesses))
    _same(SJ.stream_store_stats(spark, folder), A.store_stats_final(state, businesses))
    top = SJ.stream_top_selling(spark, folder)
    assert top.groupBy("window_start").count().where("count > 10").count() == 0
    assert top.count() > 0


def test_monthly_and_city_equal_batch(spark, folder, batch_messages):
    events = review_events(batch_messages)
    _same(SJ.stream_monthly_activity(spark, folder), A.monthly_state(events))
    city = A.city_sentiment_final(A.city_sentiment_state(events, T.businesses(spark, folder), T.reviewers(spark, folder)))
    _same(SJ.stream_city_sentiment(spark, folder), city)


def test_rerun_adds_nothing(spark, folder):
    first = SJ.stream_top_selling(spark, folder).count()
    archive = SJ.stream_raw_archive(spark, folder).count()
    assert SJ.stream_top_selling(spark, folder).count() == first
    assert SJ.stream_raw_archive(spark, folder).count() == archive
    decoded = M.decode_records(M.read_messages(spark, T.table_path(folder, "review_messages")), "review").count()
    assert archive == decoded


def _messages(spark, rows):
    # Made-up feed messages for the test: (topic, partition, offset, arrival, payload).
    return spark.createDataFrame(
        [(t, p, o, a, json.dumps(v).encode()) for t, p, o, a, v in rows],
        "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_late_events_against_hand_worked_case(spark):
    t0 = dt.datetime(2024, 6, 1, 12, 0, 0)
    rows = [("review", 0, 0, t0, {"review_id": "a", "date": "2024-06-01 12:00:00"}),
            ("review", 0, 1, t0 + dt.timedelta(seconds=5), {"review_id": "b", "date": "2024-06-01 11:55:00"}),
            ("review", 1, 0, t0 + dt.timedelta(seconds=9), {"review_id": "c", "date": "2024-06-01 11:40:00"}),
            ("review", 1, 1, t0 + dt.timedelta(minutes=3), {"review_id": "d", "date": "2024-06-01 10:00:00"})]
    got = {(r.review_id, r.lag_seconds) for r in late_review_events(_messages(spark, rows)).collect()}
    assert got == {("c", 1200), ("d", 7200)}


def test_review_user_join_bounds(spark):
    t0 = dt.datetime(2024, 6, 1, 12, 0, 0)
    rows = [("review", 0, 0, t0, {"review_id": "r1", "user_id": "u1"}),
            ("review", 0, 1, t0 + dt.timedelta(hours=3), {"review_id": "r2", "user_id": "u1"}),
            ("user", 0, 0, t0 + dt.timedelta(minutes=60), {"user_id": "u1", "name": "N", "fans": 3}),
            ("user", 0, 1, t0 + dt.timedelta(minutes=60), {"user_id": "u1", "name": "N", "fans": 3})]
    msgs = _messages(spark, rows)
    pairs = A.review_user_pairs(M.decode_records(msgs, "review"), M.decode_records(msgs, "user")).distinct()
    assert [(r.review_id, r.user_fans) for r in pairs.collect()] == [("r1", 3)]


def test_streamed_late_window_is_dropped_by_watermark(spark, tmp_path):
    # Made-up feed landed in two steps: the second file carries a record two days older than the
    # first file's, and arrives after the first run has advanced the watermark.
    from reviewlens.streaming.changelog import latest, run_changelog
    from reviewlens.streaming.source import file_messages

    src = tmp_path / "feed"
    os.makedirs(src)
    t0 = dt.datetime(2024, 6, 5, 12, 0, 0)
    first = _messages(spark, [("review", 0, 0, t0, {"review_id": "a", "business_id": "b", "stars": 5.0,
                                                     "date": "2024-06-05 12:00:00"})])
    second = _messages(spark, [("review", 0, 1, t0, {"review_id": "z", "business_id": "b", "stars": 1.0,
                                                      "date": "2024-06-02 12:00:00"}),
                               ("review", 0, 2, t0, {"review_id": "y", "business_id": "b", "stars": 1.0,
                                                     "date": "2024-06-05 13:00:00"})])
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")

    def run():
        stream = A.business_window_state(review_events(file_messages(spark, str(src / "*"))))
        run_changelog(stream, log, ck, "late_window_test")

    first.coalesce(1).write.parquet(str(src / "1"))
    run()
    second.coalesce(1).write.parquet(str(src / "2"))
    run()
    got = {(r.window_start.day, r.n) for r in latest(spark, log, A.KEYS).collect()}
    assert got == {(5, 2)}


def _py_review_records(folder):
    import pyarrow.parquet as pq

    from test_sources import _objects

    out = []
    for m in pq.read_table(f"{folder}/review_messages.parquet").to_pylist():
        if m["topic"] != "review" or m["value"] is None:
            continue
        for _, obj in _objects(m["value"].decode("utf-8")):
            out.append(obj)
    return out


def _py_time(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if isinstance(s, str) and len(s) == 19 else None
    except ValueError:
        return None


def test_stream_top_selling_matches_python(spark, folder):
    import pyarrow.parquet as pq
    from collections import defaultdict

    known = {b["business_id"] for b in pq.read_table(f"{folder}/businesses.parquet").to_pylist()}
    seen, per = set(), defaultdict(list)
    for obj in _py_review_records(folder):
        rid, t = obj.get("review_id"), _py_time(obj.get("date"))
        if t is None or rid in seen:
            continue
        seen.add(rid)
        stars = obj.get("stars") if isinstance(obj.get("stars"), (int, float)) else None
        per[(t.date(), obj.get("business_id"))].append(stars)
    ranked = defaultdict(list)
    for (day, bid), stars in per.items():
        if bid in known:
            rated = [s for s in stars if s is not None]
            mean = sum(rated) / len(rated) if rated else None
            ranked[day].append((-len(stars), -(mean if mean is not None else -1e9), bid, len(stars)))
    expected = set()
    for day, rows in ranked.items():
        for i, r in enumerate(sorted(rows)[:10]):
            expected.add((day, r[2], r[3], i + 1))
    got = {(r.window_start.date(), r.business_id, r.review_count, r.rank)
           for r in SJ.stream_top_selling(spark, folder).collect()}
    assert got == expected


def test_stream_scoring_equals_batch_scoring(spark, folder, batch_messages):
    from reviewlens import jobs
    from reviewlens.plans.models import score_reviews

    streamed = {r.review_id: r.prediction for r in SJ.score_review_stream(spark, folder).collect()}
    records = M.decode_records(batch_messages, "review")
    batch = {r.review_id: r.prediction for r in score_reviews(jobs.binary_model(spark, folder), records).collect()}
    assert streamed == batch
    stars = {r.review_id: r.stars for r in records.where("stars IS NOT NULL AND stars != 3").collect()}
    agree = [(stars[k] >= 4) == (v == "Positive") for k, v in streamed.items() if k in stars]
    assert sum(agree) >= 0.75 * len(agree)


def test_fanout_publishes_every_result(spark, folder):
    rows = {r.query: r.rows for r in SJ.stream_analytics_fanout(spark, folder).collect()}
    assert set(rows) == {"top_selling", "best_rated", "most_positive", "category_counts", "store_stats", "monthly_activity",
                         "city_sentiment", "diverse_stores", "review_user_join", "raw_review", "raw_business", "raw_user"}
    assert rows["raw_review"] == SJ.stream_raw_archive(spark, folder).count()
    assert rows["diverse_stores"] == SJ.stream_diverse_stores(spark, folder).count()
    sink = search.FolderIndex(spark, work_path(spark, "stream_index", dataset_tag(folder)))
    assert sink.read("stream_store_stats").count() == SJ.stream_store_stats(spark, folder).count() > 0
    archived = spark.read.parquet(SJ.archive_path(spark, folder, "results_monthly_activity"))
    assert {"batch_id", "ingest_year", "ingest_hour", "year", "month", "review_count"} <= set(archived.columns)


def test_continuous_queries_stop_together(spark, tmp_path):
    def start(name, fail):
        def write(batch, _):
            if fail:
                raise ValueError("made to fail")
        return (spark.readStream.format("rate").load().writeStream.foreachBatch(write)
                .option("checkpointLocation", str(tmp_path / name)).trigger(processingTime="1 second").start())

    queries = [start("good", False), start("bad", True)]
    with pytest.raises(Exception, match="made to fail"):
        SJ.run_until_any_stops(queries, continuous=True)
    assert not any(query.isActive for query in queries)


def test_archive_partition_filter_prunes_folders(spark, folder):
    from reviewlens.streaming.archive import read_archive

    everything = SJ.stream_raw_archive(spark, folder)
    hour = everything.select("ingest_year", "ingest_month", "ingest_day", "ingest_hour").first()
    path = f"{SJ.archive_path(spark, folder, 'review')}/data"
    cond = (f"ingest_year = {hour.ingest_year} AND ingest_month = {hour.ingest_month} "
            f"AND ingest_day = {hour.ingest_day} AND ingest_hour = {hour.ingest_hour}")
    pruned = read_archive(spark, path, "review", cond)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [" in plan and "ingest_hour" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert 0 < pruned.count() <= everything.count()


def test_stream_scoring_reports_first_arrival(spark, folder, batch_messages):
    from pyspark.sql import functions as F

    streamed = {r.review_id: r.arrival for r in SJ.score_review_stream(spark, folder).collect()}
    first = {r.review_id: r.a for r in M.decode_records(batch_messages, "review").where("text IS NOT NULL")
             .groupBy("review_id").agg(F.min("arrival").alias("a")).collect()}
    assert streamed == first
