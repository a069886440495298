"""Streamed results that change from batch to batch, on a feed made up for the test."""

import datetime as dt
import json

import pytest

from reviewlens import schemas
from reviewlens.session import dataset_tag, work_path
from reviewlens.sinks import search
from reviewlens.streaming import jobs as SJ
from reviewlens.streaming import punctual as P
from reviewlens.streaming.events import review_events
from reviewlens.streaming.punctual import punctual_events, start_punctual_events
from reviewlens.streaming.snapshots import DaySnapshots
from reviewlens.streaming.source import file_messages

NOON = dt.datetime(2024, 6, 10, 12)


def land(spark, path, records):
    """Writes one file of messages; each record is (review_id, business_id, event time, arrival)."""
    rows = [("review", 0, abs(hash((path, i))) % 10**9, arrival,
             bytearray(json.dumps({"review_id": r, "business_id": b, "user_id": "u", "stars": 4, "date": f"{at:%Y-%m-%d %H:%M:%S}"}).encode()))
            for i, (r, b, at, arrival) in enumerate(records)]
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(str(path))


@pytest.mark.parametrize("files", [1, 2, 5])
def test_late_records_are_left_out_however_messages_are_split(spark, tmp_path, files):
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    feed = [("first", NOON), ("old but first of its time", NOON - day), ("late", NOON - day - dt.timedelta(seconds=1)), ("newer", NOON + 5 * hour),
            ("late by now", NOON - 20 * hour), ("in time", NOON - 19 * hour), ("newest", NOON + 3 * day), ("late again", NOON + day), ("last", NOON + 2 * day)]
    records = [(name, "b", at, NOON + i * hour) for i, (name, at) in enumerate(feed)]
    size = -(-len(records) // files)
    for i in range(files):
        land(spark, tmp_path / "feed" / str(i), records[i * size:(i + 1) * size])
        start_punctual_events(review_events(file_messages(spark, str(tmp_path / "feed" / "*"))), str(tmp_path / "out")).awaitTermination()
    kept = spark.read.schema(punctual_events(spark, str(tmp_path / "out")).schema).parquet(str(tmp_path / "out" / "events" / "*"))
    assert {r.review_id for r in kept.collect()} == {name for name, _ in feed if "late" not in name}


def test_a_batch_is_stored_before_it_is_read_several_times(spark, tmp_path, monkeypatch):
    def stored_parts():
        return {(i.id(), i.numCachedPartitions(), i.numPartitions()) for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    before, seen, punctual = stored_parts(), [], P.punctual
    monkeypatch.setattr(P, "punctual", lambda *args: seen.append(stored_parts() - before) or punctual(*args))
    land(spark, tmp_path / "feed" / "0", [(f"r{i}", "b", NOON, NOON) for i in range(5)])
    start_punctual_events(review_events(file_messages(spark, str(tmp_path / "feed" / "*"))), str(tmp_path / "out")).awaitTermination()
    assert [[cached == parts for _, cached, parts in found] for found in seen] == [[True]]


def test_rankings_in_the_index_follow_the_stream(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(f"b{i:02}", f"name {i}") for i in range(13)], "business_id string, name string").write.parquet(f"{folder}/businesses.parquet")
    spark.createDataFrame([("u",)], "user_id string").write.parquet(f"{folder}/reviewers.parquet")

    def reviews(landed, counts, at=NOON, arrival=NOON):
        return [(f"{landed}-{b}-{i}", f"b{b:02}", at, arrival) for b, n in counts.items() for i in range(n)]

    late = reviews("late", {12: 9}, NOON - dt.timedelta(days=4), NOON + dt.timedelta(hours=2))
    landings = [reviews(0, {b: 2 for b in range(11)}), reviews(1, {10: 3, 11: 4}, arrival=NOON + dt.timedelta(hours=1)), late]
    sink = search.FolderIndex(spark, work_path(spark, "stream_index", dataset_tag(folder)))
    for i, landed in enumerate(landings):
        land(spark, tmp_path / f"review_messages{i}.parquet", landed)
        SJ.stream_analytics_fanout(spark, folder)
        indexed = {(d["window_start"][:10], d["rank"]): d["business_id"] for d in (json.loads(r.doc) for r in sink.read("stream_top_selling").collect())}
        counts = {}
        for _, business, at, _ in sum(landings[:i + 1], []):
            counts.setdefault(f"{at:%Y-%m-%d}", {}).setdefault(business, []).append(1)
        assert indexed == {(day, rank): business for day, found in counts.items()
                           for rank, business in enumerate(sorted(found, key=lambda b: (-len(found[b]), b))[:10], 1)}
    assert sink.read("stream_top_selling").count() == 11
    assert {json.loads(r.doc)["business_id"] for r in sink.read("stream_store_stats").collect()} == {f"b{i:02}" for i in range(12)}


def test_a_day_is_written_in_one_file_while_it_is_small(spark, tmp_path):
    rows = spark.range(400).selectExpr("timestamp'2024-06-10' + make_interval(0, 0, 0, cast(id % 20 as int)) as window_start",
                                       "if(id < 20, null, concat('b', id)) as business_id", "id as n")
    snapshots = DaySnapshots(spark, str(tmp_path), ["window_start", "business_id"], rows.schema)
    snapshots.update(rows.repartition(8, "business_id"), 0)
    changed = rows.where("id % 20 = 3 and id >= 200").selectExpr("window_start", "business_id", "-n as n")
    snapshots.update(changed.repartition(8, "business_id"), 1)
    snapshots.update(changed.limit(0), 2)
    assert len(list(tmp_path.glob("days/batch=0/day=*/*.parquet"))) == 20
    assert len(list(tmp_path.glob("days/batch=1/day=*/*.parquet"))) == 1
    assert sorted(r.n for r in snapshots.current().collect()) == sorted(-i if i % 20 == 3 and i >= 200 else i for i in range(400))
