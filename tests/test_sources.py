"""Parsers checked against plain-Python brute-force versions over the test tables."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

from reviewlens import jobs
from reviewlens.sources import json_lines, messages
from reviewlens.streaming import current_tables, source

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


def _objects(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return []
    if isinstance(v, dict):
        return [(0, v)]
    if isinstance(v, list):
        return [(i, e) for i, e in enumerate(v) if isinstance(e, dict)]
    return []


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_tolerant_json_scan_matches_python(spark, folder):
    expected = []
    for r in _rows(folder, "review_dump_lines"):
        text = r["line"].lstrip("﻿").strip()
        if not text:
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if isinstance(obj, dict):
            expected.append((r["file_name"], r["line_number"], obj.get("review_id"), obj.get("stars")))
    got = [(r.file_name, r.line_number, r.review_id, r.stars)
           for r in jobs.tolerant_json_scan(spark, folder).collect()]
    assert len(got) == len(expected)
    assert sorted(x[:3] for x in got) == sorted(x[:3] for x in expected)
    bad_stars = {(f, n) for f, n, _, s in expected if not isinstance(s, (int, float)) or isinstance(s, bool)}
    assert all(s is None for f, n, _, s in got if (f, n) in bad_stars)


def test_line_report_counts(spark, folder):
    from reviewlens.sources import tables as T
    report = {r.kind: r.lines for r in json_lines.line_report(T.read_table(spark, folder, "review_dump_lines")).collect()}
    total = len(_rows(folder, "review_dump_lines"))
    assert sum(report.values()) == total and report.get("good", 0) > 0


def test_decode_messages_matches_python(spark, folder):
    expected = []
    for m in _rows(folder, "review_messages"):
        if m["topic"] != "review" or m["value"] is None:
            continue
        for pos, obj in _objects(m["value"].decode("utf-8")):
            expected.append((m["partition"], m["offset"], pos, obj.get("review_id"), obj.get("text")))
    got = [(r.partition, r.offset, r.position, r.review_id, r.text)
           for r in jobs.decode_review_messages(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_decode_examples(spark):
    # Made-up payloads: an object, an array of two and malformed JSON.
    df = spark.createDataFrame(
        [("review", 0, 1, dt.datetime(2024, 6, 1), b'{"review_id": "a", "stars": "4"}'),
         ("review", 0, 2, dt.datetime(2024, 6, 1), b'[{"review_id": "b"}, {"review_id": "c", "stars": 5}]'),
         ("review", 0, 3, dt.datetime(2024, 6, 1), b'{"review_id": "d", "st'),
         ("review", 0, 4, dt.datetime(2024, 6, 1), b'"just text"'),
         ("review", 0, 5, dt.datetime(2024, 6, 1), b"[]")],
        "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = sorted((r.offset, r.position, r.review_id, r.stars) for r in messages.decode_records(df).collect())
    assert got == [(1, 0, "a", None), (2, 0, "b", None), (2, 1, "c", 5.0)]


def test_api_payloads_match_python(spark, folder):
    expected = []
    for p in _rows(folder, "api_payloads"):
        if p["status_code"] != 200:
            continue
        for pos, obj in _objects(p["body"]):
            expected.append((p["request_id"], pos, obj.get("event_id"), obj.get("likes")))
    got = [(r.request_id, r.position, r.event_id, r.likes) for r in jobs.ingest_api_payloads(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r.index_name.startswith("api-logs-") for r in jobs.ingest_api_payloads(spark, folder).collect())


def _py_date(s):
    if s is None:
        return None, None
    for fmt, pat in (("%Y-%m-%d %H:%M:%S", "yyyy-MM-dd HH:mm:ss"), ("%Y-%m-%d", "yyyy-MM-dd"),
                     ("%m/%d/%Y", "MM/dd/yyyy"), ("%d/%m/%Y", "dd/MM/yyyy")):
        try:
            d = dt.datetime.strptime(s, fmt)
        except ValueError:
            continue
        if fmt.startswith("%Y-%m-%d") and len(s) != len(d.strftime(fmt)):
            continue
        if fmt in ("%m/%d/%Y", "%d/%m/%Y") and len(s) != 10:
            continue
        return d, pat
    return None, None


def test_export_dates_match_python(spark, folder):
    got = {r.row_index: (r.parsed, r.pattern) for r in jobs.parse_export_dates(spark, folder).collect()}
    for r in _rows(folder, "review_export"):
        assert got[r["row_index"]] == _py_date(r["review_date"]), r["review_date"]


@pytest.mark.parametrize("text,expected", [("4", 4.0), (" 4.0 ", 4.0), ("", None), ("five", None), ("4,0", None)])
def test_export_star_cast(spark, text, expected):
    from reviewlens.sources.export_csv import decimal_or_null
    assert spark.createDataFrame([(text,)], "s string").select(decimal_or_null("s")).first()[0] == expected


def test_published_messages_round_trip(spark, folder):
    from reviewlens.sources import tables as T
    encoded = jobs.publish_table_messages(spark, folder)
    framed = encoded.selectExpr("topic", "0 AS partition", "monotonically_increasing_id() AS offset",
                                "current_timestamp() AS timestamp", "value")
    decoded = messages.decode_records(framed, "review").select(*T.reviews(spark, folder).columns)
    original = T.reviews(spark, folder)
    assert decoded.count() == original.count()
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_current_tables_from_the_message_log(spark, folder):
    latest, counts = {}, {}
    for r in sorted((r for r in _rows(folder, "review_messages") if r["topic"] == "business"),
                    key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        for position, obj in _objects(r["value"].decode("utf-8", "replace")):
            if obj.get("business_id"):
                latest[obj["business_id"]] = obj
                counts[obj["business_id"]] = counts.get(obj["business_id"], 0) + 1
    rows = jobs.tables_from_messages(spark, folder).collect()
    assert {r.business_id: (r.name, r.stars, r.record_count) for r in rows} == {
        k: (v.get("name"), v.get("stars"), counts[k]) for k, v in latest.items()}


def test_tables_are_updated_from_new_messages_only(spark, folder, tmp_path):
    log = messages.read_messages(spark, f"{folder}/review_messages.parquet")
    for part in range(3):  # landed one after another, in an order of their own
        log.where(f"offset % 3 = {part}").write.parquet(str(tmp_path / f"landed{part}"))
        current_tables.update_tables(source.file_messages(spark, str(tmp_path / "landed*")), str(tmp_path / "tables"))
    current_tables.update_tables(source.file_messages(spark, str(tmp_path / "landed*")), str(tmp_path / "tables"))  # nothing new
    for topic in messages.TOPIC_KEYS:
        whole = messages.current_table(messages.table_state(log, topic)).collect()
        assert sorted(current_tables.read_current(spark, str(tmp_path / "tables"), topic).collect(), key=repr) == sorted(whole, key=repr)


def test_tables_brought_up_to_date_equal_those_built_anew(spark, folder):
    log = messages.read_messages(spark, f"{folder}/review_messages.parquet")
    early, late = log.where("offset % 3 = 0"), log.where("offset % 3 != 0")
    for topic in messages.TOPIC_KEYS:
        merged = messages.merge_states(messages.table_state(late, topic), messages.table_state(early, topic))
        whole = messages.table_state(log, topic)
        assert sorted(messages.current_table(merged).collect(), key=repr) == sorted(messages.current_table(whole).collect(), key=repr)
