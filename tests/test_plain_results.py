"""Jobs without a reference statement, against results worked out in plain Python."""

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq

from reviewlens import jobs
from reviewlens.streaming import jobs as stream_jobs


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def sent_records(folder, topic):
    for message in rows_of(folder, "review_messages"):
        if message["topic"] == topic:
            try:
                value = json.loads(message["value"])
            except ValueError:
                continue
            yield from (r for r in (value if isinstance(value, list) else [value]) if isinstance(r, dict))


def categories(text):
    return [c.strip() for c in (text or "").split(",") if c.strip()]


def test_corpus_steps(spark, folder):
    once = {r["review_id"]: r for r in rows_of(folder, "reviews")}.values()
    rated = [r for r in once if r["stars"] is not None]
    texts = [r["text"] for r in rated if r["text"] is not None]
    counts = [len(once), len(rated), len(texts), len(set(texts))]
    got = [(r.rows, r.removed) for r in jobs.corpus_steps(spark, folder).collect()]
    assert got == list(zip(counts, [0, *(a - b for a, b in zip(counts, counts[1:]))]))


def test_streamed_category_counts(spark, folder):
    businesses = {b["business_id"]: set(categories(b["categories"])) for b in rows_of(folder, "businesses")}
    expected, seen = Counter(), set()
    for record in sent_records(folder, "review"):
        try:
            day = dt.datetime.strptime(record.get("date") or "", "%Y-%m-%d %H:%M:%S").date()
        except ValueError:
            continue
        if record["review_id"] not in seen:
            seen.add(record["review_id"])
            expected.update((day, c) for c in businesses.get(record["business_id"], ()))
    got = {(r.window_start.date(), r.category): r.review_count for r in stream_jobs.stream_category_counts(spark, folder).collect()}
    assert got == expected


def test_streamed_diverse_stores(spark, folder):
    expected = Counter((r["business_id"], len(set(categories(r.get("categories"))))) for r in sent_records(folder, "business")
                       if categories(r.get("categories")))
    got = Counter((r.business_id, r.category_count) for r in stream_jobs.stream_diverse_stores(spark, folder).collect())
    assert got == expected


def test_skipped_payloads_and_line_report(spark, folder):
    skipped = {r.reason: r.responses for r in jobs.skipped_api_payloads(spark, folder).collect()}
    payloads = rows_of(folder, "api_payloads")
    assert skipped.get("error_status", 0) == sum(p["status_code"] != 200 for p in payloads)
    documents = {r.request_id for r in jobs.ingest_api_payloads(spark, folder).select("request_id").distinct().collect()}
    assert sum(skipped.values()) == len(payloads) - len(documents)
    lines = [r["line"].lstrip("﻿").strip() for r in rows_of(folder, "review_dump_lines")]

    def kind(line):
        try:
            return "good" if isinstance(json.loads(line), dict) else "malformed"
        except ValueError:
            return "malformed" if line else "blank"

    assert {r.kind: r.lines for r in jobs.dump_line_report(spark, folder).collect()} == Counter(map(kind, lines))
