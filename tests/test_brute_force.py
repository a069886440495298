"""Queries without a SQL statement, compared with plain-Python versions over whole tables."""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

from reviewlens import jobs
from reviewlens.functions.review_text import KEYWORD_STOP_WORDS, NEGATIVE_WORDS, POSITIVE_WORDS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _distinct(rows):
    return list({r["review_id"]: r for r in rows}.values())


def _time(s):
    if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _keywords(text):
    words = [w for w in re.findall(r"\b[a-z]{4,}\b", (text or "").lower()) if w not in KEYWORD_STOP_WORDS]
    counts, first = Counter(words), {}
    for i, w in enumerate(words):
        first.setdefault(w, i)
    return ", ".join(sorted(counts, key=lambda w: (-counts[w], first[w]))[:5])


def _sentiment(text):
    low = (text or "").lower()
    pos = sum(low.count(w) for w in POSITIVE_WORDS)
    neg = sum(low.count(w) for w in NEGATIVE_WORDS)
    return pos / (pos + neg) if pos + neg else 0.5


def test_enrichment_matches_python(spark, folder):
    got = {r.review_id: r for r in jobs.enrich_reviews(spark, folder).collect()}
    reviews = _distinct(_table(folder, "reviews"))
    assert len(got) == len(reviews)
    for r in reviews:
        g = got[r["review_id"]]
        t = _time(r["date"])
        assert g.is_weekend == (None if t is None else t.weekday() >= 5)
        assert abs(g.sentiment - _sentiment(r["text"])) < 1e-12
        assert g.keywords == _keywords(r["text"]), r["review_id"]
        length = len(r["text"]) if r["text"] is not None else None
        assert abs(g.text_quality - (0.0 if length is None else min(max((length - 10) / 490, 0.0), 1.0))) < 1e-12


def test_hashtags_and_locations_match_python(spark, folder):
    tags = {r.review_id: r.hashtags for r in jobs.review_hashtags(spark, folder).collect()}
    for r in _distinct(_table(folder, "reviews")):
        assert tags[r["review_id"]] == [t.lower() for t in re.findall(r"#(\w+)", r["text"] or "")]
    loc = {r.business_id: r.location for r in jobs.normalize_city_state(spark, folder).collect()}
    for b in _table(folder, "businesses"):
        c = b["city"]
        expected = "Unknown" if c is None else (", ".join(p.strip() for p in (c.split(",") + [""])[:2]) if "," in c else c)
        assert loc[b["business_id"]] == expected


def test_null_profile_and_validation_match_python(spark, folder):
    reviews = _table(folder, "reviews")
    profile = {r.column_name: (r.null_count, r.total_rows) for r in jobs.null_profile(spark, folder).collect()}
    for col in reviews[0]:
        assert profile[col] == (sum(r[col] is None for r in reviews), len(reviews))
    report = {r.table_name: r for r in jobs.validate_tables(spark, folder).collect()}
    assert report["reviews"].bad_date_count == sum(_time(r["date"]) is None for r in reviews)
    assert report["reviews"].distinct_businesses == len({r["business_id"] for r in reviews if r["business_id"]})
    users = _table(folder, "reviewers")
    assert report["reviewers"].bad_date_count == sum(_time(u["yelping_since"]) is None for u in users)


def test_late_events_match_python(spark, folder):
    from test_sources import _objects

    records = []
    for m in _table(folder, "review_messages"):
        if m["topic"] != "review" or m["value"] is None:
            continue
        for _, obj in _objects(m["value"].decode("utf-8")):
            t = _time(obj.get("date"))
            if t is not None:
                records.append((m["timestamp"].replace(tzinfo=None), t, m["partition"], m["offset"], obj.get("review_id")))
    records.sort()
    expected, best, i = set(), None, 0
    while i < len(records):
        j = i
        while j < len(records) and records[j][0] == records[i][0]:
            j += 1
        for arrival, t, p, o, rid in records[i:j]:
            if best is not None and t < best - dt.timedelta(minutes=10):
                expected.add((p, o, rid, int((best - t).total_seconds())))
        for rec in records[i:j]:
            best = rec[1] if best is None else max(best, rec[1])
        i = j
    got = {(r.partition, r.offset, r.review_id, r.lag_seconds) for r in jobs.late_review_events(spark, folder).collect()}
    assert got == expected and got


def test_token_tables_match_python(spark, folder):
    dictionary = {d["token"]: d for d in _table(folder, "token_dictionary")}
    one_star = [r for r in _distinct(_table(folder, "reviews")) if r["stars"] == 1 and r["text"] is not None]
    entity, lemmas = Counter(), Counter()
    for r in one_star:
        for tok in re.findall(r"[^\W]+|\S", r["text"]):
            d = dictionary.get(tok.lower())
            if d and d["ent_type"]:
                entity[d["ent_type"]] += 1
            is_stop = bool(d and d["is_stop"])
            is_punct = bool(re.fullmatch(r"[^\w\s]+", tok)) and all(not ch.isalnum() for ch in tok)
            if not is_stop and not is_punct and re.search(r"[^\W_]", tok):
                lemmas[d["lemma"] if d else tok.lower()] += 1
    got_entity = {r.ent_type: r.token_count for r in jobs.entity_frequency(spark, folder).collect()}
    assert got_entity == dict(entity)
    top = sorted(lemmas.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    got_top = [(r.lemma, r["count"]) for r in jobs.top_bad_review_terms(spark, folder).collect()]
    assert sorted(got_top, key=lambda kv: (-kv[1], kv[0])) == top
