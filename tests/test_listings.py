"""Listings as search documents, as they stood at a review's time, and with live figures."""

import datetime as dt
import json
import re
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, data_folder
from test_brute_force import _distinct, _table, _time
from test_sources import _objects

from reviewlens import jobs
from reviewlens.plans import listings
from reviewlens.sinks.search import FolderIndex


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


def _fitting(value, kind):
    if kind is str:
        return value if isinstance(value, str) else None
    whole = isinstance(value, int) and not isinstance(value, bool)
    return value if whole or (kind is float and isinstance(value, float)) else None


def _records(folder, topic):
    """((arrival, partition, offset, position), object) of a topic's records in their order."""
    found = [((m["timestamp"].replace(tzinfo=None), m["partition"], m["offset"], position), record)
             for m in _table(folder, "review_messages") if m["topic"] == topic and m["value"] is not None
             for position, record in _objects(m["value"].decode("utf-8"))]
    return sorted(found, key=lambda pair: pair[0])


def _listing(record):
    return (*[_fitting(record.get(c), str) for c in ("name", "city", "state")],
            _fitting(record.get("stars"), float), _fitting(record.get("review_count"), int))


def test_history_matches_python(spark, folder):
    changes = [(place[0], record.get("business_id"), _listing(record)) for place, record in _records(folder, "business")]
    loaded = {b["business_id"]: _listing(b) for b in _table(folder, "businesses")}
    first = {}
    for _, record in _records(folder, "review"):
        if isinstance(record.get("review_id"), str):
            first.setdefault(record["review_id"], record)
    expected = []
    for review_id, record in first.items():
        business, time = _fitting(record.get("business_id"), str), _time(record.get("date"))
        if time is None:
            continue
        since, (name, city, _, stars, count) = None, loaded.get(business, (None,) * 5)
        for arrival, changed, listing in changes:
            if changed == business and business is not None and arrival <= time:
                since, (name, city, _, stars, count) = arrival, listing
        expected.append((review_id, business, time, _fitting(record.get("stars"), float), since, name, city, stars, count))
    got = [tuple(r) for r in jobs.review_listing_history(spark, folder).collect()]
    assert_same_rows(got, expected)


def test_history_at_the_turn_of_days(spark):
    # Made-up messages: a listing is renamed at noon, at midnight and two days later, the last twice in one message.
    def message(topic, offset, day, hour, records):
        return topic, 0, offset, dt.datetime(2024, 6, day, hour), json.dumps(records).encode()

    def review(name, day, hour):
        return {"review_id": name, "business_id": "b", "date": f"2024-06-{day:02d} {hour:02d}:00:00"}

    rows = [message("business", 1, 1, 12, {"business_id": "b", "name": "noon"}), message("business", 2, 2, 0, {"business_id": "b", "name": None}),
            message("business", 3, 4, 9, [{"business_id": "b", "name": "first"}, {"business_id": "b", "name": "second"}]),
            message("review", 4, 9, 0, [review("before", 1, 11), review("at", 1, 12), review("midnight", 2, 0), review("later", 3, 5)]),
            message("review", 5, 9, 0, [review("last", 4, 9), review("after", 8, 1), review("at", 8, 1)])]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    businesses = spark.createDataFrame([("b", "loaded", "c", 4.0, 7)], "business_id string, name string, city string, stars double, review_count long")
    got = {r.review_id: r.name for r in listings.review_listing_history(log, businesses).collect()}
    assert got == {"before": "loaded", "at": "noon", "midnight": None, "later": None, "last": "second", "after": "second"}


def _live(folder, messages_from=None):
    source = messages_from or folder
    reviews = {r["review_id"]: (r["business_id"], r["stars"], r["date"], False) for r in _distinct(_table(folder, "reviews"))}
    for _, r in _records(source, "review"):
        if isinstance(r.get("review_id"), str):
            reviews[r["review_id"]] = (_fitting(r.get("business_id"), str), _fitting(r.get("stars"), float), r.get("date"), True)
    found = {b["business_id"]: _listing(b) for b in _table(folder, "businesses")}
    found |= {r["business_id"]: _listing(r) for _, r in _records(source, "business") if isinstance(r.get("business_id"), str)}
    by_business = {}
    for business, stars, date, streamed in reviews.values():
        by_business.setdefault(business, []).append((stars, _time(date), streamed))
    for business, listing in found.items():
        own = by_business.get(business, [])
        stars, times = [s for s, _, _ in own if s is not None], [t for _, t, _ in own if t is not None]
        yield (business, *listing, sum(not s for *_, s in own), sum(s for *_, s in own),
               fmean(stars) if stars else None, max(times, default=None))


def test_live_figures_match_python(spark, folder):
    assert_same_rows([tuple(r) for r in jobs.live_store_stats(spark, folder).collect()], list(_live(folder)))


def test_live_figures_after_more_messages_equal_a_new_start(spark, tmp_path):
    folder = data_folder("odd")
    for name in ("reviews", "businesses"):
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet"), tmp_path / f"{name}.parquet")
    messages = pq.read_table(f"{folder}/review_messages.parquet")
    late = pa.array([i % 3 == 0 for i in range(len(messages))])
    pq.write_table(messages.filter(late), tmp_path / "review_messages-1.parquet")
    part = [tuple(r) for r in jobs.live_store_stats(spark, str(tmp_path)).collect()]
    pq.write_table(messages.filter(pa.compute.invert(late)), tmp_path / "review_messages-2.parquet")
    both = [tuple(r) for r in jobs.live_store_stats(spark, str(tmp_path)).collect()]
    assert_same_rows(both, list(_live(folder)))
    assert part != both


def test_listing_documents_match_python(spark, folder):
    def plain(text):
        return re.sub(r"^u?'(.*)'$", r"\1", text)

    got = {r.business_id: r for r in jobs.listing_search_documents(spark, folder).collect()}
    businesses = _table(folder, "businesses")
    assert len(got) == len(businesses)
    for b in businesses:
        attributes = []
        for name, text in json.loads(b["attributes"] or "{}").items():
            parts = re.findall(r"'(\w+)': (\w+)", text) if text.startswith("{") else None
            attributes += [(name, plain(text))] if parts is None else [(f"{name}.{part}", value) for part, value in parts]
        row = got[b["business_id"]]
        assert row.attributes == sorted(f"{name}={value}" for name, value in attributes if value != "None")
        assert row.categories == sorted({c.strip() for c in (b["categories"] or "").split(",")} - {""})
        hours = [[int(x) for x in re.findall(r"\d+", day)] for day in json.loads(b["hours"]).values()] if b["hours"] else None
        assert row.open_minutes == (None if hours is None else sum((c * 60 + d - a * 60 - e - 1) % 1440 + 1 for a, e, c, d in hours))
        known = None not in (b["latitude"], b["longitude"]) and (b["latitude"], b["longitude"]) != (0, 0)
        assert (row.latitude, row.longitude) == ((b["latitude"], b["longitude"]) if known else (None, None))


LISTING = ("business_id string, name string, city string, state string, categories string, latitude double, longitude double, "
           "stars double, review_count long, attributes string, hours string")


def test_listing_details(spark):
    # Made-up attribute texts and opening hours, valid and not.
    attributes = {"Music": "{'dj': u'yes, loud', 'live': None, 'bar': \"Joe's\"}", "WiFi": "u'free'", "Noise": "None", "Wheelchair": True, "Dogs": None}
    hours = [('{"Monday": "22:0-2:30", "Sunday": "0:0-0:0"}', 270 + 1440), ("{}", 0), ('{"Monday": "9-17"}', None), ('{"Monday": "9:0-24:0"}', None),
             ('{"Someday": "9:0-17:0"}', None), ('{"Monday": null}', None), ("[]", None), ("closed", None), (None, None)]
    rows = [(f"b{i}", "n", "c", "s", None, 95.0 if i else 5.0, 5.0, 4.0, 1, None if i else json.dumps(attributes), text) for i, (text, _) in enumerate(hours)]
    reviews = spark.createDataFrame([("r", "b0", 3.0)], "review_id string, business_id string, stars double")
    got = {r.business_id: r for r in listings.listing_documents(spark.createDataFrame(rows, LISTING), reviews).collect()}
    assert [got[f"b{i}"].open_minutes for i in range(len(hours))] == [minutes for _, minutes in hours]
    assert got["b0"].attributes == ['Music.bar="Joe\'s"', "Music.dj=yes, loud", "Wheelchair=true", "WiFi=free"]
    assert got["b1"].attributes == [] and got["b1"].categories == [] and got["b1"].latitude is None
    assert (got["b0"].actual_review_count, got["b1"].actual_review_count) == (1, None)


def test_listings_are_upserted_with_a_geo_point(spark, tmp_path):
    reviews = spark.createDataFrame([], "review_id string, business_id string, stars double")
    sink = FolderIndex(spark, str(tmp_path))
    for name in ("old", "new"):
        row = ("b", name, "c", "s", "Bars", 5.0, 6.0, 4.0, 1, None, None)
        listings.publish_listings(spark.createDataFrame([row], LISTING), reviews, sink)
    mapping = sink.mapping("listings")["properties"]
    assert mapping["location"] == {"type": "geo_point"} and mapping["attributes"] == {"type": "keyword"}
    documents = [json.loads(r.doc) for r in sink.read("listings").collect()]
    assert [(d["name"], d["location"]) for d in documents] == [("new", {"lat": 5.0, "lon": 6.0})]
