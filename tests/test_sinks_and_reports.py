"""Sinks and whole jobs: round trips, idempotent exports, request lines, report counts."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.plans import core, quality
from reviewlens.sinks import files, search
from reviewlens.sources import export_csv
from reviewlens.sources import tables as T


def test_conformed_export_round_trips_through_csv(spark, folder):
    back = jobs.clean_and_conform_export(spark, folder)
    direct = export_csv.conform_export(T.read_table(spark, folder, "review_export"))
    assert back.columns == direct.columns
    key = "review_id"
    a = sorted((tuple(r) for r in back.collect()), key=repr)
    b = sorted((tuple(r) for r in direct.collect()), key=repr)
    assert a == b and any("\n" in (r[6] or "") for r in a) and any('"' in (r[6] or "") for r in a), key


def test_export_twice_gives_same_documents(spark, folder):
    first = {(r["index"], r.doc_id) for r in jobs.export_search_documents(spark, folder).collect()}
    second = jobs.export_search_documents(spark, folder).collect()
    assert {(r["index"], r.doc_id) for r in second} == first and len(second) == len(first)
    monthly = [json.loads(r.doc) for r in second if r["index"] == "reviews_monthly"]
    doc = monthly[0]
    assert doc["date_string"] == f"{doc['year']:04d}-{doc['month']:02d}"
    assert {r.doc_id for r in second if r["index"] == "reviews_monthly"} >= {f"{d['year']}-{d['month']}" for d in monthly}


def test_bulk_lines_are_single_json_lines(spark, folder):
    rows = jobs.bulk_index_lines(spark, folder).collect()
    assert rows and len({r.doc_id for r in rows}) == len(rows)
    for r in rows:
        assert "\n" not in r.action_line and "\n" not in r.source_line
        action = json.loads(r.action_line)
        assert action == {"index": {"_index": "store_stats", "_id": r.doc_id}}
        assert json.loads(r.source_line)["business_id"] == r.doc_id


def test_send_bulk_chunks_and_raises_on_rejection(spark, tmp_path):
    docs = spark.range(25).select(F.lit("ix").alias("index"), F.col("id").cast("string").alias("doc_id"),
                                  F.to_json(F.struct("id")).alias("doc")).repartition(3)

    class Counting:
        def send(self, index, payload):
            assert index == "ix" and 0 < payload.count("\n") <= 8
            return {"errors": False, "items": []}

    class Rejecting:
        def send(self, index, payload):
            return {"errors": True, "items": [{"index": {"status": 400}}]}

    assert search.ClusterIndex(Counting, chunk_docs=4).send(search.bulk_lines(docs)) == {"ix": 25}
    with pytest.raises(Exception, match="rejected"):
        search.send_bulk(search.bulk_lines(docs), Rejecting, chunk_docs=10)


def test_folder_index_on_a_file_system_of_spark(spark, tmp_path):
    """A URL that only Spark's writers understand; an export replaces itself, an overwrite what was there."""
    docs = spark.createDataFrame([("ix", "1", '{"a":1}'), ("ix", "2", '{"a":2}')], "index string, doc_id string, doc string")
    sink = search.FolderIndex(spark, f"file://{tmp_path}/index")
    sink.create("ix", search.mapping_for(docs.schema))
    for _ in range(2):
        assert sink.send(search.bulk_lines(docs), "0001") == {"ix": 2}
    newer = spark.createDataFrame([("ix", "2", '{"a":3}')], docs.schema)
    sink.send(search.bulk_lines(newer), "0002")
    assert {(r.doc_id, r.doc) for r in sink.read("ix").collect()} == {("1", '{"a":1}'), ("2", '{"a":3}')}
    sink.create("ix", {"mappings": sink.mapping("ix")}, overwrite=True)
    sink.send(search.bulk_lines(newer))
    assert [r.doc_id for r in sink.read("ix").collect()] == ["2"] and sink.mapping("ix")["properties"]["doc_id"] == {"type": "keyword"}


@pytest.mark.parametrize("code, body, raised", [(400, b"resource_already_exists_exception", False), (400, b"mapper_parsing", True), (500, b"", True)])
def test_only_an_existing_index_is_no_error(monkeypatch, code, body, raised):
    import io
    import urllib.error

    transport = search.HttpBulkTransport("http://search.invalid")

    def refuse(*_):
        raise urllib.error.HTTPError("u", code, "refused", {}, io.BytesIO(body))

    monkeypatch.setattr(transport, "_request", refuse)
    if raised:
        with pytest.raises(urllib.error.HTTPError):
            transport.create_index("ix", {})
    else:
        transport.create_index("ix", {})


def test_exported_mapping_describes_the_result(spark, folder):
    from reviewlens.session import dataset_tag, work_path

    jobs.export_search_documents(spark, folder)
    sink = search.FolderIndex(spark, work_path(spark, "search_index", dataset_tag(folder)))
    selling, monthly = (sink.mapping(f"reviews_{name}")["properties"] for name in ("top_selling", "monthly"))
    assert selling["business_id"] == {"type": "keyword"} and selling["avg_rating"] == {"type": "double"}
    assert monthly["year"] == {"type": "long"} and monthly["date_string"] == {"type": "keyword"}


def test_refresh_leaves_exactly_the_new_export(spark, folder):
    rows = jobs.refresh_search_index(spark, folder).collect()
    selling = {r.doc_id: (r.change, r.doc) for r in rows if r["index"] == "reviews_top_selling"}
    reviews, businesses = T.reviews(spark, folder), T.businesses(spark, folder)
    old, new = ({r.business_id for r in core.top_selling(reviews.where(F.col("date") < day + " 24"), businesses, day).collect()}
                for day in ("2024-09-30", "2024-12-31"))
    assert set(selling) == old | new and {i for i, (change, _) in selling.items() if change == "removed"} == old - new
    assert all((doc is None) == (change == "removed") for change, doc in selling.values())
    assert {r.change for r in rows} >= {"added", "removed", "changed", "unchanged"}


def test_unknown_format_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        files.write_result(spark.range(1), str(tmp_path / "x"), "xml")


def test_mapping_types(spark, folder):
    m = search.mapping_for(jobs.store_stats_all_businesses(spark, folder).schema)["mappings"]["properties"]
    assert m["business_id"]["type"] == "keyword" and m["stars"]["type"] == "double"
    assert m["location"]["type"] == "geo_point"


def test_batch_report_counts(spark, folder):
    report = {r.name: (r.kind, r.row_count) for r in jobs.batch_report(spark, folder).collect()}
    assert report["reviews"] == ("input", spark.read.parquet(f"{folder}/reviews.parquet").count())
    assert report["top_selling"] == ("result", jobs.top_selling(spark, folder).count())
    assert len(report) == 13


def test_api_documents_routed_to_daily_indexes(spark, folder, tmp_path):
    from reviewlens.sources import api

    docs = jobs.ingest_api_payloads(spark, folder)
    root = str(tmp_path)
    sink = search.FolderIndex(spark, root)
    sent = api.route_to_daily_indexes(docs, sink)
    assert sent == {r.index_name: r["count"] for r in docs.groupBy("index_name").count().collect()}
    assert all(sink.read(name).count() == count for name, count in sent.items())


def test_retrain_only_when_new_data(spark, folder):
    jobs.train_binary_model_if_new_data(spark, folder)
    assert jobs.train_binary_model_if_new_data(spark, folder) is None


def test_json_tables_require_business_and_review(spark, tmp_path):
    from reviewlens.sources.json_lines import load_json_tables

    with pytest.raises(FileNotFoundError):
        load_json_tables(spark, str(tmp_path / "business.json"), str(tmp_path / "review.json"))
    # Made-up JSON lines for the test.
    (tmp_path / "business.json").write_text('{"business_id": "b1", "stars": 4.5}\n')
    (tmp_path / "review.json").write_text('{"review_id": "r1", "business_id": "b1", "stars": 5.0}\n')
    tables = load_json_tables(spark, str(tmp_path / "business.json"), str(tmp_path / "review.json"),
                              str(tmp_path / "user.json"))
    assert tables["reviewers"] is None and tables["reviews"].first().stars == 5.0


def test_command_line_writes_a_job_result(spark, folder, tmp_path):
    from reviewlens.__main__ import jobs_by_name, main

    names = set(jobs_by_name())
    assert {"top_selling", "stream_top_selling", "batch_report", "batch_report_from_json"} <= names
    assert not {"archive_path", "binary_model", "messages_path"} & names
    out = str(tmp_path / "selling")
    assert main(["top_selling", folder, "as_of=2023-06-30", "top_n=3", "--out", out]) == 0
    assert spark.read.parquet(out).collect() == jobs.top_selling(spark, folder, as_of="2023-06-30", top_n=3).collect()
    with pytest.raises(SystemExit):
        main(["top_selling", folder, "no_such=1"])


def test_batch_report_from_json_with_parameters(spark, tmp_path):
    # Made-up JSON lines for the test.
    (tmp_path / "business.json").write_text("".join(f'{{"business_id": "b{i}", "stars": 4.5, "categories": "A, B"}}\n' for i in range(4)))
    (tmp_path / "review.json").write_text('{"review_id": "r1", "business_id": "b1", "stars": 5.0}\n')
    counts = jobs.batch_report_from_json(spark, str(tmp_path), formats=("csv",), parameters={"diverse_stores": {"top_n": 2}}, buckets=2)
    assert {r.name: r.row_count for r in counts.collect()}.items() >= {"businesses": 4, "reviews": 1, "diverse_stores": 2}.items()
    (tmp_path / "review.json").write_text('{"business_id": "b1", "stars": 5.0}\n')
    with pytest.raises(quality.ValidationError):
        jobs.batch_report_from_json(spark, str(tmp_path))


def test_json_lines_report_matches_the_analyses(spark, folder):
    rows = jobs.json_lines_report(spark, folder).collect()
    lines = {}
    for r in sorted(jobs.tolerant_json_scan(spark, folder).collect(), key=lambda r: (r.file_name, r.line_number)):
        if r.review_id and r.business_id:
            lines.setdefault(r.review_id, r)
    known = {r.business_id for r in T.businesses(spark, folder).collect()}
    per_business = Counter(r.business_id for r in lines.values() if r.business_id in known)
    assert {r.item: r.amount for r in rows if r.analysis == "store_stats"} == per_business
    assert {r.analysis for r in rows} >= {"top_selling", "diverse_stores", "most_positive", "monthly_activity", "top_categories"}


def test_dashboard_panels_match_plain_counts(spark, folder):
    businesses = {r.business_id: r for r in T.businesses(spark, folder).collect()}
    reviews = {r.review_id: r for r in T.reviews(spark, folder).select("review_id", "business_id", "stars").collect()}
    cells, groups = defaultdict(list), Counter()
    for r in reviews.values():
        business = businesses.get(r.business_id)
        for category in {c.strip() for c in (business.categories or "").split(",")} - {""} if business else ():
            groups[category] += 1
            if business.city is not None:
                cells[category, business.city].append(r.stars)
    kept = sorted(groups, key=lambda g: (-groups[g], g))[:10]
    expected = {(g, s) for g in kept for s in sorted((s for c, s in cells if c == g), key=lambda s: (-len(cells[g, s]), s))[:10]}
    got = {(r.group_value, r.split_value): r for r in jobs.dashboard_panels(spark, folder).where("panel = 'heatmap'").collect()}
    assert set(got) == expected
    for key, r in got.items():
        stars = [s for s in cells[key] if s is not None]
        assert (r.group_count, r.review_count) == (groups[key[0]], len(cells[key])) and r.avg_stars == pytest.approx(sum(stars) / len(stars))
