"""Rivals nearby and also-reviewed businesses on small tables with hard cases."""

import itertools
import random
import re
from collections import defaultdict

from conftest import assert_same_rows

from reviewlens.plans import related

PLACES = "business_id string, latitude double, longitude double, stars double, is_open int, categories string"


def test_rivals_across_the_date_line_and_at_a_pole(spark):
    rows = [("west", 10.0, 179.99, 3.0, 1, "Bars"), ("east", 10.0, -179.99, 4.0, 1, "Food, Bars,"), ("far", 10.0, 179.9, 5.0, 1, "Bars"),
            ("pole_a", 89.99, 0.0, None, 1, "Bars"), ("pole_b", 89.99, 180.0, 2.0, 1, "Bars"), ("other", 10.0, 180.0, 2.0, 1, "Food "),
            ("twin", 10.0, 180.0, None, 1, "food"), ("closed", 10.0, 180.0, 5.0, 0, "Bars"), ("nowhere", 0.0, 0.0, 5.0, 1, "Bars"),
            ("outside", 91.0, 0.0, 5.0, 1, "Bars"), ("unknown", None, 0.0, 5.0, 1, "Bars"), ("plain", 10.0, 180.0, 5.0, 1, " ,")]
    got = {r.business_id: (r.rivals, r.nearest_id, r.rivals_avg_stars, r.better_rated)
           for r in related.nearby_rivals(spark.createDataFrame(rows, PLACES)).collect()}
    assert got == {"west": (1, "east", 4.0, 1), "east": (2, "other", 2.5, 0), "far": (0, None, None, 0), "pole_a": (1, "pole_b", 2.0, 0),
                   "pole_b": (1, "pole_a", None, 0), "other": (1, "east", 4.0, 1), "twin": (0, None, None, 0)}
    assert related.nearby_rivals(spark.createDataFrame([], PLACES)).count() == 0


def test_crowded_places_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK", 7)
    rows = [(f"b{i:02d}", 40.0, 5.0 + i / 1e5, 1.0 + i % 5, 1, "Bars") for i in range(50)]
    got = related.nearby_rivals(spark.createDataFrame(rows, PLACES)).collect()
    assert len(got) == 50 and all(r.rivals == 49 for r in got)
    assert {r.business_id: r.better_rated for r in got}["b00"] == 40


def test_rivals_are_summed_up_without_sorting_them(spark):
    rows = [(f"b{i}", 40.0, 5.0 + abs(i - 3) / 1e3, 3.0, 1, "Bars") for i in range(7)]
    found = related.nearby_rivals(spark.createDataFrame(rows, PLACES))
    assert {r.business_id: r.nearest_id for r in found.collect()} == {"b0": "b6", "b1": "b5", "b2": "b4", "b3": "b2", "b4": "b2", "b5": "b1", "b6": "b0"}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def also_reviewed(visits, top_n):
    people = defaultdict(set)
    for user, business in visits:
        people[business].add(user)
    partners = defaultdict(list)
    for a, b in itertools.permutations(people, 2):
        if (shared := len(people[a] & people[b])) >= 2:
            partners[a].append((-shared / len(people[a] | people[b]), -shared, b))
    return [(a, b, -n, -s, k) for a, rows in partners.items() for k, (s, n, b) in enumerate(sorted(rows)[:top_n], 1)]


def test_also_reviewed_with_reviewers_of_almost_everything(spark):
    for seed in range(3):
        draw = random.Random(seed)
        # Twelve people who review most businesses, more than are counted apart, and many who review two or three.
        visits = [(f"busy{u}", f"b{b:02d}") for u in range(12) for b in range(60) if draw.random() < (0.9 if u < 4 else 0.2)]
        visits += [(f"u{u}", f"b{b:02d}") for u in range(40) for b in draw.sample(range(60), 2 + u % 2)]
        reviews = spark.createDataFrame(visits + visits[:50] + [(None, "b01"), ("u1", "gone")], "user_id string, business_id string")
        businesses = spark.createDataFrame([(f"b{b:02d}",) for b in range(61)], "business_id string")
        got = [tuple(r) for r in related.also_reviewed(reviews, businesses, 3).collect()]
        assert_same_rows(got, also_reviewed(visits, 3))


def test_also_reviewed_without_reviews(spark):
    reviews = spark.createDataFrame([], "user_id string, business_id string")
    assert related.also_reviewed(reviews, spark.createDataFrame([("a",)], "business_id string")).count() == 0


def test_pairs_of_businesses_hold_only_numbers(spark, monkeypatch):
    ranked, first_rows = [], related.first_rows
    monkeypatch.setattr(related, "first_rows", lambda rows, *rest: ranked.append(rows) or first_rows(rows, *rest))
    visits = [(f"u{u}", f"b{b}") for u in range(12) for b in range(3)]
    got = related.also_reviewed(spark.createDataFrame(visits, "user_id string, business_id string"),
                                spark.createDataFrame([("b0",), ("b1",), ("b2",)], "business_id string"))
    assert_same_rows([tuple(r) for r in got.collect()], also_reviewed(visits, 10))
    assert "string" not in dict(ranked[-1].dtypes).values()


def test_pairs_of_businesses_are_counted_where_they_are_made(spark, monkeypatch):
    monkeypatch.setattr(related, "VISITS", 100)
    ranked, first_rows = [], related.first_rows
    monkeypatch.setattr(related, "first_rows", lambda rows, *rest: ranked.append(rows) or first_rows(rows, *rest))
    visits = [(f"u{u}", f"b{b}") for u in range(12) for b in range(40)]
    got = related.also_reviewed(spark.createDataFrame(visits, "user_id string, business_id string"),
                                spark.createDataFrame([(f"b{b}",) for b in range(40)], "business_id string"), 2)
    assert_same_rows([tuple(r) for r in got.collect()], also_reviewed(visits, 2))
    last_shuffle = re.search(r"hashpartitioning\((.*?), \d+\)", ranked[-1]._jdf.queryExecution().executedPlan().toString())[1]
    assert re.fullmatch(r"parts#\d+L?", last_shuffle)


def test_few_reviews_are_dealt_into_few_parts(spark, monkeypatch):
    ranked, first_rows = [], related.first_rows
    monkeypatch.setattr(related, "first_rows", lambda rows, *rest: ranked.append(rows) or first_rows(rows, *rest))
    visits = [(f"u{u}", f"b{b}") for u in range(12) for b in range(40) if (u * b) % 7 != 3]
    reviews = spark.createDataFrame(visits, "user_id string, business_id string")
    businesses = spark.createDataFrame([(f"b{b}",) for b in range(40)], "business_id string")
    for per_task, parts in ((10_000, 3), (20, 14)):
        monkeypatch.setattr(related, "VISITS", per_task)
        got = related.also_reviewed(reviews, businesses, 2)
        plan = ranked[-1]._jdf.queryExecution().optimizedPlan().toString()
        assert {int(n) for n in re.findall(r"pmod\(xxhash64\(.*?\), (\d+)", plan)} == {parts}
        assert_same_rows([tuple(r) for r in got.collect()], also_reviewed(visits, 2))
