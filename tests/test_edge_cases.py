"""Hand-worked edge cases on small made-up tables, and plan properties."""

import datetime as dt
import re

from pyspark.sql import functions as F

import reviewlens.jobs as jobs
from reviewlens import schemas
from reviewlens.functions.columns import category_items, rounded, week_start
from reviewlens.plans import advanced, core


def _reviews(spark, rows):
    # Made-up reviews: (review_id, user_id, business_id, stars, useful, date).
    full = [(r[0], r[1], r[2], r[3], r[4], 0, 0, "text", r[5]) for r in rows]
    return spark.createDataFrame(full, schemas.REVIEW)


def _businesses(spark, ids):
    rows = [(b, f"name {b}", None, "City", "ST", None, None, None, 4.0, 10, 1, None, "A, B", None) for b in ids]
    return spark.createDataFrame(rows, schemas.BUSINESS)


def test_most_positive_example(spark):
    r = _reviews(spark, [("r1", "u", "b1", 5.0, 1, "2024-01-01 10:00:00"), ("r2", "u", "b1", 4.0, 2, "2024-01-01 10:00:00"),
                         ("r3", "u", "b1", 1.0, 9, "2024-01-01 10:00:00"), ("r3", "u", "b1", 1.0, 9, "2024-01-01 10:00:00")])
    row = core.most_positive(_businesses(spark, ["b1"]), r).first()
    assert (row.positive_review_count, row.total_review_count, row.positive_ratio,
            row.avg_positive_rating, row.total_useful_votes) == (2, 3, 0.667, 4.5, 3)


def test_orphans(spark):
    r = _reviews(spark, [("r1", "u", "b1", 5.0, 1, "2024-01-01 10:00:00"), ("r2", "u", "zz", 4.0, 2, "2024-01-01 10:00:00")])
    b = _businesses(spark, ["b1", "b2"])
    assert [x.business_id for x in core.store_stats(b, r).collect()] == ["b1"]
    rows = {x.business_id: x.actual_review_count for x in core.store_stats_all_businesses(b, r).collect()}
    assert rows == {"b1": 1, "b2": None}


def test_engagement_example(spark):
    days = ["2024-12-01", "2024-12-01", "2024-12-02", "2024-12-09"]
    r = _reviews(spark, [(f"r{i}", "u1", "b1", 4.0, 0, f"{d} 10:0{i}:00") for i, d in enumerate(days)])
    row = advanced.user_engagement(r).first()
    assert abs(row.avg_days_between_reviews - 8 / 3) < 1e-12 and row.consecutive_review_days == 2
    assert abs(row.peak_frequency - 2.625) < 1e-12 and row.engagement_level == "Casual User"
    cadence = {x.review_id: (x.days_since_previous, x.review_number, x.is_consecutive)
               for x in advanced.review_cadence(r).collect()}
    assert cadence == {"r0": (None, 1, False), "r1": (0, 2, True), "r2": (1, 3, True), "r3": (7, 4, False)}


def test_cadence_last_five_crosses_days(spark):
    rows = [(f"r{i}", "u1", "b1", float(1 + i % 5), 0, f"2024-12-0{1 + i // 2} 10:0{i % 2}:00") for i in range(7)]
    r = _reviews(spark, rows)
    got = {x.review_id: x.avg_rating_last_5 for x in advanced.review_cadence(r).collect()}
    stars = [1 + i % 5 for i in range(7)]
    for i in range(7):
        window = stars[max(0, i - 4):i + 1]
        assert abs(got[f"r{i}"] - sum(window) / len(window)) < 1e-12


def test_weekly_growth_skips_empty_weeks(spark):
    r = _reviews(spark, [("a1", "u", "b1", 4.0, 0, "2024-01-04 10:00:00"), ("a2", "u", "b1", 4.0, 0, "2024-01-05 10:00:00"),
                         ("a3", "u", "b1", 4.0, 0, "2024-01-18 10:00:00"), ("a4", "u", "b1", 4.0, 0, "2024-01-19 10:00:00"),
                         ("a5", "u", "b1", 4.0, 0, "2024-01-20 10:00:00")])
    rows = advanced.business_weekly_series(r).orderBy("week_start").collect()
    assert [(x.weekly_count, x.growth_rate) for x in rows] == [(2, 0.0), (3, 0.5)]


def test_week_starts_thursday_and_categories_and_rounding(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "a , b,", 201.0)], "d date, c string, n double")
    row = df.select(week_start("d").alias("w"), category_items("c").alias("items"),
                    rounded(F.col("n") / 200, 2).alias("r")).first()
    assert row.w == dt.date(2023, 12, 28) and row.items == ["a", "b"] and row.r == 1.01


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_prune_columns_and_stay_in_the_jvm(spark, folder):
    plan = _plan(jobs.top_selling(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,2024-10-02 00:00:00\)", plan)
    assert "text:string" not in plan
    for name in ("top_selling", "trending_businesses", "enrich_reviews", "review_cadence", "user_engagement",
                 "review_term_tfidf", "token_table", "valence_sentiment", "stratified_split"):
        assert not re.search(r"Python|ArrowEval", _plan(getattr(jobs, name)(spark, folder))), name


def test_valence_rules_on_a_made_up_lexicon(spark):
    from reviewlens.plans.text_mining import valence_sentiment

    # Made-up lexicon and reviews for the test.
    lex = spark.createDataFrame([("good", 1.9, 0.5, "word"), ("bad", -2.5, 0.5, "word"), ("very", 0.29, 0.0, "booster"),
                                 ("not", -0.74, 0.0, "negation")], "token string, valence double, spread double, kind string")
    rev = spark.createDataFrame([("r1", 5.0, "good"), ("r2", 1.0, "not good at all"), ("r3", 5.0, "very good"),
                                 ("r4", 3.0, "nothing here"), ("r5", 2.0, "good but bad"), ("r6", 5.0, "good!!")],
                                "review_id string, stars double, text string")
    got = {r.review_id: (round(r.compound, 4), r.sentiment) for r in valence_sentiment(rev, lex).collect()}
    assert got["r1"] == (0.4404, "neutral") and got["r2"] == (-0.3412, "negative")
    assert got["r3"][0] == round(2.19 / (2.19 ** 2 + 15) ** 0.5, 4) and got["r4"] == (0.0, "neutral")
    s5, s6 = 1.9 * 0.5 - 2.5 * 1.5, 1.9 + 2 * 0.292
    assert got["r5"] == (round(s5 / (s5 ** 2 + 15) ** 0.5, 4), "negative")
    assert got["r6"][0] == round(s6 / (s6 ** 2 + 15) ** 0.5, 4)
