"""Per-review functions: hand-worked edge cases and SQL/DataFrame agreement."""

from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.functions import review_text as R
from reviewlens.functions.sql_functions import register_review_functions


def test_edge_cases(spark):
    # Made-up review rows for the test.
    rows = spark.createDataFrame(
        [(4.5, "2023-12-15 18:30:00", "great, GREAT, slow"), (3.5, "2023-12-16 14:00:00", "whatever"),
         (2.5, "2023-12-16", None), (2.4, None, "soup with rice, rice and cafés"), (None, "soon", "#Café #a #a")],
        "stars double, date string, text string")
    got = rows.select(R.rating_tier("stars"), R.weekend_flag("date"), R.lexicon_sentiment("text"),
                      R.top_keywords("text"), R.hashtags("text")).collect()
    assert [r[0] for r in got] == ["Excellent", "Good", "Average", "Poor", "Unknown"]
    assert [r[1] for r in got] == [False, True, None, None, None]
    assert [r[2] for r in got] == [2 / 3, 0.0, 0.5, 0.5, 0.5]
    assert got[3][3] == "rice, soup" and got[2][3] == ""
    assert got[4][4] == ["café", "a", "a"] and got[2][4] == []


def test_length_score_and_city(spark):
    texts = spark.createDataFrame([("x" * 9,), ("x" * 255,), ("x" * 501,), (None,)], "text string")
    assert [r[0] for r in texts.select(R.length_score("text")).collect()] == [0.0, 0.5, 1.0, 0.0]
    cities = spark.createDataFrame([("Reno ,NV, US",), ("Reno",), (None,)], "city string")
    assert [r[0] for r in cities.select(R.city_state("city")).collect()] == ["Reno, NV", "Reno", "Unknown"]


def test_keywords_rank_by_count_then_first_position(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("zeta beta beta alpha alpha gamma delta omega omega",)], "text string")
    assert df.select(R.top_keywords("text")).first()[0] == "beta, alpha, omega, zeta, gamma"


def test_sql_functions_equal_dataframe_enrichment(spark, folder):
    sql = jobs.sql_review_functions(spark, folder)
    enriched = jobs.enrich_reviews(spark, folder).join(jobs.review_hashtags(spark, folder), "review_id")
    joined = sql.alias("s").join(enriched.alias("e"), "review_id")
    assert joined.count() == enriched.count() == sql.count()
    for c, e in [("rating_category", "rating_category"), ("is_weekend", "is_weekend"),
                 ("sentiment", "sentiment"), ("keywords", "keywords"), ("text_quality", "text_quality"),
                 ("hashtags", "hashtags")]:
        assert joined.where(~F.col(f"s.{c}").eqNullSafe(F.col(f"e.{e}"))).count() == 0, c


def test_registered_names(spark):
    assert {"rating_tier", "weekend_flag", "lexicon_sentiment", "top_keywords", "length_score",
            "hashtags"} <= set(register_review_functions(spark))
