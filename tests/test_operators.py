"""Relational helpers and properties: salting, pivot round trip, approximate distinct counts."""

from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators.prepare import distinct_reviews
from reviewlens.operators.relational import filter_members, review_stats, salted_stats, union_batches
from reviewlens.plans import advanced
from reviewlens.sources import tables as T


def test_salted_equals_plain(spark, folder):
    r = distinct_reviews(T.reviews(spark, folder), "business_id", "stars")
    plain = {x.business_id: (x.n, x.n_rated, x.stars_sum) for x in review_stats(r, ["business_id"]).collect()}
    salted = {x.business_id: (x.n, x.n_rated, x.stars_sum) for x in salted_stats(r, "business_id").collect()}
    assert plain.keys() == salted.keys()
    for k in plain:
        assert plain[k][:2] == salted[k][:2] and abs((plain[k][2] or 0) - (salted[k][2] or 0)) < 1e-6


def test_unpivot_inverts_pivot(spark, folder):
    wide = jobs.category_city_matrix(spark, folder)
    back = {(r.category, r.city): (r.avg_stars, r.review_count) for r in advanced.matrix_long(wide).collect()}
    cells = {(r.category, r.city): (r.avg_stars, r.review_count) for r in jobs.category_city_cells(spark, folder).collect()}
    assert back == cells and len(wide.columns) == 6 and wide.count() == 10


def test_approx_distinct_reviewers_within_bounds(spark, folder):
    exact = (T.reviews(spark, folder).where(F.col("user_id").isNotNull())
             .join(T.businesses(spark, folder).where(F.col("city").isNotNull()), "business_id")
             .groupBy("city").agg(F.count_distinct("user_id").alias("n")))
    approx = {r.city: r.approx_reviewers for r in jobs.distinct_reviewers_approx(spark, folder).collect()}
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        if r.n < 100:
            assert approx[r.city] == r.n
        else:
            assert abs(approx[r.city] - r.n) <= 0.05 * r.n


def test_filter_members_and_union(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "x")], "category string, city string")
    allowed = spark.createDataFrame([("x",)], "c string")
    assert filter_members(df, category=["a", "b"], city=allowed).collect()[0].category == "a"
    both = union_batches([df, df.select("category")])
    assert both.count() == 6 and both.where(F.col("city").isNull()).count() == 3


def test_conform_columns(spark):
    from reviewlens.operators.prepare import conform_columns

    df = spark.createDataFrame([("u1", "2020-01-01 00:00:00")], "user_id string, yelping_since string")
    out = conform_columns(df, [("user_id", "user_id"), ("yelping_since", "since"), ("fans", "fans")], {"fans": "bigint"})
    assert out.columns == ["user_id", "since", "fans"] and out.schema["fans"].dataType.simpleString() == "bigint"
    assert conform_columns(df, [("fans", "fans"), ("user_id", "id")], skip_absent=True).columns == ["id"]
