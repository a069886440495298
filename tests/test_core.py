from conftest import assert_same_rows, duckdb_rows

from reviewlens import jobs
from reviewlens.plans import reference_sql


def test_top_selling_matches_sql(spark, folder):
    df = jobs.top_selling(spark, folder)
    assert df.columns == ["business_id", "name", "city", "state", "categories",
                          "recent_review_count", "avg_rating"]
    rows = [tuple(r) for r in df.collect()]
    assert rows, "period must not be empty"
    assert_same_rows(rows, duckdb_rows(reference_sql("top_selling"), folder), ordered=True)
