"""The quality classifier on held-out ratings and on odd rows."""

from conftest import data_folder
from odd_texts import odd_documents
from pyspark.sql import functions as F

from reviewlens.llm import grade_model
from reviewlens.llm.common import read_documents


def test_held_out_ratings(spark):
    folder = data_folder("sf0.1")
    docs = read_documents(spark, folder)
    ratings = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality * (2 - toxic) as grade")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    model = grade_model.train(docs, ratings.where(~held_out))
    graded = grade_model.grade_documents(docs, model).join(ratings.where(held_out), "doc_id")
    by_grade = {r.grade: r for r in graded.groupBy("grade").agg(
        F.avg("expected_grade").alias("expected"), F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert by_grade[0].expected < by_grade[1].expected < by_grade[2].expected
    assert by_grade[2].kept > 0.97 and by_grade[0].kept < 0.1
    assert list(model.thresholds) == sorted(model.thresholds)


def test_odd_rows_and_no_ratings(spark):
    docs = odd_documents(spark)
    ratings = spark.createDataFrame([(3, 1), (6, None), (None, 1), (99999, 2), (21, 0), (21, 0)], "doc_id long, grade int")
    for rated in (ratings, ratings.limit(0)):
        rows = grade_model.grade_documents(docs, grade_model.train(docs, rated)).collect()
        assert len(rows) == docs.count() and all(0 <= r.top_probability <= 1 for r in rows)
