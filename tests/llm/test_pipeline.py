"""The corpus pipeline on odd rows and on a small table."""

from conftest import data_folder
from odd_texts import odd_documents, prose
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm.common import read_documents


def staged(spark, docs, tmp_path):
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, None).write.parquet(f"{tmp_path}/{k}")
        after = spark.read.parquet(f"{tmp_path}/{k}")
        yield name, docs, after
        docs = after


def test_stages_keep_what_they_should(spark, tmp_path):
    passage = prose(90, 60)
    extra = [(1000 + i, f"{prose(100 + i, 200)} {passage} {prose(200 + i, 200)}", "en", "s", i, None, None, None) for i in range(4)]
    near = prose(300, 400)
    extra += [(2000, near, "en", "s", 1, None, None, None), (2001, near[:-8] + " changed", "en", "s", 1, None, None, None)]
    docs = odd_documents(spark).union(spark.createDataFrame(extra, odd_documents(spark).schema))
    docs = docs.withColumns({"copy": F.lit("own"), "my col": F.col("doc_id"), "n-chars": F.array("doc_id")})
    seen = {}
    for name, before, after in staged(spark, docs, tmp_path):
        if name != "packing":
            assert after.columns == docs.columns
            assert after.where("copy != 'own' or not `my col` <=> doc_id or not `n-chars`[0] <=> doc_id").isEmpty()
            seen[name] = sorted((r.doc_id or -1, r.text) for r in after.collect())
    ids = {name: [i for i, _ in rows] for name, rows in seen.items()}
    assert {1000, 1001, 1002, 1003, 2000, 2001} <= set(ids["quality rules"]) and not {0, 3, 12, 45} & set(ids["quality rules"])
    assert len(ids["exact duplicates"]) == len({"".join(t.split()) for _, t in seen["quality rules"]})
    assert 2001 not in ids["near duplicates"] and 2000 in ids["near duplicates"]
    texts = dict(seen["repeated passages"])
    assert [passage in texts[1000 + i] for i in range(4)] == [True, False, False, False]
    assert after.count() == after.select("sequence_id").distinct().count() > 0


def test_small_and_empty_tables(spark, tmp_path):
    folder = data_folder("sf0.001")
    assert corpus_pipeline.run(spark, folder).agg({"length": "sum"}).first()[0] > 10_000
    empty = read_documents(spark, folder).limit(0)
    assert all(after.count() == 0 for _, _, after in staged(spark, empty, tmp_path))
