"""The Hilbert curve and the shards cut from it."""

import glob
import itertools
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_folder
from odd_texts import odd_documents
from pyspark.sql import functions as F

from reviewlens.llm import sharding
from reviewlens.llm.common import read_documents


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (3, 3)])
def test_curve_visits_each_cell_once_and_steps_to_a_neighbour(spark, axes, bits):
    cells = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=axes)), [f"c{i}" for i in range(axes)])
    rows = cells.withColumn("at", sharding.hilbert_index([F.col(c) for c in cells.columns], bits)).collect()
    path = [tuple(r)[:-1] for r in sorted(rows, key=lambda r: r.at)]
    assert sorted(r.at for r in rows) == list(range(1 << bits * axes))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


@pytest.mark.parametrize("which", ["made up", "odd", "sf0.01"])
def test_shards_hold_all_rows_evenly(spark, which):
    docs = odd_documents(spark) if which == "made up" else read_documents(spark, data_folder(which))
    rows = sharding.shard_documents(docs).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 8, zlib.crc32(t)) for i, t in texts)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert all(v == list(range(len(v))) for v in slots.values()) and sum(map(len, slots.values())) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_no_rows_give_no_shards(spark):
    assert sharding.shard_documents(odd_documents(spark).limit(0)).count() == 0


def test_written_shards_hold_whole_rows_and_few_sources_each(spark, tmp_path):
    # Made-up documents of 300 sources.
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('a ', int(id % 7) * 20) as text", "if(id % 2 = 0, 'en', 'de') as lang",
        "format_string('site%03d', id * 7 % 300) as source", "id as shard")
    sharding.write_shards(docs, f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(back.drop("hilbert_shard").collect()) == sorted(docs.collect())
    assert {r["count"] for r in back.groupBy("hilbert_shard").count().collect()} == {250}
    slots = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_documents(docs).collect()}
    spans = []
    for shard in range(24):
        files = [pq.ParquetFile(f).read() for f in sorted(glob.glob(f"{tmp_path}/out/hilbert_shard={shard}/*.parquet"))]
        assert [slots[i] for f in files for i in f["doc_id"].to_pylist()] == [(shard, n) for n in range(250)]
        sources = [name for f in files for name in f["source"].to_pylist()]
        spans.append(int(max(sources)[4:]) - int(min(sources)[4:]))
    assert sum(spans) / len(spans) < 100
