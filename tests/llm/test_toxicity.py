"""The toxicity model on held-out labels, on single measures and on odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_folder
from odd_texts import odd_documents

from reviewlens.llm import jobs, toxicity
from reviewlens.llm.word_hashes import split_words


def ranked_right(scored):
    """Share of pairs of a toxic and another text that the scores put in the right order; ties count half."""
    toxic, other = (np.array([r.score for r in scored if r.toxic == label]) for label in (1, 0))
    return ((toxic[:, None] > other).mean() + (toxic[:, None] >= other).mean()) / 2


def test_held_out_labels(spark):
    folder = data_folder("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = jobs.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(scored) > 800 and ranked_right(scored) > 0.95
    caught = [r.predicted for r in scored if r.toxic == 1]
    blamed = [r.predicted for r in scored if r.toxic == 0]
    assert np.mean(caught) > 0.8 and np.mean(blamed) < 0.02


def lexicon_of(*words):
    last = [list(toxicity.beginnings(split_words(pa.array([w]))))[min(len(w), 7) - 2][1][0] for w in words]
    return toxicity.Lexicon(np.sort(np.array(last)), np.ones(len(words)))


def test_measures():
    # Made-up words stand for insults.
    lexicon = lexicon_of("glorb", "zonkerish")
    texts = ["You are a glorb", "a GL0RB! (glorb, one two three four five six seven you", "glorbs and zonkerishly", "x", None, "", "glo-rb AAA"]
    rows = [dict(zip(toxicity.MEASURES, r)) for r in toxicity.measure(pa.array(texts), lexicon)]
    words = [4, 11, 3, 1, 1, 1, 2]
    assert [round(r["toxic_words"] * n) for r, n in zip(rows, words)] == [1, 2, 1, 0, 0, 0, 0]
    assert [round(r["near_you"] * n) for r, n in zip(rows, words)] == [1, 0, 0, 0, 0, 0, 0]
    assert [round(r["disguised"] * n) for r, n in zip(rows, words)] == [0, 1, 0, 0, 0, 0, 1]
    assert rows[6]["shouted"] == 0.5 and rows[1]["marks"] == 1 / 11 and not any(rows[4].values())


@pytest.mark.parametrize("labels", [[], [(3, 1), (6, None), (None, 1), (99999, 0), (21, 0), (21, 0)]])
def test_odd_rows_and_few_labels(spark, labels):
    documents = odd_documents(spark)
    model = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = toxicity.score_documents(documents, model).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
