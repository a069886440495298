"""Splits, text statistics and models, checked against laws and brute-force versions."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators.text import term_frequencies
from reviewlens.plans import models, text_mining


def _reviews(folder):
    rows = {}
    for r in pq.read_table(f"{folder}/reviews.parquet").to_pylist():
        rows[r["review_id"]] = r
    return list(rows.values())


def test_stratified_split_is_exact_and_partition_free(spark, folder):
    got = jobs.stratified_split(spark, folder)
    per_label = {(r.label, r.split): r["count"] for r in got.groupBy("label", "split").count().collect()}
    for label in {k[0] for k in per_label}:
        n = per_label.get((label, "test"), 0) + per_label.get((label, "train"), 0)
        assert per_label.get((label, "test"), 0) == math.floor(0.2 * n + 0.5)
    again = jobs.stratified_split(spark, folder).repartition(3)
    assert got.exceptAll(again).count() == 0


def test_sample_and_random_split_bounds(spark, folder):
    n = len(_reviews(folder))
    kept = jobs.sample_reviews(spark, folder).count()
    assert abs(kept - 0.4 * n) <= 3 * math.sqrt(0.24 * n)
    ids = {r.review_id for r in jobs.sample_reviews(spark, folder).select("review_id").collect()}
    other = {r.review_id for r in jobs.sample_reviews(spark, folder, seed=43).select("review_id").collect()}
    again = {r.review_id for r in jobs.sample_reviews(spark, folder).repartition(5).select("review_id").collect()}
    assert ids == again and ids != other
    split = jobs.random_split(spark, folder)
    test = split.where(F.col("split") == "test").count()
    assert split.count() == n and abs(test - 0.2 * n) <= 3 * math.sqrt(0.16 * n)


def test_dedup_text_keeps_smallest_id(spark, folder):
    best = {}
    for r in _reviews(folder):
        if r["text"] is not None and (r["text"] not in best or r["review_id"] < best[r["text"]]):
            best[r["text"]] = r["review_id"]
    got = {(r.review_id, r.text) for r in jobs.dedup_review_text(spark, folder).collect()}
    assert got == {(i, t) for t, i in best.items()}


def test_corpus_law(spark, folder):
    corpus = jobs.build_training_corpus(spark, folder, write=False)
    assert corpus.select("review").distinct().count() == corpus.count()
    for r in corpus.groupBy("label").agg(F.count_if(F.col("split") == "test").alias("t"),
                                        F.count(F.lit(1)).alias("n")).collect():
        assert abs(r.t - 0.2 * r.n) <= 1



def _stop_words():
    from pyspark.ml.feature import StopWordsRemover
    return set(StopWordsRemover.loadDefaultStopWords("english"))


def _py_tokens(text, stop):
    words = re.split(r"\s", text.lower())
    while words and words[-1] == "":
        words.pop()
    return [w for w in words if w not in stop]


def test_tokens_tfidf_and_vocabulary_match_python(spark, folder):
    stop = _stop_words()
    docs = {r["review_id"]: _py_tokens(r["text"], stop) for r in _reviews(folder) if r["text"] is not None}
    got = {r.review_id: r.tokens for r in jobs.review_tokens(spark, folder).collect()}
    assert got == docs
    n = len(docs)
    dfreq = Counter(t for toks in docs.values() for t in set(toks) if t)
    tfidf = {(r.review_id, r.term): (r.tf, r.idf) for r in jobs.review_term_tfidf(spark, folder).collect()}
    assert len(tfidf) == sum(len({t for t in toks if t}) for toks in docs.values())
    for rid in docs:
        for term, tf in Counter(t for t in docs[rid] if t).items():
            got_tf, got_idf = tfidf[(rid, term)]
            assert got_tf == tf and abs(got_idf - math.log((n + 1) / (dfreq[term] + 1))) < 1e-9
    counts = Counter(t for toks in docs.values() for t in toks if t)
    vocab = sorted(((t, dfreq[t], c) for t, c in counts.items() if dfreq[t] >= 5), key=lambda x: (-x[2], x[0]))
    got_vocab = [(r.term, r.doc_freq, r.term_count) for r in jobs.fit_vocabulary(spark, folder).orderBy("index").collect()]
    assert got_vocab == vocab[:10000]


def test_token_table_matches_python(spark, folder):
    pattern = re.compile(r"[^\W]+|\S")
    one_star = [r for r in _reviews(folder) if r["stars"] == 1 and r["text"] is not None]
    got = {}
    for r in jobs.token_table(spark, folder).collect():
        got.setdefault(r.review_id, []).append((r.token_order, r.token))
    for r in one_star:
        expected = list(enumerate(pattern.findall(r["text"])))
        assert sorted(got.get(r["review_id"], [])) == expected


def test_histogram_covers_all_reviews(spark, folder):
    hist = jobs.token_count_histogram(spark, folder).collect()
    n = len([r for r in _reviews(folder) if r["stars"] == 1 and r["text"] is not None])
    assert len(hist) == 50 and sum(r.review_count for r in hist) == n
    assert [r.bin for r in hist] == list(range(50))


def test_models_meet_quality_floor(spark, folder):
    three = jobs.train_three_class_model(spark, folder).first()
    assert three.test_accuracy >= 0.75 and abs(three.test_rows / (three.train_rows + three.test_rows) - 0.2) <= 0.02
    binary = jobs.train_binary_model(spark, folder).first()
    assert binary.auc >= 0.85
    scored = jobs.score_reviews(spark, folder)
    texts = scored.join(spark.read.parquet(f"{folder}/reviews.parquet").dropDuplicates(["review_id"]), "review_id")
    per_text = texts.groupBy("text").agg(F.count_distinct("prediction").alias("k"))
    assert per_text.where(F.col("k") > 1).count() == 0


def test_lexicon_auc_matches_pairwise_count(spark, folder):
    from reviewlens.functions.review_text import lexicon_sentiment
    got = jobs.lexicon_score_auc(spark, folder).first()
    rows = spark.read.parquet(f"{folder}/reviews.parquet").dropDuplicates(["review_id"]).where(
        "stars IS NOT NULL AND stars != 3").select((F.col("stars") >= 4).alias("pos"), lexicon_sentiment("text").alias("s"))
    pos = [r.s for r in rows.collect() if r.pos]
    neg = sorted(r.s for r in rows.collect() if not r.pos)
    import bisect
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-9


def test_classification_report_consistent_with_confusion(spark, folder):
    cm = {(r.actual, r.predicted): r["count"] for r in jobs.confusion_matrix(spark, folder).collect()}
    assert len(cm) == 9
    report = {r["class"]: r for r in jobs.classification_report(spark, folder).collect()}
    total = sum(cm.values())
    assert report["accuracy"].f1 == sum(cm[(c, c)] for c in range(3)) / total
    for c in range(3):
        pred = sum(cm[(a, c)] for a in range(3))
        assert report[str(c)].precision == (cm[(c, c)] / pred if pred else 0.0)
        assert report[str(c)].support == sum(cm[(c, p)] for p in range(3))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_within_their_row(spark):
    rows = {"a": ["b", "a", "b", "", "é", "b"], "b": [], "c": None, "d": ["x"]}
    found = term_frequencies(spark.createDataFrame(list(rows.items()), "review_id string, tokens array<string>"))
    assert {(r.review_id, r.term): r.tf for r in found.collect()} == {(k, t): n for k, v in rows.items() for t, n in Counter(v or ()).items()}
    assert "Aggregate" not in plan(found)  # no task gathers the terms of all its rows


def test_vocabulary_groups_by_term_alone(spark):
    reviews = spark.createDataFrame([(str(i), "Pie  pie " + "cake " * (i % 2)) for i in range(10)], "review_id string, text string")
    found = text_mining.fit_vocabulary(reviews)
    assert [tuple(r) for r in found.collect()] == [("pie", 10, 20, 0), ("cake", 5, 5, 1)]
    assert not re.search(r"keys=\[review_id#\d+, term", plan(found))


def test_training_reads_reviews_once_and_scoring_moves_no_texts(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    rows = [(str(i), 5.0 if i % 2 else 1.0, "good food" if i % 2 else "bad food") for i in range(100)]
    reviews = spark.createDataFrame(rows + rows[:9], "review_id string, stars double, text string")
    model = str(tmp_path / "model")
    report = models.train_binary_model(reviews.withColumn("text", counted.asNondeterministic()("text")), model).first()
    assert report.train_rows + report.test_rows == 100 and report.auc == 1.0
    assert read.value == len(rows) + 9
    scored = models.score_reviews(PipelineModel.load(model), reviews)
    assert {r.review_id: r.prediction for r in scored.collect()} == {i: "Positive" if s == 5 else "Negative" for i, s, _ in rows}
    assert scored.count() == 100 and "first(text" not in plan(scored)
