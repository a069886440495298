"""Sentiment models with Spark ML, and evaluation of the word-list score.

Training rows are split by a seeded hash of review_id (not ``randomSplit``),
so the split is the same on any partitioning. Fitted pipelines are saved
under the shared folder and reloaded; the reload is checked to predict the
same labels as the fitted model.
"""

from __future__ import annotations

import functools
import operator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.review_text import lexicon_sentiment
from reviewlens.operators.prepare import binary_label, distinct_reviews, three_class_label
from reviewlens.operators.sampling import seeded_split
from reviewlens.session import stored


class ModelCheckError(RuntimeError):
    """Raised when a reloaded model does not reproduce the fitted model's predictions."""


def _text_stages(text: str = "text"):
    return [Tokenizer(inputCol=text, outputCol="words"),
            StopWordsRemover(inputCol="words", outputCol="tokens")]


def exact_auc(scored: DataFrame, score: str, label: str = "label") -> float:
    """Area under the ROC curve, ties counting one half (no score binning).

    Spark's evaluator sorts scores with a distributed range partitioning and
    accumulates per-partition counts, so no task sees all rows.
    """
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                            F.col(label).cast("double").alias(label)))


def _save_and_check(model: PipelineModel, path: str, probe: DataFrame) -> PipelineModel:
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    first = model.transform(probe).select(*probe.columns, F.col("prediction").alias("first_prediction"))
    if not reloaded.transform(first).where(F.col("prediction") != F.col("first_prediction")).isEmpty():
        raise ModelCheckError(f"model reloaded from {path} predicts differently")
    return reloaded


def three_class_rows(reviews: DataFrame) -> DataFrame:
    rows = distinct_reviews(reviews, "stars", "text", where=F.col("stars").isNotNull() & F.col("text").isNotNull())
    return seeded_split(rows.withColumn("label", three_class_label("stars").cast("double")), "review_id")


def binary_rows(reviews: DataFrame) -> DataFrame:
    rows = distinct_reviews(reviews, "stars", "text", where=F.col("stars").isNotNull() & (F.col("stars") != 3)
                            & F.col("text").isNotNull())
    return seeded_split(rows.withColumn("label", binary_label("stars").cast("double")), "review_id")


def train_three_class_model(reviews: DataFrame, model_path: str) -> DataFrame:
    """Hashed TF-IDF features and multinomial logistic regression; held-out accuracy."""
    rows = stored(three_class_rows(reviews))  # read many times while the model is fitted
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    pipeline = Pipeline(stages=[*_text_stages(), HashingTF(inputCol="tokens", outputCol="tf", numFeatures=20000),
                                IDF(inputCol="tf", outputCol="features"),
                                LogisticRegression(maxIter=20, regParam=0.01, family="multinomial")])
    model = _save_and_check(pipeline.fit(train), model_path, test)
    scored = model.transform(test)
    out = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"))
    return _one_row(train, out)


def _one_row(train: DataFrame, test_stats: DataFrame) -> DataFrame:
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return test_stats.select(n_train.alias("train_rows"), *test_stats.columns)


def train_binary_model(reviews: DataFrame, model_path: str) -> DataFrame:
    """Counted-term features and binomial logistic regression; held-out AUC."""
    rows = stored(binary_rows(reviews))  # read many times while the model is fitted
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    pipeline = Pipeline(stages=[*_text_stages(),
                                CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=10000, minDF=5),
                                LogisticRegression(maxIter=10, regParam=0.1, elasticNetParam=0.0)])
    model = _save_and_check(pipeline.fit(train), model_path, test)
    scored = model.transform(test).withColumn("p1", vector_to_array("probability")[1])
    auc = exact_auc(scored, "p1")
    stats = test.agg(F.count(F.lit(1)).alias("test_rows"))
    return _one_row(train, stats).withColumn("auc", F.lit(auc))


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """'Positive' where the binary model predicts class 1, else 'Negative'.

    Copies of a review are dropped after scoring, when a row is an id and a number, so texts stay where they are read.
    """
    scored = model.transform(reviews.select("review_id", "text").where("text is not null")).select("review_id", "prediction")
    return scored.dropDuplicates(["review_id"]).select(
        "review_id", F.when(F.col("prediction") == 1.0, "Positive").otherwise("Negative").alias("prediction"))


def lexicon_score_auc(reviews: DataFrame) -> DataFrame:
    """AUC of the word-list sentiment score for positive (>= 4) against negative (<= 2) reviews."""
    rows = distinct_reviews(reviews, "stars", "text", where=F.col("stars").isNotNull() & (F.col("stars") != 3))
    scored = rows.select(binary_label("stars").alias("label"), lexicon_sentiment("text").alias("score"))
    auc = exact_auc(scored, "score")
    return scored.agg(F.count_if(F.col("label") == 1).alias("positives"),
                      F.count_if(F.col("label") == 0).alias("negatives")).withColumn("auc", F.lit(auc))


def _predicted_class(score: F.Column) -> F.Column:
    return F.when(score > 0.5, 1).when(score < 0.5, 0).otherwise(2)


def confusion_matrix(reviews: DataFrame) -> DataFrame:
    """Counts of actual three-class labels against the word-list prediction, all nine pairs."""
    rows = distinct_reviews(reviews, "stars", "text", where=F.col("stars").isNotNull())
    pairs = rows.select(three_class_label("stars").alias("actual"),
                        _predicted_class(lexicon_sentiment("text")).cast("int").alias("predicted"))
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    grid = reviews.sparkSession.range(9).select((F.col("id") / 3).cast("int").alias("actual"),
                                               (F.col("id") % 3).cast("int").alias("predicted"))
    return (grid.join(F.broadcast(counts), ["actual", "predicted"], "left")
                .select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
                .orderBy("actual", "predicted"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro and weighted means; accuracy.

    The counts become one row first, from which all others follow, so the reviews are scored once.
    """
    classes = (0, 1, 2)
    counts = confusion.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count"))).alias(f"n{a}{p}")
                             for a in classes for p in classes])

    def ratio(part: F.Column, whole: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    def total(cells: list[str]) -> F.Column:
        return functools.reduce(operator.add, map(F.col, cells))

    def row(name: str, precision: F.Column, recall: F.Column, f1: F.Column, support: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("class"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), support.cast("long").alias("support"))

    everything = total([f"n{a}{p}" for a in classes for p in classes])
    measures = []
    for k in classes:
        support = total([f"n{k}{p}" for p in classes])
        precision, recall = ratio(F.col(f"n{k}{k}"), total([f"n{a}{k}" for a in classes])), ratio(F.col(f"n{k}{k}"), support)
        measures.append((precision, recall, ratio(2 * precision * recall, precision + recall), support))
    rows = [row(str(k), *own) for k, own in zip(classes, measures)]
    rows.append(row("macro avg", *[functools.reduce(operator.add, [own[m] for own in measures]) / len(classes) for m in range(3)], everything))
    rows.append(row("weighted avg", *[ratio(functools.reduce(operator.add, [own[m] * own[3] for own in measures]), everything)
                                      for m in range(3)], everything))
    rows.append(row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
                    ratio(total([f"n{k}{k}" for k in classes]), everything), everything))
    return counts.select(F.inline(F.array(*rows)))
