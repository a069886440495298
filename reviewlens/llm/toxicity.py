"""Toxicity of texts: boosted trees over a few dense measures, calibrated to probabilities.

What counts as a toxic word is learned from labelled texts, as beginnings of words, so inflected and compound
forms are found and no language needs a list of its own. A text is then measured by how densely it uses such
words, whether it turns to someone while doing so, how it is capitalised and punctuated, and how often words are
disguised. Gradient-boosted trees judge these measures, and an isotonic regression makes their verdict a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import map_batches, mix, small_batches, stored
from reviewlens.llm.word_hashes import Words, split_words

#: Labelled texts that the model is fitted to, at most.
SAMPLE = 12_000
#: Word beginnings in the lexicon, at most, and the toxic texts that each must occur in.
LEXICON, LEAST_TEXTS = 4_000, 3
#: Bytes of the beginnings; the end of a word counts as one, so short words are known as a whole.
SHORTEST, LONGEST = 3, 8
#: Words between a toxic word and a pronoun that still count as near.
NEAR = 5
#: Score from which a text is called toxic.
THRESHOLD = 0.3

#: Second-person words in English, German, French and Spanish.
YOU = """you your yours yourself u ur du dich dir dein deine deinen ihr euch euer
tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros""".split()
#: Characters that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "!": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}

IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
IS_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
IS_MARK = np.array([b in b"!?" for b in range(256)])
#: One number per letter: the same for capitals, small letters and disguises.
LETTERS = mix(np.array([ord(DISGUISES.get(chr(b).lower(), chr(b).lower())) if b < 128 else b for b in range(256)], np.uint64) + np.uint64(1))
MEASURES = ["toxic_words", "toxic_weight", "strongest", "near_you", "you", "capitals", "shouted", "marks", "disguised"]


class Lexicon(NamedTuple):
    """Hashes of word beginnings, sorted, and how strongly each speaks for toxicity."""

    hashes: np.ndarray
    weights: np.ndarray


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float  # of toxic texts, the score of all where there are too few labels for trees


def beginnings(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the words that reach it and the hashes of their beginnings, without a mark before or after the word."""
    data = np.append(words.data, 0)
    long = words.ends - words.starts > SHORTEST
    starts = words.starts + (~IS_LETTER[data[words.starts]] & long)
    ends = words.ends - (~IS_LETTER[data[words.ends - 1]] & long)
    hashes, every = np.zeros(len(starts), np.uint64), np.arange(len(starts))
    for length in range(1, LONGEST + 1):
        at = starts + length - 1
        inside = at <= ends[every]
        starts, at, every, hashes = starts[inside], at[inside], every[inside], hashes[inside]
        values = np.where(at < ends[every], LETTERS[data[at]], np.uint64(1))
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values
        if length >= SHORTEST:
            yield every, mix(hashes + np.uint64(length))


def word_weights(words: Words, lexicon: Lexicon) -> np.ndarray:
    """The weight of each word's strongest beginning in the lexicon, else 0."""
    weights = np.zeros(len(words.starts))
    if not len(lexicon.hashes):
        return weights
    shift = np.uint64(44)
    maybe = np.zeros(1 << 20, bool)  # rules most words out without a search
    maybe[lexicon.hashes >> shift] = True
    for every, hashes in beginnings(words):
        candidates = np.flatnonzero(maybe[hashes >> shift])
        found = np.minimum(np.searchsorted(lexicon.hashes, hashes[candidates]), len(lexicon.hashes) - 1)
        same = lexicon.hashes[found] == hashes[candidates]
        np.maximum.at(weights, every[candidates[same]], lexicon.weights[found[same]])
    return weights


def measure(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row per text with its ``MEASURES``, all 0 without words."""
    words = split_words(texts, ignore_case=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    count = np.maximum(np.diff(words.first), 1)
    weights = word_weights(words, lexicon)
    toxic = np.flatnonzero(weights)
    you = np.isin(words.hashes, split_words(pa.array(YOU), ignore_case=True).hashes)
    said = np.flatnonzero(you)
    following = np.searchsorted(said, toxic)
    near = np.zeros(len(toxic), bool)
    for place in (following - 1, following):
        inside = (place >= 0) & (place < len(said))
        other = said[np.clip(place, 0, max(len(said) - 1, 0))] if len(said) else toxic
        near |= inside & (np.abs(other - toxic) <= NEAR) & (text[other] == text[toxic])

    def inside_words(flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each word."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[words.ends] - sums[words.starts]

    length = words.ends - words.starts
    letter = IS_LETTER[words.data]
    between = np.zeros(len(letter), bool)
    between[1:-1] = ~letter[1:-1] & letter[:-2] & letter[2:]
    capitals = inside_words(IS_CAPITAL[words.data])
    strongest = np.zeros(len(texts))
    np.maximum.at(strongest, text[toxic], weights[toxic])

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, len(texts))

    letters = np.maximum(total(inside_words(letter)), 1)
    return np.column_stack([
        total(weights > 0) / count, total(weights) / np.sqrt(count), strongest, np.bincount(text[toxic], near, len(texts)) / count,
        total(you) / count, total(capitals) / letters, total((capitals == length) & (length > 2)) / count,
        total(inside_words(IS_MARK[words.data])) / count, total(inside_words(between) > 0) / count])


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The beginnings that speak most clearly for toxicity in the texts of ``sample`` (toxic, text)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch["text"], ignore_case=True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            toxic = batch["toxic"].to_numpy() == 1
            for every, hashes in beginnings(words):
                order = np.lexsort((text[every], hashes))
                hashes, of = hashes[order], text[every][order]
                new = np.ones(len(of), bool)  # each text counts once
                new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
                found, start = np.unique(hashes[new], return_index=True)
                sums = np.concatenate([[0], np.cumsum(toxic[of[new]])])
                ends = np.append(start[1:], new.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(sums[ends] - sums[start]), pa.array(ends - start)], ["hash", "toxic", "texts"])

    toxic, texts = sample.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = F.col("toxic") + 0.5, F.col("texts") - F.col("toxic") + 0.5
    # The logarithm of the odds ratio, less its standard error: rare beginnings must not win by chance.
    weight = F.log(bad / ((toxic or 0) + 1)) - F.log(good / (texts - (toxic or 0) + 1)) - F.sqrt(1 / bad + 1 / good)
    counts = map_batches(sample.select("toxic", "text"), counted, "hash long, toxic long, texts long").groupBy("hash").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    rows = (counts.where(F.col("toxic") >= LEAST_TEXTS).select("hash", weight.alias("weight")).where("weight > 1")
            .orderBy(F.desc("weight"), "hash").limit(LEXICON).toArrow())
    hashes = rows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], rows["weight"].to_numpy()[order])


def with_measures(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``texts`` (id, text) as id and the vector ``features``."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = pa.array(measure(batch["text"], lexicon).ravel())
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(ends, values)], ["id", "features"])

    return map_batches(texts.select(F.col("id").cast("long"), "text"), measured, "id long, features array<double>").withColumn(
        "features", array_to_vector("features"))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fits the model to at most ``sample`` labelled documents, drawn by a hash of their doc_id.

    ``labels`` has doc_id and toxic (0 or 1). Rows with a null in either, and labels of documents that are not
    there, are left out; of repeated labels each counts. Half of the texts give the lexicon, the others
    train the trees (three in ten) and the calibration (two), so no part is misled by what another knows by heart.
    """
    drawn = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    share = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10))
    rated = stored(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text", share.alias("share")))
    lexicon = learn_lexicon(rated.where("share < 5"))
    toxic = rated.agg(F.avg("toxic")).first()[0] or 0.0
    measured = {name: stored(with_measures(rated.where(part).select(F.col("toxic").alias("id"), "text"), lexicon)
                             .select(F.col("id").cast("double").alias("label"), "features").coalesce(4))
                for name, part in (("trees", "share between 5 and 7"), ("calibration", "share > 7"))}
    if any(part.select("label").distinct().count() < 2 for part in measured.values()):
        return ToxicityModel(lexicon, None, None, toxic)
    trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.3, seed=1).fit(measured["trees"])
    judged = trees.transform(measured["calibration"]).select("label", vector_to_array("probability")[1].alias("verdict"))
    calibration = IsotonicRegression(featuresCol="verdict", labelCol="label", predictionCol="score").fit(judged)
    return ToxicityModel(lexicon, trees, calibration, toxic)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (the probability that it is toxic) and predicted (1 from ``THRESHOLD`` on).

    A null or empty text has no toxic words and is scored by that. A model with too few labels to learn from
    gives every text their share of toxic ones. Rows are scored one by one, so repeated rows and rows without
    a doc_id stay as they are; other columns are ignored.
    """
    if model.trees is None:
        scored = documents.select("doc_id", F.lit(float(model.share)).alias("score"))
    else:
        measured = with_measures(documents.select(F.col("doc_id").alias("id"), "text"), model.lexicon)
        verdicts = model.trees.transform(measured).select(F.col("id").alias("doc_id"), vector_to_array("probability")[1].alias("verdict"))
        scored = model.calibration.transform(verdicts).select("doc_id", "score")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
