"""A quality classifier for graded texts: ordinal regression with cumulative links.

Every text gets one score, the sum of the weights of its hashed features. Ordered thresholds cut the
line of scores into grades: the probability of a grade above k is the logistic function of the score's
distance from threshold k. All grades share the weights, so few ratings of one grade profit from those
of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import map_batches, mix, small_batches
from reviewlens.llm.word_hashes import CASELESS, Words, split_words

BITS = 18
#: Rated texts that the weights are fitted to, at most.
SAMPLE = 8_000
#: Rated texts that must have a feature before it gets a weight.
LEAST_TEXTS = 8
PASSES, STEP, SHRINK = 150, 0.1, 3e-4


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each threshold a row with the probabilities that the scores' grades lie above it."""
        return logistic(scores[None, :] - self.thresholds[:, None])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _affix(words: Words, length: int, from_end: bool = False) -> np.ndarray:
    """Hashes of the first or last bytes of the words, A-Z in lower case."""
    hashes = np.full(len(words.starts), 2 * length + from_end, np.uint64)
    for k in range(length):
        at = words.ends - 1 - k if from_end else words.starts + k
        inside = (at >= words.starts) & (at < words.ends)
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        hashes[inside] += CASELESS[words.data[at[inside]]]
    return mix(hashes)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature) without repeats, sorted: words, their beginnings and endings, and whether
    a word follows itself."""
    words = split_words(texts, ignore_case=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])) + 1
    kinds = [words.hashes, _affix(words, 4), _affix(words, 5), _affix(words, 2, from_end=True)]
    features = np.concatenate([(k >> np.uint64(64 - BITS)).astype(np.int64) for k in kinds] + [np.zeros(len(again), np.int64)])
    pairs = np.unique((np.concatenate([text] * len(kinds) + [text[again]]) << BITS) + features)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _scores(weights: np.ndarray, text: np.ndarray, features: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and the factors that make texts of different lengths comparable."""
    factors = 15 / np.sqrt(np.maximum(np.bincount(text, minlength=texts), 1))
    return np.bincount(text, weights[features], texts) * factors, factors


def fit(text: np.ndarray, features: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Weights and thresholds by descent on the likelihood of ``grades`` (0, 1, ...), with weights
    that stay near zero set to zero."""
    size, levels = 1 << BITS, int(grades.max(initial=1))
    _, factors = _scores(np.zeros(size), text, features, len(grades))
    common = np.bincount(features, minlength=size)[features] >= LEAST_TEXTS
    text, features = text[common], features[common]
    weights, squares = np.zeros(size), np.full(size, 1e-8)
    thresholds = np.arange(levels, dtype=float) - levels
    each = np.arange(len(grades))
    for _ in range(PASSES if len(grades) else 0):
        scores = np.bincount(text, weights[features], len(grades)) * factors
        up_to = np.vstack([np.zeros(len(grades)), 1 - logistic(scores - thresholds[:, None]), np.ones(len(grades))])
        upper, lower = up_to[grades + 1, each], up_to[grades, each]
        likelihood = np.maximum(upper - lower, 1e-12)
        to_upper, to_lower = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        slope = np.bincount(features, ((to_upper - to_lower) / len(grades) * factors)[text], size)
        squares += slope * slope
        steps = STEP / np.sqrt(squares)
        weights -= steps * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - steps * SHRINK, 0)
        pull = np.array([to_lower[grades == k + 1].sum() - to_upper[grades == k].sum() for k in range(levels)])
        thresholds = np.sort(thresholds - 2 * pull / len(grades))
    return GradeModel(weights.astype(np.float32), thresholds)


def train(documents: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fits the model to at most ``sample`` rated documents, drawn by a hash of their doc_id.

    ``ratings`` has doc_id and grade (0 is worst). Rows with a null in either, and ratings of documents
    that are not there, are left out; of repeated ratings each counts.
    """
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, features = hashed_features(batch["text"])
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["grade"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features, pa.int32()))],
                ["grade", "features"])

    drawn = ratings.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rated = documents.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", F.col("grade").cast("int"))), "doc_id")
    table = map_batches(rated.select("grade", "text"), featured, "grade int, features array<int>").toArrow().combine_chunks()
    grades = table["grade"].to_numpy()
    features = table["features"].combine_chunks()
    text = np.repeat(np.arange(len(grades)), features.value_lengths().to_numpy()) if len(grades) else np.empty(0, np.int64)
    return fit(text, features.flatten().to_numpy(), grades)


def grade_documents(documents: DataFrame, model: GradeModel, least: float = 0.4) -> DataFrame:
    """One row per document: doc_id, expected_grade, top_probability (of the best grade) and kept.

    A document is kept if the best grade has a probability of ``least`` or more. A text without words,
    or a null one, is graded by the thresholds alone. Rows are graded one by one, so repeated rows and rows
    without a doc_id are kept as they are; other columns are ignored.
    """
    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores, _ = _scores(model.weights, *hashed_features(batch["text"]), batch.num_rows)
            above = model.above(scores)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(above.sum(axis=0)), pa.array(above[-1]), pa.array(above[-1] >= least)],
                ["doc_id", "expected_grade", "top_probability", "kept"])

    return map_batches(documents.select("doc_id", "text"), graded,
                       "doc_id long, expected_grade double, top_probability double, kept boolean")
