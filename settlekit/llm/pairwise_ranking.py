"""Document quality from preference pairs: a Bradley-Terry model over text features.

Documents labelled 1 are preferred to documents labelled 0. The probability
that one document is preferred to another is the logistic function of the
difference of their scores, and a score is a weighted sum of text features, so
the weights come from logistic loss on feature differences. The threshold is a
quantile of the sample's scores: the share of documents labelled 0.

Fitting uses at most ``SAMPLE_ROWS`` labelled documents, those whose hashed
ids are smallest, and ``PAIRS`` pairs of them. Scoring covers every row in one
pass without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.text_statistics import free_names, with_statistics

SAMPLE_ROWS = 20_000
PAIRS = 100_000
PENALTY = 1e-3
#: Score of a document that lies on the threshold.
CUT = 0.3
#: The threshold lies midway between the quantiles this far on either side of the rejected share.
MARGIN = 0.01


@dataclass(frozen=True)
class RankingModel:
    """Weights per feature and the weighted sum at the threshold."""

    weights: list[float]
    threshold: float


def text_features(counts: Column) -> list[Column]:
    """Features of a text's form; shares go through the angular transform, which spreads small values."""
    words = F.greatest(counts["n_words"], F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    lines = F.greatest(counts["n_lines"], F.lit(1))
    angle = lambda part, whole: F.asin(F.sqrt(F.least(part / whole, F.lit(1.0))))
    return [
        F.log(chars / words),
        F.log(words.cast("double")),
        angle(counts["n_symbols"], chars),
        angle(counts["n_repeat_words"], words),
        angle(counts["n_dup_lines"], lines),
        angle(counts["n_upper"], chars),
        angle(counts["n_digits"], chars),
        angle(counts["n_marks"], chars),
        angle(counts["n_distinct_words"], words),
    ]


def _logistic(differences: np.ndarray, penalty: float, steps: int = 30) -> np.ndarray:
    """Weights that minimise the mean logistic loss of positive differences, by Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ (p - 1) / len(p) + penalty * weights
        curve = (differences * (p * (1 - p))[:, None]).T @ differences / len(p) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def rank_pairs(features: np.ndarray, labels: np.ndarray) -> RankingModel | None:
    """Fit the model on a sample; None if it lacks one of the two labels."""
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return None
    draw = np.random.default_rng(5)
    spread = np.maximum(features.std(axis=0), 1e-6)
    pairs = (features[draw.choice(good, PAIRS)] - features[draw.choice(bad, PAIRS)]) / spread
    weights = _logistic(pairs, PENALTY) / spread
    scores = features @ weights
    rejected = len(bad) / len(labels)
    around = np.quantile(scores, np.clip([rejected - MARGIN, rejected + MARGIN], 0, 1))
    return RankingModel(weights.tolist(), float(around.mean()))


def fit(docs: DataFrame, labels: DataFrame) -> RankingModel | None:
    """Learn from ``labels`` (``doc_id``, ``quality``) and the texts of ``docs``.

    Null or unknown labels and labels without a document are left out.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(SAMPLE_ROWS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = (
        with_statistics(texts, ["doc_id", "quality"])
        .dropDuplicates(["doc_id"])
        .select("doc_id", "quality", F.array(*text_features(F.col("text_counts"))).alias("features"))
        .toPandas()
        .sort_values("doc_id")
    )
    if not len(rows):
        return None
    return rank_pairs(np.stack(rows["features"].to_numpy()), rows["quality"].to_numpy())


def quality_score(counts: Column, model: RankingModel | None) -> Column:
    """Score from 0 to 1, ``CUT`` at the threshold; without a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)
    total = F.lit(math.log(CUT / (1 - CUT)) - model.threshold)
    for weight, feature in zip(model.weights, text_features(counts), strict=True):
        total = total + F.lit(weight) * feature
    return 1 / (1 + F.exp(-total))


def score_documents(docs: DataFrame, model: RankingModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null and empty texts are scored as texts without words."""
    return with_statistics(docs, ["doc_id"]).select("doc_id", quality_score(F.col("text_counts"), model).alias("score"))


def keep_good_documents(docs: DataFrame, model: RankingModel | None) -> DataFrame:
    """The rows of ``docs`` that score ``CUT`` or more, with their own columns, whatever their names."""
    (counts,) = free_names(docs.columns, "text_counts")
    scored = with_statistics(docs, docs.columns, counts)
    return scored.where(quality_score(F.col(counts), model) >= CUT).select(*docs.columns)
