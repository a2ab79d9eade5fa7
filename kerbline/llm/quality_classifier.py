"""A document quality classifier: an additive logistic model over surface text features.

The features do not depend on specific words, so one model covers all space-delimited languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import find_run_starts, sum_runs
from kerbline.llm.corpus import sample_labelled_docs, apply_text_udf
from kerbline.llm.words import tokenize_whitespace

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM]*[.,]?$",
    "without letters": r"^\PL*$",
    "in capitals": r"\p{Lu}{2}",
    "with digits": r"[0-9]",
    "with a run of symbols": r"[^\pL\pM\pN]{2}",
    "ending a sentence": r"[.!?]$",
}

# Quantiles used as the interior knots of each feature's piecewise linear encoding.
_KNOT_QUANTILES = [0.02, 0.1, 0.5, 0.9, 0.98]


@dataclass(frozen=True)
class QualityClassifier:
    """A model of the log-odds of high quality, piecewise linear in each feature.

    Attributes:
        base_rate: The fraction of high-quality documents in the training examples.
    """

    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        return (
            _encode_piecewise_linear(extract_text_features(texts), self.knots)
            @ self.weights
            + self.intercept
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    penalty: float = 0.1,
) -> QualityClassifier:
    """Train on the documents that have a ``doc_id`` and a ``quality`` flag in ``labels``.

    Null labels are ignored, conflicting labels resolve to positive, and duplicate rows count
    once. With no training examples, the model predicts a probability of 0.5 for every text.

    Args:
        max_examples: The number of labelled rows to sample. Their features are collected to the
            driver.
        penalty: The L2 (ridge) regularisation strength.
    """
    feature_struct = apply_text_udf(
        F.col("text"),
        lambda texts: {"all": extract_text_features(texts).tolist()},
        "all array<double>",
    )
    examples = (
        sample_labelled_docs(docs, labels, "quality", max_examples)
        .select("doc_id", "label", feature_struct["all"].alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    empty_text_features = extract_text_features(pa.array([""]))
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, empty_text_features.shape[1])
    )
    targets = examples["label"].to_numpy().astype(float)
    knots = np.quantile(
        np.vstack((empty_text_features, features)), [0, *_KNOT_QUANTILES, 1], axis=0
    )
    design_matrix = np.column_stack(
        (_encode_piecewise_linear(features, knots), np.ones(len(features)))
    )
    *weights, intercept = _fit_logistic_regression(design_matrix, targets, penalty)
    base_rate = (targets.sum() + 1) / (len(targets) + 2)
    return QualityClassifier(
        knots, np.array(weights), float(intercept), float(base_rate)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: length, repetition, and word and line statistics."""
    words = tokenize_whitespace(texts)
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    doc_word_keys = doc_indices << 32 | words.codes
    sorted_keys = np.sort(doc_word_keys)
    vocabulary = words.distinct.view(pa.large_string())
    pattern_masks = [
        np.asarray(pc.match_substring_regex(vocabulary, pattern))
        for pattern in WORD_PATTERNS.values()
    ]
    totals = [
        np.bincount(
            sorted_keys[find_run_starts(sorted_keys)] >> 32, minlength=len(texts)
        ),
        words.counts
        - np.bincount(
            doc_indices[find_run_starts(doc_word_keys)], minlength=len(texts)
        ),
        sum_runs(words.ends - words.begins, words.bounds),
        pc.count_substring(texts, "\n").to_numpy(),
        *(
            sum_runs(mask[words.codes], words.bounds, np.int64)
            for mask in pattern_masks
        ),
    ]
    per_word_rates = np.column_stack(totals) / np.maximum(words.counts, 1)[:, None]
    return np.log1p(np.column_stack((words.counts, per_word_rates)))


def _encode_piecewise_linear(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
    widths = np.maximum(np.diff(knots, axis=0), 1e-3)
    ramps = np.clip((features[:, None, :] - knots[:-1]) / widths, 0, 1)
    return ramps.reshape(len(features), widths.size)


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised weights using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (probabilities - labels) + penalty * weights
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
