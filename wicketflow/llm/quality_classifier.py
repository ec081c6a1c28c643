"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

All grades share one weight per hashed feature, which gives each text a single latent score. Ordered
thresholds map that score to grades:
``P(grade >= k) = sigmoid(weights . features - threshold_k)``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wicketflow.llm.arrays import (
    GOLDEN_RATIO,
    flatten_words,
    hash_strings,
    mix64,
    segment_ids,
    segment_sums,
    sigmoid,
    slice_batches_by_bytes,
)
from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import sanitise_text
from wicketflow.llm.execution import map_texts
from wicketflow.llm.training import SampleLimits, minimise, sample_labelled

_HASH_BITS = 18
_BATCH_BYTES = 2 * 2**20

# A word shape collapses each run of uppercase letters, other letters or digits to one symbol.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)


class Features(NamedTuple):
    """Concatenated sparse vectors: feature indices (``slots``), ``values`` and entries per text."""

    slots: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.slots] * self.values, self.lengths)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, with lower bounds (``thresholds``) for all but the first."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= k)`` for each text and each grade ``k``."""
        lower_bounds = np.r_[-np.inf, self.thresholds][: len(self.grades)]
        return sigmoid(hashed_features(texts).dot(self.weights)[:, None] - lower_bounds)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    l2_penalty: float = 0.02,
) -> OrdinalModel:
    """Fit by maximum likelihood on a sample of ``ratings`` (``doc_id`` and an integer ``grade``).

    ``l2_penalty`` scales half the squared norm of the weights, relative to one document's loss.
    """
    sample = sample_labelled(docs, ratings, "grade", limits)
    grades, grade_indices = np.unique(sample.labels, return_inverse=True)
    n_features = 2**_HASH_BITS
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(n_features))
    batches = slice_batches_by_bytes(
        [pa.record_batch({"text": sample.texts})], "text", _BATCH_BYTES
    )
    features = Features(
        *map(np.concatenate, zip(*(hashed_features(b["text"]) for b in batches)))
    )

    def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_features]
        gaps = parameters[n_features:]
        loss, grad_scores, grad_gaps = ordinal_loss(
            features.dot(weights), gaps, grade_indices, sample.weights
        )
        grad_terms = np.repeat(grad_scores, features.lengths) * features.values
        grad_weights = (
            np.bincount(features.slots, grad_terms, n_features) + l2_penalty * weights
        )
        return loss + l2_penalty * (weights @ weights) / 2, np.concatenate(
            [grad_weights, grad_gaps]
        )

    fitted = minimise(
        compute_loss_and_grad, np.zeros(n_features + len(grades) - 1), tolerance=1e-6
    )
    return OrdinalModel(
        grades, _gaps_to_thresholds(fitted[n_features:]), fitted[:n_features]
    )


def grade_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each document.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is kept if it is at least
    ``min_probability``. Scores depend only on the text, so duplicates get identical results. Null
    texts and texts without words are graded by the thresholds alone and are never kept. A model
    trained on no ratings returns null for both metrics and keeps nothing.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(batch: pa.RecordBatch) -> dict:
        grades = broadcast_model.value.grades
        tail_probs = broadcast_model.value.tail_probabilities(batch["text"])
        null_mask = np.full(len(batch), len(grades) == 0)
        pass_probs = tail_probs[:, grades >= min_grade].max(axis=1, initial=0.0)
        has_words = pc.not_equal(pc.ascii_trim_whitespace(batch["text"]), "")
        return {
            "doc_id": batch["doc_id"],
            "expected_grade": pa.array(
                (tail_probs * np.diff(grades, prepend=0)).sum(axis=1), mask=null_mask
            ),
            "tail_probability": pa.array(pass_probs, mask=null_mask),
            "kept": pc.and_(has_words, ~null_mask & (pass_probs >= min_probability)),
        }

    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    schema = "doc_id long, expected_grade double, tail_probability double, kept boolean"
    return store(map_texts(texts, grade_batch, schema, _BATCH_BYTES))


def hashed_features(texts: pa.Array) -> Features:
    """Hash words and word-shape bigrams into features, using square-root relative frequencies.

    Shape bigrams capture what the vocabulary cannot: casing, punctuation and repeated words.
    """
    words, word_counts = flatten_words(texts)
    encoded = words.dictionary_encode()
    shapes = encoded.dictionary
    word_indices = encoded.indices.to_numpy()
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_hashes = hash_strings(pc.utf8_lower(encoded.dictionary))[word_indices]
    shape_hashes = hash_strings(shapes)[word_indices]
    doc_indices = segment_ids(word_counts)

    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    bigram_hashes = mix64(
        shape_hashes[:-1] * GOLDEN_RATIO
        + shape_hashes[1:]
        + (word_hashes[1:] == word_hashes[:-1])
    )[is_same_doc]
    feature_indices = (
        np.concatenate([word_hashes, bigram_hashes]) >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    keys = (
        np.concatenate([doc_indices, doc_indices[1:][is_same_doc]]) << _HASH_BITS
        | feature_indices
    )
    keys, counts = np.unique(keys, return_counts=True)
    doc_indices, feature_indices = np.divmod(keys, 2**_HASH_BITS)
    values = np.sqrt(counts / word_counts[doc_indices]).astype(np.float32)
    return Features(
        feature_indices.astype(np.int32),
        values,
        np.bincount(doc_indices, minlength=len(texts)),
    )


def ordinal_loss(
    scores: np.ndarray,
    gaps: np.ndarray,
    grade_indices: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to ``scores`` and ``gaps``.

    ``gaps`` holds the first threshold followed by the logs of the differences between consecutive
    thresholds, which keeps them ordered without constrained optimisation.
    """
    bounds = np.r_[-np.inf, _gaps_to_thresholds(gaps), np.inf]
    lower_logits = scores - bounds[grade_indices]
    upper_logits = scores - bounds[grade_indices + 1]
    width_factor = -np.expm1(-np.diff(bounds))[grade_indices]
    losses = (
        np.logaddexp(0, -lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(width_factor)
    )

    prob_below = sigmoid(-lower_logits)
    prob_above = sigmoid(upper_logits)
    width_term = 1 / width_factor - 1
    grad_bounds = np.bincount(
        grade_indices, sample_weights * (prob_below + width_term), len(bounds)
    )
    grad_bounds -= np.bincount(
        grade_indices + 1, sample_weights * (prob_above + width_term), len(bounds)
    )
    grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.r_[1, np.exp(gaps[1:])]
    return (
        sample_weights @ losses,
        sample_weights * (prob_above - prob_below),
        grad_gaps,
    )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[gaps[:1], np.exp(gaps[1:])])
