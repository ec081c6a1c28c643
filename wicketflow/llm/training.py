"""Training utilities for small classifiers: bounded stratified sampling and an L-BFGS optimiser."""

from collections import Counter, deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import sanitise_text
from wicketflow.operators.joins import union_all

_MAX_DISTINCT_LABELS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text in a training sample."""

    documents: int = 20_000
    text_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts and labels, with weights (mean 1) that restore the label distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> LabelledSample:
    """Draw a stratified sample by ``doc_id`` hash, splitting ``limits`` equally across labels.

    Null labels and labels with no matching document are ignored. Rows are deduplicated by id,
    keeping the maximum label and the maximum text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("long").alias("label")
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_labels = store(
        deduplicated_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    label_counts = dict(
        matched_labels.groupBy("label")
        .count()
        .limit(_MAX_DISTINCT_LABELS + 1)
        .collect()
    )
    if len(label_counts) > _MAX_DISTINCT_LABELS:
        raise ValueError(
            f"The column {label_col} has over {_MAX_DISTINCT_LABELS} values."
        )
    if not label_counts:
        return LabelledSample(
            pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0)
        )

    sampled_ids = _sample_ids_per_label(
        matched_labels, label_counts, limits.documents // len(label_counts)
    )
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    texts = store(
        sampled_docs.groupBy(sampled_ids.columns).agg(
            F.max(sanitise_text()).alias("text")
        )
    )
    sample = (
        _limit_bytes_per_label(texts, limits.text_bytes // len(label_counts))
        .toArrow()
        .sort_by("doc_id")
    )
    sampled_labels = sample["label"].to_numpy()
    classes, inverse, counts = np.unique(
        sampled_labels, return_inverse=True, return_counts=True
    )
    weights = (np.array([label_counts[label] for label in classes]) / counts)[inverse]
    weights *= len(weights) / max(weights.sum(), 1)
    return LabelledSample(sample["text"].combine_chunks(), sampled_labels, weights)


def _sample_ids_per_label(
    labels: DataFrame, label_counts: dict[int, int], max_docs: int
) -> DataFrame:
    """Select each label's ids with the lowest hash (``draw``), pre-filtering to reduce sorting."""
    hashed_df = labels.withColumn("draw", xxhash64("doc_id"))
    hash_quantile = col("draw") / 2.0**64 + 0.5
    return union_all(
        hashed_df.where(
            (col("label") == label) & (hash_quantile * total <= 2 * max_docs)
        )
        .orderBy("draw")
        .limit(max_docs)
        for label, total in label_counts.items()
    )


def _limit_bytes_per_label(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Keep each label's texts in ``draw`` order while they fit in ``max_bytes`` untruncated."""
    eligible_df = texts.where(octet_length("text") <= max_bytes)
    bytes_used, hash_cutoffs = Counter(), {}
    for doc_hash, label, size in sorted(
        eligible_df.select("draw", "label", octet_length("text")).collect()
    ):
        bytes_used[label] += size
        if bytes_used[label] <= max_bytes:
            hash_cutoffs[label] = doc_hash
    cutoff_cols = [
        when(col("label") == label, doc_hash)
        for label, doc_hash in hash_cutoffs.items()
    ]
    return eligible_df.where(col("draw") <= coalesce(*cutoff_cols, lit(None)))


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``loss`` must return its value and gradient."""
    point, (value, gradient) = initial_point, loss(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_times_inverse_hessian(gradient, history)
        for _ in range(40):
            new_value, new_gradient = loss(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_delta := new_gradient - gradient) > 1e-12:
            history.append((step, grad_delta))
        point = point + step
        gradient = new_gradient
        improvement = value - new_value
        value = new_value
        if improvement <= tolerance * max(abs(value), 1):
            break
    return point


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
