"""Shared classifier training utilities: the holdout split, bounded labelled sampling, and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, crc32, xxhash64

from tallyworks.llm.batches import encode_utf8

_FOLDS = 4
_HELD_OUT_FOLD = 2
_OVERSAMPLING_FACTOR = 2
_LBFGS_HISTORY_SIZE = 20
_MIN_STEP_SIZE = 1e-10


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 25% holdout fold excluded from training. Null keys are never held out."""
    return (crc32(col(key).cast("string").cast("binary")) % _FOLDS).eqNullSafe(
        _HELD_OUT_FOLD
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_documents: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (label boolean, text binary) rows for at most `max_documents` keys, sampled by key hash.

    A key is eligible if all its 0/1 labels agree. The sampled keys are broadcast to avoid shuffling the texts.
    """
    value = col(label).cast("int")
    valid_labels = labels.filter(col(key).isNotNull() & value.isin(0, 1))
    # Only the lowest hashes can be sampled, so pre-filter with a loose threshold to avoid shuffling the other labels.
    fraction = (
        _OVERSAMPLING_FACTOR
        * (max_documents + 100)
        / max(valid_labels.agg(approx_count_distinct(key)).first()[0], 1)
    )
    candidates = valid_labels.filter(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    label_ranges = candidates.groupBy(col(key).alias("key")).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    consistent_labels = label_ranges.filter("low = high").select(
        "key", (col("low") == 1).alias("label")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("key"), "key").limit(
        max_documents
    )
    texts = docs.select(col(key).alias("key"), encode_utf8(text).alias("text"))
    return texts.join(broadcast(sampled_labels), "key").select("label", "text")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_map_weights(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    prior_mean: np.ndarray,
    prior_std: np.ndarray | float,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Fit MAP weights by minimising a negative log-likelihood under a Gaussian prior with L-BFGS.

    `loss` returns its value and gradient. Optimisation stops when the relative improvement falls to `tolerance`.
    """

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(prior_mean + prior_std * point)
        return value + point @ point / 2, prior_std * gradient + point

    point = np.zeros(len(prior_mean))
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        next_value, next_gradient = objective(point + step)
        while (
            next_value > value + 1e-4 * (gradient @ step)
            and np.abs(step).max() > _MIN_STEP_SIZE
        ):
            step = step / 2
            next_value, next_gradient = objective(point + step)
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        improvement = value - next_value
        point, value, gradient = point + step, next_value, next_gradient
        if improvement <= tolerance * max(value, 1):
            break
    return prior_mean + prior_std * point


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over past (step, gradient delta) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
