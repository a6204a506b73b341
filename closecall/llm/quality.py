"""Text quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as positives.

With ``prior`` the fraction of good documents, an unbiased estimate of the negative-class risk is the
risk on all documents minus ``prior`` times the risk on the trusted ones. Training minimises the total
risk with this estimate clamped to be non-negative (Kiryo et al., 2017). Under logistic loss the
objective is convex and the scores are probabilities. All aggregations use every row, without sampling.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.llm.arrays import to_list_array, flat
from closecall.llm.frames import checkpoint_and_release_shuffles
from closecall.llm.quality_features import FEATURES, extract_text_features

# Knots are in standard deviations from the trusted mean. Each ramp starts at one knot and saturates at the next.
# Smaller deviations are ignored, as they would only overfit to which documents happen to be trusted.
_KNOTS = np.array([3.0, 6.0, 12.0, 24.0])
_MIN_SPREAD = 0.002
_BINS, _BINS_PER_SPREAD = 256, 8
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation from its mean over trusted documents."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is high quality. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _build_design_matrix(
                        extract_text_features(texts), self.mean, self.spread
                    )
                    @ self.weights
                )
            )

        return quality_score(text)


class _QuadraticRisk(NamedTuple):
    """Second-order approximation of a risk: its value, gradient and Hessian at the current weights."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + self.slope @ step + step @ self.curvature @ step / 2


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    ridge: float = 0.02,
    max_passes: int = 20,
) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text), using those in ``trusted_ids`` (doc_id) as positives.

    Features come from the text only. ``prior`` is estimated if omitted. ``ridge`` is the precision of
    a Gaussian prior on each weight. The optimiser scans the features at most ``max_passes`` times.

    Null texts are treated as empty, and duplicate rows in ``docs`` each count. Duplicate, null or
    unmatched trusted ids have no effect, and other columns are ignored. Without trusted documents,
    training is skipped and every text scores ``prior``, or 0.5 if it is omitted.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts).astype(np.float32)
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
        )

    labels = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    train_df = docs.select("doc_id", extract_features("text").alias("features")).join(
        labels, "doc_id", "left"
    )
    train_df = checkpoint_and_release_shuffles(
        train_df.select("features", F.col("trusted").isNotNull().alias("trusted"))
    )

    def compute_moments(features: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.full(len(FEATURES), len(features)),
                *((features[is_trusted] ** n).sum(0) for n in range(3)),
            ]
        )

    (n_rows, *_), (n_trusted, *_), sums, sum_squares = _sum_over_batches(
        train_df, compute_moments, (4, len(FEATURES))
    )
    mean = sums / max(n_trusted, 1)
    std = np.sqrt(
        np.maximum(sum_squares / max(n_trusted, 1) - mean**2, 0) + _MIN_SPREAD**2
    )
    if prior is None:
        prior = _estimate_prior(train_df, mean, std) if n_trusted else 0.5
    weights = np.zeros(_build_design_matrix(mean[None], mean, std).shape[1])
    weights[0] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    if n_trusted:
        model = QualityModel(mean, std, weights, prior)
        weights = _minimise_risk(
            train_df, model, n_rows, n_trusted, ridge / n_trusted, max_passes
        )
    return QualityModel(mean, std, weights, prior)


def _estimate_prior(train_df: DataFrame, mean: np.ndarray, std: np.ndarray) -> float:
    """Estimate the class prior by best bin estimation (Garg et al., 2021) over cumulative z-score bins.

    For a bin with no negatives, its fraction of all documents divided by its fraction of trusted ones
    equals the prior; for other bins the ratio is higher. The bin with the lowest upper confidence bound
    tends to be low by chance, and underestimating the prior rejects good text. The estimate therefore
    uses the widest bin that agrees with that bin within sampling error.
    """

    def compute_histogram(features: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        max_abs_z = np.abs((features - mean) / std).max(axis=1)
        bins = np.minimum(max_abs_z * _BINS_PER_SPREAD, _BINS - 1).astype(int)
        return np.stack(
            [
                np.bincount(bins, minlength=_BINS),
                np.bincount(bins[is_trusted], minlength=_BINS),
            ]
        )

    counts = _sum_over_batches(train_df, compute_histogram, (2, _BINS))
    totals = counts.sum(axis=1)
    overall_cdf, trusted_cdf = (counts.cumsum(axis=1) / totals[:, None])[
        :, counts[1] > 0
    ]
    ratios = overall_cdf / trusted_cdf
    best_bin = np.argmin(
        ratios + np.sqrt(np.log(40) / (2 * totals)).sum() / trusted_cdf
    )
    relative_error = np.sqrt((1 / trusted_cdf[best_bin] - 1) / totals[1])
    return float(
        min(1.0, ratios[ratios <= ratios[best_bin] * (1 + 3 * relative_error)][-1])
    )


def _minimise_risk(
    train_df: DataFrame,
    model: QualityModel,
    n_rows: float,
    n_trusted: float,
    ridge: float,
    max_passes: int,
) -> np.ndarray:
    """Minimise the non-negative risk, max(positive risk, unbiased risk), with damped Newton steps."""
    best_weights = model.weights
    best_risk = np.inf
    step = np.zeros_like(model.weights)
    for _ in range(max_passes):
        positive, unbiased = _compute_risks(
            train_df, model, best_weights + step, n_rows, n_trusted, ridge
        )
        risk = max(positive.value, unbiased.value)
        if risk > best_risk:
            step = step / 2
            continue
        best_weights = best_weights + step
        best_risk = risk
        step = _newton_step(positive, unbiased)
        if best_risk - max(positive.after(step), unbiased.after(step)) < _TOLERANCE:
            break
    return best_weights


def _compute_risks(
    train_df: DataFrame,
    model: QualityModel,
    weights: np.ndarray,
    n_rows: float,
    n_trusted: float,
    ridge: float,
) -> list[_QuadraticRisk]:
    """Compute the positive and unbiased risks at ``weights``, each including the ridge penalty."""

    def compute_risk_terms(features: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        inputs = _build_design_matrix(features, model.mean, model.spread)
        logits = inputs @ weights
        pos_weight = is_trusted * (model.prior / n_trusted)
        probs = _sigmoid(logits)
        positive = (
            pos_weight * np.logaddexp(0, -logits),
            pos_weight * (probs - 1),
            pos_weight,
        )
        unbiased = (
            np.logaddexp(0, logits) / n_rows - pos_weight * logits,
            probs / n_rows - pos_weight,
            1 / n_rows,
        )
        return np.stack(
            [
                np.r_[
                    loss.sum(),
                    gradient @ inputs,
                    (inputs.T * (scale * probs * (1 - probs)) @ inputs).ravel(),
                ]
                for loss, gradient, scale in (positive, unbiased)
            ]
        )

    n = len(weights)
    penalty = ridge * np.r_[weights @ weights / 2, weights, np.eye(n).ravel()]
    sums = _sum_over_batches(train_df, compute_risk_terms, (2, len(penalty))) + penalty
    return [
        _QuadraticRisk(risk[0], risk[1 : n + 1], risk[n + 1 :].reshape(n, n))
        for risk in sums
    ]


def _newton_step(positive: _QuadraticRisk, unbiased: _QuadraticRisk) -> np.ndarray:
    """Find the step minimising the max of two quadratics by bisecting for the mixing weight where they agree."""
    low, high = 0.0, 1.0
    for _ in range(40):
        alpha = (low + high) / 2
        hessian = alpha * unbiased.curvature + (1 - alpha) * positive.curvature
        step = -np.linalg.solve(
            hessian, alpha * unbiased.slope + (1 - alpha) * positive.slope
        )
        low, high = (
            (alpha, high)
            if unbiased.after(step) > positive.after(step)
            else (low, alpha)
        )
    return step


def _sum_over_batches(
    train_df: DataFrame,
    statistic_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic_fn(features, is_trusted)`` over all Arrow batches of ``train_df``."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = flat(batch["features"]).reshape(-1, len(FEATURES)).astype(float)
            total += statistic_fn(
                features, batch["trusted"].to_numpy(zero_copy_only=False)
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    indices, values = (
        train_df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Build an intercept column plus a 0-to-1 ramp per feature, direction and pair of adjacent knots."""
    z_scores = (features - mean) / std
    ramps = np.clip(
        (np.hstack([z_scores, -z_scores])[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS),
        0,
        1,
    )
    return np.column_stack([np.ones(len(features)), *ramps.transpose(1, 0, 2)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
