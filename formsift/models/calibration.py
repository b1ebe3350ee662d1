"""Model calibration and evaluation from score histograms."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.items import ItemLayout
from formsift.functions.sql import constant
from formsift.models.linear import LinearModel

# Log odds are binned at this width. Out-of-range scores are clipped to the outermost bins.
_BIN_WIDTH = 1 / 32
_MAX_ABS_SCORE = 32
_BIN_SCORES = np.arange(-_MAX_ABS_SCORE, _MAX_ABS_SCORE + _BIN_WIDTH, _BIN_WIDTH)


@dataclass(frozen=True)
class ScoreHistogram:
    """Counts of positive (`holders`) and negative (`others`) rows per label and score bin."""

    holders: np.ndarray
    others: np.ndarray

    def areas_under_curve(self) -> np.ndarray:
        """Return the ROC AUC of each label, or NaN if either class is absent."""
        negatives_below = np.cumsum(self.others, axis=1) - self.others / 2
        n_pairs = self.holders.sum(axis=1) * self.others.sum(axis=1)
        return (self.holders * negatives_below).sum(axis=1) / np.where(
            n_pairs > 0, n_pairs, np.nan
        )

    def calibrate(self, model: LinearModel) -> LinearModel:
        """Apply Platt scaling per label so predicted probabilities match observed frequencies."""
        coefs = [
            _fit_platt_scaling(*counts) for counts in zip(self.holders, self.others)
        ]
        slopes, offsets = np.reshape(coefs, (-1, 2)).T
        return replace(
            model,
            weights=model.weights * slopes,
            intercepts=model.intercepts * slopes + offsets,
        )


def score_histograms(
    df: DataFrame,
    model: LinearModel,
    features: ItemLayout,
    labels: ItemLayout,
    split: Column,
) -> tuple[ScoreHistogram, ScoreHistogram]:
    """Compute histograms for the rows where `split` is false and true, in a single scan."""
    slots = constant(
        [labels.names.index(label) for label in model.labels], "array<int>"
    )
    clipped = f"least(greatest(score, -{_MAX_ABS_SCORE}), {_MAX_ABS_SCORE})"
    bin_counts = (
        df.select(
            split.cast("int").alias("side"),
            "labels",
            F.posexplode(model.scores(features, "features")).alias("label", "score"),
        )
        .groupBy(
            "side",
            labels.holds("labels", slots[F.col("label")]).cast("int").alias("is_held"),
            "label",
            F.expr(f"int(rint(({clipped} + {_MAX_ABS_SCORE}) / {_BIN_WIDTH}D))").alias(
                "bin"
            ),
        )
        .count()
        .toArrow()
    )
    *index, n_rows = (column.to_numpy() for column in bin_counts.columns)
    counts = np.zeros((2, 2, len(model.labels), len(_BIN_SCORES)))
    counts[tuple(index)] = n_rows
    return tuple(
        ScoreHistogram(positives, negatives) for negatives, positives in counts
    )


def _fit_platt_scaling(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept on the binned scores, using Platt's smoothed targets."""
    n_rows = positives + negatives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([_BIN_SCORES, np.ones_like(_BIN_SCORES)])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T @ (design * (n_rows * probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (targets - n_rows * probs))[0]
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return coefs
