"""Linear models that predict one item set from another, such as roles from technologies.

Respondents can have several roles and want several languages, but MLlib has no multi-label
estimator and would need one iterative fit per label. With binary features, all labels can instead
be fitted in closed form from co-occurrence counts. These counts take a single scan to compute and
are additive across folds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.items import ItemLayout
from formsift.operators.cooccurrence import CrosstabSpec, count_item_pairs
from formsift.sources.storage import Files

# Weights are quantised to multiples of this step, which sum exactly. Scores are therefore
# independent of summation order and deterministic across tasks.
_WEIGHT_STEP = 2.0**-36

# Scores that differ by less than this are tied.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Counts:
    """Training row counts: total, per label, per feature pair and per feature-label pair."""

    features: tuple[str, ...]
    labels: tuple[str, ...]
    n_rows: int
    with_label: np.ndarray
    feature_pairs: np.ndarray
    feature_labels: np.ndarray

    def __add__(self, other: "Counts") -> "Counts":
        return replace(
            self,
            n_rows=self.n_rows + other.n_rows,
            with_label=self.with_label + other.with_label,
            feature_pairs=self.feature_pairs + other.feature_pairs,
            feature_labels=self.feature_labels + other.feature_labels,
        )

    def commonest_label(self) -> str | None:
        """Return the most frequent label, or None if no row has a label."""
        return self.labels[self.with_label.argmax()] if self.with_label.any() else None

    def seen(self) -> "Counts":
        """Return a copy without the features and labels that never occur."""
        features = np.flatnonzero(self.feature_pairs.diagonal())
        labels = np.flatnonzero(self.with_label)
        return Counts(
            tuple(self.features[i] for i in features),
            tuple(self.labels[i] for i in labels),
            self.n_rows,
            self.with_label[labels],
            self.feature_pairs[np.ix_(features, features)],
            self.feature_labels[np.ix_(features, labels)],
        )


def count_by_split(
    df: DataFrame,
    features: ItemLayout,
    labels: ItemLayout,
    splits: Mapping[str, Column],
) -> dict[str, Counts]:
    """Compute the counts for each named split from the packed `features` and `labels` columns."""
    crosstabs = {}
    for split, condition in splits.items():
        crosstabs[f"{split} pairs"] = CrosstabSpec(
            "features", features, "features", features, condition
        )
        crosstabs[f"{split} labels"] = CrosstabSpec(
            "features", features, "labels", labels, condition
        )
    pair_counts = count_item_pairs(df, crosstabs).toArrow().to_pandas()

    def to_matrix(crosstab_name: str, right: ItemLayout, value_col: str) -> np.ndarray:
        cells = pair_counts[pair_counts["crossing"] == crosstab_name]
        pivoted = cells.pivot(index="left_item", columns="right_item", values=value_col)
        return (
            pivoted.reindex(index=features.names, columns=right.names)
            .fillna(0)
            .to_numpy(float)
        )

    return {
        split: Counts(
            features.names,
            labels.names,
            int(to_matrix(f"{split} pairs", features, "n_rows").max(initial=0)),
            to_matrix(f"{split} labels", labels, "n_right").max(axis=0, initial=0),
            to_matrix(f"{split} pairs", features, "n_both"),
            to_matrix(f"{split} labels", labels, "n_both"),
        )
        for split in splits
    }


@dataclass(frozen=True)
class LinearModel:
    """Scores each label as its intercept plus the weights of the row's active features.

    Features and labels are matched by name, so a model stays valid when the form gains choices.
    """

    features: tuple[str, ...]
    labels: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def discriminant(cls, counts: Counts, shrinkage: float) -> "LinearModel":
        """Fit a one-vs-rest Fisher linear discriminant for each label. Scores are log odds.

        This is a rescaled ridge regression, so all labels share one matrix factorisation.
        `shrinkage` is added to the variance of every feature.
        """
        counts = counts.seen()
        n_rows = max(counts.n_rows, 1)
        means = counts.feature_pairs.diagonal() / n_rows
        label_rates = counts.with_label / n_rows
        covariance = counts.feature_pairs / n_rows - np.outer(means, means)
        cross_covariance = counts.feature_labels / n_rows - np.outer(means, label_rates)
        slopes = np.linalg.solve(
            covariance + shrinkage * np.eye(len(means)), cross_covariance
        )

        # Smoothing keeps the odds finite for a label that every row has.
        priors = (counts.with_label + 0.5) / (n_rows + 1)
        residual_variance = priors * (1 - priors) - (cross_covariance * slopes).sum(
            axis=0
        )
        weights = slopes / residual_variance
        midpoints = (
            means[:, None] + cross_covariance * (1 / priors - 1 / (1 - priors)) / 2
        )
        intercepts = np.log(priors / (1 - priors)) - (weights * midpoints).sum(axis=0)
        return cls(counts.features, counts.labels, weights, intercepts)

    @classmethod
    def naive_bayes(cls, counts: Counts) -> "LinearModel":
        """Fit Bernoulli naive Bayes with add-one smoothing. Scores are log likelihoods."""
        counts = counts.seen()
        log_present = np.log((counts.feature_labels + 1) / (counts.with_label + 2))
        log_absent = np.log(
            (counts.with_label - counts.feature_labels + 1) / (counts.with_label + 2)
        )
        intercepts = np.log(counts.with_label) + log_absent.sum(axis=0)
        return cls(counts.features, counts.labels, log_present - log_absent, intercepts)

    def with_labels(self, labels: Sequence[str], unseen_score: float) -> "LinearModel":
        """Reindex the model to `labels`. Unknown labels get the constant `unseen_score`."""
        indices = [
            self.labels.index(name) if name in self.labels else -1 for name in labels
        ]
        weights = np.hstack([self.weights, np.zeros((len(self.features), 1))])
        intercepts = np.append(self.intercepts, unseen_score)
        return LinearModel(
            self.features, tuple(labels), weights[:, indices], intercepts[indices]
        )

    def weights_for(self, layout: ItemLayout) -> np.ndarray:
        """Return one row of weights per layout slot, with zeros for unknown items."""
        indices = [
            self.features.index(n) if n in self.features else -1 for n in layout.names
        ]
        return np.vstack([self.weights, np.zeros(len(self.labels))])[indices]

    def scorer(self, layout: ItemLayout) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function that scores a binary feature matrix in `layout`."""
        weights = np.rint(self.weights_for(layout) / _WEIGHT_STEP) * _WEIGHT_STEP
        intercepts = np.rint(self.intercepts / _WEIGHT_STEP) * _WEIGHT_STEP
        return lambda matrix: matrix.astype(float) @ weights + intercepts

    def scores(self, layout: ItemLayout, column: str) -> Column:
        """Score a packed column, returning an array in the order of `labels`."""
        unpack = layout.unpacker()
        score = self.scorer(layout)

        @F.arrow_udf("array<double>")
        def label_scores(item_sets: pa.Array) -> pa.Array:
            scores = score(unpack(item_sets))
            offsets = np.arange(len(item_sets) + 1) * scores.shape[1]
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        return label_scores(column)

    def best(self, layout: ItemLayout, column: str) -> Column:
        """Return a struct of the top `label` and its `score`. Ties resolve to the first label."""
        result_type = "struct<label: string, score: double>"
        if not self.labels:
            return F.lit(None).cast(result_type)
        unpack = layout.unpacker()
        score = self.scorer(layout)
        labels = self.labels

        @F.arrow_udf(result_type)
        def best_label(item_sets: pa.Array) -> pa.Array:
            scores = score(unpack(item_sets))
            max_scores = scores.max(axis=1)
            best_indices = (scores >= max_scores[:, None] - _TIE_TOLERANCE).argmax(
                axis=1
            )
            names = pa.array(labels).take(best_indices)
            return pa.StructArray.from_arrays([names, max_scores], ["label", "score"])

        return best_label(column)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON, including its feature and label names."""
        content = {
            "features": self.features,
            "labels": self.labels,
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
        }
        Files(spark).write_json(path, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        content = Files(spark).read_json(path)
        features = tuple(content["features"])
        labels = tuple(content["labels"])
        weights = np.array(content["weights"], float).reshape(
            len(features), len(labels)
        )
        return cls(features, labels, weights, np.array(content["intercepts"], float))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
