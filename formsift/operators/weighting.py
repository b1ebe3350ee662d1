"""Raking weights that match a sample's margins to its population's (Deming and Stephan, 1940).

Rows with the same answers get the same weight, a product of one factor per question. Spark counts
the rows per combination of answers and checkpoints that table. The factors are fitted by Newton's
method, which takes a few passes over the table and collects only pairwise margins to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.sql import constant
from formsift.reporting import warn
from formsift.sources.storage import checkpoint

_MAX_STEPS = 40
_MAX_LOG_STEP = 1.5
_TOLERANCE = 1e-9


def _choice_position(form: Form, column: str) -> Column:
    return F.coalesce(form.position(column, first=1), F.lit(0))


@dataclass(frozen=True)
class Raking:
    """Fitted raking factors, keyed by question and choice.

    The None key holds the factor for unlisted and missing answers. `effective_rows` is the
    effective sample size: the size of an unweighted sample with the same precision.
    """

    form: Form
    factors: Mapping[str, Mapping[str | None, float]]
    effective_rows: float

    @classmethod
    def fit(
        cls,
        sample_df: DataFrame,
        population_df: DataFrame,
        form: Form,
        columns: Sequence[str],
    ) -> "Raking":
        """Fit factors to each column's population shares, over the listed answers in both tables.

        Weights are normalized to a mean of 1. In each column, the total weight of the rows with
        any other answer is preserved.
        """
        sizes = [len(form.choices(name)) + 1 for name in columns]
        offsets = np.cumsum([0, *sizes]).tolist()
        answer_ids = F.array(
            *[
                _choice_position(form, name) + offset
                for name, offset in zip(columns, offsets)
            ]
        )
        counts_df = checkpoint(sample_df.groupBy(answer_ids.alias("answers")).count())
        population_counts = np.zeros(offsets[-1])
        population_answers_df = population_df.select(
            F.explode(answer_ids).alias("answer")
        )
        for answer_id, n_rows in (
            population_answers_df.groupBy("answer").count().collect()
        ):
            population_counts[answer_id] = n_rows

        def split_by_question(values: np.ndarray) -> list[np.ndarray]:
            return np.split(values, offsets[1:-1])

        unweighted = _Margins.of(counts_df, np.ones(offsets[-1]))
        counts = map(split_by_question, (unweighted.single, population_counts))
        fitted = _fit_margins(
            counts_df,
            unweighted,
            np.concatenate(list(map(_compute_target_weights, *counts))),
        )
        n_rows, total_weight = (
            margins.single[: sizes[0]].sum() for margins in (unweighted, fitted)
        )
        factors = split_by_question(fitted.factors)
        factors[0] = factors[0] * (n_rows / total_weight if n_rows else 1)
        factors_by_question = {
            name: dict(zip([None, *form.choices(name)], choice_factors.tolist()))
            for name, choice_factors in zip(columns, factors)
        }
        sum_squares = fitted.squares[: sizes[0]].sum()
        return cls(
            form,
            factors_by_question,
            float(total_weight**2 / sum_squares) if sum_squares else 0.0,
        )

    def weight(self) -> Column:
        """Return a column expression for the weight of each sample row."""
        return math.prod(
            constant(list(factors.values()), "array<double>")[
                _choice_position(self.form, name)
            ]
            for name, factors in self.factors.items()
        )


def _compute_target_weights(
    in_sample: np.ndarray, in_population: np.ndarray
) -> np.ndarray:
    """Compute the target total weight for each answer to one question."""
    is_shared = (in_sample > 0) & (in_population > 0)
    is_shared[0] = False
    scale = in_sample[is_shared].sum() / max(in_population[is_shared].sum(), 1)
    return np.where(is_shared, in_population * scale, in_sample)


@dataclass(frozen=True)
class _Margins:
    """Weighted margins for a given set of raking factors.

    `single` and `squares` hold the sums of row weights and squared row weights per answer.
    `paired` holds the total weight for each pair of observed answers, whose IDs are in `present`.
    """

    factors: np.ndarray
    single: np.ndarray
    squares: np.ndarray
    present: np.ndarray
    paired: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, factors: np.ndarray) -> "_Margins":
        factor_lookup = constant(factors.tolist(), "array<double>")
        weight = F.aggregate(
            "answers", F.lit(1.0), lambda acc, answer_id: acc * factor_lookup[answer_id]
        )
        pairs_df = (
            counts_df.withColumn("weight", weight)
            .withColumn("one", F.explode("answers"))
            .withColumn("other", F.explode("answers"))
            .filter("one <= other")
            .groupBy("one", "other")
            .agg(F.expr("sum(count * weight)"), F.expr("sum(count * weight * weight)"))
        )
        left_ids, right_ids, weights, squares = (
            column.to_numpy() for column in pairs_df.toArrow().columns
        )
        present = np.unique(left_ids)
        paired = np.zeros((len(present), len(present)))
        row_idx, col_idx = np.searchsorted(present, [left_ids, right_ids])
        paired[row_idx, col_idx] = paired[col_idx, row_idx] = weights
        diagonals = [
            np.bincount(left_ids, sums * (left_ids == right_ids), len(factors))
            for sums in (weights, squares)
        ]
        return cls(factors, *diagonals, present, paired)


def _fit_margins(
    counts_df: DataFrame, margins: _Margins, targets: np.ndarray
) -> _Margins:
    """Fit log factors to the targets by Newton's method. The pairwise margins are the Jacobian."""
    for _ in range(_MAX_STEPS):
        current_totals = margins.single[margins.present]
        residuals = targets[margins.present] - current_totals
        if np.all(np.abs(residuals) <= _TOLERANCE * current_totals):
            return margins
        scale = np.sqrt(current_totals)
        scaled_jacobian = margins.paired / np.outer(scale, scale)
        step = (
            np.linalg.lstsq(scaled_jacobian, residuals / scale, rcond=1e-10)[0] / scale
        )
        if np.abs(step).max() < _TOLERANCE / 100:
            break
        factors = margins.factors.copy()
        factors[margins.present] *= np.exp(
            step / max(1, np.abs(step).max() / _MAX_LOG_STEP)
        )
        margins = _Margins.of(counts_df, factors)
    warn(
        "The sample lacks combinations of answers that it would need to match all shares"
    )
    return margins
