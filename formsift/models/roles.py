"""Predict a developer's roles from the technologies they use."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.items import ItemLayout
from formsift.functions.sql import constant
from formsift.models.calibration import ScoreHistogram, score_histograms
from formsift.models.folds import TRAINING_FOLDS, fold, is_held_out
from formsift.models.linear import Counts, LinearModel, count_by_split, probability
from formsift.operators.encoding import union_sets_by_key
from formsift.questionnaire import RESPONDENT, ROLES
from formsift.sources.storage import checkpoint

DEFAULT_SHRINKAGE = 0.01


@dataclass(frozen=True)
class FoldScore:
    """The cross-validation result for one shrinkage value on one validation fold."""

    shrinkage: float
    fold: int
    n_train: int
    n_test: int
    hit_share: float | None


@dataclass(frozen=True)
class RoleProfiles:
    """One row per respondent with technologies and roles, packed as `features` and `labels`."""

    rows: DataFrame
    technologies: ItemLayout
    roles: ItemLayout

    @classmethod
    def of(cls, responses: DataFrame, form: Form) -> "RoleProfiles":
        """Parse the responses once, so later passes read only a few bytes per respondent."""
        technologies = form.technology_layout()
        roles = form.layout(ROLES)
        merged_df = union_sets_by_key(
            responses,
            RESPONDENT,
            features=(form.technologies(), technologies),
            labels=(form.items(ROLES), roles),
        )
        is_complete = (technologies.size("features") > 0) & (roles.size("labels") > 0)
        return cls(checkpoint(merged_df.filter(is_complete)), technologies, roles)

    def count(self, condition: Column) -> Counts:
        """Compute training counts for the respondents matching `condition`."""
        return count_by_split(
            self.rows, self.technologies, self.roles, {"rows": condition}
        )["rows"]

    def predict(self, model: LinearModel) -> DataFrame:
        """Add actual_roles, predicted_role, confidence and is_hit (prediction is an actual role)."""
        scored_df = self.rows.withColumn(
            "best", model.best(self.technologies, "features")
        )
        return scored_df.select(
            RESPONDENT,
            "features",
            self.roles.members("labels").alias("actual_roles"),
            F.col("best.label").alias("predicted_role"),
            probability(F.col("best.score")).alias("confidence"),
        ).withColumn("is_hit", F.expr("array_contains(actual_roles, predicted_role)"))

    def probabilities(self, model: LinearModel) -> DataFrame:
        """Return role_name, has_role and probability for each respondent and role in the model."""
        slots = constant(
            [self.roles.names.index(role) for role in model.labels], "array<int>"
        )
        scores = F.posexplode(model.scores(self.technologies, "features")).alias(
            "at", "score"
        )
        slot = slots[F.col("at")]
        return self.rows.select(RESPONDENT, "labels", scores).select(
            RESPONDENT,
            self.roles.name_of(slot).alias("role_name"),
            self.roles.holds("labels", slot).alias("has_role"),
            probability(F.col("score")).alias("probability"),
        )

    def histograms(self, model: LinearModel) -> tuple[ScoreHistogram, ScoreHistogram]:
        """Return the model's score histograms for the training and holdout sets."""
        return score_histograms(
            self.rows, model, self.technologies, self.roles, is_held_out()
        )

    def explain(self, model: LinearModel, top_n: int = 3) -> DataFrame:
        """Return each respondent's technologies that add most to the predicted role's log odds.

        In a linear model, a feature's Shapley value is its weight times its difference from the
        baseline. Here the baseline is not using the technology, so `contribution` is the weight.
        A respondent with no positive contributions gets one row with a null technology.
        """
        names = self.technologies.names
        # For each role, the features with positive weights, in descending order of weight.
        contributions = {
            role: [
                {"slot": slot, "technology": names[slot], "contribution": weights[slot]}
                for slot in np.argsort(np.negative(weights), kind="stable").tolist()
                if weights[slot] > 0
            ]
            for role, weights in zip(
                model.labels, model.weights_for(self.technologies).T.tolist()
            )
        }
        entry_type = "struct<slot: int, technology: string, contribution: double>"
        role_features = constant(contributions, f"map<string, array<{entry_type}>>")[
            F.col("predicted_role")
        ]
        used_features = F.filter(
            role_features, lambda x: self.technologies.holds("features", x["slot"])
        )
        return (
            self.predict(model)
            .select(
                "*",
                F.posexplode_outer(F.slice(used_features, 1, top_n)).alias(
                    "at", "reason"
                ),
            )
            .selectExpr(
                RESPONDENT,
                "predicted_role",
                "confidence",
                "is_hit",
                "coalesce(at, 0) + 1 AS place",
                "reason.technology",
                "reason.contribution",
            )
        )

    def cross_validate(
        self, shrinkages: Sequence[float]
    ) -> tuple[list[FoldScore], Counts]:
        """Return a score per shrinkage and training fold, and the combined counts of those folds.

        One scan computes per-fold counts, which suffice to fit the models. A second evaluates them.
        """
        splits = {str(fold_id): fold() == fold_id for fold_id in TRAINING_FOLDS}
        split_counts = count_by_split(self.rows, self.technologies, self.roles, splits)
        fold_counts = dict(zip(TRAINING_FOLDS, split_counts.values()))
        train_counts = {
            fold_id: reduce(
                add,
                [counts for other, counts in fold_counts.items() if other != fold_id],
            )
            for fold_id in TRAINING_FOLDS
        }
        models = {
            fold_id: [
                LinearModel.discriminant(train_counts[fold_id], value)
                for value in shrinkages
            ]
            for fold_id in TRAINING_FOLDS
        }
        hit_rates = self._hit_shares(models)
        scores = [
            FoldScore(
                value,
                k,
                train_counts[k].n_rows,
                fold_counts[k].n_rows,
                hit_rates.get((k, i)),
            )
            for i, value in enumerate(shrinkages)
            for k in TRAINING_FOLDS
        ]
        return scores, reduce(add, fold_counts.values())

    def _hit_shares(
        self, models: dict[int, list[LinearModel]]
    ) -> dict[tuple[int, int], float]:
        """Return each model's hit rate on its validation fold, keyed by (fold, model index)."""
        unpack_features = self.technologies.unpacker()
        unpack_labels = self.roles.unpacker()
        scorers = {
            fold_id: [
                model.with_labels(self.roles.names, -np.inf).scorer(self.technologies)
                for model in fold_models
            ]
            for fold_id, fold_models in models.items()
        }
        n_models = max(map(len, models.values()))

        @F.arrow_udf("array<boolean>")
        def compute_hits(
            folds: pa.Array, features: pa.Array, labels: pa.Array
        ) -> pa.Array:
            feature_matrix = unpack_features(features)
            label_matrix = unpack_labels(labels)
            hits = np.zeros((len(folds), n_models), bool)
            for fold_id, fold_scorers in scorers.items():
                rows = np.flatnonzero(folds.to_numpy() == fold_id)
                for i, score in enumerate(fold_scorers):
                    hits[rows, i] = label_matrix[
                        rows, score(feature_matrix[rows]).argmax(axis=1)
                    ]
            return pa.ListArray.from_arrays(
                np.arange(len(folds) + 1) * n_models, hits.ravel()
            )

        hit_rates_df = (
            self.rows.withColumn("fold", fold())
            .filter(F.col("fold").isin(*models))
            .select(
                "fold",
                F.posexplode(compute_hits("fold", "features", "labels")).alias(
                    "at", "is_hit"
                ),
            )
            .groupBy("fold", "at")
            .agg(F.expr("avg(int(is_hit))"))
        )
        return {
            (fold_id, i): hit_rate for fold_id, i, hit_rate in hit_rates_df.collect()
        }


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count respondents per actual and predicted role, with their share of the actual role's total."""
    role_total = F.expr("sum(n_respondents) OVER (PARTITION BY actual_role)")
    return (
        predictions.select(
            F.explode("actual_roles").alias("actual_role"), "predicted_role"
        )
        .groupBy("actual_role", "predicted_role")
        .agg(F.count("predicted_role").alias("n_respondents"))
        .filter("n_respondents > 0")
        .withColumn("share", F.col("n_respondents") / role_total)
    )


def score_answers(df: DataFrame, form: Form, model: LinearModel, key: str) -> DataFrame:
    """Predict a role from each row's raw answers in a batch or streaming DataFrame.

    Returns the key, n_technologies, predicted_role and is_hit. predicted_role is null for rows
    without technologies, and is_hit is null for rows without roles or a prediction.
    """
    technologies = form.technology_layout()
    roles = form.layout(ROLES)
    encoded_df = df.withColumns(
        {"features": form.technologies(), "labels": form.items(ROLES)}
    )
    scored_df = encoded_df.select(
        key,
        technologies.size("features").alias("n_technologies"),
        roles.members("labels").alias("roles"),
        model.best(technologies, "features").alias("best"),
    )
    predicted = F.when(F.col("n_technologies") > 0, F.col("best.label"))
    is_hit = F.when(F.size("roles") > 0, F.array_contains("roles", predicted))
    return scored_df.withColumns({"predicted_role": predicted, "is_hit": is_hit}).drop(
        "roles", "best"
    )
