"""Recommend technologies to learn based on those a respondent already uses."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.items import ItemLayout
from formsift.models.linear import Counts, LinearModel, count_by_split
from formsift.operators.encoding import union_sets_by_key
from formsift.questionnaire import RESPONDENT, USED_COLUMNS, WANTED_NEXT_COLUMNS
from formsift.sources.storage import checkpoint

DEFAULT_SHRINKAGE = 0.01

# Items absent from the training labels rank last, but can still be recommended.
_UNSEEN_SCORE = -1e6


def fit_popularity_baseline(counts: Counts) -> LinearModel:
    """Fit a baseline that ignores features and ranks items by how many respondents want them."""
    return LinearModel(
        (), counts.labels, np.zeros((0, len(counts.labels))), counts.with_label
    )


@dataclass(frozen=True)
class Wishes:
    """One row per user of a family: used items as `features`, wanted but unused ones as `labels`."""

    rows: DataFrame
    layout: ItemLayout

    @classmethod
    def of(cls, responses: DataFrame, form: Form, family: str) -> "Wishes":
        """Parse the responses once, merging each respondent's item sets into one row."""
        layout = form.family_layout(family)
        merged_df = union_sets_by_key(
            responses,
            RESPONDENT,
            features=(form.items(USED_COLUMNS[family], layout), layout),
            wanted=(form.items(WANTED_NEXT_COLUMNS[family], layout), layout),
        )
        users_df = merged_df.filter(layout.size("features") > 0)
        labels = layout.minus("wanted", "features").alias("labels")
        return cls(checkpoint(users_df.select(RESPONDENT, "features", labels)), layout)

    def count(self, condition: Column) -> Counts:
        """Compute training counts for the respondents matching `condition`."""
        return count_by_split(self.rows, self.layout, self.layout, {"rows": condition})[
            "rows"
        ]

    def suggest(self, model: LinearModel, n: int = 3) -> DataFrame:
        """Return each respondent's top n unused items, with place (rank), item and is_wanted."""
        unpack = self.layout.unpacker()
        score = model.with_labels(self.layout.names, _UNSEEN_SCORE).scorer(self.layout)

        @F.arrow_udf("array<int>")
        def select_top_unused(item_sets: pa.Array) -> pa.Array:
            features = unpack(item_sets)
            top_slots = np.argsort(
                np.where(features, np.inf, -score(features)), axis=1, kind="stable"
            )[:, :n]
            is_unused = np.take_along_axis(features, top_slots, axis=1) == 0
            offsets = np.concatenate([[0], is_unused.sum(axis=1).cumsum()])
            return pa.ListArray.from_arrays(
                offsets, top_slots[is_unused].astype(np.int32)
            )

        slots = F.posexplode(select_top_unused("features")).alias("at", "slot")
        return self.rows.select(RESPONDENT, "labels", slots).select(
            RESPONDENT,
            F.expr("at + 1 AS place"),
            self.layout.name_of("slot").alias("item"),
            self.layout.holds("labels", F.col("slot")).alias("is_wanted"),
        )
