"""Transitions from the technologies respondents use to those they want to use next.

A row is included for a technology family only if it lists both used and wanted technologies, so a
skipped question isn't counted as churn. A technology is *new* if it is wanted but not used.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.operators.cooccurrence import CrosstabSpec, count_item_pairs
from formsift.operators.ranking import top_n_per_group
from formsift.questionnaire import (
    ROLES,
    TECHNOLOGY_FAMILIES,
    USED_COLUMNS,
    WANTED_NEXT_COLUMNS,
)


def select_used_and_wanted(df: DataFrame, form: Form, family: str) -> DataFrame:
    """Select a family's packed `used` and `wanted` sets, keeping rows where both are non-empty."""
    layout = form.family_layout(family)
    sets_struct = F.struct(
        form.items(USED_COLUMNS[family], layout).alias("used"),
        form.items(WANTED_NEXT_COLUMNS[family], layout).alias("wanted"),
    )
    sets_df = df.select(F.inline(F.array(sets_struct)))
    return sets_df.where((layout.size("used") > 0) & (layout.size("wanted") > 0))


def _count_pairs_by_family(
    df: DataFrame,
    form: Form,
    transform_spec: Callable[[str, CrosstabSpec], CrosstabSpec] | None = None,
) -> DataFrame:
    """Count (used, new) technology pairs for all families at once.

    If given, `transform_spec` customizes each family's crosstab spec before counting.
    """
    set_columns = {"roles": form.items(ROLES)}
    new_tech_columns = {}
    specs = {}
    for family in TECHNOLOGY_FAMILIES:
        layout = form.family_layout(family)
        used_column = f"{family}_used"
        wanted_column = f"{family}_wanted"
        set_columns[used_column] = form.items(USED_COLUMNS[family], layout)
        set_columns[wanted_column] = form.items(WANTED_NEXT_COLUMNS[family], layout)
        new_tech_columns[f"{family}_new"] = layout.minus(wanted_column, used_column)
        is_eligible = (layout.size(used_column) > 0) & (layout.size(wanted_column) > 0)
        spec = CrosstabSpec(used_column, layout, f"{family}_new", layout, is_eligible)
        specs[family] = transform_spec(family, spec) if transform_spec else spec
    counts_df = count_item_pairs(
        df.withColumns(set_columns).withColumns(new_tech_columns), specs
    )
    return counts_df.withColumnRenamed("crossing", "tech_family")


def count_transitions(df: DataFrame, form: Form) -> DataFrame:
    """Count the transitions from each used technology to each new technology.

    `share` is the fraction of `from_tech` users for whom `to_tech` is new, and `lift` divides it
    by the same fraction over all of the family's rows.
    """
    return (
        _count_pairs_by_family(df, form)
        .where("n_both > 0")
        .selectExpr(
            "tech_family",
            "left_item AS from_tech",
            "right_item AS to_tech",
            "n_both AS n_rows",
            "n_both / n_left AS share",
            "(n_both / n_left) / (n_right / n_rows) AS lift",
        )
    )


def compute_retention(df: DataFrame, form: Form) -> DataFrame:
    """Compute retention, churn, adoption and net growth for each technology."""
    return (
        _count_pairs_by_family(
            df, form, lambda family, spec: spec._replace(right=f"{family}_wanted")
        )
        .where("left_item = right_item AND n_left + n_right > 0")
        .selectExpr(
            "tech_family",
            "left_item AS technology",
            "n_both AS n_staying",
            "n_left - n_both AS n_leaving",
            "n_right - n_both AS n_arriving",
            "try_divide(n_both, n_left) AS retention",
            "try_divide(n_right - n_left, n_left) AS net_growth",
        )
    )


def most_wanted_by_role(df: DataFrame, form: Form, n: int = 3) -> DataFrame:
    """Return the top `n` new technologies by row count for each role and family."""

    def to_role_spec(_: str, spec: CrosstabSpec) -> CrosstabSpec:
        return spec._replace(left="roles", left_layout=form.layout(ROLES))

    counts_df = _count_pairs_by_family(df, form, to_role_spec)
    order_by = [F.desc("n_both"), "right_item"]
    top_df = top_n_per_group(
        counts_df.where("n_both > 0"), ["left_item", "tech_family"], order_by, n
    )
    return top_df.selectExpr(
        "left_item AS role_name",
        "tech_family",
        "place",
        "right_item AS technology",
        "n_both AS n_rows",
        "n_both / n_left AS share",
    )


def compute_pagerank(transitions_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank for each family from the output of `count_transitions`.

    A family's graph has only one node per choice on the form, so the stationary distribution is
    solved for directly rather than by power iteration.
    """

    def solve_pagerank(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
        node_ids, technologies = pd.factorize(
            pd.concat([edges["from_tech"], edges["to_tech"]]), sort=True
        )
        n_nodes = len(technologies)
        weights = np.zeros((n_nodes, n_nodes))
        weights[node_ids[: len(edges)], node_ids[len(edges) :]] = edges["n_rows"]
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = weights / weights.sum(axis=1, keepdims=True)
        teleport_probs = np.full(n_nodes, (1 - damping) / n_nodes)
        scores = np.linalg.solve(
            np.eye(n_nodes) - damping * transition_matrix.T, teleport_probs
        )
        return pd.DataFrame(
            {"tech_family": key[0], "technology": technologies, "score": scores}
        )

    edges = transitions_df.select("tech_family", "from_tech", "to_tech", "n_rows")
    schema = "tech_family string, technology string, score double"
    return edges.groupBy("tech_family").applyInPandas(solve_pagerank, schema)
