"""Test that special characters in column names do not affect operator results."""

from types import SimpleNamespace

import pytest

from formsift.form import Form
from formsift.operators import (
    association,
    duplicates,
    encoding,
    imputation,
    missingness,
    multi_value,
    outliers,
    peers,
    profiling,
    sketches,
)
from formsift.sources.tables import create_small_df
from tests.support import assert_same_rows

# Map each column role to a name with special characters, as found in exported headers.
SPECIAL_COLUMN_NAMES = {
    "key": "No.",
    "one": "Q1.a `home`",
    "many": "${env:HOME} tools",
    "pay": "Pay (net.)",
}
ROWS = [
    (1, "a", "a;b", 1.0),
    (1, "a", None, 2.0),
    (2, "b", "b", None),
    (3, "b", "b", None),
    (None, "NA", "a; c", 90.0),
    (None, "a", "a", 70.0),
]

OPERATIONS = {
    "describe": lambda df, form, cols: profiling.describe(df),
    "top_answers": lambda df, form, cols: profiling.top_answers(
        df, [cols.one, cols.many]
    ),
    "top_values": lambda df, form, cols: profiling.top_values(df, cols.many),
    "distinct": lambda df, form, cols: sketches.distinct_estimates(df),
    "percentiles": lambda df, form, cols: sketches.estimate_percentiles(
        df, cols.one, cols.pay, [50]
    ),
    "missing": lambda df, form, cols: missingness.missing_profile(df),
    "audit": lambda df, form, cols: duplicates.audit_duplicates(df, cols.key),
    "conflicts": lambda df, form, cols: duplicates.find_key_conflicts(
        df, cols.key, [cols.many]
    ),
    "complete": lambda df, form, cols: duplicates.keep_most_complete(
        df, cols.key, [cols.one, cols.many]
    ),
    "resent": lambda df, form, cols: duplicates.find_duplicate_answers_across_keys(
        df, cols.key, [cols.many], 1
    ),
    "median": lambda df, form, cols: imputation.fill_group_median(
        df, cols.pay, [cols.one]
    ),
    "backoff": lambda df, form, cols: peers.fill_with_backoff(
        df, cols.many, [cols.one]
    ),
    "accuracy": lambda df, form, cols: peers.leave_one_out_accuracy(
        df, cols.many, [cols.one], cols.one
    ),
    "quartiles": lambda df, form, cols: outliers.count_iqr_outliers(
        df, cols.one, cols.pay
    ),
    "split": lambda df, form, cols: multi_value.split_items(df, cols.key, [cols.many]),
    "standardize": lambda df, form, cols: multi_value.standardize(
        df, form, [cols.many], [cols.many]
    ),
    "rank": lambda df, form, cols: multi_value.rank_items(
        df, form, [cols.many], cols.one
    ),
    "one_hot": lambda df, form, cols: encoding.one_hot(df, form, cols.key, [cols.one])[
        0
    ],
    "crosstab": lambda df, form, cols: association.crosstab(
        df, form, cols.one, cols.many
    ),
}


@pytest.mark.parametrize("operator", OPERATIONS)
def test_special_characters_in_column_names_do_not_affect_results(spark, operator):
    df = create_small_df(spark, ROWS, "key int, one string, many string, pay double")

    def run_operator(names: dict[str, str]):
        form = Form(dict.fromkeys([names["one"], names["many"]], {"a": 1, "b": 2}))
        return OPERATIONS[operator](
            df.toDF(*names.values()), form, SimpleNamespace(**names)
        )

    expected = run_operator({role: role for role in SPECIAL_COLUMN_NAMES})
    actual = (
        run_operator(SPECIAL_COLUMN_NAMES)
        .toDF(*expected.columns)
        .replace({name: role for role, name in SPECIAL_COLUMN_NAMES.items()})
    )
    assert_same_rows(actual, expected.toArrow())
