"""Test backtest results and shuffle volume on skewed and edge-case data."""

import random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from formsift.operators import backtesting
from formsift.operators.lookups import hot_key_depth
from formsift.sources.tables import create_small_df
from tests.support import is_gap, collect_sorted_rows, parse_salary
from tests.test_against_plain_python import predict_out_of_fold, mode

GROUP_KEYS = ("land", "town", "street")
GROUPING_LEVELS = [GROUP_KEYS[:n_keys] for n_keys in (3, 2, 1, 0)]


@pytest.fixture(params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_edge_case_rows(sample_value) -> list[dict]:
    """Generate rows with hot keys at every level, missing keys, and duplicate rows and IDs."""
    rng, rows = random.Random(5), []
    for _ in range(900):
        key_values = [
            rng.choice([None, " NA", *"abcdefghijklmnopqrstuvw"[:n]])
            for n in (23, 9, 4)
        ]
        depth = rng.choice([0, 0, 1, 2, 3])
        key_values[:depth] = depth * ["hot"]
        response = {"respondent": rng.randrange(-300, 300), "cell": sample_value(rng)}
        rows.append(dict(zip(GROUP_KEYS, key_values)) | response)
    return rows + rows[::7]


def create_df_with_folds(spark, rows):
    schema = "land string, town string, street string, respondent bigint, cell string"
    return backtesting.with_folds(
        create_small_df(spark, rows, schema).repartition(3), "respondent"
    )


def collect_mean_errors(trials) -> dict[str, tuple]:
    return {
        row[1]: row[2:]
        for row in collect_sorted_rows(backtesting.summarize_errors([trials], []))
    }


def expected_errors(observed: list[tuple], predictions: list, error_fn):
    errors = [
        error_fn(actual, pred)
        for (_, actual), pred in zip(observed, predictions)
        if pred is not None
    ]
    return pytest.approx((len(observed), len(errors), fmean(errors)), rel=1e-12)


def test_peer_predictions_match_python_for_hot_and_regular_keys(session):
    rows = generate_edge_case_rows(
        lambda rng: rng.choice([None, "", "Unknown", "C", "c", "Go", "Go ", "Ü"])
    )
    observed = [(row, row["cell"]) for row in rows if not is_gap(row["cell"])]
    peer_predictions = [
        None if pred == "Unknown" else pred
        for pred in predict_out_of_fold(observed, [GROUP_KEYS], mode)
    ]
    df = create_df_with_folds(session, [row.values() for row in rows])
    assert collect_mean_errors(
        backtesting.backtest_group_fills(df, "cell", GROUP_KEYS, "Unknown")
    ) == {
        "peers": expected_errors(observed, peer_predictions, str.__ne__),
        "backoff": expected_errors(
            observed, predict_out_of_fold(observed, GROUPING_LEVELS, mode), str.__ne__
        ),
    }


def test_null_id_row_trains_every_fold_but_gets_no_prediction(spark):
    rows = [
        (f"land{n}", "a", "b", key, f"L{n}") for n in range(40) for key in (None, n)
    ]
    trials = backtesting.backtest_group_fills(
        create_df_with_folds(spark, rows), "cell", GROUP_KEYS, "Unknown"
    )
    assert collect_mean_errors(trials) == {
        "peers": (80, 40, 0.0),
        "backoff": (80, 40, 0.0),
    }


def test_groups_without_hot_keys_share_one_shuffle(spark, monkeypatch, capsys):
    row_counts = []
    original_modes = backtesting._winners_of_other_folds

    def spy_on_modes(votes, keys):
        row_counts.append(votes.count())
        return original_modes(votes, keys)

    monkeypatch.setattr(backtesting, "_winners_of_other_folds", spy_on_modes)
    rows = [(f"land{n % 99}", "a", "b", n, f"L{n}") for n in range(1000)]
    backtesting.backtest_group_fills(
        create_df_with_folds(spark, rows), "cell", GROUP_KEYS, "Unknown"
    ).explain()
    assert row_counts == [1000]
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_large_groups_do_not_skew_partitions(spark):
    # 20 distinct `land` keys share 8 partitions.
    rows = [(f"land{n % 20}", str(n), "b", n, f"L{n}") for n in range(1000)]
    trials = backtesting.backtest_group_fills(
        create_df_with_folds(spark, rows), "cell", GROUP_KEYS, "Unknown"
    )
    partition_ids = (
        trials.filter("fill_rule = 'peers'").select(F.spark_partition_id()).collect()
    )
    assert max(map(partition_ids.count, set(partition_ids))) < 1000 / 8 / 2


@pytest.mark.parametrize("depth", [1, 2, 3])
@pytest.mark.parametrize("key", ["hot", None])
def test_hot_key_rows_are_spread_across_partitions(spark, key, depth):
    rows = [(*depth * [key], *(3 - depth) * [str(n)], n, f"L{n}") for n in range(1000)]
    initial_columns = (
        "cell AS answer",
        "1 AS n_rows",
        "NULL AS guess",
        "NULL AS fill_level",
    )
    votes = create_df_with_folds(spark, rows).selectExpr("*", *initial_columns)
    votes = votes.withColumn(
        backtesting._HOT_LEVEL, hot_key_depth(votes, GROUP_KEYS, n_tasks=32)
    )
    partition_ids = (
        backtesting._predict_within_partitions(votes, GROUP_KEYS)
        .select(F.spark_partition_id())
        .collect()
    )
    assert max(map(partition_ids.count, set(partition_ids))) < 1000 / 8


def test_out_of_fold_medians_are_exact(session):
    edge_cases = [
        None,
        "NA",
        "0",
        "-5",
        "5e-324",
        "1e-300",
        "1024",
        "1023.9999999999999",
        "9e6",
    ]
    rows = generate_edge_case_rows(
        lambda rng: rng.choice([rng.choice(edge_cases), str(rng.lognormvariate(7, 1))])
    )
    # In this group, values differ by orders of magnitude between folds.
    for n in range(23):
        rows.append(
            dict.fromkeys(GROUP_KEYS, "apart")
            | {"respondent": n, "cell": f"{n + 1}e{n % 5}"}
        )
    observed = [(row, number) for row in rows if (number := parse_salary(row["cell"]))]
    trials = backtesting.backtest_numeric_fills(
        create_df_with_folds(session, [r.values() for r in rows]), "cell", GROUP_KEYS
    )
    expected = expected_errors(
        observed,
        predict_out_of_fold(observed, GROUPING_LEVELS, median),
        lambda a, b: abs(a - b),
    )
    assert collect_mean_errors(trials)["group_median"] == expected


def test_only_values_near_median_are_ranked_individually(spark, monkeypatch):
    captured_counts = []
    original_medians = backtesting.medians

    def spy_on_medians(counts, keys):
        captured_counts.append(counts)
        return original_medians(counts, keys)

    monkeypatch.setattr(backtesting, "medians", spy_on_medians)
    rows = [("a", "b", "c", n, str(n + 1)) for n in range(1000)]
    backtesting.backtest_numeric_fills(
        create_df_with_folds(spark, rows), "cell", GROUP_KEYS
    )
    (counts,) = captured_counts
    n_copies = 1000 * len(GROUPING_LEVELS) * (backtesting.N_FOLDS - 1)
    assert counts.table.agg(F.sum("n_rows")).first()[0] == n_copies
    assert counts.n_rows < n_copies / 10
