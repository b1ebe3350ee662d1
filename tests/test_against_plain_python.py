"""Compare jobs that have no SQL equivalent against plain Python reference implementations."""

import json
import math
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from formsift.plans import cleaning, files, filling, intake, technologies
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    LANGUAGES,
    PEER_KEYS,
    SALARY,
    USED_COLUMNS,
)
from tests.support import (
    is_gap,
    read_choices,
    read_rows,
    collect_sorted_rows,
    parse_salary,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def mode(values: list[str]) -> str:
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def predict_out_of_fold(
    observed: list[tuple], key_sets: list[tuple], aggregate
) -> list:
    """Predict each (row, value) pair from the first of its groups with data in other folds."""
    groups, cache = defaultdict(list), {}

    def get_groups(row: dict) -> list[tuple]:
        row_groups = (tuple(row[key] for key in keys) for keys in key_sets)
        return [group for group in row_groups if not any(map(is_gap, group))]

    def predict(group: tuple, fold: int):
        if (group, fold) not in cache:
            train_values = [
                value for row_fold, value in groups[group] if row_fold != fold
            ]
            cache[group, fold] = aggregate(train_values) if train_values else None
        return cache[group, fold]

    for row, value in observed:
        for group in get_groups(row):
            groups[group].append((row["respondent"] % 5, value))
    candidates = (
        (predict(group, row["respondent"] % 5) for group in get_groups(row))
        for row, _ in observed
    )
    return [next(filter(None, row_candidates), None) for row_candidates in candidates]


def test_fill_rules_are_backtested_on_every_observed_value(spark, data_dir):
    rows = read_rows(data_dir, "survey_responses")
    expected = []

    def add_expected(
        name: str, rule: str, observed: list[tuple], predictions: list
    ) -> None:
        pairs = [
            (actual, pred)
            for (_, actual), pred in zip(observed, predictions)
            if pred is not None
        ]
        errors = [
            abs(actual - pred) if name == SALARY else actual != pred
            for actual, pred in pairs
        ]
        expected.append(
            (name, rule, len(observed), len(errors), fmean(errors) if errors else None)
        )

    for name in (
        "yearscoding",
        "jobsatisfaction",
        "age",
        "employment",
        "country",
        LANGUAGES,
    ):
        observed = [(row, row[name]) for row in rows if not is_gap(row[name])]
        add_expected(name, "mode", observed, predict_out_of_fold(observed, [()], mode))
        if name == "yearscoding":
            add_expected(name, "constant", observed, ["0-2 years"] * len(observed))
    peer_predictions = predict_out_of_fold(observed, [PEER_KEYS], mode)
    add_expected(
        LANGUAGES,
        "peers",
        observed,
        [None if pred == "Unknown" else pred for pred in peer_predictions],
    )
    add_expected(
        LANGUAGES,
        "backoff",
        observed,
        predict_out_of_fold(observed, [PEER_KEYS[: 5 - n] for n in range(6)], mode),
    )
    observed = [(row, salary) for row in rows if (salary := parse_salary(row[SALARY]))]
    add_expected(SALARY, "mean", observed, predict_out_of_fold(observed, [()], fmean))
    levels = [("country", "yearscoding"), ("country",), ()]
    add_expected(
        SALARY, "group_median", observed, predict_out_of_fold(observed, levels, median)
    )

    result = collect_sorted_rows(filling.backtest_fill_rules(spark, data_dir))
    assert result == [pytest.approx(row) for row in sorted(expected)]


def test_premiums_match_full_least_squares_solution(spark, data_dir):
    choices = read_choices(data_dir)
    strata = ("country", "yearscoding", "employment")
    samples = []
    for row in read_rows(data_dir, "survey_responses"):
        stratum = tuple((row[name] or "").strip(" ") for name in strata)
        used_technologies = {
            f"{family}:{item.strip(' ')}"
            for family, column in USED_COLUMNS.items()
            for item in (row[column] or "").split(";")
            if item.strip(" ") in choices[column]
        }
        is_valid_stratum = all(
            answer in choices[name] for name, answer in zip(strata, stratum)
        )
        if used_technologies and is_valid_stratum and parse_salary(row[SALARY]):
            samples.append(
                (used_technologies | {stratum}, math.log(parse_salary(row[SALARY])))
            )
    terms = set().union(*(features for features, _ in samples))
    tech_names = sorted(term for term in terms if isinstance(term, str))
    terms = [*tech_names, *(terms - set(tech_names))]
    design = np.array(
        [term in features for features, _ in samples for term in terms], float
    )
    design = design.reshape(len(samples), len(terms))
    log_salary = np.array([value for _, value in samples])
    penalties = np.diag([float(term in tech_names) for term in terms])
    coefficients = np.linalg.solve(design.T @ design + penalties, design.T @ log_salary)

    expected = []
    for name, mask, coefficient in zip(tech_names, design.T == 1, coefficients):
        raw_premium = (
            None
            if mask.all()
            else math.exp(log_salary[mask].mean() - log_salary[~mask].mean())
        )
        expected.append(
            pytest.approx((name, mask.sum(), raw_premium, math.exp(coefficient)))
        )
    assert (
        collect_sorted_rows(technologies.technology_salary_premiums(spark, data_dir))
        == expected
    )


def test_consolidation_keeps_best_record_per_respondent_and_counts_reconcile(
    spark, data_dir, tmp_path
):
    csv_rows = files.load_csv_with_quarantine(spark, data_dir).toArrow().to_pylist()
    records = {
        "feed": read_rows(data_dir, "response_feed"),
        "survey": read_rows(data_dir, "survey_responses"),
        "csv": csv_rows,
        "upload": files.load_uploads_by_header(spark, data_dir).toArrow().to_pylist(),
    }
    submissions = {row["submission_id"]: row for row in records["feed"]}
    by_respondent = defaultdict(lambda: defaultdict(list))
    for channel, rows in (records | {"feed": submissions.values()}).items():
        for row in rows:
            by_respondent[row["respondent"]][channel].append(row)
    rejected = by_respondent.pop(None, {})

    def recency_key(row: dict) -> tuple:
        submitted_at = row["submitted_at"]
        return (
            submitted_at is not None,
            submitted_at,
            row["received_at"],
            row["submission_id"],
        )

    def missingness_key(row: dict) -> tuple:
        answers = [row[name] for name in ANSWER_COLUMNS]
        return sum(map(is_gap, answers)), [
            (answer is not None, answer) for answer in answers
        ]

    expected = []
    for respondent, by_channel in sorted(by_respondent.items()):
        channel, rows = next(iter(by_channel.items()))
        best = (
            max(rows, key=recency_key)
            if channel == "feed"
            else min(rows, key=missingness_key)
        )
        n_forms = sum(map(len, by_channel.values()))
        expected.append(
            (respondent, channel, n_forms, *(best[name] for name in ANSWER_COLUMNS))
        )
    assert (
        collect_sorted_rows(
            intake.consolidate_survey_channels(spark, data_dir, str(tmp_path))
        )
        == expected
    )

    quarantine_counts = Counter(
        r.channel for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    )
    for channel, counts in json.loads((tmp_path / "report.json").read_text()).items():
        assert counts.pop("read") == len(records[channel]) == sum(counts.values())
        assert (
            counts["quarantined"]
            == quarantine_counts[channel]
            == len(rejected.get(channel, ()))
        )
        assert counts["kept"] == sum(row[1] == channel for row in expected)
    assert cleaning.read_selected_responses(spark, str(tmp_path)).count() == len(
        expected
    )
