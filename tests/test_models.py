"""Test model accuracy on held-out respondents and compare results with non-Spark references."""

import json
import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from formsift.form import Form
from formsift.models.linear import Counts, LinearModel
from formsift.models.salary import (
    fit_salary_model,
    predict_salaries,
    select_salary_examples,
)
from formsift.plans import learning, streams
from formsift.questionnaire import MULTI_VALUE_COLUMNS, USED_COLUMNS
from formsift.sources.tables import read_responses
from tests import awkward
from tests.support import (
    make_choice_rows,
    read_choices,
    read_rows,
    collect_sorted_rows,
    parse_salary,
    write_tables,
)


def extract_selected_choices(row: dict, choices: dict) -> dict[str, set[str]]:
    items = {
        name: {token.strip(" ") for token in (row.get(name) or "").split(";")}
        & choices[name]
        for name in MULTI_VALUE_COLUMNS
    }
    used = {
        f"{family}:{item}"
        for family, name in USED_COLUMNS.items()
        for item in items[name]
    }
    return items | {"technologies": used}


@cache
def people(data_dir: str) -> dict[int, dict[str, set[str]]]:
    """Return the union of each respondent's selected choices across their rows."""
    choices = read_choices(data_dir)
    by_respondent = defaultdict(lambda: defaultdict(set))
    for row in read_rows(data_dir, "survey_responses"):
        for name, items in extract_selected_choices(row, choices).items():
            by_respondent[row["respondent"]][name] |= items
    return by_respondent


def load_developers(data_dir: str, *folds: int) -> dict[int, dict[str, set[str]]]:
    return {
        respondent: answers
        for respondent, answers in people(data_dir).items()
        if respondent % 5 in folds and answers["devtype"] and answers["technologies"]
    }


def build_counts(x: np.ndarray, y: np.ndarray, features, labels) -> Counts:
    sums = (y.sum(axis=0), x.T @ x, x.T @ y)
    return Counts(tuple(features), tuple(labels), len(x), *sums)


def fit_discriminant_model(train_set: dict, shrinkage: float = 0.01) -> LinearModel:
    names, matrices = [], []
    for field in ("technologies", "devtype"):
        sets = [answers[field] for answers in train_set.values()]
        names.append(sorted(set().union(*sets)))
        matrices.append(
            np.array([[name in items for name in names[-1]] for items in sets], float)
        )
    return LinearModel.discriminant(build_counts(*matrices, *names), shrinkage)


def predict_role(model: LinearModel, technologies: set[str]) -> str:
    x = np.array([name in technologies for name in model.features])
    return model.labels[(x @ model.weights + model.intercepts).argmax()]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_discriminant_from_counts_matches_standard_lda():
    rng = np.random.default_rng(1)
    y = rng.random(20_000) < 0.3
    x = (rng.random((20_000, 3)) < np.where(y[:, None], [0.7, 0.2, 0.5], 0.4)).astype(
        float
    )
    model = LinearModel.discriminant(build_counts(x, y[:, None] * 1.0, "abc", "r"), 0.0)

    pos_mean = x[y].mean(axis=0)
    neg_mean = x[~y].mean(axis=0)
    within_cov = np.cov((x - np.where(y[:, None], pos_mean, neg_mean)).T, bias=True)
    weights = np.linalg.solve(within_cov, pos_mean - neg_mean)
    intercept = math.log(y.sum() / (~y).sum()) - weights @ (pos_mean + neg_mean) / 2
    assert model.weights[:, 0] == pytest.approx(weights, rel=1e-3)
    assert model.intercepts[0] == pytest.approx(intercept, rel=1e-3)


def test_classifier_fits_on_training_respondents_only(spark, data_dir, tmp_path):
    result_df = learning.train_role_classifier(spark, data_dir, str(tmp_path))
    model = fit_discriminant_model(load_developers(data_dir, 1, 2, 3, 4))
    expected = [
        (
            respondent,
            ";".join(sorted(answers["devtype"])),
            role,
            role in answers["devtype"],
        )
        for respondent, answers in sorted(load_developers(data_dir, 0).items())
        for role in [predict_role(model, answers["technologies"])]
    ]
    assert collect_sorted_rows(result_df.drop("confidence")) == expected
    assert result_df.where("confidence BETWEEN 0 AND 1").count() == len(expected)
    assert LinearModel.load(spark, f"{tmp_path}/model.json").weights == pytest.approx(
        model.weights
    )


def test_classifier_beats_most_frequent_role_baseline(spark, sample_dir):
    rows = learning.train_role_classifier(spark, sample_dir).collect()
    role_counts = Counter(role for row in rows for role in row.actual_roles.split(";"))
    assert (
        fmean(row.is_hit for row in rows) >= max(role_counts.values()) / len(rows) + 0.3
    )


def test_role_probabilities_have_high_auc_and_are_calibrated(spark, sample_dir, caplog):
    pdf = learning.predict_all_roles(spark, sample_dir).toArrow().to_pandas()
    held_out = load_developers(sample_dir, 0)
    true_roles = {
        (key, role) for key, answers in held_out.items() for role in answers["devtype"]
    }
    assert {
        *zip(pdf.respondent[pdf.has_role], pdf.role_name[pdf.has_role])
    } == true_roles

    auc_by_role = {}
    for role, rows in pdf.groupby("role_name"):
        assert sorted(rows.respondent) == sorted(held_out)
        ranks = rows.probability.rank()[rows.has_role]
        auc_by_role[role] = (ranks.mean() - (len(ranks) + 1) / 2) / (
            len(rows) - len(ranks)
        )
    logged_auc = dict(record.args for record in caplog.records if "ROC" in record.msg)
    assert logged_auc == pytest.approx(auc_by_role, abs=0.002)
    assert fmean(auc_by_role.values()) >= 0.8
    assert pdf.probability.mean() == pytest.approx(pdf.has_role.mean(), abs=0.01)


def test_cross_validation_trains_on_three_folds_and_scores_the_fourth(
    spark, awkward_dir, tmp_path
):
    rows = learning.tune_role_classifier(spark, awkward_dir, str(tmp_path)).collect()
    assert len(rows) == 12
    totals = Counter()
    for row in rows:
        test_set = load_developers(awkward_dir, row.fold).values()
        train_set = load_developers(awkward_dir, *{1, 2, 3, 4} - {row.fold})
        model = fit_discriminant_model(
            train_set, learning.SHRINKAGES[row.setting_no - 1]
        )
        hits = [
            predict_role(model, answers["technologies"]) in answers["devtype"]
            for answers in test_set
        ]
        assert (row.n_train, row.n_test) == (len(train_set), len(test_set))
        assert row.hit_share == pytest.approx(fmean(hits))
        totals[row.setting_no] += row.hit_share
    best = max(totals, key=totals.get)
    assert {row.setting_no for row in rows if row.chosen} == {best}
    refit = fit_discriminant_model(
        load_developers(awkward_dir, 1, 2, 3, 4), learning.SHRINKAGES[best - 1]
    )
    assert LinearModel.load(spark, f"{tmp_path}/model.json").weights == pytest.approx(
        refit.weights
    )


def test_explanations_list_top_weighted_used_technologies(spark, awkward_dir):
    model = fit_discriminant_model(load_developers(awkward_dir, 1, 2, 3, 4))
    expected = []
    for respondent, answers in sorted(load_developers(awkward_dir, *range(5)).items()):
        role = predict_role(model, answers["technologies"])
        weights = dict(zip(model.features, model.weights[:, model.labels.index(role)]))
        positive = sorted(
            name for name in answers["technologies"] if weights.get(name, 0) > 0
        )
        top_features = sorted(positive, key=lambda name: -weights[name])[:3] or [None]
        expected += [
            (respondent, role, rank, name)
            for rank, name in enumerate(top_features, start=1)
        ]
    result_df = learning.explain_role_predictions(spark, awkward_dir)
    assert (
        collect_sorted_rows(
            result_df.select("respondent", "predicted_role", "place", "technology")
        )
        == expected
    )


def test_stream_scores_each_submission_once(spark, data_dir):
    model = fit_discriminant_model(load_developers(data_dir, *range(5)))
    choices = read_choices(data_dir)
    expected = set()
    for row in read_rows(data_dir, "response_feed"):
        items = extract_selected_choices(row, choices)
        role = (
            predict_role(model, items["technologies"])
            if items["technologies"]
            else None
        )
        is_hit = role in items["devtype"] if role and items["devtype"] else None
        expected.add((row["submission_id"], len(items["technologies"]), role, is_hit))
    assert collect_sorted_rows(streams.stream_score_roles(spark, data_dir)) == sorted(
        expected
    )


def test_recommendations_are_three_distinct_unused_languages(spark, data_dir):
    recommendations = defaultdict(list)
    for respondent, *fields in collect_sorted_rows(
        learning.recommend_next_languages(spark, data_dir)
    ):
        recommendations[respondent].append(fields)
    choices = read_choices(data_dir)
    languages = choices["languageworkedwith"] | choices["languagewantednext"]
    for respondent, answers in people(data_dir).items():
        used, rows = answers["languageworkedwith"], recommendations[respondent]
        n_expected = (
            min(len(languages - used), 3) if used and respondent % 5 == 0 else 0
        )
        assert [rank for rank, _, _ in rows] == list(range(1, n_expected + 1))
        assert len({name for _, name, _ in rows} & (languages - used)) == n_expected
        assert all(
            wanted == (name in answers["languagewantednext"])
            for _, name, wanted in rows
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    users = [
        (respondent % 5, answers["languageworkedwith"], answers["languagewantednext"])
        for respondent, answers in people(sample_dir).items()
        if answers["languageworkedwith"]
    ]
    popularity = Counter(
        name for fold, used, wanted in users if fold for name in wanted - used
    )
    baseline = 0
    for fold, used, wanted in users:
        unused = [name for name, _ in popularity.most_common() if name not in used]
        baseline += len(wanted.intersection(unused[:3])) if fold == 0 else 0
    hits = (
        learning.recommend_next_languages(spark, sample_dir).where("is_wanted").count()
    )
    assert hits >= 1.1 * baseline


@pytest.mark.parametrize(
    ("job", "answers", "outcome"),
    [
        (
            learning.recommend_next_languages,
            {"languagewantednext": "Newspeak"},
            "is_wanted",
        ),
        (learning.predict_all_roles, {"devtype": "Tester"}, "has_role"),
        (learning.predict_salary, {"convertedsalary": "7"}, "salary"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, answers, outcome
):
    tables = awkward.generate_tables()
    tables["survey_responses"] = [
        row if row["respondent"] % 5 else row | answers
        for row in tables["survey_responses"]
    ]
    before, after = (
        {
            *job(spark, folder)
            .drop(outcome)
            .toArrow()
            .to_pandas()
            .round(4)
            .itertuples(index=False)
        }
        for folder in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert before and before <= after


def test_saved_salary_model_beats_median_baseline(
    spark, sample_dir, awkward_dir, tmp_path
):
    rows = collect_sorted_rows(
        learning.predict_salary(spark, sample_dir, str(tmp_path))
    )
    observed = [
        (row["respondent"], salary)
        for row in read_rows(sample_dir, "survey_responses")
        if (salary := parse_salary(row["convertedsalary"]))
    ]
    assert [row[:2] for row in rows] == sorted(
        row for row in observed if row[0] % 5 == 0
    )
    train_median = median(salary for respondent, salary in observed if respondent % 5)
    error = median(abs(salary - predicted) for _, salary, predicted in rows)
    assert error <= 0.75 * median(abs(salary - train_median) for _, salary, _ in rows)

    unseen_df = select_salary_examples(read_responses(spark, awkward_dir))
    predictions = predict_salaries(
        PipelineModel.load(f"{tmp_path}/model"), unseen_df
    ).collect()
    assert all(0 < row.predicted_salary < math.inf for row in predictions)


def test_salary_model_fits_high_cardinality_country_column(spark):
    salaries = {f"Land {i}": 1000.0 * (1 + i % 50) for i in range(600)}
    form = Form(
        {"country": dict(zip(salaries, range(600))), "devtype": {"Boss": 1, "Clerk": 2}}
    )
    rows = [
        (0, country, roles, str(factor * salary))
        for country, salary in salaries.items()
        for roles, factor in (("Clerk", 1), ("Clerk;Boss", 2), ("Clerk ;  Boss ", 2))
    ]
    schema = "respondent bigint, country string, devtype string, convertedsalary string"
    examples_df = select_salary_examples(
        spark.createDataFrame(rows, schema), ["country", "devtype"]
    )
    model = fit_salary_model(examples_df, form, ["country", "devtype"])
    for row in predict_salaries(model, examples_df).collect():
        assert row.predicted_salary == pytest.approx(row.salary, rel=0.06)


def check_segments(spark, data_dir: str, output_dir) -> pd.DataFrame:
    result_df = learning.segment_respondents(spark, data_dir, str(output_dir))
    pdf = result_df.toArrow().to_pandas().set_index("respondent").sort_index()
    languages = {
        key: answers["languageworkedwith"] for key, answers in people(data_dir).items()
    }
    indicators = {
        key: dict.fromkeys(used, 1) for key, used in languages.items() if used
    }
    vectors = pd.DataFrame(indicators).T.fillna(0).sort_index()
    assert list(pdf.index) == list(vectors.index)
    assert list(pdf.n_languages) == list(vectors.sum(axis=1))
    assert pdf.segment.groupby(vectors.apply(tuple, axis=1)).nunique().max() == 1
    residuals = vectors - vectors.groupby(pdf.segment).transform("mean")
    assert list(pdf.distance) == pytest.approx(list((residuals**2).sum(axis=1)))
    summaries = json.loads((output_dir / "segments.json").read_text())
    assert {int(n): segment["size"] for n, segment in summaries.items()} == Counter(
        pdf.segment
    )
    return pdf.assign(unsegmented=((vectors - vectors.mean()) ** 2).sum(axis=1))


def test_segmentation_reduces_sum_of_squared_distances(spark, data_dir, tmp_path):
    pdf = check_segments(spark, data_dir, tmp_path)
    assert set(pdf.segment) == set(range(8))
    assert pdf.distance.sum() <= 0.85 * pdf.unsegmented.sum()


@pytest.mark.parametrize("n_sets", [1, 3, 8])
def test_few_distinct_language_sets_get_one_segment_each(spark, tmp_path, n_sets):
    languages = list("abcdefgh")
    responses = [
        {"respondent": respondent, "languageworkedwith": value}
        for respondent, value in enumerate(
            [*languages[:n_sets], *["a"] * 50, "NA", None]
        )
    ]
    choice_rows = make_choice_rows(languageworkedwith=languages)
    data_dir = write_tables(
        tmp_path / "in", survey_responses=responses, answer_choices=choice_rows
    )
    assert check_segments(spark, data_dir, tmp_path / "out").segment.nunique() == n_sets


@pytest.mark.parametrize("job", [*learning.JOBS, streams.stream_score_roles])
def test_empty_survey_returns_no_predictions(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == 12 * (
        job is learning.tune_role_classifier
    )
