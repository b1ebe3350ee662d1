"""Test multiple imputation on a synthetic survey with known ground truth."""

import random
from functools import partial
from statistics import fmean, variance

import numpy as np
import pytest
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.models import multiple_imputation
from formsift.models.multiple_imputation import impute
from formsift.models.pooling import pool_mean_salaries
from formsift.plans import learning
from formsift.questionnaire import ANSWER_COLUMNS, BACKGROUND_COLUMNS
from formsift.sources.storage import Files, get_shared_folder
from formsift.sources.tables import create_small_df
from tests.support import read_rows, collect_sorted_rows

SALARY_BY_COUNTRY = {"Poor": 20_000, "Middling": 40_000, "Rich": 90_000}
FORM = Form(
    {"country": dict(zip(SALARY_BY_COUNTRY, [1, 2, 3])), "age": {"Young": 1, "Old": 2}}
)
SCHEMA = "respondent bigint, country string, age string, pay string"


def survey() -> tuple[list[tuple], list[tuple]]:
    """Return ground-truth and observed rows. Most salaries in the rich country are unobserved."""
    rng = random.Random(4)
    truth, observed = [], []
    for respondent in range(3000):
        country = rng.choice(list(SALARY_BY_COUNTRY))
        age = rng.choice(["Young", "Old"])
        pay = round(
            SALARY_BY_COUNTRY[country]
            * (1.3 if age == "Old" else 1)
            * rng.lognormvariate(0, 0.2)
        )
        mask_pay = rng.random() < (0.7 if country == "Rich" else 0.1)
        observed_country = (
            country
            if mask_pay or rng.random() < 0.9
            else rng.choice([None, "NA", "Atlantis"])
        )
        truth.append((respondent, country, age, pay))
        observed.append(
            (
                respondent,
                observed_country,
                age,
                rng.choice(["NA", "0"]) if mask_pay else str(pay),
            )
        )
    return truth, observed


TRUTH, STATED = survey()


def run_imputation(df):
    return impute(df, FORM, "respondent", ["country", "age"], "pay")


@pytest.fixture(scope="module")
def imputed(spark):
    result = run_imputation(create_small_df(spark, STATED, SCHEMA))
    assert result.settled
    return result.rows


def test_imputes_missing_values_and_preserves_observed_values(imputed):
    rows = imputed.collect()
    assert len(rows) == 5 * len(STATED)
    for row in rows:
        _, country, age, pay = STATED[row.respondent]
        assert (
            row.country == country
            if country in SALARY_BY_COUNTRY
            else row.country in SALARY_BY_COUNTRY
        )
        assert row.age == age
        assert row.salary_was_filled == (pay in ("NA", "0"))
        assert row.salary > 0 if row.salary_was_filled else row.salary == float(pay)


def test_imputed_salaries_stay_within_observed_range(imputed):
    ranges_df = imputed.groupBy("salary_was_filled").agg(
        F.min("salary"), F.max("salary")
    )
    (_, min_observed, max_observed), (_, min_imputed, max_imputed) = (
        collect_sorted_rows(ranges_df)
    )
    assert min_observed - 1e-6 <= min_imputed < max_imputed <= max_observed + 1e-6


def test_missing_country_is_usually_recovered_from_salary(imputed):
    imputed_rows = [
        row
        for row in imputed.collect()
        if STATED[row.respondent][1] not in SALARY_BY_COUNTRY
    ]
    assert fmean(row.country == TRUTH[row.respondent][1] for row in imputed_rows) > 0.85


def test_pooled_mean_corrects_nonresponse_bias(imputed):
    overall = pool_mean_salaries(imputed, []).first()
    observed_mean = fmean(float(pay) for *_, pay in STATED if pay not in ("NA", "0"))
    assert (
        observed_mean
        < overall.ci_low
        < fmean(pay for *_, pay in TRUTH)
        < overall.ci_high
    )
    assert overall.ci_high - overall.ci_low < 0.1 * overall.mean_salary


def test_estimates_are_pooled_by_rubins_rules(imputed):
    rich_rows = imputed.filter("country = 'Rich'").collect()
    imputations = [
        [row.salary for row in rich_rows if row.imputation_no == i] for i in range(1, 6)
    ]
    within_var = fmean(variance(salaries) / len(salaries) for salaries in imputations)
    between_var = (1 + 1 / 5) * variance(map(fmean, imputations))
    pooled = pool_mean_salaries(imputed, ["country"]).filter("answer = 'Rich'").first()
    assert pooled.mean_salary == pytest.approx(fmean(map(fmean, imputations)))
    assert pooled.std_error**2 == pytest.approx(within_var + between_var)
    assert pooled.missing_information == pytest.approx(
        between_var / (within_var + between_var)
    )
    assert pooled.missing_information > 0.1


def test_imputed_values_are_independent_of_partitioning(spark):
    observed_df = create_small_df(spark, STATED, SCHEMA)
    original, repartitioned = (
        collect_sorted_rows(
            impute(df, FORM, "respondent", ["country", "age"], "pay", max_steps=2).rows
        )
        for df in (observed_df, observed_df.repartition(5))
    )
    assert [row[:4] for row in original] == [row[:4] for row in repartitioned]
    assert [row[4] for row in original] == pytest.approx(
        [row[4] for row in repartitioned]
    )


def test_multi_value_items_are_imputed_and_used_as_predictors_without_complete_cases(
    spark,
):
    form = Form(
        {"age": {"Young": 1, "Old": 2}, "roles": {"Boss": 1, "Owner": 2, "Intern": 3}}
    )
    profiles = [("Old", "Boss;Owner", "90000"), ("Young", "Intern", "10000")]
    observed = [
        (n, *(None if i == n % 3 else value for i, value in enumerate(profiles[n % 2])))
        for n in range(600)
    ]
    df = create_small_df(
        spark, observed, "respondent bigint, age string, roles string, pay string"
    )
    run_impute = partial(
        impute, df, form, "respondent", ["age", "roles"], "pay", ["roles"]
    )
    assert not run_impute(max_steps=3).settled
    rows = run_impute(max_steps=8).rows.collect()
    assert (
        fmean(
            r.roles == profiles[r.respondent % 2][1]
            for r in rows
            if r.respondent % 3 == 1
        )
        > 0.8
    )
    assert (
        fmean(
            (r.salary > 30_000) == (r.age == "Old") for r in rows if r.salary_was_filled
        )
        > 0.9
    )


def test_job_imputes_all_edge_case_rows(spark, awkward_dir, tmp_path):
    pooled = learning.multiple_imputation_salary(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert {row.column_name for row in pooled} == {"(all)", "country", "yearscoding"}
    assert all(row.ci_low < row.mean_salary < row.ci_high for row in pooled)
    assert all(row.settled for row in pooled)
    complete_df = spark.read.parquet(f"{tmp_path}/imputations").dropna()
    assert set(complete_df.columns) > {
        *ANSWER_COLUMNS[:-1],
        *BACKGROUND_COLUMNS,
        "salary",
    }
    assert complete_df.count() == 5 * len(read_rows(awkward_dir, "survey_responses"))


def test_retained_chain_storage_does_not_grow_with_iterations(spark, monkeypatch):
    monkeypatch.setattr(multiple_imputation, "has_settled", lambda before, after: False)
    observed_df = create_small_df(spark, STATED, SCHEMA)
    get_size = Files(spark).size

    def measure_retained_bytes(n_steps: int) -> int:
        before = get_size(get_shared_folder(spark))
        result = impute(
            observed_df,
            FORM,
            "respondent",
            ["country", "age"],
            "pay",
            max_steps=n_steps,
        )
        assert (result.n_steps, result.rows.count()) == (n_steps, 5 * len(STATED))
        return get_size(get_shared_folder(spark)) - before

    assert measure_retained_bytes(5) < 1.2 * measure_retained_bytes(2)


def test_gram_matrices_include_all_completed_rows(spark_at_scale, monkeypatch):
    choices = {
        "town": [f"Town {n:03}" for n in range(300)],
        "tools": [f"Tool {n:02}" for n in range(70)],
        "unasked": [],
        "age": ["Old", "Young"],
    }
    form = Form(
        {
            name: dict(zip(options, range(len(options))))
            for name, options in choices.items()
        }
    )
    rng, observed = random.Random(5), []
    for i in range(700):
        tools = ";".join(
            sorted(rng.sample(choices["tools"], rng.choice([1, 3, 9, 70])))
        )
        town = rng.choice(choices["town"])
        age = rng.choice(choices["age"])
        values = town, tools, None, age, rng.lognormvariate(10, 1)
        observed.append(
            (f"no. {i}", *(value if rng.random() < 0.7 else None for value in values))
        )
    observed.append((None,) * 6)
    schema = (
        "id string, town string, tools string, unasked string, age string, pay double"
    )

    def make_equal_weight_sampler(uniform=multiple_imputation._uniforms()):
        return lambda hashes, indices: np.where(
            np.c_[indices] < 5, np.exp(-1), uniform(hashes, indices)
        )

    captured = []
    monkeypatch.setattr(multiple_imputation, "_BLOCK_ROWS", 32)
    monkeypatch.setattr(multiple_imputation, "_uniforms", make_equal_weight_sampler)
    monkeypatch.setattr(
        multiple_imputation, "has_settled", lambda _, after: captured.append(after)
    )
    df = create_small_df(spark_at_scale, observed, schema)
    rows = impute(
        df, form, "id", list(choices), "pay", ["tools"], max_steps=3
    ).rows.collect()

    assert len(rows) == 5 * len(observed)
    observed_by_id = {row[0]: row[1:] for row in observed}
    expected = np.zeros_like(captured[0])
    for row in rows:
        assert all(
            value in (None, filled)
            for value, filled in zip(observed_by_id[row.id], row[2:])
        )
        assert row.town and row.tools and row.age and row.unasked is None
        selected = {row.town, *row.tools.split(";"), row.age}
        terms = [
            *(c in selected for options in choices.values() for c in options),
            np.log(row.salary),
            1,
        ]
        expected[row.imputation_no - 1, 1 - row.salary_was_filled] += np.outer(
            terms, terms
        )
    np.testing.assert_allclose(captured[0], expected, rtol=1e-10)
