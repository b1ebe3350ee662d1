"""Raking weights reproduce the population's marginal distributions."""

from collections import Counter

import pytest

from formsift.form import Form
from formsift.operators.weighting import Raking
from formsift.plans import cleaning
from formsift.plans.cleaning_sql import CLEAN_SURVEY
from formsift.sources.tables import create_small_df
from tests.support import assert_same_rows, read_choices, read_rows, run_sql

FORM = Form({"a": {"x": 1, "y": 2}, "b": {"x": 1, "y": 2}})


def table(spark, **counts: int):
    return create_small_df(spark, Counter(counts).elements(), "a string, b string")


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    sample = table(spark, xx=4, xy=2, yx=1, yy=3)
    raking = Raking.fit(sample, table(spark, xx=3, yx=3, yy=4), FORM, ["a", "b"])
    totals = (
        sample.withColumn("weight", raking.weight()).groupBy("a", "b").sum().collect()
    )
    xx, xy, yx, yy = (total for _, _, total in sorted(totals))
    assert (xx + xy, xx + yx, xx + xy + yx + yy) == pytest.approx((3, 6, 10))
    assert xx * yy / (xy * yx) == pytest.approx(4 * 3 / (2 * 1))
    assert raking.effective_rows < 10


def test_raking_warns_on_infeasible_marginals(spark, caplog):
    sample = table(spark, xx=1, yy=1)
    raking = Raking.fit(sample, table(spark, xy=9, yx=1), FORM, ["a", "b"])
    assert "lacks combinations" in caplog.text
    assert sum(
        row[0] for row in sample.select(raking.weight()).collect()
    ) == pytest.approx(2)


def test_raking_matches_marginals_of_six_high_cardinality_columns(spark):
    columns = list("abcdef")
    form = Form(dict.fromkeys(columns, {str(i): i for i in range(30)}))
    answer_exprs = [
        f"string(pmod(xxhash64(id, '{column}'), 30)) AS {column}" for column in columns
    ]
    population = spark.range(20_000).selectExpr("id", *answer_exprs)
    sample = population.where("id % 40 < int(a) + 5")
    weighted_df = sample.withColumn(
        "weight", Raking.fit(sample, population, form, columns).weight()
    )
    weighted_pdf = weighted_df.toPandas()
    population_pdf = population.toPandas()
    for column in columns:
        shares = weighted_pdf.groupby(column).weight.sum() / len(weighted_pdf)
        assert dict(shares) == pytest.approx(
            dict(population_pdf[column].value_counts(normalize=True))
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_weighted_survey_matches_raw_marginals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weighted_df = cleaning.weight_cleaned_survey(spark, data_dir)
    assert_same_rows(weighted_df.drop("weight"), run_sql(data_dir, CLEAN_SURVEY))

    weighted_rows = weighted_df.collect()
    raw_rows = read_rows(data_dir, "survey_responses")
    assert sum(row.weight for row in weighted_rows) == pytest.approx(len(weighted_rows))
    for column in cleaning.WEIGHTING_COLUMNS:
        raw_counts, weighted_counts = (
            Counter((row[column] or "").strip(" ") for row in raw_rows),
            Counter(),
        )
        for row in weighted_rows:
            weighted_counts[row[column].strip(" ")] += row.weight
        choices = read_choices(data_dir)[column]
        ratios = [
            weighted_counts[answer] / raw_counts[answer]
            for answer in weighted_counts
            if answer in choices
        ]
        assert ratios == pytest.approx(ratios[:1] * len(ratios))
