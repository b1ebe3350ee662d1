"""Test valid salaries whose squares overflow or underflow against exact arithmetic."""

import math
from statistics import mean, stdev

import pytest

from formsift.operators.cleaning import Cleaner
from formsift.operators.outliers import Summary
from formsift.operators.profiling import describe
from formsift.plans import cleaning, salaries, streams
from formsift.sources.tables import create_small_df
from tests.support import collect_sorted_rows, write_tables
from tests.test_cleaning import form, table

TYPICAL_SALARIES = [float(salary) for salary in range(100, 140)]
ALL_SALARIES = [*TYPICAL_SALARIES, 1e200]
RESPONSES = [
    form(respondent, convertedsalary=repr(salary))
    for respondent, salary in enumerate(ALL_SALARIES)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    feed = [row | {"submission_id": row["respondent"]} for row in RESPONSES]
    return write_tables(
        tmp_path_factory.mktemp("huge"), survey_responses=RESPONSES, response_feed=feed
    )


@pytest.mark.parametrize(
    "values",
    [ALL_SALARIES, [1.7e308, 1.6e308, 1.0], [1e-200, 3e-200], [-1e300, 5.0, 1e299]],
)
def test_mean_and_stddev_are_accurate_at_extreme_magnitudes(spark, values):
    df = create_small_df(spark, [[value] for value in values], "x double").repartition(
        3
    )
    expected = pytest.approx((mean(values), stdev(values)), rel=1e-12, abs=0)
    for stats in (Summary.of(df, "x"), describe(df).first()):
        assert (stats.mean, stats.stddev) == expected


def test_stddev_overflow_raises(spark):
    with pytest.raises(ValueError, match="no finite"):
        Summary.of(create_small_df(spark, [[1.7e308], [-1.7e308]], "x double"), "x")


def test_cleaning_drops_only_extreme_salary(spark, data_dir):
    cleaned_rows = cleaning.clean_survey(spark, data_dir).collect()
    assert sorted(row.convertedsalary for row in cleaned_rows) == TYPICAL_SALARIES
    after, before = collect_sorted_rows(cleaning.salary_outlier_report(spark, data_dir))
    assert before[1:] == pytest.approx(
        (41, mean(ALL_SALARIES), stdev(ALL_SALARIES), 100, 1e200, 1)
    )
    assert after[1:] == pytest.approx(
        (40, mean(TYPICAL_SALARIES), stdev(TYPICAL_SALARIES), 100, 139, 0)
    )


def test_extreme_salary_dropped_by_earlier_rule_does_not_affect_statistics(spark):
    raw_df = table(
        spark, [*RESPONSES[:-1], RESPONSES[-1] | {"languageworkedwith": "Unknown"}]
    )
    stats = Cleaner.learn(raw_df).salaries
    assert (stats.mean, stats.stddev) == pytest.approx(
        (mean(TYPICAL_SALARIES), stdev(TYPICAL_SALARIES))
    )


def test_zscores_and_sigma_clipping_flag_only_extreme_salary(spark, data_dir):
    outliers_df = salaries.salary_zscores(spark, data_dir).filter("is_outlier")
    assert collect_sorted_rows(outliers_df[["salary", "zscore"]]) == [
        pytest.approx((1e200, 40 / math.sqrt(41)))
    ]
    assert collect_sorted_rows(salaries.salary_sigma_clipping(spark, data_dir)) == [
        pytest.approx((1, 41, mean(ALL_SALARIES), stdev(ALL_SALARIES), 1)),
        pytest.approx((2, 40, mean(TYPICAL_SALARIES), stdev(TYPICAL_SALARIES), 0)),
    ]


def test_streaming_statistics_stay_finite(spark, data_dir):
    outcome_counts = (
        streams.stream_clean_submissions(spark, data_dir).groupBy("outcome").count()
    )
    assert collect_sorted_rows(outcome_counts) == [("kept", 40), ("outlier", 1)]
    stats = streams.stream_salary_statistics(spark, data_dir).first()
    assert stats.upper_limit == pytest.approx(
        mean(ALL_SALARIES) + 3 * stdev(ALL_SALARIES)
    )
