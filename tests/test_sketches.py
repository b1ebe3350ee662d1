"""Test that approximate profiles match exact counts within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from formsift.operators.sketches import find_frequent_answers
from formsift.plans import audits, salaries
from formsift.questionnaire import MULTI_VALUE_COLUMNS
from tests.support import SCHEMAS, is_gap, read_rows, collect_sorted_rows, parse_salary


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_estimates(spark, data_dir):
    rows = read_rows(data_dir, "survey_responses")
    actual = collect_sorted_rows(audits.approx_distinct_answers(spark, data_dir))
    assert [name for name, _, _ in actual] == sorted(SCHEMAS["survey_responses"].names)
    for name, n_non_null, estimate in actual:
        values = [row[name] for row in rows if row[name] is not None]
        assert n_non_null == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_salary_percentiles(spark, data_dir):
    by_country = defaultdict(list)
    for row in read_rows(data_dir, "survey_responses"):
        if not is_gap(row["country"]) and (
            salary := parse_salary(row["convertedsalary"])
        ):
            by_country[row["country"]].append(salary)
    actual = collect_sorted_rows(salaries.approx_salary_quantiles(spark, data_dir))
    expected_keys = [
        (country, p) for country in sorted(by_country) for p in salaries.PERCENTILES
    ]
    assert [row[:2] for row in actual] == expected_keys
    for country, percentile, n_rows, salary in actual:
        ordered = sorted(by_country[country])
        min_rank = bisect_left(ordered, salary) + 1
        max_rank = bisect_right(ordered, salary)
        tolerance = 0.001 * n_rows + 1
        assert n_rows == len(ordered)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * percentile / 100 <= max_rank + tolerance


def assert_frequency_estimates(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    reported = {answer for _, answer, _, _ in actual}
    assert {
        answer for answer, count in counts.items() if count >= 0.002 * total
    } <= reported
    for _, answer, n_answered, estimate in actual:
        assert n_answered == total
        assert counts[answer] >= 0.001 * total
        assert abs(estimate - counts[answer]) <= 0.001 * total


def test_frequent_answer_sets(spark, data_dir):
    rows = read_rows(data_dir, "survey_responses")
    actual = collect_sorted_rows(audits.approx_frequent_answer_sets(spark, data_dir))
    for name in MULTI_VALUE_COLUMNS:
        counts = Counter(row[name] for row in rows if not is_gap(row[name]))
        assert_frequency_estimates([row for row in actual if row[0] == name], counts)


def test_frequent_answers_when_cardinality_exceeds_sketch_capacity(spark):
    answer = """CASE WHEN id % 500 = 1 THEN 'just frequent' WHEN id % 1500 = 2 THEN 'too rare'
                     WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS cell"""
    df = spark.range(0, 300_000, 1, 6).selectExpr(answer)
    assert_frequency_estimates(
        collect_sorted_rows(find_frequent_answers(df, ["cell"])),
        Counter(df.toArrow()[0].to_pylist()),
    )
