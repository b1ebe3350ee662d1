"""Compare every job that has a SQL equivalent against its reference query on four kinds of input."""

import importlib.util
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from formsift.cli import JOBS
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if importlib.util.find_spec(f"{job.__module__}_sql")
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

# One representative job for each code path that depends on table size or counts across batches.
SIZE_DEPENDENT_JOBS = [
    "clean_survey",
    "merge_feed_into_survey",
    "feed_revisions",
    "fill_language_from_peers",
    "duplicate_audit",
    "duplicate_respondents",
    "resubmitted_answers",
    "careless_responses",
    "fill_language_with_backoff",
    "fill_salary_group_median",
    "salary_outliers_by_country",
    "salary_sigma_clipping",
    "repair_salary_units",
    "split_multi_value_answers",
    "standardize_answers",
    "category_index",
    "encode_new_submissions",
    "salary_by_role_and_experience",
    "technology_transition_map",
    "frequent_technology_stacks",
    "stream_clean_submissions",
]

CASES = [
    *[(name, "sample_dir", "spark") for name in SQL_BY_JOB],
    *[(name, "awkward_dir", "spark") for name in SQL_BY_JOB],
    *[(name, "empty_dir", "spark") for name in SQL_BY_JOB],
    *[(name, "awkward_dir", "spark_at_scale") for name in SIZE_DEPENDENT_JOBS],
]


def compare(name: str, data_dir: str, spark) -> None:
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(data_dir, SQL_BY_JOB[name]))


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected cases concurrently, since one job on a small table leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(min(os.cpu_count(), 8)) as pool:
        yield {
            case: pool.submit(compare, case[0], *map(request.getfixturevalue, case[1:]))
            for case in (item.callspec.params["case"] for item in selected_items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql(comparisons, case):
    comparisons[case].result()
