"""Test jobs on small synthetic datasets against hand-computed results instead of reference SQL."""

import math
from datetime import datetime

import pytest

from formsift.cli import JOBS
from tests.support import make_choice_rows, collect_sorted_rows, write_tables
from tests.test_cleaning import form


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its sorted rows."""
    return lambda job, **tables: collect_sorted_rows(
        JOBS[job](spark, write_tables(tmp_path, **tables))
    )


def make_background_response(
    country: str, major: str, roles: str | None, salary: str = "30"
) -> dict:
    return form(
        1,
        country=country,
        undergradmajor=major,
        devtype=roles,
        educationtypes={"Arts": "Camp", "Maths": "Class;"}.get(major.strip()),
        yearscoding="0-2 years",
        convertedsalary=salary,
    )


BACKGROUND_TABLES = {
    "answer_choices": make_choice_rows(
        country=["A", "B"],
        undergradmajor=["Maths", "Arts", "Never chosen"],
        devtype=["Admin", "Tester"],
        educationtypes=["Camp", "Class"],
        yearscoding=["0-2 years"],
    ),
    "survey_responses": [
        *[
            make_background_response("A", "Arts", "Admin", salary)
            for salary in ("10", "20", "60")
        ],
        make_background_response("A", " Arts ", "Tester"),
        make_background_response("A", "Maths", "Admin"),
        make_background_response("A", "Maths", "Tester", "NA"),
        make_background_response("B", "Arts", "Admin; Tester;Admin"),
        make_background_response("B", "Maths", "Tester;Retired role"),
        make_background_response("A", "Retired major", "Admin"),
        make_background_response("A", "Arts", None, "0"),
    ],
}
EXPECTED_BACKGROUND_RESULTS = {
    "major_role_crosstab": [
        ("Arts", "Admin", 4, 4 / 5, 4 / 5, 32 / 25),
        ("Arts", "Tester", 2, 2 / 5, 2 / 4, 4 / 5),
        ("Maths", "Admin", 1, 1 / 3, 1 / 5, 8 / 15),
        ("Maths", "Tester", 2, 2 / 3, 2 / 4, 4 / 3),
    ],
    "background_role_association": [
        ("undergradmajor", "Admin", 8, 392 / 225, 1, 7 / 15),
        ("undergradmajor", "Tester", 8, 8 / 15, 1, math.sqrt(1 / 15)),
    ],
    "training_role_correlation": [
        ("Camp", "Admin", 4, 1, 1, 2, 7 / 15),
        ("Camp", "Tester", 2, 3, 2, 1, -math.sqrt(1 / 15)),
        ("Class", "Admin", 1, 2, 4, 1, -7 / 15),
        ("Class", "Tester", 2, 1, 2, 3, math.sqrt(1 / 15)),
    ],
    "major_role_adjusted_odds": [
        ("Arts", "Admin", 4, 8, 6),
        ("Arts", "Tester", 2, 1 / 3, 1 / 3),
        ("Maths", "Admin", 1, 1 / 8, 1 / 6),
        ("Maths", "Tester", 2, 3, 3),
    ],
    "role_background_diversity": [
        ("Admin", 5, 2, "Arts", 0.8, math.log2(5) - 1.6),
        ("Tester", 4, 2, "Arts", 0.5, 1),
    ],
    "salary_by_role_and_experience": [
        ("Admin", "0-2 years", 6, 30, math.sqrt(280), 30),
        ("Tester", "0-2 years", 4, 30, 0, 30),
    ],
}


def make_transition_tables(*row_specs: tuple[int, str, str | None]) -> dict:
    languages = dict.fromkeys(
        ["languageworkedwith", "languagewantednext"], list("ABCD")
    )
    rows = [
        form(1, devtype="Admin", languageworkedwith=used, languagewantednext=wanted)
        for n_rows, used, wanted in row_specs
        for _ in range(n_rows)
    ]
    return {
        "answer_choices": make_choice_rows(devtype=["Admin"], **languages),
        "survey_responses": rows,
    }


TRANSITION_TABLES = make_transition_tables(
    (2, "B;A", "A; C"), (1, "A", "B;Retired"), (1, "C", None), (1, "B", "B")
)
_UNNORMALIZED_PAGERANK = {
    "A": 1,
    "B": 1 + 0.85 / 3,
    "C": 1 + 0.85 * (2 / 3 + 1 + 0.85 / 3),
}
EXPECTED_TRANSITION_RESULTS = {
    "technology_transition_map": [
        ("language", "A", "B", 1, 1 / 3, 4 / 3),
        ("language", "A", "C", 2, 2 / 3, 4 / 3),
        ("language", "B", "C", 2, 2 / 3, 4 / 3),
    ],
    "technology_retention": [
        ("language", "A", 2, 1, 0, 2 / 3, -1 / 3),
        ("language", "B", 1, 2, 1, 1 / 3, -1 / 3),
        ("language", "C", 0, 0, 2, None, None),
    ],
    "next_technologies_by_role": [
        ("Admin", "language", 1, "C", 2, 1 / 2),
        ("Admin", "language", 2, "B", 1, 1 / 4),
    ],
    "technology_flow_rank": [
        ("language", name, score / sum(_UNNORMALIZED_PAGERANK.values()))
        for name, score in _UNNORMALIZED_PAGERANK.items()
    ],
}


@pytest.mark.parametrize("job", EXPECTED_BACKGROUND_RESULTS)
def test_background_jobs_match_expected_results(run, job):
    assert run(job, **BACKGROUND_TABLES) == approx_rows(
        *EXPECTED_BACKGROUND_RESULTS[job]
    )


def test_association_matrix_uses_pairwise_complete_rows(run):
    pairs = {
        row[:2]: row[2:]
        for row in run("answer_association_matrix", **BACKGROUND_TABLES)
    }
    assert pairs["country", "undergradmajor"] == pytest.approx(
        (9, 9 / 28, math.sqrt(1 / 28))
    )
    assert pairs["country", "yearscoding"] == (10, None, None)
    assert pairs["age", "country"] == (0, None, None)


def test_salary_nonresponse_bias_by_country(run):
    rows = [
        row[1:]
        for row in run("salary_nonresponse_bias", **BACKGROUND_TABLES)
        if row[0] == "country"
    ]
    zscore = math.sqrt(10) / 4
    assert rows == approx_rows(
        ("A", 8, 2, 1 / 4, 0, zscore), ("B", 2, 0, 0, 1 / 4, -zscore)
    )


@pytest.mark.parametrize("job", EXPECTED_TRANSITION_RESULTS)
def test_transition_jobs_match_expected_results(run, job):
    assert run(job, **TRANSITION_TABLES) == approx_rows(
        *EXPECTED_TRANSITION_RESULTS[job]
    )


@pytest.mark.parametrize(
    "n_others, rules", [(189, [("A", "B", "C", 5, 1, 0.2, 1.1)]), (190, [])]
)
def test_adoption_rule_thresholds_are_inclusive(run, n_others, rules):
    row_specs = (
        (1, "A;B", "C"),
        (4, "A;B", "A"),
        (1, "A;D", "C"),
        (5, "A;D", "A"),
        (n_others, "C", "C"),
    )
    assert run(
        "language_adoption_rules", **make_transition_tables(*row_specs)
    ) == approx_rows(*rules)


def test_peer_fill_accuracy_uses_leave_one_out(run):
    groups = {"alone": "C", "clear": "CCCG", "tie lost": "CGG", "tie won": "CCG"}
    rows = [
        form(1, country=key, languageworkedwith=language)
        for key in groups
        for language in groups[key]
    ]
    assert run(
        "peer_fill_accuracy", survey_responses=[*rows, form(2, age="NA")]
    ) == approx_rows(
        ("alone", 1, 0, 0, None),
        ("clear", 4, 4, 3, 3 / 4),
        ("tie lost", 3, 3, 0, 0),
        ("tie won", 3, 3, 2, 2 / 3),
    )


def test_imputes_language_from_most_specific_group_with_donors(run):
    donors = [
        form(0, languageworkedwith="Go"),
        form(0, age="other", languageworkedwith="C"),
    ]
    variants = [{}, {"age": "NA"}, {"devtype": "other"}, {"country": None}]
    incomplete_rows = [
        form(n, languageworkedwith="", **overrides)
        for n, overrides in enumerate(variants, start=1)
    ]
    imputed = run(
        "fill_language_with_backoff", survey_responses=donors + incomplete_rows
    )
    assert imputed[1:] == [
        (0, "Go", None),
        (1, "Go", 5),
        (2, "C", 4),
        (3, "C", 1),
        (4, "C", 0),
    ]


def test_imputes_salary_with_median_of_most_specific_group(run):
    reported = [
        ("10", {}),
        ("20", {}),
        ("40", {"yearscoding": "NA"}),
        ("80", {"country": "other"}),
    ]
    rows = [
        form(0, convertedsalary=salary, **overrides) for salary, overrides in reported
    ]
    variants = [{}, {"yearscoding": "NA"}, {"country": "NA"}]
    rows += [
        form(n, convertedsalary="0", **overrides)
        for n, overrides in enumerate(variants, start=1)
    ]
    imputed = run("fill_salary_group_median", survey_responses=rows)
    assert imputed[4:] == [
        (1, 15, "country_experience"),
        (2, 20, "country"),
        (3, 30, "all"),
    ]


def test_sigma_clipping_keeps_values_at_exactly_three_sigma(run):
    rows = [
        form(1, convertedsalary=str(salary)) for salary in [*17 * [50], 47, 53, 250]
    ]
    assert run("salary_sigma_clipping", survey_responses=rows) == approx_rows(
        (1, 20, 60, math.sqrt(38_018 / 19), 1), (2, 19, 50, 1, 0)
    )


def test_rescales_salary_only_if_result_exceeds_half_the_median(run):
    rows = [
        form(1, convertedsalary=str(salary))
        for salary in [*5 * [100], 600, 612, 2500, 2550]
    ]
    repaired = run("repair_salary_units", survey_responses=rows)
    assert [row[-2:] for row in repaired[4:]] == approx_rows(
        (1, 100), (1, 600), (12, 51), (12, 2500 / 12), (50, 51)
    )


def test_wave_trends_include_retired_choices(run):
    def make_wave_rows(*answers: str | None) -> list[dict]:
        return [{"respondent": 1, "languageworkedwith": answer} for answer in answers]

    trends = run(
        "wave_item_trends",
        answer_choices=make_choice_rows(languageworkedwith=["Go", "None"]),
        survey_prior_wave=make_wave_rows("Old", " Old ;Go;Old", "NA", None, "Old;N/A"),
        survey_responses=make_wave_rows("Go;None", ";"),
    )
    assert [row[1:] for row in trends] == approx_rows(
        ("Go", True, 1, 1, 1 / 3, 1, 2 / math.sqrt(3)),
        ("None", True, 0, 1, 0, 1, 2),
        ("Old", False, 3, 0, 1, 0, -2),
    )


def test_counts_all_revisions_and_ignores_duplicate_deliveries(run):
    countries = [
        (1, "A"),
        (1, "B"),
        (1, "A"),
        (2, "NA"),
        (2, "A"),
        (2, "A"),
        (2, ""),
        (3, "B"),
    ]
    feed = [
        {
            "submission_id": -day,
            "submitted_at": datetime(2024, 2, day),
            "respondent": respondent,
            "country": country,
        }
        for day, (respondent, country) in enumerate(countries, start=1)
    ]
    counts = {
        row[0]: row[1:]
        for row in run("feed_revisions", response_feed=feed + feed[1::2])
    }
    assert (counts["country"], counts["age"]) == ((2, 5, 1, 1, 2), (2, 5, 0, 0, 0))


def test_skipping_only_last_question_is_not_a_break_off(run):
    rows = [{"hobby": "No"}, {"gender": "x"}, {"age": "x"}, {"gender": "x", "age": "x"}]
    counts = {row[0]: row[2:] for row in run("form_break_offs", survey_responses=rows)}
    assert counts["opensource"] == (4, 3, 1, 0, 1 / 4)
    assert counts["gender"] == (3, 1, 0, 0, 0)
    assert counts["age"] == (3, 0, 0, 1, None)


def test_responses_at_thresholds_are_not_flagged_as_careless(run):
    defaults = {
        "completionminutes": 30.0,
        "weeklyhours": 120,
        "devtype": "A;B;C;D;Other",
    }
    variants = [
        {"completionminutes": 10.0},
        {"completionminutes": 9.9, "weeklyhours": 121},
    ]
    variants += [{"devtype": "E;D; C;B;A"}, {"completionminutes": None}, {}, {}]
    rows = [
        form(respondent, **defaults | overrides)
        for respondent, overrides in enumerate(variants)
    ]
    choices = make_choice_rows(devtype=list("ABCDE"))
    flagged = run("careless_responses", survey_responses=rows, answer_choices=choices)
    assert {row[0]: row[-1] for row in flagged} == {
        1: "too_fast,impossible_hours",
        2: "ticks_everything",
    }


def test_clean_prior_wave_handles_numeric_salaries(run):
    salaries = [10.0, 30.0, math.nan, math.inf, -1.0, None]
    rows = [
        form(respondent, convertedsalary=salary)
        for respondent, salary in enumerate(salaries)
    ]
    rows += [form(9, convertedsalary=99.0, employment="NA")]
    cleaned = run("clean_prior_wave", survey_prior_wave=rows)
    assert [row[-1] for row in cleaned] == [10, 30, 20, 20, 20, 20]
