"""Test the cleaning rules on synthetic rows with results that can be verified by hand."""

import json
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from formsift.operators.cleaning import Cleaner, CleaningRules
from formsift.operators.columns import select_existing
from formsift.operators.duplicates import audit_duplicates
from formsift.operators.imputation import fill_text, compute_fill_values
from formsift.operators.outliers import Summary, remove_outliers
from formsift.operators.stages import clean_in_stages
from formsift.plans import cleaning
from formsift.plans.cleaning_sql import CLEAN_SURVEY
from formsift.questionnaire import SELECTED_COLUMNS
from formsift.sources.tables import create_small_df, write_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_rows,
    write_tables,
)

SCHEMA = "respondent bigint, " + ", ".join(
    f"{name} string" for name in SELECTED_COLUMNS[1:]
)


def form(respondent: int, **answers) -> dict:
    defaults = dict.fromkeys(SELECTED_COLUMNS, "x") | {"convertedsalary": "100"}
    return defaults | {"respondent": respondent, **answers}


def table(spark, responses: list[dict]):
    return create_small_df(spark, [row.values() for row in responses], SCHEMA)


RESPONSES = [
    *[form(0)] * 20,
    form(1, country=" na "),
    form(
        2,
        convertedsalary="-5",
        gender="",
        yearscoding=None,
        age="NA",
        languageworkedwith="Go",
    ),
    form(3, yearscoding="0-2 years", languageworkedwith="C"),
    form(4, yearscoding="NA", languageworkedwith="NA", gender=" padded "),
    form(5, country="alone", languageworkedwith=None),
    form(6, languageworkedwith="Unknown"),
    form(7, convertedsalary="2600"),
]


def test_rules_are_applied_sequentially(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", survey_responses=RESPONSES)
    rows = cleaning.clean_survey(spark, data_dir, str(tmp_path / "out")).collect()

    assert Counter(row.respondent for row in rows) == {0: 20, 2: 1, 3: 1, 4: 1}
    by_id = {row.respondent: row.asDict() for row in rows}
    beginner = {"yearscoding": "0-2 years"}
    assert by_id[2] == form(
        2, **beginner, convertedsalary=200.0, gender="Unknown", languageworkedwith="Go"
    )
    # Peers are matched on imputed answers, and ties resolve to the smaller value.
    assert by_id[4] == form(
        4, **beginner, convertedsalary=100.0, gender=" padded ", languageworkedwith="C"
    )

    report = json.loads((tmp_path / "out" / "report.json").read_text())
    assert report["outcomes"] == dict(
        missing_critical=1, no_language=2, outlier=1, kept=23
    )
    assert report["duplicates"] == dict(
        total_rows=27, distinct_keys=8, repeated_keys=1, surplus_rows=19
    )
    assert report["missing"]["languageworkedwith"]["missing_count"] == 3
    assert report["salaries_before"]["greatest"] == 2600
    assert report["salaries_after"]["greatest"] == 200
    assert report["commonest_languages"] == {"x": 21, "C": 2, "Go": 1}
    assert report["is_valid"]


def test_all_missing_column_fails_validation(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path / "in", survey_responses=[form(1, age="NA")] * 2)
    cleaned_df = cleaning.clean_survey(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(cleaned_df.select("age")) == [(None,), (None,)]
    assert "Filling left the gaps {'age': 2}" in caplog.text


def test_drops_all_rows_when_no_salary_is_valid(spark):
    raw_df = table(spark, [form(1, convertedsalary="NA"), form(2, convertedsalary="0")])
    assert Cleaner.learn_fills(raw_df).clean(raw_df).count() == 2
    assert Cleaner.learn(raw_df).clean(raw_df).count() == 0


def test_equal_salaries_have_no_outlier_despite_rounding(spark):
    raw_df = table(
        spark, [form(1, convertedsalary="0.1")] * 30 + [form(2, convertedsalary="NA")]
    )
    assert Cleaner.learn(raw_df).clean(raw_df).count() == 31


@pytest.mark.parametrize("value", [0.1, 52000.7, 61234.57, 60000.02])
def test_constant_column_has_zero_stddev_across_partitions(spark, value):
    df = spark.range(0, 7 * 187, 1, 7).select(F.lit(value).alias("x"))
    assert remove_outliers(df, "x").count() == 7 * 187
    assert Summary.of(df, "x") == Summary(7 * 187, value, 0.0, value, value)


def test_keeps_values_exactly_at_outlier_threshold(spark):
    df = create_small_df(spark, [[1.0], [2.0], [3.0], [None]], "x double")
    assert collect_sorted_rows(remove_outliers(df, "x", 1.0)) == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]
    assert collect_sorted_rows(remove_outliers(df, "x", 0.99)) == [(2.0,)]


def test_keeps_values_at_three_sigma_regardless_of_row_order(spark):
    values = [50_000.0] * 17 + [47_000.0, 53_000.0]
    for seed in range(8):
        random.Random(seed).shuffle(values)
        df = create_small_df(spark, [[value] for value in values], "x double")
        assert remove_outliers(df, "x").count() == 19


@pytest.mark.parametrize("n_partitions", [1, 37])
def test_cleaning_is_independent_of_row_order(spark, awkward_dir, n_partitions):
    raw_df = cleaning.read_selected_responses(spark, awkward_dir).repartition(
        n_partitions
    )
    assert_same_rows(
        Cleaner.learn(raw_df).clean(raw_df), run_sql(awkward_dir, CLEAN_SURVEY)
    )


def test_saved_cleaner_applies_fitted_statistics_to_new_rows(spark, tmp_path):
    assert not Cleaner.is_saved(spark, str(tmp_path))
    Cleaner.learn(table(spark, RESPONSES), for_other_tables=True).save(str(tmp_path))
    new_rows = [
        form(8, languageworkedwith="", convertedsalary="?"),
        form(9, convertedsalary="9e9"),
    ]
    assessed_df = Cleaner.load(spark, str(tmp_path)).assess(table(spark, new_rows))
    assert collect_sorted_rows(
        assessed_df.select("languageworkedwith", "convertedsalary", "outcome")
    ) == [
        ("x", 200.0, "kept"),
        ("x", 9e9, "outlier"),
    ]


def test_custom_rules_support_a_different_schema(spark, tmp_path):
    rules = CleaningRules(
        key="No.",
        wanted=["No.", "Home town", "Q1.pet", "Rent (net)", "never asked"],
        critical=["Home town"],
        salary="Rent (net)",
        constants={},
        modes=[],
        languages="Q1.pet",
        peer_keys=["Home town"],
        tokens=["", "?"],
    )
    raw_df = create_small_df(
        spark,
        [
            (1, "A", "cat", 10),
            (1, "A", "?", None),
            (3, "?", "dog", 90),
            (4, "NA", "dog", 30),
        ],
        "`No.` int, `HOME TOWN` string, `Q1.pet` string, `Rent (net)` int",
    )
    write = partial(write_table, path=f"{tmp_path}/rows")
    cleaned_df = cleaning.clean_table(raw_df, write, f"{tmp_path}/report.json", rules)
    assert collect_sorted_rows(cleaned_df) == [
        (1, "A", "cat", 10),
        (1, "A", "cat", 20),
        (4, "NA", "dog", 30),
    ]


def test_mode_imputation_supports_numeric_columns(spark):
    ages_df = create_small_df(spark, [[30], [30], [4], [None]], "age bigint")
    filled_df = fill_text(ages_df, compute_fill_values(ages_df, modes=["age"]))
    assert collect_sorted_rows(filled_df) == [(4,), (30,), (30,), (30,)]


def test_missing_critical_column_raises(spark):
    with pytest.raises(ValueError, match="devtype"):
        Cleaner.learn(table(spark, RESPONSES).drop("devtype"))


def test_missing_columns_are_skipped_and_logged(spark, caplog):
    selected_df = select_existing(
        table(spark, RESPONSES), ["age", "shoe size", "respondent"]
    )
    assert selected_df.columns == ["age", "respondent"]
    assert "absent: ['shoe size']" in caplog.text


def test_duplicate_audit_warns_on_duplicate_keys_and_missing_key_column(spark, caplog):
    raw_df = table(spark, [form(1), form(1), form(2)])
    assert collect_sorted_rows(audit_duplicates(raw_df, "respondent")) == [(3, 2, 1, 1)]
    assert "{1: 2}" in caplog.text
    assert collect_sorted_rows(
        audit_duplicates(raw_df.drop("respondent"), "respondent")
    ) == [(3, None, None, 2)]
    assert "no column respondent" in caplog.text


def parts(folder) -> set[str]:
    return {file.name for file in folder.glob("part-*")}


def test_resume_skips_completed_stage_and_reruns_partial_stage(spark, tmp_path):
    raw_df = table(spark, RESPONSES)
    next(clean_in_stages(raw_df, str(tmp_path), "first"))
    completed_parts = parts(tmp_path / "critical")
    write_rows(tmp_path / "imputed" / "part-0.parquet", "survey_responses", [form(99)])

    counts = {
        stage: df.count()
        for stage, df in clean_in_stages(raw_df, str(tmp_path), "first")
    }
    assert counts == {"critical": 26, "imputed": 24, "final": 23}
    assert parts(tmp_path / "critical") == completed_parts


def test_stages_rerun_when_input_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", survey_responses=RESPONSES)
    run = partial(
        cleaning.staged_cleaning_retention, spark, data_dir, str(tmp_path / "out")
    )
    assert [row[2] for row in collect_sorted_rows(run())] == [27, 26, 24, 23]
    new_file = tmp_path / "in" / "survey_responses.parquet" / "more.parquet"
    write_rows(new_file, "survey_responses", [form(8)])
    assert [row[2] for row in collect_sorted_rows(run())] == [28, 27, 25, 24]
