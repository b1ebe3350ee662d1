"""Profiling and data quality audit jobs for the raw survey responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.missing import join_matching_names
from formsift.operators.columns import select_existing, text_columns
from formsift.operators.duplicates import (
    audit_duplicates,
    keep_most_complete,
    find_key_conflicts,
    find_duplicate_answers_across_keys,
)
from formsift.operators.missingness import (
    count_break_offs,
    count_missing_patterns,
    missing_profile,
    count_missing_tokens,
)
from formsift.operators.multi_value import count_unlisted_items
from formsift.operators.profiling import describe, match_dictionary, top_answers
from formsift.operators.screening import ticks_everything, with_median_completion_time
from formsift.operators.sketches import distinct_estimates, find_frequent_answers
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    CRITICAL_COLUMNS,
    HOURS,
    MINUTES,
    MULTI_VALUE_COLUMNS,
    RESPONDENT,
    METADATA_COLUMNS,
    SELECTED_COLUMNS,
)
from formsift.sources.tables import read_form, read_responses, read_table

# Responses with fewer answers than this match by chance too often to be treated as duplicates.
MIN_ANSWERS_TO_MATCH = 8

# Flag responses that exceed this multiple of the median completion speed, or these weekly hours.
MAX_SPEED = 3
MAX_WEEKLY_HOURS = 120


def _get_question_columns(responses: DataFrame) -> list[str]:
    """Return the non-metadata columns. A survey wave's columns are already in form order."""
    return [name for name in responses.columns if name not in METADATA_COLUMNS]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of every column."""
    return describe(read_responses(spark, data_dir)).drop("column_no", "total_rows")


def schema_dictionary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema with the data dictionary and report each question's response rate."""
    dictionary_df = read_table(spark, data_dir, "survey_questions")
    return match_dictionary(read_responses(spark, data_dir), dictionary_df)


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent answers in each string column."""
    responses = read_responses(spark, data_dir)
    return top_answers(responses, text_columns(responses), 10)


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, which determines how it can be encoded."""
    return distinct_estimates(read_responses(spark, data_dir))


def approx_frequent_answer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent combinations in each multi-value column.

    Every combination with a share above 0.2% is reported, and none with a share below 0.1%.
    """
    return find_frequent_answers(read_responses(spark, data_dir), MULTI_VALUE_COLUMNS)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate respondent IDs and rows that are duplicates across all selected columns."""
    selected_df = select_existing(read_responses(spark, data_dir), SELECTED_COLUMNS)
    return audit_duplicates(selected_df, RESPONDENT).withColumnsRenamed(
        {
            "distinct_keys": "distinct_respondents",
            "repeated_keys": "repeated_respondents",
        }
    )


def duplicate_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate respondent ID with the answer columns that have conflicting values."""
    return find_key_conflicts(
        read_responses(spark, data_dir), RESPONDENT, ANSWER_COLUMNS
    )


def deduplicate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by respondent, keeping the most complete response."""
    return keep_most_complete(
        read_responses(spark, data_dir), RESPONDENT, ANSWER_COLUMNS
    )


def resubmitted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical responses submitted under different respondent IDs."""
    return find_duplicate_answers_across_keys(
        read_responses(spark, data_dir),
        RESPONDENT,
        ANSWER_COLUMNS,
        MIN_ANSWERS_TO_MATCH,
    ).withColumnsRenamed({"first_key": "first_respondent", "n_keys": "n_respondents"})


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and nonresponse values in each selected column, with sample values."""
    return missing_profile(
        select_existing(read_responses(spark, data_dir), SELECTED_COLUMNS)
    )


def missing_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each nonresponse token per string column and show which ones cleaning misses."""
    responses = read_responses(spark, data_dir)
    return count_missing_tokens(responses, text_columns(responses))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missingness pattern and flag the patterns that cleaning drops."""
    return count_missing_patterns(
        read_responses(spark, data_dir), ANSWER_COLUMNS, CRITICAL_COLUMNS
    )


def unlisted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every answer that isn't among its question's choices."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    choice_columns = [name for name in text_columns(responses) if form.choices(name)]
    unlisted_df = count_unlisted_items(
        responses, form, RESPONDENT, choice_columns, MULTI_VALUE_COLUMNS
    )
    return unlisted_df.withColumnRenamed("first_key", "first_respondent")


def form_break_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who reach, skip or abandon the survey at each question."""
    responses = read_responses(spark, data_dir)
    return count_break_offs(responses, _get_question_columns(responses))


def careless_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List responses flagged for speeding, selecting every choice or reporting impossible hours."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    all_selected = ticks_everything(form, MULTI_VALUE_COLUMNS).alias("ticks_all")
    timing_df = with_median_completion_time(
        responses,
        _get_question_columns(responses),
        MINUTES,
        RESPONDENT,
        HOURS,
        all_selected,
    )
    flag_conditions = {
        "too_fast": F.col("minutes") * MAX_SPEED < F.col("usual_minutes"),
        "ticks_everything": F.col("ticks_all"),
        "impossible_hours": ~F.col(HOURS).between(0, MAX_WEEKLY_HOURS),
    }
    flagged_df = timing_df.withColumn(
        "flags", join_matching_names(flag_conditions)
    ).filter("flags != ''")
    return flagged_df.select(
        RESPONDENT, "n_answered", "minutes", "usual_minutes", "flags"
    )


JOBS = (
    describe_columns,
    schema_dictionary_report,
    answer_frequencies,
    approx_distinct_answers,
    approx_frequent_answer_sets,
    duplicate_audit,
    duplicate_respondents,
    deduplicate_responses,
    resubmitted_answers,
    missing_value_profile,
    missing_token_census,
    missing_patterns,
    unlisted_answers,
    form_break_offs,
    careless_responses,
)
