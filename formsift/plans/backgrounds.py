"""Jobs that analyze how education, training and other answers relate to respondents' roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.numbers import parse_positive_number
from formsift.operators import association
from formsift.operators.cooccurrence import crosstab_items
from formsift.plans.cleaning import get_cleaned_responses
from formsift.questionnaire import (
    BACKGROUND_COLUMNS,
    COUNTRY,
    EXPERIENCE,
    EDUCATION_TYPES,
    MAJOR,
    ROLES,
    SALARY,
    SINGLE_CHOICE_COLUMNS,
)
from formsift.sources.tables import read_form, read_responses

SCHOOLING_COLUMNS = (MAJOR, "formaleducation")
ALL_SINGLE_CHOICE_COLUMNS = BACKGROUND_COLUMNS + SINGLE_CHOICE_COLUMNS


def major_role_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate majors and roles, with counts, shares and lift."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    crosstab_df = association.crosstab(responses, form, MAJOR, ROLES)
    return crosstab_df.toDF(
        MAJOR, "role_name", "n_rows", "share_of_major", "share_of_role", "lift"
    )


def background_role_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests of each role against major and education level."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    chi_square_df = association.item_dependence(
        responses, form, SCHOOLING_COLUMNS, ROLES
    )
    return chi_square_df.withColumnRenamed("item", "role_name")


def training_role_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phi coefficient between each type of non-formal education and each role."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    education_types, roles = (
        (form.items(name), form.layout(name)) for name in (EDUCATION_TYPES, ROLES)
    )
    crosstab_df = crosstab_items(responses, *education_types, *roles)
    return crosstab_df.select(
        F.col("left_item").alias("education_type"),
        F.col("right_item").alias("role_name"),
        "n_both",
        F.expr(association.LEFT_ONLY).alias("n_education_only"),
        F.expr(association.RIGHT_ONLY).alias("n_role_only"),
        F.expr(association.NEITHER).alias("n_neither"),
        association.phi().alias("phi"),
    )


def major_role_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratio for each major and role, adjusted for country and experience."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    odds_ratios_df = association.adjusted_odds(
        responses, form, MAJOR, ROLES, [COUNTRY, EXPERIENCE]
    )
    return odds_ratios_df.withColumnsRenamed(
        {"answer": MAJOR, "item": "role_name", "n_both": "n_rows"}
    )


def role_background_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the diversity of majors within each role in the cleaned responses."""
    cleaned_df = get_cleaned_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    return association.answer_diversity(
        cleaned_df, form, MAJOR, ROLES
    ).withColumnsRenamed(
        {"item": "role_name", "n_answers": "n_majors", "top_answer": "top_major"}
    )


def answer_association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations of single-choice questions to select peer keys and features."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    return association.association_matrix(responses, form, ALL_SINGLE_CHOICE_COLUMNS)


def salary_by_role_and_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev and median of cleaned salaries by role and years of coding."""
    cleaned_df = get_cleaned_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    return association.summarize_by_item_and_answer(
        cleaned_df, form, SALARY, ROLES, EXPERIENCE
    ).toDF(
        "role_name",
        EXPERIENCE,
        "n_rows",
        "mean_salary",
        "stddev_salary",
        "median_salary",
    )


def salary_nonresponse_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rate of missing or invalid salaries across answers.

    Mean imputation assumes that salary nonresponse is independent of the other answers.
    """
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    is_salary_missing = parse_positive_number(responses, SALARY).isNull()
    rates_df = association.event_rate_by_answer(
        responses, form, ALL_SINGLE_CHOICE_COLUMNS, is_salary_missing
    )
    return rates_df.withColumnRenamed("n_events", "n_without_salary")


JOBS = (
    major_role_crosstab,
    background_role_association,
    training_role_correlation,
    major_role_adjusted_odds,
    role_background_diversity,
    answer_association_matrix,
    salary_by_role_and_experience,
    salary_nonresponse_bias,
)
