"""Distribution statistics and outlier detection for reported salaries."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.missing import null_if_missing
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import prevent_filter_pushdown
from formsift.operators.outliers import (
    Summary,
    iter_sigma_clipping,
    detect_scale_factors,
    count_iqr_outliers,
)
from formsift.operators.sketches import estimate_percentiles
from formsift.questionnaire import COUNTRY, RESPONDENT, SALARY
from formsift.sources.tables import read_responses, create_small_df

MAX_CLIPPINGS = 100
PERCENTILES = (10, 25, 50, 75, 90, 99)

# An annual salary entered as monthly or weekly pay is inflated by one of these factors.
PAY_PERIODS_PER_YEAR = (12, 50)


def read_valid_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return respondent, country (null if missing) and salary for rows with a positive salary."""
    raw = read_responses(spark, data_dir)
    salary = prevent_filter_pushdown(parse_positive_number(raw, SALARY)).alias("salary")
    parsed = raw.select(RESPONDENT, null_if_missing(COUNTRY).alias(COUNTRY), salary)
    return parsed.filter("salary IS NOT NULL")


def salary_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute z-score of each reported salary and flag outliers."""
    salaries = read_valid_salaries(spark, data_dir).drop(COUNTRY)
    summary = Summary.of(salaries, "salary")
    return salaries.withColumns(
        {"zscore": summary.zscore("salary"), "is_outlier": ~summary.is_usual("salary")}
    )


def salary_outliers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR outliers per country, since a global threshold misses those in low-pay countries."""
    return count_iqr_outliers(read_valid_salaries(spark, data_dir), COUNTRY, "salary")


def salary_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clip salaries until convergence or `MAX_CLIPPINGS`, and return per-round statistics."""
    summaries = iter_sigma_clipping(read_valid_salaries(spark, data_dir), "salary")
    round_stats = []
    for round_no, (before, after) in zip(
        range(1, MAX_CLIPPINGS + 1), pairwise(summaries)
    ):
        if before.n_values:
            round_stats.append(
                (
                    round_no,
                    before.n_values,
                    before.mean,
                    before.stddev,
                    before.n_values - after.n_values,
                )
            )
        if before.n_values == after.n_values:
            break
    schema = "round_no int, n_rows bigint, mean double, stddev double, n_removed bigint"
    return create_small_df(spark, round_stats, schema)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six salary percentiles for every country."""
    salaries = read_valid_salaries(spark, data_dir).filter(F.col(COUNTRY).isNotNull())
    return estimate_percentiles(salaries, COUNTRY, "salary", PERCENTILES)


def repair_salary_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale salaries that appear 12 or 50 times too high for their country.

    Outlier removal would drop these rows in high-pay countries and miss them in low-pay countries.
    """
    salaries = read_valid_salaries(spark, data_dir)
    return detect_scale_factors(
        salaries, COUNTRY, "salary", PAY_PERIODS_PER_YEAR
    ).selectExpr(
        RESPONDENT,
        COUNTRY,
        "salary AS stated_salary",
        "median AS country_median",
        "factor",
        "salary / factor AS salary",
    )


JOBS = (
    salary_zscores,
    salary_outliers_by_country,
    salary_sigma_clipping,
    approx_salary_quantiles,
    repair_salary_units,
)
