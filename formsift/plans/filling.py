"""Jobs that apply each missing-value strategy to the raw responses in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.missing import any_missing, is_missing
from formsift.functions.numbers import percent, parse_positive_number
from formsift.operators import backtesting
from formsift.operators.backoff import FILL_LEVEL
from formsift.operators.cleaning import CONSTANT_FILLS, MODE_COLUMNS, UNKNOWN
from formsift.operators.imputation import (
    drop_missing,
    drop_sentinel,
    fill_group_median,
    fill_text,
    compute_fill_values,
)
from formsift.operators.outliers import Summary
from formsift.operators.peers import (
    PEER_ANSWER,
    Election,
    fill_from_peers,
    fill_with_backoff,
    compute_group_modes,
    leave_one_out_accuracy,
)
from formsift.questionnaire import (
    COUNTRY,
    CRITICAL_COLUMNS,
    EXPERIENCE,
    LANGUAGES,
    PEER_KEYS,
    RESPONDENT,
    SALARY,
    SELECTED_COLUMNS,
)
from formsift.reporting import report
from formsift.sources.tables import read_responses


def drop_missing_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing country, role or employment."""
    raw = read_responses(spark, data_dir).select(*SELECTED_COLUMNS)
    has_missing = any_missing(CRITICAL_COLUMNS)
    remaining = F.count_if(~has_missing)
    counts = raw.agg(
        F.count_if(has_missing), remaining, percent(remaining, F.count("*"))
    ).first()
    report("Rows deleted: %d; remaining: %d (%.1f%%)", *counts)
    return drop_missing(raw, CRITICAL_COLUMNS)


def fill_salary_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salaries and impute missing, unparseable and non-positive values with the mean."""
    raw = read_responses(spark, data_dir)
    salaries = raw.select(
        RESPONDENT,
        F.col(SALARY).alias("raw_salary"),
        parse_positive_number(raw, SALARY).alias("salary"),
    )
    stats = Summary.of(salaries, "salary")
    # Every output is a valid salary or the mean, so checking the minimum and mean covers all rows.
    if stats.n_values and min(stats.least, stats.mean) <= 0:
        raise ValueError(f"Filling would leave a salary of zero: {stats}")
    report(
        "Filling with the mean %s of %d salaries; none is zero",
        stats.mean,
        stats.n_values,
    )
    filled = F.coalesce("salary", F.lit(stats.mean))
    return salaries.withColumns({"salary": filled, "was_filled": F.isnull("salary")})


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing education, major, gender and experience with constant defaults."""
    raw = read_responses(spark, data_dir).select(RESPONDENT, *CONSTANT_FILLS)
    return fill_text(raw, CONSTANT_FILLS)


def fill_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing satisfaction, age, employment and country with each column's mode."""
    raw = read_responses(spark, data_dir).select(RESPONDENT, *MODE_COLUMNS)
    modes = compute_fill_values(raw, modes=MODE_COLUMNS)
    report("Commonest answers: %s", modes)
    return fill_text(raw, modes)


def peer_language_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent language combination in each peer group, with its count."""
    donors = drop_missing(read_responses(spark, data_dir), [LANGUAGES])
    modes = compute_group_modes(donors, LANGUAGES, PEER_KEYS)
    return modes.drop("has_gaps").withColumnRenamed(PEER_ANSWER, "inferred_language")


def fill_language_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing languages with the peer group mode and drop rows that remain unknown."""
    raw = read_responses(spark, data_dir).select(
        RESPONDENT, *PEER_KEYS, LANGUAGES, is_missing(LANGUAGES).alias("was_filled")
    )
    peer_modes = Election.hold(raw, LANGUAGES, PEER_KEYS, UNKNOWN)
    n_rows, n_known = (
        peer_modes.winners.figures[name] for name in ("n_voters", "n_known")
    )
    report("Rows dropped as unknown: %d; left: %d", n_rows - n_known, n_known)
    mode_lookup = peer_modes.winners.by(*PEER_KEYS, hot=peer_modes.hot_groups())
    filled = fill_from_peers(raw, LANGUAGES, mode_lookup, UNKNOWN).drop(*PEER_KEYS)
    return drop_sentinel(filled, LANGUAGES, UNKNOWN)


def fill_language_with_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing languages from progressively coarser peer groups, so no row is dropped."""
    raw = read_responses(spark, data_dir).select(RESPONDENT, *PEER_KEYS, LANGUAGES)
    return fill_with_backoff(raw, LANGUAGES, PEER_KEYS).drop(*PEER_KEYS)


def fill_salary_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid salaries with the median for the same country and experience.

    Unlike the global mean, this isn't inflated by outliers or by higher-income countries.
    """
    raw = read_responses(spark, data_dir).select(
        RESPONDENT, COUNTRY, EXPERIENCE, SALARY
    )
    level, salary = F.col(FILL_LEVEL), F.col(SALARY)
    source = (
        F.when(level == 2, "country_experience")
        .when(level == 1, "country")
        .when(level == 0, "all")
        .when(salary.isNotNull(), "own")
    )
    filled = fill_group_median(raw, SALARY, [COUNTRY, EXPERIENCE])
    return filled.select(
        RESPONDENT, salary.alias("salary"), source.alias("filled_from")
    )


def peer_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out accuracy of peer-based language imputation per country."""
    return leave_one_out_accuracy(
        read_responses(spark, data_dir), LANGUAGES, PEER_KEYS, COUNTRY
    )


def backtest_fill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputation strategies by how well they predict observed values.

    The error is the misclassification rate or, for salary, the mean absolute error.
    """
    df = backtesting.with_folds(read_responses(spark, data_dir), RESPONDENT)
    mode_cols = (EXPERIENCE, *MODE_COLUMNS, LANGUAGES)
    results = [
        backtesting.backtest_column_fills(
            df, mode_cols, {EXPERIENCE: CONSTANT_FILLS[EXPERIENCE]}
        ),
        backtesting.backtest_group_fills(df, LANGUAGES, PEER_KEYS, UNKNOWN),
        backtesting.backtest_numeric_fills(df, SALARY, [COUNTRY, EXPERIENCE]),
    ]
    rules = [(EXPERIENCE, "constant"), *((name, "mode") for name in mode_cols)]
    rules += [(LANGUAGES, "peers"), (LANGUAGES, "backoff")]
    rules += [(SALARY, "mean"), (SALARY, "group_median")]
    return backtesting.summarize_errors(results, rules)


JOBS = (
    drop_missing_critical,
    fill_salary_mean,
    fill_constants,
    fill_modes,
    peer_language_lookup,
    fill_language_from_peers,
    fill_language_with_backoff,
    fill_salary_group_median,
    peer_fill_accuracy,
    backtest_fill_rules,
)
