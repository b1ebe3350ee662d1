"""End-to-end cleaning jobs and their data quality reports."""

from dataclasses import asdict, astuple
from functools import partial, reduce
from itertools import islice, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.concurrency import run_concurrently
from formsift.operators.cleaning import FILLED_COLUMNS, Cleaner, CleaningRules
from formsift.operators.cleaning_reports import (
    Writer,
    audit_and_fit_cleaner,
    retention_by,
    validation_report,
    write_cleaned,
)
from formsift.operators.columns import select_existing
from formsift.operators.outliers import iter_sigma_clipping
from formsift.operators.profiling import compare_distributions, top_values
from formsift.operators.stages import clean_in_stages
from formsift.operators.weighting import Raking
from formsift.questionnaire import (
    COUNTRY,
    LANGUAGES,
    SALARY,
    SINGLE_CHOICE_COLUMNS,
    SELECTED_COLUMNS,
)
from formsift.reporting import report
from formsift.sources.storage import Files, resolve_output_folder
from formsift.sources.tables import (
    read_form,
    read_responses,
    read_table,
    create_small_df,
    table_path,
    write_table,
)

N_LANGUAGE_SETS = 10

# Weighting restores the raw marginal distributions of these columns.
WEIGHTING_COLUMNS = ("country", "employment", "yearscoding", "age")


def clean_table(
    raw: DataFrame, write: Writer, report_file: str, rules: CleaningRules | None = None
) -> DataFrame:
    """Audit, clean, validate and write any table of responses, and return the written rows.

    All metrics are logged and written to `report_file` as JSON.
    """
    rules = rules or CleaningRules()
    return clean_selected_columns(
        select_existing(raw, rules.wanted), write, report_file, rules
    )


def clean_selected_columns(
    wanted: DataFrame, write: Writer, report_file: str, rules: CleaningRules
) -> DataFrame:
    """Like `clean_table`, for a DataFrame already projected to the selected columns."""
    audit, cleaner = audit_and_fit_cleaner(wanted, rules)
    audit.log()
    (cleaned, outcome), top_languages = run_concurrently(
        wanted.sparkSession,
        lambda: write_cleaned(wanted, cleaner, write),
        lambda: cleaner.election.commonest(N_LANGUAGE_SETS),
    )
    outcome.log()
    report("Commonest languages after filling: %s", top_languages)
    metrics = {
        "columns": wanted.columns,
        **asdict(audit),
        **asdict(outcome),
        "commonest_languages": top_languages,
        "is_valid": outcome.is_valid,
        "retention_pct": outcome.retention_pct,
    }
    Files(wanted.sparkSession).write_json(report_file, metrics)
    return cleaned


def read_selected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the selected columns of the current wave's raw responses."""
    return read_responses(spark, data_dir).select(*SELECTED_COLUMNS)


def get_cleaned_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned current wave for downstream jobs, without writing any output."""
    raw = read_selected_responses(spark, data_dir)
    return Cleaner.learn(raw).clean(raw)


def _clean_to_parquet(raw: DataFrame, folder: str) -> DataFrame:
    write = partial(write_table, path=f"{folder}/cleaned")
    return clean_table(raw, write, f"{folder}/report.json")


def clean_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the current wave end to end, writing the `cleaned` table and `report.json`."""
    folder = resolve_output_folder(spark, "clean-survey", output_dir)
    return _clean_to_parquet(read_responses(spark, data_dir), folder)


def clean_prior_wave(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the prior wave with the same rules, although it lacks two of the selected columns."""
    folder = resolve_output_folder(spark, "clean-prior-wave", output_dir)
    return _clean_to_parquet(read_table(spark, data_dir, "survey_prior_wave"), folder)


def impute_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `imputed` table, keeping outliers and recording which columns were imputed."""
    raw = read_selected_responses(spark, data_dir)
    path = f"{resolve_output_folder(spark, 'impute-survey', output_dir)}/imputed"
    write = partial(write_table, path=path)
    imputed, outcome = write_cleaned(
        raw, Cleaner.learn_fills(raw), write, FILLED_COLUMNS
    )
    outcome.log()
    return imputed


def staged_cleaning_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean in checkpointed stages and count rows per stage. Reuse `output_dir` to resume a run."""
    raw = read_selected_responses(spark, data_dir)
    version = Files(spark).version(table_path(data_dir, "survey_responses"))
    folder = resolve_output_folder(spark, "cleaning-stages", output_dir)
    stages = {"raw": raw, **dict(clean_in_stages(raw, folder, version))}

    count_dfs = [df.select(F.lit(stage), F.count("*")) for stage, df in stages.items()]
    counts = dict(reduce(DataFrame.union, count_dfs).collect())
    n_raw = max(counts["raw"], 1)
    return create_small_df(
        spark,
        [
            (
                i,
                stage,
                counts[stage],
                counts[prev] - counts[stage],
                100 * counts[stage] / n_raw,
            )
            for i, (prev, stage) in enumerate(pairwise(["raw", *stages]))
        ],
        "stage_no int, stage string, rows_kept bigint, rows_dropped bigint, retention_pct double",
    )


def cleaning_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each answer column for missing values after imputation."""
    raw = read_selected_responses(spark, data_dir)
    return validation_report(raw, Cleaner.learn_fills(raw))


def salary_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics for the imputed rows before and after outlier removal.

    The outlier count for the 'after' phase is the number of rows a second pass would remove.
    """
    raw = read_selected_responses(spark, data_dir)
    imputed = Cleaner.learn_fills(raw).clean(raw)
    before, after, after_second_pass = islice(iter_sigma_clipping(imputed, SALARY), 3)
    # After imputation, either every row has a salary or none does.
    phases = [
        ("before", before.n_values or imputed.count(), before, after),
        ("after", after.n_values, after, after_second_pass),
    ]
    return create_small_df(
        spark,
        [
            (phase, n_rows, *astuple(stats)[1:], stats.n_values - next_stats.n_values)
            for phase, n_rows, stats, next_stats in phases
        ],
        "phase string, n_rows bigint, mean double, stddev double, min_salary double, "
        "max_salary double, outliers bigint",
    )


def top_language_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent language combinations after imputation."""
    raw = read_selected_responses(spark, data_dir)
    return top_values(Cleaner.learn_fills(raw).clean(raw), LANGUAGES, N_LANGUAGE_SETS)


def retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule drops per country, to reveal bias in the cleaned data."""
    raw = read_selected_responses(spark, data_dir)
    return retention_by(raw, Cleaner.learn(raw), COUNTRY)


def cleaning_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each single-choice answer's share before and after cleaning."""
    raw = read_selected_responses(spark, data_dir)
    cleaned = Cleaner.learn(raw).clean(raw)
    shares = compare_distributions(
        raw, cleaned, SINGLE_CHOICE_COLUMNS, ("raw", "clean")
    )
    return shares.withColumn("share_ratio", F.try_divide("clean_share", "raw_share"))


def weight_cleaned_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Weight the cleaned rows to correct the distribution shift from filtering and imputation.

    Each answer's raking factor is written to the `factors` table.
    """
    raw = read_selected_responses(spark, data_dir)
    cleaned = Cleaner.learn(raw).clean(raw)
    raking = Raking.fit(cleaned, raw, read_form(spark, data_dir), WEIGHTING_COLUMNS)
    report("The weighted rows are worth %.0f unweighted ones", raking.effective_rows)
    rows = [
        (name, *item)
        for name, factors in raking.factors.items()
        for item in factors.items()
    ]
    write_table(
        create_small_df(
            spark, rows, "column_name string, choice string, factor double"
        ),
        f"{resolve_output_folder(spark, 'weights', output_dir)}/factors",
    )
    return cleaned.withColumn("weight", raking.weight())


JOBS = (
    clean_survey,
    clean_prior_wave,
    impute_survey,
    staged_cleaning_retention,
    cleaning_validation_report,
    salary_outlier_report,
    top_language_sets,
    retention_by_country,
    cleaning_distribution_shift,
    weight_cleaned_survey,
)
