"""Jobs that combine and compare survey waves and the submission feed."""

from pyspark.sql import DataFrame, SparkSession

from formsift.operators.association import compare_item_shares
from formsift.operators.columns import select_existing
from formsift.operators.merging import (
    WAVES_SCHEMA,
    merge_submissions,
    prepare_merge_target,
    count_revisions,
    write_wave,
)
from formsift.operators.profiling import (
    compare_distributions,
    with_total_variation_distance,
)
from formsift.questionnaire import ANSWER_COLUMNS, LANGUAGES, ROLES, SELECTED_COLUMNS
from formsift.reporting import report
from formsift.sources.storage import resolve_output_folder
from formsift.sources.tables import read_form, read_responses, read_table
from formsift.sources.versioned import VersionedTable

WAVE_TABLES = {"prior": "survey_prior_wave", "current": "survey_responses"}

# Single-choice questions present in both waves.
SHARED_QUESTIONS = (
    "country",
    "employment",
    "yearscoding",
    "age",
    "gender",
    "undergradmajor",
    "hobby",
)


def select_existing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the analysis columns that exist in the prior wave."""
    selected_df = select_existing(
        read_table(spark, data_dir, WAVE_TABLES["prior"]), SELECTED_COLUMNS
    )
    report("The wave has %d rows", selected_df.count())
    return selected_df


def combine_survey_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align both waves to a common schema and write them to the `waves` table."""
    path = f"{resolve_output_folder(spark, 'waves', output_dir)}/waves"
    for wave, table in WAVE_TABLES.items():
        report("Storing the %s wave", wave)
        write_wave(read_table(spark, data_dir, table), wave, path)
    return (
        spark.read.schema(WAVES_SCHEMA).parquet(path).select("wave", *SELECTED_COLUMNS)
    )


def merge_feed_into_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the `survey` table, seeded from the current wave on the first run."""
    feed_df = read_table(spark, data_dir, "response_feed")
    initial_df = prepare_merge_target(read_responses(spark, data_dir), feed_df)
    path = f"{resolve_output_folder(spark, 'merged', output_dir)}/survey"
    table = VersionedTable(spark, path, initial_df.schema)
    if table.next_version() == 0:
        table.replace(initial_df, 0)
    table.replace(merge_submissions(table.read(), feed_df), table.next_version())
    return table.read().select(*SELECTED_COLUMNS, "origin")


def wave_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between waves to check whether imputation values and encodings still apply."""
    labels = ("prior", "current")
    prior_df, current_df = (
        read_table(spark, data_dir, WAVE_TABLES[wave]) for wave in labels
    )
    return with_total_variation_distance(
        compare_distributions(prior_df, current_df, SHARED_QUESTIONS, labels), labels
    )


def wave_item_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare role and language shares between waves, with a z-score for each change."""
    prior_df, current_df = (
        read_table(spark, data_dir, table) for table in WAVE_TABLES.values()
    )
    trends_df = compare_item_shares(
        prior_df, current_df, read_form(spark, data_dir), [ROLES, LANGUAGES]
    )
    metric_columns = [
        "prior_rows",
        "current_rows",
        "prior_share",
        "current_share",
        "zscore",
    ]
    return trends_df.toDF("column_name", "item", "is_listed", *metric_columns)


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers added, withdrawn or changed in revisions, to help find unclear questions."""
    return count_revisions(read_table(spark, data_dir, "response_feed"), ANSWER_COLUMNS)


JOBS = (
    select_existing_columns,
    combine_survey_waves,
    merge_feed_into_survey,
    wave_drift,
    wave_item_trends,
    feed_revisions,
)
