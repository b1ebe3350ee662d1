"""Streaming jobs that process the response feed in a data folder.

Each job processes the available files and returns its output table. Rerun it with the same
`output_dir` to resume where it left off, including after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.models.linear import LinearModel
from formsift.models.roles import DEFAULT_SHRINKAGE, RoleProfiles
from formsift.operators.cleaning import Cleaner
from formsift.questionnaire import RESPONDENT, SUBMISSION_ID
from formsift.sources.storage import Files, resolve_output_folder
from formsift.sources.tables import read_form, read_responses, table_path
from formsift.streaming import jobs
from formsift.streaming.feed import read_feed


def _read_response_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "response_feed"))


def stream_land_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each submission exactly once and return its arrival time and late-arrival flag."""
    folder = resolve_output_folder(spark, "landed-feed", output_dir)
    ingested = jobs.ingest_submissions(
        _read_response_feed(spark, data_dir), folder
    ).result()
    arrival_columns = (
        "submitted_at",
        "received_at",
        "received_day",
        "delay_seconds",
        "is_late",
    )
    return ingested.select(SUBMISSION_ID, RESPONDENT, *arrival_columns)


def stream_clean_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean submissions using statistics computed from the stored survey on the first run."""
    folder = resolve_output_folder(spark, "cleaned-feed", output_dir)
    cleaner_path = f"{folder}/cleaner"
    if not Cleaner.is_saved(spark, cleaner_path):
        Cleaner.learn(read_responses(spark, data_dir), for_other_tables=True).save(
            cleaner_path
        )
    cleaner = Cleaner.load(spark, cleaner_path)
    return jobs.clean_submissions(
        _read_response_feed(spark, data_dir), cleaner, folder
    ).result()


def stream_upsert_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each respondent's latest submission into the output table."""
    folder = resolve_output_folder(spark, "latest-submissions", output_dir)
    return jobs.upsert_latest(_read_response_feed(spark, data_dir), folder).result()


def stream_daily_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor missing answers per day and column to catch a broken question early."""
    folder = resolve_output_folder(spark, "daily-missing", output_dir)
    return jobs.profile_missing_by_day(
        _read_response_feed(spark, data_dir), folder
    ).result()


def stream_salary_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running salary statistics and an outlier threshold for each country."""
    folder = resolve_output_folder(spark, "running-salaries", output_dir)
    return jobs.track_salaries(_read_response_feed(spark, data_dir), folder).result()


def stream_language_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update language transition counts as respondents revise their answers."""
    folder = resolve_output_folder(spark, "running-transitions", output_dir)
    form = read_form(spark, data_dir)
    transitions = jobs.track_transitions(
        _read_response_feed(spark, data_dir), form, "language", folder
    ).result()
    return transitions.withColumnsRenamed(
        {"from_item": "from_language", "to_item": "to_language"}
    )


def stream_score_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each submission's role using `model.json`, which is trained on the first run."""
    folder = resolve_output_folder(spark, "scored-feed", output_dir)
    form = read_form(spark, data_dir)
    model_file = f"{folder}/model.json"
    if not Files(spark).exists(model_file):
        train_counts = RoleProfiles.of(read_responses(spark, data_dir), form).count(
            F.lit(True)
        )
        LinearModel.discriminant(train_counts, DEFAULT_SHRINKAGE).save(
            spark, model_file
        )
    model = LinearModel.load(spark, model_file)
    return jobs.score_roles(
        _read_response_feed(spark, data_dir), form, model, folder
    ).result()


JOBS = (
    stream_land_submissions,
    stream_clean_submissions,
    stream_upsert_latest,
    stream_daily_missing_profile,
    stream_salary_statistics,
    stream_language_transitions,
    stream_score_roles,
)
