"""Ingest and consolidate the current survey wave from all input channels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.missing import count_missing
from formsift.functions.numbers import parse_integer
from formsift.plans.files import validate_export_lines
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    RESPONDENT,
    SUBMISSION_ID,
    SUBMISSION_ORDER,
    SELECTED_COLUMNS,
)
from formsift.reporting import report
from formsift.sources.csv_text import STATUS_OK, parse_records_by_header
from formsift.sources.storage import Files, checkpoint, resolve_output_folder
from formsift.sources.tables import read_responses, read_table, table_path, write_table

# Deduplication priority, from most to least trusted.
CHANNELS = ("feed", "survey", "csv", "upload")


def consolidate_survey_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate to one form per respondent by channel priority, and reconcile record counts.

    Within the feed the latest submission is kept; within other channels, the most complete form.
    Forms are written to `survey_responses.parquet`, so the output folder can be used as a data
    folder for cleaning. Invalid records go to `quarantine` and per-channel counts to `report.json`.
    """
    folder = resolve_output_folder(spark, "consolidated", output_dir)
    parsed = checkpoint(_parse_records(spark, data_dir))
    quarantined = parsed.filter("reason IS NOT NULL").drop(*SELECTED_COLUMNS)
    write_table(quarantined, f"{folder}/quarantine")

    feed = read_table(spark, data_dir, "response_feed").select(
        F.lit("feed").alias("channel"), *SELECTED_COLUMNS, *SUBMISSION_ORDER
    )
    survey = read_responses(spark, data_dir).selectExpr(
        "'survey' AS channel", *SELECTED_COLUMNS
    )
    forms = _union_by_name(feed.distinct(), survey, parsed.filter("reason IS NULL"))
    deduplicated = write_table(
        _deduplicate_forms(forms), table_path(folder, "survey_responses")
    )

    channel_counts = _count_outcomes_by_channel(
        _union_by_name(feed, survey, parsed), deduplicated
    )
    for channel, counts in channel_counts.items():
        report("Records of the channel %s: %s", channel, counts)
    Files(spark).write_json(f"{folder}/report.json", channel_counts)
    return deduplicated


def _parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines and uploads with source metadata; invalid records have a `reason`."""
    is_invalid = F.col("status") != STATUS_OK
    lines = validate_export_lines(spark, data_dir).select(
        F.lit("csv").alias("channel"),
        "file_name",
        "line_no",
        "line_id",
        F.when(is_invalid, F.col("status")).alias("reason"),
        F.when(is_invalid, F.col("line_text")).alias("content"),
        *SELECTED_COLUMNS,
    )
    files = read_table(spark, data_dir, "upload_files")
    is_missing_id = parse_integer(RESPONDENT).isNull()
    uploads = parse_records_by_header(
        files, "file_id", "csv_text", SELECTED_COLUMNS
    ).withColumns(
        {
            "channel": F.lit("upload"),
            "reason": F.when(is_missing_id, "no_respondent"),
            "content": F.when(is_missing_id, F.to_json(F.struct(*SELECTED_COLUMNS))),
            RESPONDENT: parse_integer(RESPONDENT),
        }
    )
    return _union_by_name(lines, uploads)


def _deduplicate_forms(forms: DataFrame) -> DataFrame:
    """Select one form per respondent, using `min` for partial aggregation before the shuffle."""
    recency_keys = [
        F.unix_micros("submitted_at"),
        F.unix_micros("received_at"),
        F.col(SUBMISSION_ID),
    ]
    sortable_form = F.struct(
        F.array_position(F.lit(list(CHANNELS)), F.col("channel")),
        F.isnull("submitted_at"),
        *map(F.bitwise_not, recency_keys),
        count_missing(ANSWER_COLUMNS),
        F.struct(*ANSWER_COLUMNS).alias("answers"),
        "channel",
    )
    best = forms.groupBy(RESPONDENT).agg(
        F.min(sortable_form).alias("best"), F.count("*").alias("n_forms")
    )
    return best.select(RESPONDENT, "best.channel", "n_forms", "best.answers.*")


def _count_outcomes_by_channel(
    records: DataFrame, deduplicated: DataFrame
) -> dict[str, dict[str, int]]:
    outcomes = records.selectExpr(
        "channel", "1 AS read", "int(isnotnull(reason)) AS bad", "0 AS kept"
    )
    totals = (
        outcomes.union(deduplicated.selectExpr("channel", "0", "0", "1"))
        .groupBy("channel")
        .sum()
    )
    counts = dict.fromkeys(CHANNELS, (0, 0, 0)) | {
        row.channel: row[1:] for row in totals.collect()
    }
    return {
        channel: {
            "read": n_read,
            "quarantined": n_invalid,
            "left_out": n_read - n_invalid - n_kept,
            "kept": n_kept,
        }
        for channel, (n_read, n_invalid, n_kept) in counts.items()
    }


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


JOBS = (consolidate_survey_channels,)
