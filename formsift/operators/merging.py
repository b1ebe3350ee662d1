"""Merging of survey waves and late or corrected submissions into a single table."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.missing import null_if_missing
from formsift.functions.numbers import parse_finite_number
from formsift.functions.sql import quoted
from formsift.operators.columns import select_existing
from formsift.operators.lookups import split_by_match, semi_join, checkpoint_with_stats
from formsift.operators.profiling import aggregate_per_column
from formsift.operators.ranking import with_previous_row
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    RESPONDENT,
    SALARY,
    SUBMISSION_ID,
    SUBMISSION_ORDER,
    SELECTED_COLUMNS,
)

_WAVE_TYPES = dict.fromkeys(SELECTED_COLUMNS, "string") | {
    RESPONDENT: "bigint",
    SALARY: "double",
}
WAVES_SCHEMA = "wave string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in _WAVE_TYPES.items()
)


def write_wave(df: DataFrame, wave: str, path: str) -> None:
    """Write a wave's selected columns to the waves table, overwriting only its partition.

    Columns are matched by name. Missing columns are reported and written as null. Salary is parsed
    to a finite number or null, whether the input is a string or numeric.
    """
    selected_df = select_existing(df, SELECTED_COLUMNS)
    exprs = {name: F.col(name) for name in selected_df.columns}
    if SALARY in exprs:
        exprs[SALARY] = parse_finite_number(selected_df, SALARY)
    aligned_df = selected_df.select(
        *[
            exprs.get(c, F.lit(None)).cast(dtype).alias(c)
            for c, dtype in _WAVE_TYPES.items()
        ]
    )
    # Write directly to the partition directory so it is overwritten even if the input is empty.
    partition_value = "".join(
        quote(char, safe="") if char.isascii() else char for char in wave
    )
    aligned_df.write.parquet(f"{path}/wave={partition_value}", mode="overwrite")


def latest_submission_agg(columns: Sequence[str]) -> Column:
    """Build an aggregate for a struct of the latest submission's ordering columns and `columns`."""
    return F.max(F.struct(*SUBMISSION_ORDER, *columns))


def count_revisions(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each submission with the respondent's previous one. Redeliveries are deduplicated.

    Returns n_revisers and n_revisions for each column, along with n_added (missing to answered),
    n_withdrawn (answered to missing) and n_changed (one answer to another).
    """
    answers = [null_if_missing(name).alias(name) for name in columns]
    submissions = feed.select(RESPONDENT, *SUBMISSION_ORDER, *answers)
    has_revisions = (F.min(SUBMISSION_ID) < F.max(SUBMISSION_ID)).alias("has_several")
    revisers = checkpoint_with_stats(
        feed.groupBy(RESPONDENT).agg(has_revisions).filter("has_several")
    )
    history = checkpoint_with_stats(
        semi_join(submissions, revisers.by(RESPONDENT)).distinct()
    )
    aggs = {}
    for name in columns:
        old = f"previous.{quoted(name)}"
        new = quoted(name)
        aggs[name] = {
            "n_revisers": f"{revisers.n_rows}L",
            "n_revisions": "count(*)",
            "n_added": f"count_if({old} IS NULL AND {new} IS NOT NULL)",
            "n_withdrawn": f"count_if({old} IS NOT NULL AND {new} IS NULL)",
            "n_changed": f"count_if({old} != {new})",
        }
    lagged_df = with_previous_row(history, RESPONDENT, SUBMISSION_ORDER)
    return aggregate_per_column(lagged_df.filter("previous IS NOT NULL"), aggs)


def prepare_merge_target(survey: DataFrame, feed: DataFrame) -> DataFrame:
    """Project a survey's selected columns to the target schema of `merge_submissions`."""
    null_order_cols = [
        F.lit(None).cast(feed.schema[c].dataType).alias(c) for c in SUBMISSION_ORDER
    ]
    return survey.select(
        *SELECTED_COLUMNS, F.lit("kept").alias("origin"), *null_order_cols
    )


def merge_submissions(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each respondent's latest submission, replacing all their rows in the target.

    `origin` is 'kept' for an original survey row, 'updated' for an original respondent's
    replacement row, or 'inserted' for a new respondent. Each row records its source submission, so
    merges are idempotent and feeds can be applied in any order.
    """
    feed_keys = checkpoint_with_stats(feed.select(RESPONDENT).distinct())
    matched_df, unmatched_df = split_by_match(target, feed_keys.by(RESPONDENT))
    incoming_df = feed.withColumn("origin", F.lit("inserted")).select(*target.columns)
    # A 'kept' row has a null arrival time, so any submission supersedes it.
    merged_df = (
        incoming_df.union(matched_df)
        .groupBy(RESPONDENT)
        .agg(
            latest_submission_agg(ANSWER_COLUMNS).alias("newest"),
            F.expr("IF(bool_and(origin = 'inserted'), 'inserted', 'updated')").alias(
                "origin"
            ),
        )
    )
    return unmatched_df.unionByName(merged_df.select(RESPONDENT, "newest.*", "origin"))
