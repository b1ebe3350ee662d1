"""Streaming jobs that incrementally maintain tables from the submission feed.

Each job starts a query and returns it with a reader for its output table. The final table does not
depend on arrival order, batch sizes or restarts: the file sink commits through its own metadata
log, and all other writes are idempotent because they are keyed by batch ID.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formsift.form import Form
from formsift.functions.items import ItemLayout
from formsift.functions.missing import NO_ANSWER_TOKENS, null_if_missing, is_missing
from formsift.functions.numbers import percent, parse_positive_number
from formsift.functions.sql import prevent_filter_pushdown
from formsift.models.linear import LinearModel
from formsift.models.roles import score_answers
from formsift.operators.cleaning import KEPT, OUTCOME, Cleaner
from formsift.operators.cooccurrence import CrosstabSpec, count_item_pairs
from formsift.operators.merging import latest_submission_agg
from formsift.operators.outliers import MAX_DEVIATIONS, Summary
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    COUNTRY,
    RESPONDENT,
    SALARY,
    SUBMISSION_ID,
    SUBMISSION_ORDER,
    USED_COLUMNS,
    WANTED_NEXT_COLUMNS,
)
from formsift.sources.storage import Files
from formsift.sources.versioned import VersionedTable
from formsift.streaming.feed import deduplicate_submissions, start, utc_date
from formsift.streaming.revisions import build_changelog

LATE_AFTER_SECONDS = 3600


class RunningJob(NamedTuple):
    """A started streaming query and a function that reads the current snapshot of its table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def _append(
    df: DataFrame,
    folder: str,
    table_name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> RunningJob:
    path = f"{folder}/{table_name}"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return RunningJob(
        start(df, writer, folder, interval),
        lambda: df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*df.columns),
    )


def _upsert(
    updates_df: DataFrame,
    folder: str,
    table_name: str,
    interval: str | None,
    keys: Sequence[str],
) -> RunningJob:
    table = VersionedTable(
        updates_df.sparkSession, f"{folder}/{table_name}", updates_df.schema, keys
    )
    writer = updates_df.writeStream.outputMode("update").foreachBatch(table.add)
    return RunningJob(start(updates_df, writer, folder, interval), table.read)


def ingest_submissions(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Append deduplicated submissions and their delays to `submissions`, partitioned by day."""
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 1e6
    submissions_df = deduplicate_submissions(feed_df).withColumns(
        {
            "received_day": utc_date(F.col("received_at")),
            "delay_seconds": delay,
            "is_late": F.coalesce(delay > LATE_AFTER_SECONDS, F.lit(False)),
        }
    )
    return _append(submissions_df, folder, "submissions", interval, ["received_day"])


def score_roles(
    feed_df: DataFrame,
    form: Form,
    model: LinearModel,
    folder: str,
    interval: str | None = None,
) -> RunningJob:
    """Append a predicted role for each submission to `predictions`."""
    # Score before deduplicating, because a prediction is much cheaper to shuffle than the answers.
    predictions_df = deduplicate_submissions(
        score_answers(feed_df, form, model, SUBMISSION_ID)
    )
    return _append(predictions_df, folder, "predictions", interval)


def clean_submissions(
    feed_df: DataFrame, cleaner: Cleaner, folder: str, interval: str | None = None
) -> RunningJob:
    """Append valid submissions to `cleaned` and rejected ones, with their outcome, to `quarantine`.

    The cleaner's statistics are not refitted. Quarantined rows keep their original answers in
    `raw`. The reader returns the union of both tables, with null answers for quarantined rows.
    """
    spark, rules = feed_df.sparkSession, cleaner.rules
    metadata_columns = [SUBMISSION_ID, OUTCOME, rules.key]
    answer_columns = [name for name in rules.wanted if name != rules.key]
    submissions_df = deduplicate_submissions(
        feed_df.select(SUBMISSION_ID, *rules.wanted)
    )
    raw = F.struct(*answer_columns).alias("raw")
    is_valid = F.col(OUTCOME) == KEPT
    raw_if_rejected = F.when(~is_valid, F.col("raw")).alias("raw")

    template_df = submissions_df.withColumns(
        {"raw": raw, rules.salary: F.lit(0.0), OUTCOME: F.lit(KEPT)}
    )
    cleaned_table, quarantine_table = (
        VersionedTable(
            spark,
            f"{folder}/{name}",
            template_df.select(*metadata_columns, *columns).schema,
        )
        for name, columns in (("cleaned", answer_columns), ("quarantine", ["raw"]))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch has its own session and is cached too briefly to benefit from compression.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        with ExitStack() as stack:
            if not cleaner.peers.is_small:
                # A large peer table is filtered first, which takes an extra scan of the batch.
                stack.callback(batch_df.persist().unpersist)
            assessed_df = cleaner.narrowed_to(batch_df).assess(
                batch_df.select("*", raw)
            )
            assessed_df = assessed_df.select(
                *metadata_columns, *answer_columns, raw_if_rejected
            )
            stack.callback(assessed_df.persist().unpersist)
            cleaned_table.add(assessed_df.filter(is_valid), batch_id)
            quarantine_table.add(assessed_df.filter(~is_valid), batch_id)

    return RunningJob(
        start(
            submissions_df,
            submissions_df.writeStream.foreachBatch(write_batch),
            folder,
            interval,
        ),
        lambda: cleaned_table.read().unionByName(
            quarantine_table.read().drop("raw"), allowMissingColumns=True
        ),
    )


def upsert_latest(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Upsert each respondent's latest submission and submission count into `latest`."""
    latest_df = (
        deduplicate_submissions(
            feed_df.select(RESPONDENT, *SUBMISSION_ORDER, *ANSWER_COLUMNS)
        )
        .groupBy(RESPONDENT)
        .agg(
            latest_submission_agg(ANSWER_COLUMNS).alias("newest"),
            F.count("*").alias("n_submissions"),
        )
        .select(RESPONDENT, "n_submissions", "newest.*")
        .select(
            RESPONDENT, SUBMISSION_ID, "submitted_at", "n_submissions", *ANSWER_COLUMNS
        )
    )
    return _upsert(latest_df, folder, "latest", interval, [RESPONDENT])


def profile_missing_by_day(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Upsert missing-answer counts per submission day and column into `profile`."""
    missing_flags_df = feed_df.select(
        SUBMISSION_ID,
        utc_date(F.coalesce("submitted_at", "received_at")).alias("survey_day"),
        *[is_missing(name, NO_ANSWER_TOKENS).alias(name) for name in ANSWER_COLUMNS],
    )
    profile_df = (
        deduplicate_submissions(missing_flags_df)
        .groupBy("survey_day")
        .agg(
            F.count("*").alias("n_submissions"),
            *[F.count_if(name).alias(name) for name in ANSWER_COLUMNS],
        )
        .unpivot(["survey_day", "n_submissions"], None, "column_name", "missing_count")
        .select("survey_day", "column_name", "n_submissions", "missing_count")
        .withColumn("missing_pct", percent("missing_count", "n_submissions"))
    )
    return _upsert(
        profile_df, folder, "profile", interval, ["survey_day", "column_name"]
    )


def track_salaries(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Upsert each country's salary statistics and upper outlier threshold into `statistics`."""
    salaries_df = feed_df.select(
        SUBMISSION_ID,
        null_if_missing(COUNTRY).alias(COUNTRY),
        prevent_filter_pushdown(parse_positive_number(feed_df, SALARY)).alias("salary"),
    )
    stats_df = (
        deduplicate_submissions(salaries_df.filter("salary IS NOT NULL"))
        .groupBy(COUNTRY)
        .agg(*Summary.aggregates(F.col("salary")))
        .toDF(COUNTRY, "n_salaries", "mean", "stddev", "min_salary", "max_salary")
        .withColumn("upper_limit", F.col("mean") + MAX_DEVIATIONS * F.col("stddev"))
    )
    return _upsert(stats_df, folder, "statistics", interval, [COUNTRY])


def track_transitions(
    feed_df: DataFrame,
    form: Form,
    family: str,
    folder: str,
    interval: str | None = None,
) -> RunningJob:
    """Maintain used-to-wanted transition counts over the latest submissions in `moves`.

    The state store tracks each respondent's latest submission. When a batch contains a newer one,
    the old transitions are retracted and the new ones added. The cost of a batch therefore depends
    on its size, not on the number of respondents already processed.
    """
    spark = feed_df.sparkSession
    layout = form.family_layout(family)
    _pin_layout(Files(spark), f"{folder}/items.json", layout)
    item_sets = [
        form.items(columns[family], layout)
        for columns in (USED_COLUMNS, WANTED_NEXT_COLUMNS)
    ]
    n_words = len(layout.words)
    changelog_df = build_changelog(feed_df, F.concat(*item_sets)).select(
        "sign",
        F.slice("content", 1, n_words).alias("used"),
        F.slice("content", 1 + n_words, n_words).alias("wanted"),
    )
    transitions_table = VersionedTable(
        spark,
        f"{folder}/moves",
        "from_item string, to_item string, n_respondents bigint",
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            _compute_transition_deltas(batch_df, layout)
            .union(transitions_table.read(before=batch_id))
            .groupBy("from_item", "to_item")
            .agg(F.sum("n_respondents").alias("n_respondents"))
        )
        transitions_table.replace(totals_df.filter("n_respondents > 0"), batch_id)

    writer = changelog_df.writeStream.outputMode("update").foreachBatch(update_totals)
    return RunningJob(
        start(changelog_df, writer, folder, interval), transitions_table.read
    )


def _pin_layout(fs: Files, path: str, layout: ItemLayout) -> None:
    """Save or verify the layout, since stored bitsets can only be decoded with the original one."""
    if not fs.exists(path):
        fs.write_json(path, layout.names)
    elif tuple(fs.read_json(path)) != layout.names:
        raise ValueError(
            f"The form's choices differ from those in {path}; use a new folder"
        )


def _compute_transition_deltas(
    changelog_df: DataFrame, layout: ItemLayout
) -> DataFrame:
    """Count the item transitions in a changelog, weighted by `sign`."""
    item_sets_df = changelog_df.withColumn("new", layout.minus("wanted", "used"))
    crosstab_specs = {
        str(sign): CrosstabSpec("used", layout, "new", layout, F.col("sign") == sign)
        for sign in (1, -1)
    }
    return count_item_pairs(item_sets_df, crosstab_specs).selectExpr(
        "left_item AS from_item",
        "right_item AS to_item",
        "int(crossing) * n_both AS n_respondents",
    )
