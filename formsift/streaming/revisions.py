"""Convert a submission stream into a changelog of each respondent's latest submission."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.questionnaire import RESPONDENT, SUBMISSION_ID, SUBMISSION_ORDER

# Number of consecutive IDs that share a state store entry. Bucketing reduces state reads and
# writes, while an update still touches only a few kilobytes.
_RESPONDENTS_PER_ENTRY = 64

_ORDERING = (RESPONDENT, *SUBMISSION_ORDER)


def build_changelog(feed_df: DataFrame, content: Column) -> DataFrame:
    """Return a changelog stream of `sign` and `content`, to be written in 'update' output mode.

    A respondent's new latest submission is emitted with sign 1, and the one it replaces is
    retracted with sign -1. Duplicate and stale records emit nothing. State records each row's
    micro-batch, so the latest submissions before and after the current batch can be compared.
    """
    # Spark fixes this timestamp per micro-batch, including on replay. It is negated so that, among
    # equal submissions, the first to arrive sorts last and is retained.
    current_batch_key = -F.unix_micros(F.current_timestamp())
    added = F.array_except("after", "before")
    retracted = F.array_except("before", "after")
    return (
        _get_latest_per_batch(feed_df, content)
        .withColumn("entry", F.expr(f"{RESPONDENT} DIV {_RESPONDENTS_PER_ENTRY}"))
        # Shuffle first: map-side aggregation would drop no rows but make each task sort its split.
        .repartition("entry")
        .withColumn("batch", current_batch_key)
        .groupBy("entry")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_ORDERING, "batch", "content"))
            ).alias("after")
        )
        .withColumn(
            "before",
            F.filter("after", lambda record: record["batch"] != current_batch_key),
        )
        .select(_newest("before").alias("before"), _newest("after").alias("after"))
        .select(
            F.stack(F.lit(2), F.lit(1), added, F.lit(-1), retracted).alias(
                "sign", "changed"
            )
        )
        .select("sign", F.explode("changed.content").alias("content"))
    )


def _get_latest_per_batch(feed_df: DataFrame, content: Column) -> DataFrame:
    """Keep each respondent's latest row per Arrow batch to limit task skew and state growth."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = [batch[name].to_numpy() for name in _ORDERING]
            # Break ties by keeping the first row.
            order = np.lexsort([-np.arange(len(batch)), *reversed(keys)])
            respondents = keys[0][order]
            yield batch.take(
                order[np.append(respondents[1:] != respondents[:-1], True)]
            )

    submissions_df = feed_df.select(
        RESPONDENT,
        F.coalesce(F.unix_micros("submitted_at"), F.lit(-(2**63))).alias(
            "submitted_at"
        ),
        F.unix_micros("received_at").alias("received_at"),
        SUBMISSION_ID,
        content.alias("content"),
    )
    return submissions_df.mapInArrow(reduce_batches, submissions_df.schema)


def _newest(array_column: str) -> Column:
    """Return the last record for each respondent in a sorted array of submissions."""
    return F.filter(
        array_column,
        lambda record, i: ~record[RESPONDENT].eqNullSafe(
            F.get(array_column, i + 1)[RESPONDENT]
        ),
    )
