"""Streaming source for the submission feed and helpers for starting streaming queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formsift.questionnaire import SUBMISSION_ID
from formsift.sources.storage import Files, is_local
from formsift.sources.tables import FEED_SCHEMA

# State grows with the number of submissions, so keep it on disk and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()

# A query's partition count is fixed on its first run, when the cluster may not have scaled up yet.
_MIN_CLUSTER_PARTITIONS = 200


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the feed schema."""
    if not Files(spark).exists(path):
        raise FileNotFoundError(f"No feed at {path}")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless its path is a glob. This glob matches only `path`.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def deduplicate_submissions(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by submission ID. Select the needed columns first, since all are shuffled.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store holds
    every submission ID. Streaming deduplication has no map-side combine, so each task first drops
    duplicates within its Arrow batches. This prevents skew from a burst of redeliveries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[SUBMISSION_ID].to_numpy(), return_index=True)[1]
            )

    return feed_df.mapInArrow(deduplicate_batches, feed_df.schema).dropDuplicates(
        [SUBMISSION_ID]
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def start(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that checkpoints under `folder` and resumes from that checkpoint.

    With an `interval` such as '1 minute', the query runs until stopped. Otherwise it processes the
    available data and exits. Unless set in the session, state defaults to one partition per core.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = stream_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    settings = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    with _SETTINGS_LOCK, _temporary_conf_defaults(spark, settings):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set unset config keys. Reverting is safe: a query copies its config at start."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)
