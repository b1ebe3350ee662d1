"""Helpers for running NumPy code in Spark tasks and materializing intermediate tables."""

import itertools
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formsift.llm.arrays import run_offsets
from formsift.sources.storage import Files, get_shared_folder

# Result columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence
Store = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate rows can be megabytes each, so check the row group size after every row.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_prepared_contexts = weakref.WeakSet()
_cleanup_ref_counts = weakref.WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    A task needs about thirty times its batch size in working memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    package = Path(__file__).parents[1]
    # If the package isn't a directory, it was submitted as an archive and executors already have it.
    if spark.sparkContext in _prepared_contexts or not package.is_dir():
        return
    # Spark serves the archive to each executor, so it doesn't need to be on shared storage.
    archive = Path(
        SparkFiles.getRootDirectory(), "sent", f"{package.name}-{uuid.uuid4().hex}.zip"
    )
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "w") as zip_file:
        for file in package.rglob("*.py"):
            zip_file.writestr(str(file.relative_to(package.parent)), file.read_bytes())
    spark.sparkContext.addPyFile(str(archive))
    _prepared_contexts.add(spark.sparkContext)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary shared folder and reads it back.

    Stored tables survive executor loss, and their shuffle files are freed as soon as they are
    written. The folder is deleted on exit, so results must be checkpointed before then.
    """
    table_ids = itertools.count()
    staging = Files(spark).staging_folder_beside(f"{get_shared_folder(spark)}/scratch")
    with staging as folder, _enable_shuffle_cleanup(spark):

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting when the last concurrent caller exits."""
    with _cleanup_lock:
        ref_count, original = _cleanup_ref_counts.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        _cleanup_ref_counts[spark] = ref_count + 1, original
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, original = _cleanup_ref_counts.pop(spark)
            if ref_count > 1:
                _cleanup_ref_counts[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, arrow_schema)

    return build_batch


def _release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks, so idle workers' memory adds up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _with_memory_release(
    build_batch: Callable[[Columns], pa.RecordBatch],
) -> Callable[[Columns], pa.RecordBatch]:
    """Wrap a builder to release memory on every call, for UDFs that can't detect a task's end."""

    def release_and_build(columns: Columns) -> pa.RecordBatch:
        _release_memory()
        return build_batch(columns)

    return release_and_build


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to an iterator over the non-empty Arrow batches of each partition."""
    prepare_session(df.sparkSession)
    build_batch = _make_batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(filter(len, batches)))
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. Intended for groups of a few megabytes."""
    prepare_session(df.sparkSession)
    build_batch = _with_memory_release(_make_batch_builder(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(build_batch(func(_table_to_batch(group)))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `func` to each pair of groups."""
    prepare_session(left.sparkSession)
    build_batch = _with_memory_release(_make_batch_builder(schema))
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda a, b: pa.table(
            build_batch(func(_table_to_batch(a), _table_to_batch(b)))
        ),
        schema,
    )


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups` for an integer key, but pass `func` many whole groups and their offsets."""

    def apply(chunks: list[pa.RecordBatch]) -> Columns:
        combined = pa.concat_batches(chunks)
        return func(combined, run_offsets(combined[key].to_numpy()))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffer[0][key][0].as_py() != keys[0]):
                yield apply([*buffer, batch[:last_group_start]])
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield apply(buffer)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def make_batch_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct per row; `func` takes and returns whole columns."""
    prepare_session(spark)
    build_batch = _with_memory_release(_make_batch_builder(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        return build_batch(func(*columns)).to_struct_array()

    return F.arrow_udf(apply, schema)


def union_by_name(*tables: Mapping[str, Sequence]) -> Columns:
    """Union tables by column name. Columns are in first-seen order; missing ones become null."""
    return _table_to_batch(
        pa.concat_tables(map(pa.table, tables), promote_options="default")
    ).columns


def _table_to_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
