"""A versioned Parquet table with atomic commits, so partial writes are never visible."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formsift.sources.storage import Files

_MARKER = "_COMMITTED"

# Tiered compaction merges this many layers into one at each level. This limits both the number of
# folders per read and the number of times a row is rewritten (write amplification).
MERGE_FACTOR = 8

# Append-only tables have no superseded rows to drop, so only small layers are worth compacting.
MAX_MERGED_BYTES = 1 << 30


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class _Layer(NamedTuple):
    """A data folder covering versions `first` through `last`, inclusive."""

    first: int
    last: int
    folder: str


class VersionedTable:
    """A table that stores each version in a folder, committed by writing a marker file.

    With `keys`, added rows are upserted. Writes are idempotent per version number, so micro-batches
    are safe to replay. Only one writer at a time is supported. Each folder name encodes the version
    range it covers; the table's owner may expire superseded folders in that range once a later
    version has been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._files = Files(spark)
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        layers = self._layers()
        return layers[-1].last + 1 if layers else 0

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version `before`.

        `key_filter` may filter rows by key. It is applied before deduplication, so only the
        matching keys are shuffled.
        """
        layers = self._layers(before)
        if self._keys and len(layers) > 1:
            return self._newest([self._rows_of(layer) for layer in layers], key_filter)
        return key_filter(self._rows_of(*layers))

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, 0, version)

    def add(self, rows: DataFrame, version: int) -> None:
        """Append rows, or upsert them if the table has keys. Rows must be unique by key."""
        span = 1
        while (version + 1) % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        candidates = takewhile(
            lambda layer: layer.last > version - span, self._newest_first(version)
        )
        layers_to_compact, n_bytes = [], 0
        for layer in candidates if span > 1 else ():
            n_bytes += 0 if self._keys else self._files.size(layer.folder)
            if n_bytes > MAX_MERGED_BYTES:
                break
            layers_to_compact.insert(0, layer)
        if layers_to_compact and self._keys:
            rows = self._newest([*map(self._rows_of, layers_to_compact), rows])
        elif layers_to_compact:
            rows = rows.select(*self._schema.names).union(
                self._rows_of(*layers_to_compact)
            )
        self._write(
            rows, layers_to_compact[0].first if layers_to_compact else version, version
        )

    def _layers(self, before: int | None = None) -> list[_Layer]:
        """Return the committed layers in the snapshot, oldest first."""
        return list(self._newest_first(before))[::-1]

    def _newest_first(self, before: int | None) -> Iterator[_Layer]:
        for folder in reversed(self._files.paths(f"{self._path}/*-since-*")):
            last, first = map(int, folder.rpartition("/")[2].split("-since-"))
            if (before is None or last < before) and self._files.exists(
                f"{folder}/{_MARKER}"
            ):
                yield _Layer(first, last, folder)
                before = first

    def _rows_of(self, *layers: _Layer) -> DataFrame:
        if not layers:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *[layer.folder for layer in layers]
        )

    def _newest(
        self,
        dfs: Sequence[DataFrame],
        key_filter: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        columns = self._schema.names
        indexed_dfs = [
            df.select(*columns, F.lit(i).alias("_part")) for i, df in enumerate(dfs)
        ]
        return (
            key_filter(reduce(DataFrame.union, indexed_dfs))
            .groupBy(*self._keys)
            .agg(F.max_by(F.struct(*columns), "_part").alias("newest"))
            .select("newest.*")
        )

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        writer = rows.select(*self._schema.names).write.mode("overwrite")
        prefix = f"{self._path}/{last:012d}-since-"
        if self._files.exists(f"{prefix}*/{_MARKER}"):
            # A replayed micro-batch must still be evaluated for its streaming state to be committed.
            writer.format("noop").save()
            return
        writer.parquet(f"{prefix}{first}")
        self._files.write_text(f"{prefix}{first}/{_MARKER}", "")
