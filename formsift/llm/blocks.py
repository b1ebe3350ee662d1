"""Corpus storage in blocks of a few megabytes, each processed entirely by a single task."""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import flat, to_list_array
from formsift.llm.runtime import Columns, Store, map_cogroups, map_partitions
from formsift.llm.texts import Texts


@dataclass(frozen=True)
class Block:
    """A batch of document texts, each with a struct of its remaining columns."""

    number: int
    texts: Texts
    docs: pa.StructArray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> "Block":
        """Build a block from a single-row record batch."""
        texts = Texts(Texts.of(row["data"]).data, flat(row["offsets"]))
        return cls(row["block"][0].as_py(), texts, row["docs"].flatten())


@dataclass(frozen=True)
class Blocks:
    """A materialised corpus with one row per block."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def stored(cls, df: DataFrame, store: Store, block_bytes: int) -> "Blocks":
        """Materialise rows with a `text` column as blocks, without shuffling or splitting texts."""
        source_df = df.select(
            F.spark_partition_id().alias("part"),
            "text",
            F.struct(*df.drop("text").columns).alias("doc"),
        )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunks = (
                chunk
                for batch in batches
                for chunk in _split_batch_by_bytes(batch, block_bytes)
            )
            for index, chunk in enumerate(chunks):
                texts = Texts.of(chunk["text"])
                yield (
                    [chunk["part"][0].as_py() << 32 | index],
                    [len(texts.data)],
                    [texts.data.tobytes()],
                    [texts.offsets],
                    to_list_array(chunk["doc"], [0, len(chunk)]),
                )

        schema = (
            "block long, n_bytes long, data binary, offsets array<long>, "
            f"docs array<{source_df.schema['doc'].dataType.simpleString()}>"
        )
        blocks_df = store(map_partitions(source_df, build_blocks, schema))
        return cls(blocks_df, blocks_df.agg(F.sum("n_bytes")).first()[0] or 0)

    def map(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for i in range(len(batch)):
                    yield func(Block.of(batch[i : i + 1]))

        return map_partitions(self.table, process_partition, schema)

    def map_answered(
        self,
        responses_df: DataFrame,
        func: Callable[[Block, pa.RecordBatch], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its responses, sort them by bucket, and apply `func`."""

        def process_cogroup(row: pa.RecordBatch, responses: pa.RecordBatch) -> Columns:
            return func(Block.of(row), responses.sort_by("bucket"))

        return map_cogroups(self.table, responses_df, "block", process_cogroup, schema)


def _split_batch_by_bytes(
    batch: pa.RecordBatch, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    offsets = Texts.of(batch["text"]).offsets
    n_chunks = max(1, round(offsets[-1] / target_bytes))
    boundaries = np.searchsorted(offsets, np.arange(n_chunks) * offsets[-1] // n_chunks)
    for start, end in itertools.pairwise(sorted({*boundaries.tolist(), len(batch)})):
        yield batch[start:end]
