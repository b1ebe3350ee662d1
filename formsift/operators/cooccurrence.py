"""Item co-occurrence counts, computed without exploding rows into pairs.

Exploding into pairs would produce thousands of rows for a respondent who selects every option.
Instead, each task converts its batches to indicator matrices, multiplies them, and emits one table
of partial counts whose size depends only on the form. Spark then sums the partial counts.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.items import ItemLayout
from formsift.functions.sql import named

_KEYS = ("crossing", "left_item", "right_item")
_COUNTS = ("n_both", "n_left", "n_right", "n_rows")

# Rows per matrix product. float32 represents counts exactly up to 2 ** 24.
_BLOCK_ROWS = 4096


class CrosstabSpec(NamedTuple):
    """Two packed item set columns to cross-tabulate over the rows where `counted` is true."""

    left: str
    left_layout: ItemLayout
    right: str
    right_layout: ItemLayout
    counted: Column


def count_item_pairs(df: DataFrame, specs: Mapping[str, CrosstabSpec]) -> DataFrame:
    """Compute a 2 x 2 contingency table for every item pair of each named spec in one scan.

    Returns crossing, left_item, right_item, n_both, n_left, n_right and n_rows (the number of rows
    matching the spec's filter). Pairs that never occur are included, unless no rows match.
    """
    column_pairs = {label: (spec.left, spec.right) for label, spec in specs.items()}
    layouts = {spec.left: spec.left_layout for spec in specs.values()}
    layouts |= {spec.right: spec.right_layout for spec in specs.values()}
    item_names = {column: layout.names for column, layout in layouts.items()}
    unpackers = {column: layout.unpacker() for column, layout in layouts.items()}

    def to_matrix(column: str, item_sets: pa.Array) -> np.ndarray:
        """Build an indicator matrix, plus a ones column so products include margins and n_rows."""
        matrix = np.ones((len(item_sets), len(item_names[column]) + 1), np.float32)
        matrix[:, :-1] = unpackers[column](item_sets)
        return matrix

    def to_record_batch(label: str, product: np.ndarray) -> pa.RecordBatch:
        left_items, right_items = (
            pa.array(item_names[c], pa.string()) for c in column_pairs[label]
        )
        left_idx, right_idx = np.indices((len(left_items), len(right_items))).reshape(
            2, -1
        )
        columns = [
            pa.repeat(label, len(left_idx)),
            left_items.take(left_idx),
            right_items.take(right_idx),
            product[left_idx, right_idx],
            product[left_idx, -1],
            product[-1, right_idx],
            np.full(len(left_idx), product[-1, -1]),
        ]
        return pa.record_batch(columns, [*_KEYS, *_COUNTS])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                matrices = {
                    name: to_matrix(name, block[i]) for i, name in enumerate(unpackers)
                }
                for i, (label, (left, right)) in enumerate(column_pairs.items()):
                    mask = (
                        block[f"_counted{i}"]
                        .fill_null(False)
                        .to_numpy(zero_copy_only=False)
                    )
                    product = matrices[left].T @ (matrices[right] * mask[:, None])
                    products[label] = products.get(label, 0) + product.astype(np.int64)
        for label, product in products.items():
            if product[-1, -1]:
                yield to_record_batch(label, product)

    set_cols = [named(column).alias(f"_set{i}") for i, column in enumerate(layouts)]
    mask_cols = [
        spec.counted.alias(f"_counted{i}") for i, spec in enumerate(specs.values())
    ]
    schema = ", ".join(
        [*(f"{name} string" for name in _KEYS), *(f"{c} bigint" for c in _COUNTS)]
    )
    partial_counts = df.select(*set_cols, *mask_cols).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy(*_KEYS).agg(
        *[F.sum(name).alias(name) for name in _COUNTS]
    )


def crosstab_items(
    df: DataFrame,
    left: Column,
    left_layout: ItemLayout,
    right: Column,
    right_layout: ItemLayout,
) -> DataFrame:
    """Run `count_item_pairs` on rows where both sets are non-empty, omitting unobserved items."""
    both_non_empty = (left_layout.size("left") > 0) & (right_layout.size("right") > 0)
    spec = CrosstabSpec("left", left_layout, "right", right_layout, both_non_empty)
    counts = count_item_pairs(
        df.select(left.alias("left"), right.alias("right")), {"all": spec}
    )
    return counts.filter("n_left > 0 AND n_right > 0").drop("crossing")


def compute_cooccurrence(df: DataFrame, items: Column, layout: ItemLayout) -> DataFrame:
    """Compute n_both, jaccard and lift for each co-occurring item pair, ignoring empty sets."""
    spec = CrosstabSpec("items", layout, "items", layout, layout.size("items") > 0)
    return (
        count_item_pairs(df.select(items.alias("items")), {"all": spec})
        .filter("left_item < right_item AND n_both > 0")
        .selectExpr(
            "left_item",
            "right_item",
            "n_both",
            "n_both / (n_left + n_right - n_both) AS jaccard",
            "(n_both / n_left) / (n_right / n_rows) AS lift",
        )
    )
