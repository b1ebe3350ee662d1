"""Frequent itemset and association rule mining.

Itemsets grow by one item per level, as in Apriori (Agrawal and Srikant, 1994): two frequent
itemsets that differ only in their last item form a candidate. Levels and candidates are
DataFrames and are never collected to the driver.

Identical baskets are aggregated first. Each task then receives one shard of baskets and one of
candidates, both of bounded size, and builds one bitmap per item. The baskets containing an itemset
are the AND of a few bitmaps, so the cost is independent of basket length. MLlib's FP-growth isn't
used because it has no maximum itemset size: enough copies of one long basket would make it
enumerate every subset.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.items import ItemLayout
from formsift.functions.sql import prevent_filter_pushdown
from formsift.operators.lookups import SizedTable, checkpoint_with_stats

# These two limits bound memory per task. Larger inputs are split across more tasks.
CANDIDATES_PER_TASK = 200_000
BASKET_BITS_PER_TASK = 1 << 27

# Bitmap words processed per block, sized to roughly fit a CPU core's cache.
_BLOCK_WORDS = 1 << 15
_UNPACKED_ROWS = 8192


@dataclass(frozen=True)
class _Baskets:
    """The distinct packed item sets of a table, each with its frequency in n_rows."""

    different: SizedTable
    layout: ItemLayout

    @classmethod
    def of(cls, df: DataFrame, layout: ItemLayout) -> "_Baskets":
        counts = df.groupBy("items").agg(F.count("*").alias("n_rows"))
        return cls(
            checkpoint_with_stats(counts, total=F.expr("coalesce(sum(n_rows), 0)")),
            layout,
        )

    @property
    def total(self) -> int:
        return self.different.figures["total"]

    def least_rows(self, support: Fraction) -> int:
        return max(math.ceil(support * self.total), 1)

    def count(self, candidates: DataFrame, n_candidates: int) -> DataFrame:
        """Compute support counts. Each candidate column holds itemsets as equal-length slot arrays.

        The `slots` column identifies a candidate, and its count is returned as n_rows. Every other
        column is replaced by its count. Candidates whose counts are all zero are omitted.
        """
        baskets_per_shard = max(
            BASKET_BITS_PER_TASK // (64 * len(self.layout.words)), 1
        )
        n_basket_shards = self.different.n_rows // baskets_per_shard + 1
        n_candidate_shards = n_candidates // CANDIDATES_PER_TASK + 1

        def shard_and_replicate(
            df: DataFrame,
            shard_col: str,
            n_shards: int,
            replica_col: str,
            n_replicas: int,
        ):
            replicated = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            shard_id = F.pmod(F.xxhash64(df.columns[0]), F.lit(n_shards)).cast("int")
            return replicated.withColumn(shard_col, shard_id).groupBy(
                "_baskets", "_sets"
            )

        count_cols = ["n_rows", *candidates.columns[1:]]
        schema = ", ".join(
            ["slots array<int>", *(f"{name} bigint" for name in count_cols)]
        )
        partial_counts = (
            shard_and_replicate(
                self.different.table,
                "_baskets",
                n_basket_shards,
                "_sets",
                n_candidate_shards,
            )
            .cogroup(
                shard_and_replicate(
                    candidates, "_sets", n_candidate_shards, "_baskets", n_basket_shards
                )
            )
            .applyInArrow(_make_shard_counter(self.layout, count_cols), schema)
        )
        return partial_counts.groupBy("slots").agg(
            *[F.sum(c).alias(c) for c in count_cols]
        )

    def levels(self, min_count: int, max_size: int) -> Iterator[DataFrame]:
        """Yield the frequent itemsets of each size from 1 up, as ascending slots and n_rows."""
        n_candidates = len(self.layout.names)
        item_ids = self.different.table.sparkSession.range(0, n_candidates, 1, 1)
        candidates = item_ids.selectExpr("array(int(id)) AS slots")
        for size in range(1, max_size + 1):
            frequent = self.count(candidates, n_candidates).filter(
                F.col("n_rows") >= min_count
            )
            if size == max_size:
                yield frequent
                return
            prefix_groups = _group_by_prefix(frequent)
            yield prefix_groups.table.select("prefix", F.inline("endings")).selectExpr(
                "array_append(prefix, slot) AS slots", "n_rows"
            )
            candidates, n_candidates = _generate_candidates(prefix_groups)
            if not n_candidates:
                return


def _group_by_prefix(itemsets: DataFrame) -> SizedTable:
    """Group itemsets by all but their last item. Group size is at most the layout's item count."""
    suffix = F.struct(F.element_at("slots", -1).alias("slot"), "n_rows")
    groups = itemsets.groupBy(F.expr("slice(slots, 1, size(slots) - 1) AS prefix")).agg(
        F.sort_array(F.collect_list(suffix)).alias("endings")
    )
    return checkpoint_with_stats(
        groups, n_pairs=F.expr("sum(size(endings) * (size(endings) - 1L) DIV 2)")
    )


def _generate_candidates(prefix_groups: SizedTable) -> tuple[DataFrame, int]:
    """Return the candidate itemsets that are one item longer, and the number of candidates."""
    n_pairs = prefix_groups.figures["n_pairs"] or 0
    candidates = (
        prefix_groups.table.repartition(n_pairs // CANDIDATES_PER_TASK + 1, "prefix")
        .selectExpr(
            "prefix", "endings.slot AS lasts", "posexplode(endings.slot) AS (at, one)"
        )
        .selectExpr(
            "prefix", "one", "explode(slice(lasts, at + 2, size(lasts))) AS other"
        )
        .selectExpr("concat(prefix, array(one, other)) AS slots")
    )
    return candidates, n_pairs


def _make_shard_counter(layout: ItemLayout, count_cols: list[str]):
    """Build the task function that counts a candidate shard's support in a basket shard."""
    unpack = layout.unpacker()

    def build_item_bitmaps(baskets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return item bitmaps and per-word weights. A basket appears once per set bit of n_rows."""
        itemsets = baskets["items"].combine_chunks()
        n_rows = baskets["n_rows"].to_numpy()
        bitmaps, weights = [], []
        for bit in range(int(n_rows.max()).bit_length()):
            selected = itemsets.filter(n_rows >> bit & 1 == 1)
            for start in range(0, len(selected), _UNPACKED_ROWS):
                matrix = unpack(selected.slice(start, _UNPACKED_ROWS))
                matrix = np.pad(matrix, ((0, -len(matrix) % 64), (0, 0)))
                bitmaps.append(
                    np.packbits(np.ascontiguousarray(matrix.T), axis=1).view(np.uint64)
                )
                weights += [1 << bit] * (len(matrix) // 64)
        return np.hstack(bitmaps), np.array(weights)

    def count_support(
        bitmaps: np.ndarray, weights: np.ndarray, column: pa.ChunkedArray
    ) -> np.ndarray:
        itemsets = column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
        totals = np.zeros(len(itemsets), np.int64)
        step = max(_BLOCK_WORDS // len(weights), 1)
        for start in range(0, len(itemsets), step):
            intersection = np.bitwise_and.reduce(
                bitmaps[itemsets[start : start + step].T]
            )
            totals[start : start + step] = np.bitwise_count(intersection) @ weights
        return totals

    def count_shard(baskets: pa.Table, candidates: pa.Table) -> pa.Table:
        counts = np.zeros((len(count_cols), len(candidates)), np.int64)
        if len(baskets) and len(candidates):
            bitmaps, weights = build_item_bitmaps(baskets)
            counts[:] = [
                count_support(bitmaps, weights, candidates[i])
                for i in range(len(count_cols))
            ]
        slots = candidates["slots"].cast(pa.list_(pa.int32()))
        return pa.table([slots, *counts], ["slots", *count_cols]).filter(
            counts.any(axis=0)
        )

    return count_shard


def find_frequent_itemsets(
    df: DataFrame,
    items: Column,
    layout: ItemLayout,
    min_support: Fraction,
    sizes: range,
) -> DataFrame:
    """Find all itemsets of the given sizes that meet `min_support` among non-empty baskets.

    Returns items (in slot order), n_rows and support.
    """
    packed = df.select(prevent_filter_pushdown(items).alias("items"))
    baskets = _Baskets.of(packed.filter(layout.size("items") > 0), layout)
    levels = baskets.levels(baskets.least_rows(min_support), sizes[-1])
    empty_df = df.sparkSession.range(0).selectExpr("array(0) AS slots", "id AS n_rows")
    selected_levels = [
        level for size, level in enumerate(levels, start=1) if size in sizes
    ]
    return reduce(DataFrame.union, selected_levels, empty_df).select(
        F.transform("slots", lambda slot: layout.name_of(slot)).alias("items"),
        "n_rows",
        F.try_divide("n_rows", F.lit(baskets.total)).alias("support"),
    )


def mine_adoption_rules(
    df: DataFrame, layout: ItemLayout, min_support: Fraction, min_confidence: Fraction
) -> DataFrame:
    """Mine "uses a and b but not c => wants c" rules from the packed `used` and `wanted` columns.

    Returns used_a, used_b, next_item, n_candidates (respondents who use a and b but not c), n_rows
    (those among them who want c), confidence, and lift relative to all non-users of c. A rule is
    evaluated only if "uses a and b" and "uses a and wants c" both meet `min_support`.
    """
    n_items = len(layout.names)
    combined_layout = ItemLayout.joined({"used": layout, "new": layout})
    combined_items = F.concat("used", layout.minus("wanted", "used")).alias("items")
    baskets = _Baskets.of(df.select(combined_items), combined_layout)
    min_count = baskets.least_rows(min_support)
    *_, last_level = baskets.levels(min_count, 2)

    a, b, wanted_slot = (F.col("slots")[i] for i in range(3))
    c = wanted_slot - n_items
    triples, n_triples = _generate_candidates(
        _group_by_prefix(last_level.filter(a < n_items))
    )
    candidates = triples.filter((b < n_items) & (wanted_slot >= n_items)).select(
        "slots",
        F.array(a, b).alias("n_pair"),
        F.array(a, b, c).alias("n_all_three"),
        F.array(wanted_slot).alias("n_wanting"),
        F.array(c).alias("n_using"),
    )
    n_rows = F.col("n_rows")
    n_candidates = F.col("n_pair") - F.col("n_all_three")
    base_rate = F.col("n_wanting") / (baskets.total - F.col("n_using"))
    return (
        baskets.count(candidates, n_triples)
        .filter(n_rows >= min_count)
        .filter(
            n_rows * min_confidence.denominator
            >= n_candidates * min_confidence.numerator
        )
        .select(
            layout.name_of(a).alias("used_a"),
            layout.name_of(b).alias("used_b"),
            layout.name_of(c).alias("next_item"),
            n_candidates.alias("n_candidates"),
            n_rows,
            (n_rows / n_candidates).alias("confidence"),
            (n_rows / n_candidates / base_rate).alias("lift"),
        )
    )
