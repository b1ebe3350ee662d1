"""Ranks and exact order statistics in groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions import moments
from formsift.functions.sql import named
from formsift.operators.lookups import SizedTable, checkpoint_with_stats
from formsift.sources.storage import checkpoint

_SLICE = "_slice"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first n rows of each group, with their 1-based row number as `place`.

    Spark also applies the limit before the shuffle, so each task shuffles at most n rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(named, keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    sized_table: SizedTable,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add `weight_before` (the sum over the group's preceding rows) and `group_weight` (its total).

    A plain window sorts each group in a single task, so a large table is first split into evenly
    sized range partitions. The window runs within each partition, and its results are adjusted by
    the group's weight in other partitions.
    """
    if sized_table.is_small:
        return _with_window_totals(sized_table.table, keys, order_by, weight)

    group_cols = [named(key) for key in keys]
    partitioned_df = _range_partition(sized_table.table, [*group_cols, *order_by])
    join_key = F.struct(*group_cols, _SLICE).alias("_part")
    partition_totals = partitioned_df.groupBy(*group_cols, _SLICE).agg(
        F.sum(weight).alias("part_weight")
    )
    # At most two groups cross a partition's boundaries, so this has at most two rows per partition.
    offsets = (
        _with_window_totals(partition_totals, keys, [_SLICE], F.col("part_weight"))
        .filter("part_weight < group_weight")
        .select(
            join_key,
            F.col("weight_before").alias("_offset"),
            F.col("group_weight").alias("_all"),
        )
    )
    return (
        _with_window_totals(partitioned_df, [*keys, _SLICE], order_by, weight)
        .select("*", join_key)
        .join(F.broadcast(offsets), "_part", "left")
        .withColumn("weight_before", F.expr("weight_before + coalesce(_offset, 0)"))
        .withColumn("group_weight", F.coalesce("_all", "group_weight"))
        .drop("_part", "_offset", "_all", _SLICE)
    )


def with_previous_row(
    sized_table: SizedTable, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row in the group, or null for the first row.

    The ordering must have no ties. As in `with_running_totals`, a large table is range-partitioned.
    Each partition's first row looks back to the last row of the preceding partition.
    """
    columns = dict.fromkeys([key, *order_by, *sized_table.table.columns])
    row_struct = F.struct(*map(named, columns))
    sort_cols = [named(name) for name in order_by]
    if sized_table.is_small:
        group_window = Window.partitionBy(named(key)).orderBy(*sort_cols)
        return sized_table.table.withColumn(
            "previous", F.lag(row_struct).over(group_window)
        )

    partitioned_df = _range_partition(sized_table.table, [named(key), *sort_cols])
    # One row per partition, so the global window and the broadcast are cheap.
    boundary_rows = (
        partitioned_df.groupBy(_SLICE)
        .agg(F.max(row_struct).alias("last"))
        .select(_SLICE, F.lag("last").over(Window.orderBy(_SLICE)).alias("_border"))
    )
    partition_window = Window.partitionBy(named(key), _SLICE).orderBy(*sort_cols)
    same_group_boundary = F.when(
        F.col("_border")[key].eqNullSafe(named(key)), F.col("_border")
    )
    return (
        partitioned_df.withColumn("previous", F.lag(row_struct).over(partition_window))
        .join(F.broadcast(boundary_rows), _SLICE)
        .withColumn("previous", F.coalesce("previous", same_group_boundary))
        .drop("_border", _SLICE)
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and add partition IDs, checkpointing to keep the sampled bounds stable."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*map(named, keys)).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(weight)
    return df.withColumns(
        {
            "weight_before": total.over(running_window) - weight,
            "group_weight": total.over(full_window),
        }
    )


def histogram(
    df: DataFrame, keys: Sequence[str], column: str, weight: Column | None = None
) -> SizedTable:
    """Count the rows (`n_rows`) per group and distinct non-null `value` of a numeric column.

    If `weight` is given, each row contributes its weight instead of 1.
    """
    n_rows = F.sum(F.when(named(column).isNotNull(), 1 if weight is None else weight))
    counts = df.groupBy(*map(named, keys), named(column).alias("value")).agg(
        n_rows.alias("n_rows")
    )
    return checkpoint_with_stats(counts.filter("n_rows > 0"))


def moments_agg(center_column: str) -> list[Column]:
    """Return aggregate expressions for the n_rows, mean and sample stddev of a `histogram`.

    Sums are centered on `center_column`, which must be constant within each group. They are
    numerically stable as long as the center is close to the mean.
    """
    value = F.col("value")
    weight = F.col("n_rows")
    count = F.sum("n_rows")

    def compute_scaled_stddev(scale: float) -> Column:
        offset = (value - named(center_column)) * scale
        sum_squares = (
            F.sum(weight * offset * offset) - F.sum(weight * offset) ** 2 / count
        )
        sum_squares = F.when(
            F.min(value) < F.max(value), F.greatest(sum_squares, F.lit(0))
        ).otherwise(0)
        return F.sqrt(F.try_divide(sum_squares, count - 1))

    magnitude = F.greatest(F.abs(value), F.abs(named(center_column)))
    return [
        count.alias("n_rows"),
        moments.mean(value, weight).alias("mean"),
        moments.aggregate_with_rescaling(magnitude, compute_scaled_stddev).alias(
            "stddev"
        ),
    ]


def order_statistics(
    counts: SizedTable, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return the values at the given ascending ranks for each group of a `histogram`.

    Ranks are 1-based and may reference `group_weight`, the number of values in the group.
    """
    ranked_df = with_running_totals(counts, keys, ["value"], F.col("n_rows"))
    cumulative_count = F.col("weight_before") + F.col("n_rows")
    return ranked_df.groupBy(*map(named, keys)).agg(
        *[
            F.min(F.when(cumulative_count >= rank, F.col("value"))).alias(name)
            for name, rank in ranks.items()
        ]
    )


def medians(counts: SizedTable, keys: Sequence[str]) -> DataFrame:
    """Return the exact `median` of each group of a `histogram`."""
    middle_ranks = {
        "low": F.expr("(group_weight + 1) div 2"),
        "high": F.expr("group_weight div 2 + 1"),
    }
    median = F.expr("low / 2 + high / 2").alias("median")
    return order_statistics(counts, keys, middle_ranks).select(
        *map(named, keys), median
    )
