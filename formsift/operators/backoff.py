"""Hierarchical backoff: group by all keys, then all but the last, and so on to the whole table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions.missing import is_missing
from formsift.functions.sql import named
from formsift.operators.lookups import join_lookups, checkpoint_with_stats, size_agg

FILL_LEVEL = "fill_level"


def explode_backoff_levels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into one row per backoff level at which it has a group.

    Level k groups by the first k keys, none of which may be missing. The remaining keys are set
    to null. Aggregate the input first, since this multiplies the row count.
    """
    missing_key_indexes = [F.when(is_missing(key), i) for i, key in enumerate(keys)]
    max_level = F.coalesce(*missing_key_indexes, F.lit(len(keys)))
    return df.withColumn(
        FILL_LEVEL, F.explode(F.sequence(F.lit(0), max_level))
    ).withColumns(
        {key: F.when(F.col(FILL_LEVEL) > i, named(key)) for i, key in enumerate(keys)}
    )


def fill_from_narrowest_group(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    groups_df: DataFrame,
    value_column: str,
) -> DataFrame:
    """Fill a column's nulls with `value_column` from the narrowest matching group in `groups_df`.

    `groups_df` has one row per level and key combination, as set by `explode_backoff_levels`.
    Adds `fill_level`, the level each value was filled from, or null if it wasn't filled.
    """
    levels = range(len(keys), 0, -1)
    level_col = F.col(FILL_LEVEL)
    # Measure each level's size separately, because coarser levels have far fewer groups.
    checkpointed = checkpoint_with_stats(
        groups_df,
        overall=F.max(F.when(level_col == 0, F.col(value_column))),
        **{
            f"bytes{level}": size_agg(groups_df, level_col == level) for level in levels
        },
    )
    lookups = []
    for level in levels:
        candidate = F.col(value_column).alias(f"_at{level}")
        level_df = checkpointed.table.filter(level_col == level).select(
            *map(named, keys[:level]), candidate
        )
        level_table = replace(
            checkpointed, table=level_df, n_bytes=checkpointed.figures[f"bytes{level}"]
        )
        lookups.append(level_table.by(*keys[:level]))
    candidates = {level: F.col(f"_at{level}") for level in levels} | {
        0: F.lit(checkpointed.figures["overall"])
    }
    needs_fill = named(column).isNull()
    fill_level = F.coalesce(
        *[
            F.when(candidate.isNotNull(), level)
            for level, candidate in candidates.items()
        ]
    )
    return (
        join_lookups(df, *lookups, needed=needs_fill)
        .withColumns(
            {
                column: F.coalesce(named(column), *candidates.values()),
                FILL_LEVEL: F.when(needs_fill, fill_level),
            }
        )
        .drop(*[f"_at{level}" for level in levels])
    )
