"""Missing value handling: drop incomplete rows, or impute constants, means, modes or group medians.

Non-missing values are never modified, not even trimmed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions import moments
from formsift.functions.missing import (
    MISSING_TOKENS,
    fill_if_missing,
    null_if_missing,
    any_missing,
)
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import named
from formsift.operators.backoff import (
    FILL_LEVEL,
    fill_from_narrowest_group,
    explode_backoff_levels,
)
from formsift.operators.ranking import histogram, medians


def drop_missing(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.filter(~any_missing(columns, tokens))


def drop_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Drop rows where the column is null or exactly equals the sentinel."""
    return df.filter(named(column) != sentinel)


def compute_fill_values(
    df: DataFrame,
    means: Sequence[str] = (),
    modes: Sequence[str] = (),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> dict[str, float | str | None]:
    """Compute the mean of positive values for `means` and the mode for `modes` in one pass.

    Mode ties resolve to the smallest value. Columns with no valid values map to None.
    """
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    exprs = {name: (null_string, parse_positive_number(df, name)) for name in means}
    exprs |= {
        name: (null_if_missing(name, tokens).cast("string"), null_double)
        for name in modes
    }
    wide_df = df.select(
        *[text.alias(f"text{i}") for i, (text, _) in enumerate(exprs.values())],
        *[number.alias(f"number{i}") for i, (_, number) in enumerate(exprs.values())],
    )
    stack_args = ", ".join(f"{i}, text{i}, number{i}" for i in range(len(exprs)))
    mean = moments.mean(F.col("number"))
    stats_df = (
        wide_df.selectExpr(f"stack({len(exprs)}, {stack_args}) AS (at, text, number)")
        .groupBy("at", "text")
        .agg(F.expr("-count(text) - count(number)").alias("lack"), mean.alias("mean"))
        .groupBy("at")
        .agg(F.min(F.struct("lack", "text", "mean")).alias("best"))
        .select("at", "best.text", "best.mean")
    )
    fill_values = {
        i: number if text is None else text for i, text, number in stats_df.collect()
    }
    return {name: fill_values.get(i) for i, name in enumerate(exprs)}


def fill_text(
    df: DataFrame,
    values: Mapping[str, str | None],
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace missing values using a mapping of column name to fill value."""
    return df.withColumns(
        {name: fill_if_missing(name, fill, tokens) for name, fill in values.items()}
    )


def positive_number_or_default(
    df: DataFrame, column: str, default: float | None
) -> Column:
    """Parse a column as double, using `default` for anything but a finite positive number."""
    return F.coalesce(parse_positive_number(df, column), F.lit(default).cast("double"))


def fill_group_median(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Parse a column as positive numbers and impute all other values with an exact group median.

    Uses the most specific group that has a valid value: first grouping by all keys, then by all
    but the last, and so on up to the whole table. `fill_level` is the number of keys used, or
    null if the value was not imputed.
    """
    parsed_df = df.withColumn(column, parse_positive_number(df, column))
    group_cols = [FILL_LEVEL, *keys]
    n_valid = F.count(named(column)).alias("n_rows")
    base_counts = (
        parsed_df.groupBy(*map(named, [*keys, column]))
        .agg(n_valid)
        .filter("n_rows > 0")
    )
    counts = histogram(
        explode_backoff_levels(base_counts, keys), group_cols, column, F.col("n_rows")
    )
    return fill_from_narrowest_group(
        parsed_df, column, keys, medians(counts, group_cols), "median"
    )
