"""Approximate column profiling using fixed-size sketches to avoid shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.missing import is_missing
from formsift.functions.sql import named, quoted
from formsift.operators.columns import column_names_df, unpivot_columns

# Pre-aggregate sketches into this many groups so that no single task merges every partial sketch.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def distinct_estimates(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact `non_null` count and a HyperLogLog `distinct_estimate` for each column.

    The standard error is about 1 / sqrt(2 ** precision), which is 0.8% by default.
    """
    # Hashing normalizes all columns to one type and keeps the sketch from skipping empty strings.
    quoted_names = [quoted(name) for name in df.columns]
    hashed_df = df.selectExpr(
        *[f"IF({c} IS NULL, NULL, xxhash64({c})) AS {c}" for c in quoted_names]
    )
    agg_exprs = [
        f"struct(count({c}) AS n, hll_sketch_agg({c}, {precision}) AS sketch)"
        for c in quoted_names
    ]
    partial_df = (
        hashed_df.select("*", _merge_group())
        .groupBy("merge_group")
        .agg(*[F.expr(expr).alias(name) for expr, name in zip(agg_exprs, df.columns)])
        .unpivot("merge_group", None, "column_name", "part")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("part.sketch"))
    return (
        partial_df.unionByName(
            column_names_df(df.sparkSession, df.columns), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(F.sum("part.n").alias("non_null"), estimate.alias("distinct_estimate"))
        .fillna(0)
    )


def estimate_percentiles(
    df: DataFrame,
    key: str,
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the approximate percentile and exact `n_rows` for each key and `percentile_no`.

    Each estimate is an actual value from the group, within `rank_error * n_rows` ranks of the
    exact percentile. Nulls are ignored.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(named(column), fractions, int(1 / rank_error))
    return (
        df.groupBy(named(key))
        .agg(F.count(named(column)).alias("n_rows"), estimates.alias("value"))
        .filter("n_rows > 0")
        .withColumn("percentile_no", F.lit(list(percentiles)))
        .select(named(key), "n_rows", F.inline(F.arrays_zip("percentile_no", "value")))
        .select(named(key), "percentile_no", "n_rows", F.col("value").alias(column))
    )


def find_frequent_answers(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.0015,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find answers that make up about `min_share` or more of a column's non-missing values.

    Multi-value answers are not split. The error in `count_estimate` is below
    `max_error * n_answered`, so every answer with a share of at least `min_share + max_error` is
    reported, and none with a share below `min_share - max_error`.
    """
    return find_heavy_hitters(
        unpivot_columns(df, columns).filter(~is_missing("answer")), min_share, max_error
    )


def find_heavy_hitters(
    answers_df: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find frequent answers in unpivoted data. See `find_frequent_answers` for the error bounds.

    The input must have `column_name` and a non-null string or numeric `answer` column.
    """
    # The sketch's count error is below 3.5 / n_counters times the number of input values.
    n_counters = int(3.5 / max_error) + 1
    top_k = int(1 / (min_share - max_error)) + 1
    return (
        answers_df.select("*", _merge_group())
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("n_answered"),
            F.expr(f"approx_top_k_accumulate(answer, {n_counters}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_answered").alias("n_answered"),
            F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= min_share * F.col("n_answered"))
        .selectExpr(
            "column_name", "item AS answer", "n_answered", "count AS count_estimate"
        )
    )
