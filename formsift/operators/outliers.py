"""Detect and remove outliers in a numeric column."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions import moments
from formsift.functions.sql import named
from formsift.operators.lookups import join_lookups, checkpoint_with_stats
from formsift.operators.ranking import histogram, medians, moments_agg, order_statistics

MAX_DEVIATIONS = 3.0

# Prevents rounding error from turning a value exactly at the threshold into an outlier.
_ROUNDING_TOLERANCE = 1e-12

# Centered sums lose too much precision if the center is more than this many stddevs from the mean.
_MAX_CENTER_OFFSET = 100


@dataclass(frozen=True)
class Summary:
    """Statistics of a column's non-null values. `stddev` is the sample standard deviation."""

    n_values: int
    mean: float | None
    stddev: float | None
    least: float | None
    greatest: float | None

    def __post_init__(self):
        # A comparison with NaN would silently drop every row.
        if not all(math.isfinite(stat or 0) for stat in (self.mean, self.stddev)):
            raise ValueError(f"The values have no finite mean and deviation: {self}")

    @staticmethod
    def aggregates(column: Column) -> list[Column]:
        """Return one aggregate expression per field, in field order."""
        return [
            agg_fn(column)
            for agg_fn in (F.count, moments.mean, moments.stddev, F.min, F.max)
        ]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Summary":
        """Compute the statistics in one pass."""
        return cls(*df.agg(*cls.aggregates(named(column))).first())

    def zscore(self, column: str) -> Column:
        """Return the absolute z-score, or 0 if the values have no variance."""
        value = named(column)
        if not self.stddev:
            return value * 0.0
        return F.abs(value - self.mean) / self.stddev

    def is_usual(self, column: str, threshold: float = MAX_DEVIATIONS) -> Column:
        """Check whether the absolute z-score is at most `threshold`. Null values yield null."""
        return self.zscore(column) <= threshold + _ROUNDING_TOLERANCE

    def has_outliers(self, threshold: float = MAX_DEVIATIONS) -> bool:
        """Check whether any value's absolute z-score exceeds `threshold`."""
        if not self.stddev:
            return False
        max_distance = max(self.greatest - self.mean, self.mean - self.least)
        return max_distance / self.stddev > threshold + _ROUNDING_TOLERANCE


@dataclass(frozen=True)
class CenteredSums:
    """Partial aggregates of positive numbers, computed per group and merged into a `Summary`.

    Values are centered on `center` and divided by a power of two close to it before summing.
    """

    center: float

    @property
    def _unit(self) -> float:
        return math.ldexp(0.5, math.frexp(self.center)[1])

    def parts(
        self, column: str
    ) -> dict[str, tuple[Callable[[Column], Column], Column]]:
        """Return each partial aggregate's function and input. The function also merges partials."""
        value = named(column)
        offset = (value - self.center) / self._unit
        return {
            "n_values": (F.sum, value.isNotNull().cast("int")),
            "offsets": (F.sum, offset),
            "squares": (F.sum, offset * offset),
            "least": (F.min, value),
            "greatest": (F.max, value),
        }

    def summary(self, aggregates: Mapping[str, float | None]) -> Summary | None:
        """Return a summary of merged aggregates, or None if the center is too far from the mean."""
        n = aggregates["n_values"] or 0
        min_value = aggregates["least"]
        max_value = aggregates["greatest"]
        if min_value == max_value:
            return Summary(n, min_value, 0.0 if n > 1 else None, min_value, max_value)
        mean_offset = aggregates["offsets"] / n
        scaled_stddev = math.sqrt(
            max(aggregates["squares"] - n * mean_offset * mean_offset, 0) / (n - 1)
        )
        if abs(mean_offset) >= scaled_stddev:
            return None
        return Summary(
            n,
            self.center + mean_offset * self._unit,
            scaled_stddev * self._unit,
            min_value,
            max_value,
        )


def remove_outliers(
    df: DataFrame, column: str, threshold: float = MAX_DEVIATIONS
) -> DataFrame:
    """Drop rows whose value is null or more than `threshold` standard deviations from the mean.

    The statistics are computed once, so a second call may remove more rows.
    """
    return df.filter(Summary.of(df, column).is_usual(column, threshold))


def iter_sigma_clipping(
    df: DataFrame, column: str, threshold: float = MAX_DEVIATIONS
) -> Iterator[Summary]:
    """Yield a column's initial summary, then one per sigma-clipping iteration, indefinitely.

    The input is scanned once. Each iteration runs on its value counts, and no further jobs run
    once there are no outliers left.
    """
    sized_counts = histogram(df, [], column)
    # Coalesce a small table to one partition to aggregate it without a shuffle.
    counts = (
        sized_counts.table.coalesce(1) if sized_counts.is_small else sized_counts.table
    )
    summary = _summarize_counts(counts, 0.0)
    while True:
        yield summary
        if summary.has_outliers(threshold):
            in_current_range = F.col("value").between(summary.least, summary.greatest)
            inlier_counts = counts.filter(
                in_current_range & summary.is_usual("value", threshold)
            )
            summary = _summarize_counts(inlier_counts, summary.mean)


def _summarize_counts(counts: DataFrame, initial_center: float) -> Summary:
    def summarize_around(center: float) -> Summary:
        centered_df = counts.withColumn("center", F.lit(center))
        n_rows, *stats = centered_df.agg(
            *moments_agg("center"), F.min("value"), F.max("value")
        ).first()
        return Summary(n_rows or 0, *stats)

    summary = summarize_around(initial_center)
    if summary.n_values and abs(summary.mean - initial_center) > _MAX_CENTER_OFFSET * (
        summary.stddev or 0
    ):
        return summarize_around(summary.mean)
    return summary


def count_iqr_outliers(
    df: DataFrame, key: str, column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Count the values more than `iqr_multiplier` * IQR below Q1 or above Q3, per non-null key.

    The quartiles are exact: the values at ranks ceil(n / 4) and ceil(3n / 4).
    """
    counts = histogram(df.filter(named(key).isNotNull()), [key], column)
    quartile_ranks = {
        f"q{q}": F.expr(f"({q} * group_weight + 3) div 4") for q in (1, 3)
    }
    quartiles = checkpoint_with_stats(order_statistics(counts, [key], quartile_ranks))

    value, weight = F.col("value"), F.col("n_rows")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    n_low = F.when(value < F.col("q1") - margin, weight).otherwise(0)
    n_high = F.when(value > F.col("q3") + margin, weight).otherwise(0)
    return (
        join_lookups(counts.table, quartiles.by(key))
        .groupBy(named(key))
        .agg(
            F.sum(weight).alias("n_rows"),
            F.max("q1").alias("q1"),
            F.max("q3").alias("q3"),
            F.sum(n_low).alias("n_low"),
            F.sum(n_high).alias("n_high"),
            moments.mean(value, weight).alias("mean_all"),
            moments.mean(F.when(n_low + n_high == 0, value), weight).alias("mean_kept"),
        )
    )


def detect_scale_factors(
    df: DataFrame, key: str, column: str, factors: Sequence[int]
) -> DataFrame:
    """Add the per-key `median` of a positive column and each value's estimated scale `factor`.

    The factor is the largest of `factors` for which value / factor exceeds half the median, or 1
    if none qualifies. Rows with a null key have no median, so their factor is 1.
    """
    counts = histogram(df.filter(named(key).isNotNull()), [key], column)
    candidate_factors = [
        F.when(named(column) / factor > F.col("median") / 2, factor)
        for factor in sorted(factors, reverse=True)
    ]
    with_median = join_lookups(
        df, checkpoint_with_stats(medians(counts, [key])).by(key)
    )
    return with_median.withColumn("factor", F.coalesce(*candidate_factors, F.lit(1)))
