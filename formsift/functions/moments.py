"""Mean and standard deviation aggregates for finite values of any magnitude.

Squaring overflows above about 1e154 and underflows below 1e-154, so a plain `stddev_samp` returns
NaN or 0 for valid input. Scaling by a power of two is exact, so each statistic is computed at three
scales in one pass, and the result suited to the group's maximum absolute value is scaled back.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXTREME_MAGNITUDE = 2.0**400
_RESCALE_FACTOR = 2.0**600


def is_extreme(magnitude: float) -> bool:
    """Check whether built-in aggregates risk overflow or underflow at this maximum magnitude."""
    return magnitude > _EXTREME_MAGNITUDE or 0 < magnitude < 1 / _EXTREME_MAGNITUDE


def aggregate_with_rescaling(
    value: Column, agg_fn: Callable[[float], Column]
) -> Column:
    """Compute an aggregate at a numerically safe scale, then scale the result back.

    `agg_fn` takes the scale factor and must return a statistic in the same unit as the values.
    """
    max_abs = F.greatest(F.max(value), -F.min(value))
    return (
        F.when(
            max_abs > _EXTREME_MAGNITUDE, agg_fn(1 / _RESCALE_FACTOR) * _RESCALE_FACTOR
        )
        .when(
            max_abs < 1 / _EXTREME_MAGNITUDE, agg_fn(_RESCALE_FACTOR) / _RESCALE_FACTOR
        )
        .otherwise(agg_fn(1.0))
    )


def mean(value: Column, weight: Column | None = None) -> Column:
    """Compute a group's mean, optionally weighted.

    The result is clamped to [min, max] so that rounding error can't make it look like an outlier.
    """

    def scaled_mean(scale: float) -> Column:
        if weight is None:
            return F.avg(value * scale)
        return F.try_divide(
            F.sum(value * scale * weight), F.sum(F.when(value.isNotNull(), weight))
        )

    return F.least(
        F.greatest(aggregate_with_rescaling(value, scaled_mean), F.min(value)),
        F.max(value),
    )


def stddev(value: Column) -> Column:
    """Compute a group's sample standard deviation.

    Returns exactly 0 when there are multiple values and all are equal, despite rounding error.
    """
    sample_stddev = aggregate_with_rescaling(
        value, lambda scale: F.stddev_samp(value * scale)
    )
    return F.when(F.min(value) < F.max(value), sample_stddev).when(
        F.count(value) > 1, 0.0
    )
