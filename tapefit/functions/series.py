"""Arithmetic on daily time series: arrays holding one value per day for a single model column."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    greatest,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tapefit.functions.scores import snap_to_zero, r_squared

# Series above this magnitude are divided by a power of two before summing, which loses no precision.
OVERFLOW_THRESHOLD = 1e290
OVERFLOW_SCALE_FACTOR = 2.0**64


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so lambdas don't recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def head(series: Column, n: Column) -> Column:
    """Return the first `n` days of a series."""
    return F.slice(series, lit(1), n)


def skip_first_days(series: Column, n: Column) -> Column:
    """Drop the first `n` days of a series."""
    return F.slice(series, n + 1, size(series))


def mean(
    series: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the mean of `term` applied to each element, or null for an empty series."""
    total = aggregate(series, lit(0.0), lambda acc, value: acc + term(value))
    return try_divide(total, size(series))


def moments(series: Column) -> Column:
    """Return the struct (mean, sd, constant) used to standardise a series; finite for finite input.

    `sd` is the population standard deviation, or 1 for a constant series. Deviations are divided
    by the series' range before squaring, so that extreme values don't overflow.
    """

    def compute_mean_and_range(bounds: Column) -> Column:
        low, high = bounds[0], bounds[1]
        return bind(
            when(
                greatest(-low, high) > OVERFLOW_THRESHOLD, OVERFLOW_SCALE_FACTOR
            ).otherwise(1.0),
            lambda unit: array(
                unit, mean(series, lambda x: x / unit), high / unit - low / unit
            ),
        )

    def compute_moments(stats: Column) -> Column:
        unit, centre, span = stats[0], stats[1], stats[2]
        normalised_sd = sqrt(
            mean(series, lambda value: F.pow((value / unit - centre) / span, 2))
        )
        sd = greatest(span * normalised_sd * unit, lit(math.ulp(0)))
        return struct(
            when(span == 0, series[0]).otherwise(centre * unit).alias("mean"),
            when(span == 0, 1.0).otherwise(sd).alias("sd"),
            (span == 0).alias("constant"),
        )

    return bind(
        bind(array(array_min(series), array_max(series)), compute_mean_and_range),
        compute_moments,
    )


def scaled(series: Column, scale: Column) -> Column:
    """Standardise a series to z-scores. If sd > 1, operands are halved first to avoid overflow."""

    def standardise(params: Column) -> Column:
        return transform(
            series, lambda value: (value * params[0] - params[1]) / params[2]
        )

    factor = when(scale["sd"] > 1, 0.5).otherwise(1.0)
    return bind(
        array(factor, scale["mean"] * factor, scale["sd"] * factor), standardise
    )


def unstandardise(value: Column, scale: Column) -> Column:
    """Convert a standardised target back to its original units. Constant targets return the mean."""
    half = value * (scale["sd"] / 2) + scale["mean"] / 2
    return when(scale["constant"], scale["mean"]).otherwise(2 * half)


def r_squared_from_mse(n: Column, mse: Column, scale: Column) -> Column:
    """Compute R-squared from the MSE of `n` zero-snapped errors and the moments of the actuals."""
    variance = when(scale["constant"], 0.0).otherwise(F.pow(scale["sd"], 2))
    # Each error is either 0 or at least the tolerance, so sqrt(SSE) detects an exact fit.
    return r_squared(n, mse, variance, sqrt(mse * n))


def regression_metrics(
    actual: Column, predicted: Column, actual_moments: Column | None = None
) -> Column:
    """Return the struct (mse, r2) for a predicted series. Errors below the tolerance count as 0.

    When scoring many predictions of one series, pass `actual_moments` to avoid recomputing them.
    """

    def build_metrics(stats: Column) -> Column:
        r2 = r_squared_from_mse(stats["n"], stats["mse"], stats["scale"])
        return struct(stats["mse"].alias("mse"), r2.alias("r2"))

    errors = zip_with(
        actual, predicted, lambda y_true, y_pred: snap_to_zero(y_true - y_pred)
    )
    stats = struct(
        size(actual).alias("n"),
        mean(errors, lambda error: error * error).alias("mse"),
        (bind(actual, moments) if actual_moments is None else actual_moments).alias(
            "scale"
        ),
    )
    return bind(stats, build_metrics)
