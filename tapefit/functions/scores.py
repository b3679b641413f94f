"""Column expressions for computing and formatting model scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    format_string,
    regexp_replace,
    signum,
    sqrt,
    when,
)

# Absolute values below this are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-9
# Looser tolerance for weights from iterative solvers and from fits with fewer days than inputs.
WEIGHT_TOLERANCE = 1e-6


def snap_to_zero(number: Column | str, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace magnitudes below `tolerance` with 0. A column passed by name keeps its name."""
    if isinstance(number, str):
        return snap_to_zero(col(number), tolerance).alias(number)
    return when(F.abs(number) < tolerance, 0.0).otherwise(number)


def r_squared(n: Column, mse: Column, variance: Column, max_error: Column) -> Column:
    """Compute R-squared from summary statistics; `variance` must be exactly 0 for constant actuals.

    The result is null for fewer than two days. Constant actuals score 1 if the predictions match
    within `ZERO_TOLERANCE`, otherwise 0.
    """
    return (
        when(n < 2, None)
        .when(variance == 0, (max_error < ZERO_TOLERANCE).cast("double"))
        .otherwise(snap_to_zero(1 - mse / variance))
    )


def signed_sqrt(r2: Column) -> Column:
    """Convert R-squared to the published score, its sign-preserving square root."""
    return signum(r2) * sqrt(F.abs(r2))


def signed_square(r2_value: Column) -> Column:
    """Convert a published score back to R-squared."""
    return r2_value * F.abs(r2_value)


def qualifies_for_leaderboard(r2_value: Column, margin: float = 0.0) -> Column:
    """Check whether a model beats the mean baseline without a suspiciously perfect score."""
    return (r2_value > 0) & (r2_value < 1 - margin)


def score_label(r2_value: Column) -> Column:
    """Format a score rounded half-even to two decimals, dropping one trailing zero: 0.5, -1.25."""
    return regexp_replace(format_string("%.2f", bround(r2_value, 2) + 0.0), r"0\z", "")
