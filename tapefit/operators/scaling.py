"""Train/test splitting and standardisation of model matrices.

In every split, the first `n_train` days of a row's series are the training set and the last
`n_test` are the test set. Each strategy reorders or truncates the series to this layout, so they
can all share one fitting step.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    trunc,
    zip_with,
)

from tapefit.functions.names import month_key
from tapefit.functions.scores import snap_to_zero
from tapefit.functions.series import (
    regression_metrics,
    skip_first_days,
    bind,
    head,
    moments,
    scaled,
)
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.operators.matrices import MODEL_KEY

TEST_FRACTION = 0.3
# Minimum training days for the plain and ridge hyperparameter searches to select a candidate.
MIN_DAYS_TO_VALIDATE = 10
MIN_BACKTEST_TRAIN_DAYS = 20
N_FOLDS = 5


def held_out(n_days: Column) -> Column:
    """Return the number of trailing days to hold out from a series of length `n_days`."""
    return floor(n_days * TEST_FRACTION).cast("int")


def split_by_date(matrices: DataFrame) -> DataFrame:
    """Split chronologically, holding out each model's latest days as the test set."""
    n_days = size("dates")
    return matrices.withColumns(
        {"n_train": n_days - held_out(n_days), "n_test": held_out(n_days)}
    )


def standardise(models: DataFrame, *, on_train_days: bool = False) -> DataFrame:
    """Standardise `x` and `y`; add `x_scale` and `y_scale`, and keep the raw target as `actual`.

    By default, scaling statistics use all days, matching the definition of the published scores.
    Backtests set `on_train_days` to compute them from the training set only.
    """
    scales, standardised = _build_scaling_columns(on_train_days)
    return with_columns_evaluated_once(models, **scales).withColumns(
        {"actual": col("y"), **standardised}
    )


def training_sets(matrices: DataFrame) -> DataFrame:
    """Split and standardise the matrices, dropping models with an empty test set."""
    return standardise(split_by_date(matrices).filter("n_test > 0"))


def with_validation_days(models: DataFrame, max_slices: int = 1) -> DataFrame:
    """Hold out the latest training days in up to `max_slices` slices of `slice_days` (>= 2) days.

    Adds `n_fit`, the number of training days before the validation set, and `validation`, the
    held-out target values and their moments.
    """
    return with_columns_evaluated_once(models, **_build_validation_columns(max_slices))


@functools.cache
def _build_validation_columns(max_slices: int) -> dict[str, Column]:
    n_train = col("n_train")
    slice_days = greatest(held_out(n_train), lit(2))
    n_validation = least(n_train - n_train % slice_days, slice_days * max_slices)
    n_fit = n_train - n_validation
    validation = bind(
        F.slice("y", n_fit + 1, n_validation),
        lambda values: struct(values.alias("y"), moments(values).alias("moments")),
    )
    return {"n_fit": n_fit, "slice_days": slice_days, "validation": validation}


def validation_accuracy(predicted: Column) -> Column:
    """Return an (mse, r2) struct for predictions on the validation set."""
    return regression_metrics(col("validation.y"), predicted, col("validation.moments"))


def build_next_day_pairs(matrices: DataFrame) -> DataFrame:
    """Pair each day's inputs with the target of the model's next day."""

    def drop_last(series: Column) -> Column:
        return head(series, greatest(size(series) - 1, lit(0)))

    return matrices.withColumns(
        {
            "x": transform("x", drop_last),
            "y": skip_first_days(col("y"), lit(1)),
            "dates": drop_last(col("dates")),
        }
    )


def split_contiguous_folds(
    standardised: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return one row per model and fold, rotating each series so that the test fold comes last.

    Remainder days go to the earliest folds. Models with fewer than two days per fold are dropped,
    so that every fold can be scored.
    """
    n_days = size("dates")
    fold_index = col("fold_no") - 1
    fold_size = floor(n_days / n_folds).cast("int")
    remainder = n_days % n_folds
    folds = (
        standardised.filter(n_days >= 2 * n_folds)
        .withColumn("fold_no", explode(sequence(lit(1), lit(n_folds))))
        .withColumn("n_test", fold_size + (fold_index < remainder).cast("int"))
        .withColumn("n_train", n_days - col("n_test"))
        .withColumn(
            "end", fold_index * fold_size + least(fold_index, remainder) + col("n_test")
        )
    )
    end = col("end")
    return _map_series(
        folds, lambda series: concat(skip_first_days(series, end), head(series, end))
    )


def split_expanding_window(
    matrices: DataFrame, min_train: int = MIN_BACKTEST_TRAIN_DAYS
) -> DataFrame:
    """Split per model and calendar month, testing on that month and training on all earlier days."""
    month = col("month")
    splits = (
        with_columns_evaluated_once(
            matrices, months=transform("dates", lambda day: trunc(day, "month"))
        )
        .withColumn("month", explode(array_distinct("months")))
        .withColumns(
            {
                "test_month": month_key(month),
                "n_train": array_position("months", month).cast("int") - 1,
                "n_test": size("months") - size(array_remove("months", month)),
            }
        )
        .filter(col("n_train") >= min_train)
        .drop("months", "month")
    )
    return _map_series(
        splits, lambda series: head(series, col("n_train") + col("n_test"))
    )


def explode_standardised_cells(standardised: DataFrame) -> DataFrame:
    """Explode standardised models to long format, with the statistics needed to invert the scaling."""
    inputs_sql = (
        "inline(arrays_zip(input_names, x, x_scale)) AS (input_name, x, x_scale)"
    )
    return (
        standardised.selectExpr(
            *MODEL_KEY, "n_train", "dates", "y", "y_scale", inputs_sql
        )
        .selectExpr("*", "posexplode(arrays_zip(dates, x, y)) AS (day, cell)")
        .select(
            *MODEL_KEY,
            col("cell.dates").alias("obs_date"),
            "input_name",
            (col("day") + 1).alias("day_no"),
            (col("day") < col("n_train")).alias("is_train"),
            snap_to_zero(col("cell.x")).alias("x_scaled"),
            snap_to_zero(col("cell.y")).alias("y_scaled"),
            snap_to_zero(col("x_scale.mean")).alias("x_mean"),
            snap_to_zero(col("x_scale.sd")).alias("x_sd"),
            snap_to_zero(col("y_scale.mean")).alias("y_mean"),
            snap_to_zero(col("y_scale.sd")).alias("y_sd"),
        )
    )


@functools.cache
def _build_scaling_columns(
    on_train_days: bool,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the scaling statistics and scaled series. Cached, as this takes about 1,000 JVM calls."""

    def compute_scale(series: Column) -> Column:
        return (
            bind(head(series, col("n_train")), moments)
            if on_train_days
            else moments(series)
        )

    x, y = col("x"), col("y")
    scales = {"x_scale": transform(x, compute_scale), "y_scale": compute_scale(y)}
    return scales, {"x": zip_with(x, "x_scale", scaled), "y": scaled(y, col("y_scale"))}


def _map_series(
    models: DataFrame, transform_fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply the same reordering or truncation to every daily series of each model."""
    names = [name for name in ("dates", "y", "actual") if name in models.columns]
    return models.withColumns(
        {
            "x": transform("x", transform_fn),
            **{name: transform_fn(col(name)) for name in names},
        }
    )
