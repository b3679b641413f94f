"""Linear models per ticker and target, split, scaled and scored in Spark and fitted in NumPy."""

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from tapefit.functions.names import month_key
from tapefit.functions.scores import ZERO_TOLERANCE, snap_to_zero, signed_sqrt
from tapefit.functions.series import regression_metrics, skip_first_days, unstandardise
from tapefit.numerics import linear
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.operators.matrices import MODEL_KEY
from tapefit.operators.per_model import apply_solver_per_model
from tapefit.operators.scaling import (
    MIN_DAYS_TO_VALIDATE,
    validation_accuracy,
    with_validation_days,
)

RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)
EXPLAINED_VARIANCE_RATIO = 0.95
ELASTIC_NET_L1_PENALTY = 0.05
ELASTIC_NET_L2_PENALTY = 0.025
MIN_STEP_GAIN = 0.01


def fit_least_squares(models: DataFrame) -> DataFrame:
    """Fit least squares with an intercept, using the minimum-norm solution if rank deficient."""
    return _fit_and_score(models, lambda x, y: [linear.least_squares(x, y)])


def fit_principal_components(
    models: DataFrame, variance_ratio: float = EXPLAINED_VARIANCE_RATIO
) -> DataFrame:
    """Regress on the leading principal components that explain `variance_ratio` of input variance."""
    return _fit_and_score(
        models,
        lambda x, y: [linear.principal_component_fit(x, y, variance_ratio)],
        details=["n_components int", "explained_share double"],
    )


def fit_elastic_net(
    models: DataFrame,
    l1_penalty: float = ELASTIC_NET_L1_PENALTY,
    l2_penalty: float = ELASTIC_NET_L2_PENALTY,
) -> DataFrame:
    """Fit a sparse linear model with L1 and L2 regularisation."""
    return _fit_and_score(
        models,
        lambda x, y: [linear.elastic_net(x, y, l1_penalty, l2_penalty)],
        details=["objective double"],
    )


def fit_stepwise(models: DataFrame, min_gain: float = MIN_STEP_GAIN) -> DataFrame:
    """Run forward selection, returning one row per step with the fit on the inputs selected so far."""
    return _fit_and_score(
        models,
        lambda x, y, names: linear.forward_selection(x, y, names, min_gain),
        arguments=["input_names"],
        details=["step_no int", "input_name string", "train_r2 double"],
    )


def fit_tuned_ridge(
    models: DataFrame, penalties: Sequence[float] = RIDGE_PENALTIES
) -> DataFrame:
    """Fit ridge models with the penalty that minimises validation MSE, taking the largest on ties."""

    def predict_per_penalty(x, y, n_fit, n_train):
        fits = linear.ridge_path(x[:, :n_fit], y[:n_fit], penalties)
        yield {"outputs": [linear.predict(fit, x[:, n_fit:n_train]) for fit in fits]}

    predictions = apply_solver_per_model(
        with_validation_days(models.filter(col("n_train") >= MIN_DAYS_TO_VALIDATE)),
        predict_per_penalty,
        reads=["x", "y", "n_fit", "n_train"],
        adds="outputs array<array<double>>",
    )
    trials = zip_with(
        lit(list(penalties)),
        "outputs",
        lambda penalty, predicted: struct(
            penalty.alias("penalty"),
            validation_accuracy(predicted)["mse"].alias("validation_mse"),
        ),
    )
    best_trial_sql = f"""inline(array(array_max(filter(trials, trial ->
        trial.validation_mse <= array_min(trials.validation_mse) + {ZERO_TOLERANCE}))))"""
    tuned = with_columns_evaluated_once(predictions, trials=trials).selectExpr(
        *models.columns, best_trial_sql
    )
    return _fit_and_score(
        tuned,
        lambda x, y, penalty: [linear.ridge(x, y, penalty)],
        arguments=["penalty"],
    )


def compute_collinearity(models: DataFrame) -> DataFrame:
    """Compute each input's R-squared against the model's other inputs, and its VIF, over all days."""
    collinearity = apply_solver_per_model(
        models.select(*MODEL_KEY, "input_names", "x", "x_scale.constant"),
        lambda x: [{"shares": linear.collinearity_r_squared(x)}],
        reads=["x"],
        adds="shares array<double>",
    )
    inputs_sql = "inline(arrays_zip(input_names, constant, shares)) AS (input_name, is_constant, share)"
    r2 = when(~col("is_constant"), snap_to_zero(col("share")))
    return collinearity.selectExpr(*MODEL_KEY, inputs_sql).select(
        *MODEL_KEY,
        "input_name",
        "is_constant",
        r2.alias("r2_on_others"),
        when(1 - r2 > ZERO_TOLERANCE, 1 / (1 - r2)).alias("inflation"),
    )


def with_test_score(fits: DataFrame) -> DataFrame:
    """Add the test metrics `r2`, `r2_value` and `test_mse` for `predicted`; drop `x` and `y`."""
    return (
        with_columns_evaluated_once(fits, test=_test_accuracy())
        .withColumns(
            {
                "model_month": month_key(array_min("dates")),
                "test_mse": col("test.mse"),
                "r2": col("test.r2"),
                "r2_value": signed_sqrt(col("test.r2")),
            }
        )
        .drop("test", "x", "y")
    )


def filter_successful_fits(fits: DataFrame) -> DataFrame:
    """Drop fits whose solver failed, for jobs that report those models as skipped.

    Other jobs keep the rows of failed models, with null coefficients, predictions and scores.
    """
    return fits.filter("failure IS NULL")


def explode_coefficients(
    fits: DataFrame, tolerance: float = ZERO_TOLERANCE
) -> DataFrame:
    """Return one row per fit and input, with `input_name` and its standardised `coefficient`."""
    pairs_sql = "arrays_zip(input_names, coalesce(coefficients, array()))"
    coefficients_sql = f"inline({pairs_sql}) AS (input_name, coefficient)"
    return fits.selectExpr("*", coefficients_sql).withColumn(
        "coefficient", snap_to_zero("coefficient", tolerance)
    )


def explode_predictions(fits: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per fit and test day, with `actual` and `predicted` in the original units."""
    test_series = [
        skip_first_days(col(name), col("n_train")) for name in ("dates", "actual")
    ]
    predicted = coalesce("predicted", array())
    test_rows = inline(arrays_zip(*test_series, predicted)).alias(
        "obs_date", "actual", "predicted"
    )
    return fits.select(*MODEL_KEY, *passthrough_cols, "y_scale", test_rows).select(
        *MODEL_KEY,
        "obs_date",
        snap_to_zero("actual"),
        *passthrough_cols,
        snap_to_zero(unstandardise(col("predicted"), col("y_scale"))).alias(
            "predicted"
        ),
    )


@functools.cache
def _test_accuracy() -> Column:
    return regression_metrics(
        skip_first_days(col("y"), col("n_train")), col("predicted")
    )


def _fit_and_score(
    models: DataFrame,
    train_fn: Callable[..., Iterable[dict]],
    arguments: Sequence[str] = (),
    details: Sequence[str] = (),
) -> DataFrame:
    """Fit each model on its training set, then predict and score its test set.

    `train_fn(x, y, *arguments)` returns any number of fits, each a dict with `coefficients`,
    `intercept` and the columns declared in `details`.
    """

    def fit_and_predict(x, y, n_train, *extra_args):
        for fit in train_fn(x[:, :n_train], y[:n_train], *extra_args):
            yield {**fit, "predicted": linear.predict(fit, x[:, n_train:])}

    output_fields = [
        "coefficients array<double>",
        "intercept double",
        "predicted array<double>",
        *details,
    ]
    input_cols = ["x", "y", "n_train", *arguments]
    return with_test_score(
        apply_solver_per_model(
            models,
            fit_and_predict,
            input_cols,
            ", ".join([*output_fields, "failure string"]),
        )
    )
