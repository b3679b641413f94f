"""Pooled regression: one model per target, fitted across all tickers.

A target's training data is too large for a single task. Each task computes partial sums of a small
statistic over its partition, Spark aggregates them, and the driver solves a linear system whose
size depends only on the catalog.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    posexplode,
    var_pop,
    when,
)

from tapefit.functions.literals import typed_literal, create_local_dataframe
from tapefit.functions.scores import snap_to_zero, r_squared
from tapefit.functions.series import skip_first_days
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.operators.matrices import MODEL_KEY
from tapefit.operators.per_model import iter_numpy_rows
from tapefit.session import materialise

HUBER_DELTA = 1.35
HUBER_PENALTY = 1e-6
HUBER_TOLERANCE = 1e-9
MAX_HUBER_ITERATIONS = 200

# Knots of the piecewise-linear spline models, in standardised input units.
SPLINE_KNOTS = (-1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
SLOPE_PENALTY = 1.0
KNOT_PENALTY = 30.0

ByTarget = dict[str, np.ndarray]
StatisticFn = Callable[[str, np.ndarray, np.ndarray], np.ndarray]


class PooledDataset:
    """Standardised model data pooled by target. Each weight vector starts with the intercept."""

    def __init__(self, models: DataFrame):
        required_columns = [*MODEL_KEY, "input_names", "dates", "n_train", "x", "y"]
        self._models = materialise(models.select(*required_columns))
        # Safe to collect: the pairs come from the catalog, whose size was validated on load.
        pairs = (
            self._models.select("target_name", explode("input_names"))
            .distinct()
            .collect()
        )
        self.inputs: dict[str, list[str]] = {}
        for target, name in sorted(pairs):
            self.inputs.setdefault(target, []).append(name)

    def train_sums(self, statistic: StatisticFn) -> ByTarget:
        """Sum the flattened `statistic(target, x, y)` over each target's training data."""
        inputs = self.inputs

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: ByTarget = {}
            for batch in batches:
                for target, names, n_train, x, y in iter_numpy_rows(batch.columns):
                    x = _align_inputs(x[:, :n_train], names, inputs[target])
                    sums[target] = (
                        sums.get(target, 0) + statistic(target, x, y[:n_train]).ravel()
                    )
            for target, total in sums.items():
                yield pa.record_batch({"target_name": [target], "sums": [total]})

        totals = (
            self._models.select("target_name", "input_names", "n_train", "x", "y")
            .mapInArrow(sum_partition, "target_name string, sums array<double>")
            .select("target_name", posexplode("sums"))
            .groupBy("target_name", "pos")
            .agg(F.sum("col").alias("total"))
        )
        # Safe to collect: the size of a statistic depends only on the catalog.
        by_target = (
            totals.toArrow().to_pandas().sort_values("pos").groupby("target_name")
        )
        return {target: rows["total"].to_numpy() for target, rows in by_target}

    def as_table(self, weights: ByTarget, knots: Sequence[float] = ()) -> DataFrame:
        """Return one row per target with its inputs, knots, intercept and coefficients."""
        return create_local_dataframe(
            self._models.sparkSession,
            [
                (name, self.inputs[name], knots, w[0], w[1:])
                for name, w in weights.items()
            ],
            """target_name string, pooled_inputs array<string>, knots array<double>,
               intercept double, coefficients array<double>""",
        )

    def predict_test_days(self, fits: DataFrame) -> DataFrame:
        """Return `actual_scaled` and `predicted_scaled` for each model and test day."""
        # With n pooled inputs, term t uses input t % n: the input itself for t < n, otherwise the
        # hinge max(input - knot, 0). Inputs that the model did not retain default to 0.
        terms = """transform(coefficients, (weight, t) -> named_struct(
            'weight', weight,
            'knot', get(knots, int(t div size(pooled_inputs)) - 1),
            'series', get(x, int(
                array_position(input_names, pooled_inputs[t % size(pooled_inputs)])) - 1)))"""
        prediction_sql = """aggregate(terms, intercept, (total, term) -> total + term.weight * IF(
            term.knot IS NULL,
            coalesce(term.series[day], 0D),
            greatest(coalesce(term.series[day], 0D) - term.knot, 0D)))"""
        predicted = expr(
            f"transform(sequence(n_train, size(dates) - 1), day -> {prediction_sql})"
        )
        test_series = [
            skip_first_days(col(name), col("n_train")) for name in ("dates", "y")
        ]
        test_rows = inline(arrays_zip(*test_series, predicted))
        # `fits` is small enough to broadcast: it has one row per catalog target.
        joined = self._models.join(broadcast(fits), "target_name")
        return with_columns_evaluated_once(joined, terms=expr(terms)).select(
            *MODEL_KEY, test_rows.alias("obs_date", "actual_scaled", "predicted_scaled")
        )

    def linear_report(self, fits: DataFrame, tolerance: float) -> DataFrame:
        """Return the coefficient, sample counts and test metrics for each target and input."""
        sample_counts = self._models.groupBy("target_name").agg(
            count("*").alias("n_tickers"), F.sum("n_train").alias("n_train")
        )
        actual = col("actual_scaled")
        error = F.abs(snap_to_zero(actual - col("predicted_scaled")))
        variance = when(F.max(actual) > F.min(actual), var_pop(actual)).otherwise(0.0)
        metrics = (
            self.predict_test_days(fits)
            .groupBy("target_name")
            .agg(
                count("*").alias("n_test"),
                r_squared(count("*"), avg(error * error), variance, F.max(error)).alias(
                    "r2"
                ),
                avg(error).alias("test_mae"),
            )
        )
        coefficients_sql = "inline(arrays_zip(pooled_inputs, coefficients)) AS (input_name, coefficient)"
        return (
            fits.join(sample_counts, "target_name")
            .join(metrics, "target_name")
            .selectExpr("*", coefficients_sql)
            .withColumns(
                {
                    name: snap_to_zero(name, tolerance)
                    for name in ("coefficient", "intercept")
                }
            )
        )


def fit_pooled_least_squares(dataset: PooledDataset) -> DataFrame:
    """Fit least squares in one pass, using the minimum-norm solution if rank deficient."""
    sums = dataset.train_sums(
        lambda target, x, y: _compute_cross_products(_build_design_matrix(x), y)
    )
    return dataset.as_table(
        {target: _solve_normal_equations(gram) for target, gram in sums.items()}
    )


def fit_pooled_splines(
    dataset: PooledDataset, knots: Sequence[float] = SPLINE_KNOTS
) -> DataFrame:
    """Fit an additive model in one pass, with a piecewise-linear spline for each input.

    The linear model is a special case. Slope changes at the knots are penalised, so they appear
    only where the data supports them.
    """
    sums = dataset.train_sums(
        lambda target, x, y: _compute_cross_products(_build_design_matrix(x, knots), y)
    )
    penalties = [SLOPE_PENALTY] + [KNOT_PENALTY] * len(knots)
    # Summation order is non-deterministic; round off floating-point noise for reproducibility.
    weights = {
        target: _solve_normal_equations(
            gram, np.repeat(penalties, len(dataset.inputs[target]))
        ).round(7)
        for target, gram in sums.items()
    }
    return dataset.as_table(weights, knots)


def fit_pooled_huber(
    dataset: PooledDataset, delta: float = HUBER_DELTA, penalty: float = HUBER_PENALTY
) -> DataFrame:
    """Minimise the mean Huber loss plus a small ridge penalty, and add the final `objective`.

    Each Newton iteration makes one pass over the data for all targets. The loss is piecewise
    quadratic, so convergence is exact once the outlier set stops changing. A step that increases
    the objective is halved.
    """
    candidate = {
        target: np.zeros(len(names) + 1) for target, names in dataset.inputs.items()
    }
    best = dict(candidate)
    objectives = dict.fromkeys(candidate, np.inf)
    for _ in range(MAX_HUBER_ITERATIONS):
        for target, sums in dataset.train_sums(
            _make_huber_statistic(dict(candidate), delta)
        ).items():
            objective, step = _compute_newton_step(
                candidate[target], sums[1:] / sums[0], penalty
            )
            if objective <= objectives[target] + 1e-14:
                best[target], objectives[target] = candidate[target], objective
                candidate[target] = candidate[target] + step
            else:
                candidate[target] = (candidate[target] + best[target]) / 2
        if all(
            np.abs(candidate[target] - best[target]).max() < HUBER_TOLERANCE
            for target in candidate
        ):
            break
    else:
        raise ArithmeticError(
            f"the Huber fit did not converge in {MAX_HUBER_ITERATIONS} passes"
        )
    final_objective = typed_literal(objectives, "map<string, double>")[
        col("target_name")
    ]
    return dataset.as_table(candidate).withColumn("objective", final_objective)


def _align_inputs(
    x: np.ndarray, names: list[str], pooled_names: list[str]
) -> np.ndarray:
    """Reorder a model's inputs to match `pooled_names`, zero-filling any that are missing."""
    aligned = np.zeros((len(pooled_names), x.shape[1]))
    aligned[[pooled_names.index(name) for name in names]] = x
    return aligned


def _build_design_matrix(x: np.ndarray, knots: Sequence[float] = ()) -> np.ndarray:
    """Stack the intercept term, the inputs and their hinge terms for each knot."""
    return np.vstack(
        [np.ones(x.shape[1]), x, *(np.maximum(x - knot, 0) for knot in knots)]
    )


def _compute_cross_products(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    augmented = np.vstack([design, y])
    return augmented @ augmented.T


def _solve_normal_equations(
    flat_gram: np.ndarray, penalties: np.ndarray | float = 0.0
) -> np.ndarray:
    """Solve for the intercept and weights from the Gram matrix of (constant, terms, target)."""
    n_days = flat_gram[0]
    moments = flat_gram.reshape(math.isqrt(len(flat_gram)), -1) / n_days
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    ridge = np.eye(len(means) - 1) * penalties / n_days
    eigvals, eigvecs = np.linalg.eigh(covariance[:-1, :-1] + ridge)
    nonzero = eigvals > 1e-12 * max(eigvals.max(), 1)
    weights = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ covariance[:-1, -1] / eigvals[nonzero]
    )
    return np.append(means[-1] - weights @ means[:-1], weights)


def _make_huber_statistic(weights: ByTarget, delta: float) -> StatisticFn:
    """Return a function computing the sample count, Huber loss, gradient and Hessian at `weights`."""

    def compute_statistic(target, x, y):
        design = _build_design_matrix(x)
        residuals = y - weights[target] @ design
        clipped = np.clip(residuals, -delta, delta)
        inliers = design[:, residuals == clipped]
        loss = clipped @ (residuals - clipped / 2)
        return np.concatenate(
            [[len(y), loss], -design @ clipped, (inliers @ inliers.T).ravel()]
        )

    return compute_statistic


def _compute_newton_step(
    weights: np.ndarray, means: np.ndarray, penalty: float
) -> tuple:
    """Return the objective at `weights` and the Newton step, scaled down if too large."""
    n = len(weights)
    penalties = np.append(0, np.full(n - 1, penalty))
    gradient = means[1 : n + 1] + 2 * penalties * weights
    # Without inliers the Hessian is nearly singular, so only the step direction is meaningful.
    hessian = means[n + 1 :].reshape(n, n) + np.diag(2 * penalties + 1e-12)
    step = -np.linalg.solve(hessian, gradient)
    max_step = max(4.0, np.abs(weights).max())
    return means[0] + penalties @ weights**2, step * max_step / max(
        np.abs(step).max(), max_step
    )
