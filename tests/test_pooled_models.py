"""Tests that pooled models fitted from aggregated sums match a direct fit on all days."""

import numpy as np
import pytest

from tapefit.plans import pooled_models
from tests.brute_force import fit, build_pooled_datasets, r2, score, snap_to_zero
from tests.support import assert_same_rows, read_stored_table, to_pandas

pytestmark = pytest.mark.usefixtures("run_plans")


def test_pooled_target_regressions(spark, data):
    expected = []
    for target, feature_names, models, train, test in build_pooled_datasets(data):
        weights, intercept = fitted = fit(*train)
        counts = len(models), len(train[1]), len(test[1])
        for name, weight in zip(feature_names, weights):
            expected.append(
                (target, name, *counts, weight, intercept, score(fitted, *test))
            )
    assert_same_rows(pooled_models.pooled_target_regressions(spark, data), expected)


def test_robust_pooled_regressions(spark, data):
    expected = []
    for target, feature_names, _, (x, y), (test_x, test_y) in build_pooled_datasets(
        data
    ):
        design = np.column_stack([np.ones(len(y)), x])
        ridge = np.diag([0] + [2e-6 * len(y)] * len(feature_names))
        solution = np.zeros(design.shape[1])
        for _ in range(300):
            huber_weights = 1.35 / np.maximum(np.abs(y - design @ solution), 1.35)
            solution = np.linalg.solve(
                design.T * huber_weights @ design + ridge, design.T * huber_weights @ y
            )
        intercept = solution[0]
        weights = solution[1:]
        abs_residuals = np.abs(y - design @ solution)
        losses = np.where(
            abs_residuals <= 1.35, abs_residuals**2 / 2, 1.35 * (abs_residuals - 0.675)
        )
        objective = losses.mean() + 1e-6 * weights @ weights
        mae = np.abs(test_y - test_x @ weights - intercept).mean()
        for name, weight in zip(feature_names, weights):
            fitted = snap_to_zero(weight, 1e-6), snap_to_zero(intercept, 1e-6)
            expected.append((target, name, *fitted, objective, mae))
    assert_same_rows(pooled_models.robust_pooled_regressions(spark, data), expected)


def test_nonlinear_models_cover_all_test_days_and_meet_linear_baseline(
    spark, data, tmp_path
):
    predictions = to_pandas(
        pooled_models.pooled_nonlinear_models(spark, data, tmp_path)
    )
    assert np.isfinite(predictions.predicted_scaled).all()
    expected = []
    for target, _, models, train, test in build_pooled_datasets(data):
        target_rows = predictions[predictions.target_name == target]
        nonlinear_r2 = r2(
            target_rows.actual_scaled.to_numpy(),
            target_rows.predicted_scaled.to_numpy(),
        )
        assert nonlinear_r2 >= score(fit(*train), *test) - 0.05
        for model in models:
            expected += [(*model.key, *day) for day in zip(model.dates, model.y)][
                model.n_train :
            ]
    assert_same_rows(predictions.drop(columns="predicted_scaled"), expected)
    saved_models_df = read_stored_table(spark, tmp_path / "pooled_spline_models")
    assert saved_models_df.count() == predictions.target_name.nunique()


def test_nonlinear_models_capture_nonlinearity_and_are_deterministic(
    spark, awkward_data, settings
):
    predictions = to_pandas(pooled_models.pooled_nonlinear_models(spark, awkward_data))
    [(_, _, _, train, test)] = [
        dataset
        for dataset in build_pooled_datasets(awkward_data)
        if dataset[0] == "Gap ($)"
    ]
    target_rows = predictions[predictions.target_name == "Gap ($)"]
    nonlinear_r2 = r2(
        target_rows.actual_scaled.to_numpy(), target_rows.predicted_scaled.to_numpy()
    )
    assert nonlinear_r2 > score(fit(*train), *test) + 0.01

    settings("spark.sql.shuffle.partitions", "3")
    rerun_df = pooled_models.pooled_nonlinear_models(spark, awkward_data)
    assert_same_rows(rerun_df, predictions, tolerance=0)
