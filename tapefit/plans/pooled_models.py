"""Pooled models: one per target, trained on the standardised daily data of all tickers."""

from pyspark.sql import DataFrame, SparkSession

from tapefit.functions.scores import ZERO_TOLERANCE, WEIGHT_TOLERANCE, snap_to_zero
from tapefit.operators import pooled
from tapefit.plans.stages import ModelPreparation
from tapefit.sources.inputs import DataSource
from tapefit.sources.outputs import OutputFolder


def pooled_target_regressions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit one linear model per target across all tickers, weighting every day equally."""
    dataset = pooled.PooledDataset(ModelPreparation(spark, data).training_sets())
    count_columns = ["n_tickers", "n_train", "n_test"]
    return dataset.linear_report(
        pooled.fit_pooled_least_squares(dataset), ZERO_TOLERANCE
    ).select(
        "target_name", "input_name", *count_columns, "coefficient", "intercept", "r2"
    )


def robust_pooled_regressions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit one linear model per target across all tickers, using the outlier-robust Huber loss."""
    dataset = pooled.PooledDataset(ModelPreparation(spark, data).training_sets())
    return dataset.linear_report(
        pooled.fit_pooled_huber(dataset), WEIGHT_TOLERANCE
    ).select(
        "target_name", "input_name", "coefficient", "intercept", "objective", "test_mae"
    )


def pooled_nonlinear_models(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Train and save one additive spline model per target, and predict all tickers' test days."""
    dataset = pooled.PooledDataset(ModelPreparation(spark, data).training_sets())
    out = OutputFolder(spark, out_dir)
    models = pooled.fit_pooled_splines(dataset)
    predictions = dataset.predict_test_days(out.publish("pooled_spline_models", models))
    return predictions.withColumn("actual_scaled", snap_to_zero("actual_scaled"))
