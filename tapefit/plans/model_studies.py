"""Model studies: evaluate robustness with alternative splits, regularisation and feature selection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, size, sqrt

from tapefit.functions.scores import WEIGHT_TOLERANCE, snap_to_zero
from tapefit.operators import regression, scaling
from tapefit.operators.matrices import MODEL_KEY
from tapefit.operators.regression import explode_coefficients, fit_least_squares
from tapefit.plans.stages import ModelPreparation
from tapefit.sources.inputs import DataSource


def walk_forward_backtest(spark: SparkSession, data: DataSource) -> DataFrame:
    """Backtest every model month by month, scaling and training on earlier days only."""
    monthly_splits = scaling.split_expanding_window(
        ModelPreparation(spark, data).matrices()
    )
    fits = fit_least_squares(scaling.standardise(monthly_splits, on_train_days=True))
    rmse = snap_to_zero(sqrt("test_mse") * col("y_scale.sd")).alias("rmse")
    return fits.select(*MODEL_KEY, "test_month", "n_train", "n_test", rmse, "r2")


def next_day_regressions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Test whether a day's alerts predict the target on the next day in the model's matrix."""
    pairs = scaling.build_next_day_pairs(ModelPreparation(spark, data).matrices())
    return explode_coefficients(fit_least_squares(scaling.training_sets(pairs))).select(
        *MODEL_KEY, "input_name", size("dates").alias("n_pairs"), "coefficient", "r2"
    )


def cross_validated_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score every model by five-fold cross-validation on contiguous blocks of days."""
    fits = fit_least_squares(
        scaling.split_contiguous_folds(ModelPreparation(spark, data).training_sets())
    )
    mean_r2 = snap_to_zero(avg("r2").over(Window.partitionBy(*MODEL_KEY))).alias(
        "mean_r2"
    )
    return fits.select(*MODEL_KEY, "fold_no", "n_test", "r2", mean_r2)


def principal_component_regressions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Regress each target on the principal components that explain 95 percent of the variance."""
    fits = regression.fit_principal_components(
        ModelPreparation(spark, data).training_sets()
    )
    n_inputs = size("input_names").alias("n_inputs")
    return fits.select(*MODEL_KEY, n_inputs, "n_components", "explained_share", "r2")


def input_collinearity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Measure multicollinearity among the inputs, to identify unreliable coefficients."""
    return regression.compute_collinearity(
        ModelPreparation(spark, data).training_sets()
    )


def ridge_penalty_search(spark: SparkSession, data: DataSource) -> DataFrame:
    """Tune each model's ridge penalty on its latest training days, then refit and score it."""
    fits = regression.fit_tuned_ridge(ModelPreparation(spark, data).training_sets())
    return explode_coefficients(fits).select(
        *MODEL_KEY,
        "input_name",
        "penalty",
        snap_to_zero("validation_mse"),
        "coefficient",
        "r2"
    )


def elastic_net_selection(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit an elastic net per ticker and target, shrinking weak inputs' coefficients to zero."""
    fits = regression.fit_elastic_net(ModelPreparation(spark, data).training_sets())
    return explode_coefficients(fits, WEIGHT_TOLERANCE).select(
        *MODEL_KEY, "input_name", "coefficient", snap_to_zero("objective"), "r2"
    )


def stepwise_input_selection(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run forward stepwise selection on each model's inputs and score every step."""
    steps = regression.fit_stepwise(ModelPreparation(spark, data).training_sets())
    return steps.select(
        *MODEL_KEY, "step_no", "input_name", "train_r2", col("r2").alias("test_r2")
    )
