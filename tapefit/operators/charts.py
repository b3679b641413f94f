"""Join stored prediction series with their scores for charting, and compute their error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    isnotnull,
    lag,
    lit,
    max_by,
    median,
    min_by,
    sqrt,
    var_pop,
    when,
)

from tapefit.functions.names import (
    PREDICTIONS_SUFFIX,
    model_file_name,
    result_file_stem,
)
from tapefit.functions.parsing import finite_or_null, number_to_date
from tapefit.functions.scores import snap_to_zero, r_squared, score_label
from tapefit.operators.matrices import MODEL_KEY, catalog_position, explode_targets
from tapefit.sources.dictionaries import Target

SERIES_KEY = ["ticker", "file_name"]


def parse_prediction_points(past_predictions: DataFrame) -> DataFrame:
    """Parse prediction rows into typed columns. Invalid dates and non-finite values become null."""
    return past_predictions.select(
        "row_id",
        *SERIES_KEY,
        number_to_date(col("date_value")).alias("obs_date"),
        finite_or_null(col("actual")).alias("actual"),
        finite_or_null(col("predicted")).alias("predicted"),
    )


def build_chart_specs(
    past_results: DataFrame, tickers: DataFrame, targets: Sequence[Target], month: str
) -> DataFrame:
    """Return the prediction file name and the month's score for each watched ticker and target.

    The score comes from the target's first row in the ticker's main result file. `has_results`
    indicates whether that file exists.
    """
    main_file = concat(result_file_stem(col("ticker"), lit(month)), lit(".csv"))
    source_file = col("file_name")
    main_results = past_results.filter(
        source_file.contains(month) & (source_file == main_file)
    )
    scores = main_results.groupBy("ticker", "target_field").agg(
        finite_or_null(min_by("r2_value", "row_id")).alias("r2_value")
    )
    tickers_with_results = (
        main_results.select("ticker").distinct().withColumn("has_results", lit(True))
    )
    file_name = model_file_name(col("ticker"), col("target_field"), PREDICTIONS_SUFFIX)
    return (
        tickers.join(tickers_with_results, "ticker", "left")
        .select("*", explode_targets(targets))
        .join(scores, ["ticker", "target_field"], "left")
        .withColumns({"file_name": file_name, "has_results": isnotnull("has_results")})
    )


def chart_series(charts: DataFrame, points: DataFrame) -> DataFrame:
    """Return the dated points of each chart whose ticker has results. Missing scores default to 0."""
    dated_points = points.dropna(subset="obs_date").distinct()
    return dated_points.join(
        _with_title(charts.filter("has_results")), SERIES_KEY
    ).select(
        *MODEL_KEY,
        "target_no",
        "row_id",
        "obs_date",
        "actual",
        "predicted",
        "r2_value",
        "title",
    )


def fitted_series(predictions: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Build chart series from newly fitted models' predictions, which already include `r2_value`."""
    return _with_title(predictions).withColumn("target_no", catalog_position(targets))


def latest_point_per_day(series: DataFrame) -> DataFrame:
    """Deduplicate each stored series by day, keeping the most recently loaded point."""
    latest_values = (
        max_by(name, "row_id").alias(name) for name in ("actual", "predicted")
    )
    return series.groupBy("ticker", "target_no", "title", "obs_date").agg(
        *latest_values
    )


def find_incomplete_charts(charts: DataFrame, points: DataFrame) -> DataFrame:
    """Return the charts that can't be rendered or lack a score, with the first matching reason."""
    point_counts = points.groupBy(*SERIES_KEY).agg(count("obs_date").alias("n_dated"))
    reason = """CASE WHEN NOT has_results THEN 'no_result_file'
                     WHEN n_dated IS NULL THEN 'no_prediction_file'
                     WHEN n_dated = 0 THEN 'no_valid_dates'
                     WHEN r2_value IS NULL THEN 'no_score' END AS reason"""
    return (
        charts.join(point_counts, SERIES_KEY, "left")
        .selectExpr(*MODEL_KEY, reason)
        .dropna(subset="reason")
    )


def series_error_metrics(points: DataFrame) -> DataFrame:
    """Compute error metrics per series, along with the RMSE of a naive previous-value forecast.

    Points are first deduplicated to the latest complete one per day, so the window and the median
    process one row per series and calendar day.
    """
    actual = col("actual")
    abs_error = F.abs(actual - col("predicted"))
    previous_actual = lag(actual).over(
        Window.partitionBy(*SERIES_KEY).orderBy("obs_date")
    )
    mse = avg(abs_error * abs_error)
    variance = when(F.max(actual) > F.min(actual), var_pop(actual)).otherwise(0.0)
    return (
        points.dropna(subset=["obs_date", "actual", "predicted"])
        .groupBy(*SERIES_KEY, "obs_date")
        .agg(*(max_by(name, "row_id").alias(name) for name in ("actual", "predicted")))
        .withColumn("change", actual - previous_actual)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("n_days"),
            snap_to_zero(sqrt(mse)).alias("rmse"),
            snap_to_zero(median(abs_error)).alias("median_abs_error"),
            r_squared(count("*"), mse, variance, F.max(abs_error)).alias("r2"),
            snap_to_zero(sqrt(avg(col("change") * col("change")))).alias("naive_rmse"),
        )
    )


def _with_title(charts: DataFrame) -> DataFrame:
    title = concat("target_name", lit(", R2="), score_label(col("r2_value")))
    return charts.fillna({"r2_value": 0.0}).withColumn("title", title)
