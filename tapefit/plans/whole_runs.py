"""End-to-end pipelines: stored pages to models and the leaderboard, and observations to charts."""

import dataclasses
import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_size,
    col,
    collect_set,
    desc,
    size,
    zeroifnull,
)

from tapefit.functions.scores import (
    ZERO_TOLERANCE,
    WEIGHT_TOLERANCE,
    qualifies_for_leaderboard,
)
from tapefit.operators import pages
from tapefit.operators.charts import fitted_series
from tapefit.operators.drawing import render_chart_pages
from tapefit.operators.fetching import today
from tapefit.operators.frames import filter_by_tickers
from tapefit.operators.matrices import (
    MODEL_KEY,
    build_matrices,
    candidate_models,
    filter_valid_matrices,
)
from tapefit.operators.matrix_quality import model_statuses, unfitted_models
from tapefit.operators.observations import MEASURES, as_cells
from tapefit.operators.regression import (
    explode_coefficients,
    fit_least_squares,
    explode_predictions,
    filter_successful_fits,
)
from tapefit.operators.results import board_order, fits_as_lines
from tapefit.operators.scaling import training_sets
from tapefit.plans.linear_models import publish_predictions, publish_results
from tapefit.plans.loading import HISTORY_TABLE, merge_into_history
from tapefit.plans.stages import ModelPreparation
from tapefit.session import materialise, run_concurrently
from tapefit.sources import ticker_folders
from tapefit.sources.inputs import DataSource, Inputs
from tapefit.sources.outputs import OutputFolder


def pages_to_leaderboard(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str | None = None,
) -> DataFrame:
    """Build a month's ranked leaderboard from its stored pages, resuming an interrupted run.

    Each stage writes a table under `<out_dir>/months/<month>`. A stage is complete only once it is
    published, and is skipped on reruns while the inputs are unchanged. The `skipped` table records
    why a watchlist model has no result. The run also writes the month's combined CSV. `month`
    defaults to the current month.
    """
    inputs, month = Inputs.of(spark, data), month or f"{today():%Y%m}"
    root_out = OutputFolder(spark, out_dir)
    out = OutputFolder(spark, root_out.path(f"months/{month}"))
    tickers = inputs.tickers()
    targets = inputs.targets()
    requests = inputs.pruned_table("scanner_pages").filter(pages.in_page_month(month))
    input_tables = ["scanner_pages", "watchlists", "alert_names", "field_catalog"]
    run_stage = functools.partial(
        out.stage, fingerprint=inputs.fingerprint(input_tables, month)
    )

    def build_observations() -> DataFrame:
        records = pages.collected_records(requests, tickers, inputs.alerts())
        return records.select(*pages.PAGE_DAY_KEY, "record_no", "field_name", *MEASURES)

    def build_leaderboard() -> DataFrame:
        return (
            qualifying_coefficients.withColumns(
                {"n_days": size("dates"), "coeff_abs": F.abs("coefficient")}
            )
            .select(
                *MODEL_KEY,
                "input_name",
                "n_days",
                "r2_value",
                "coefficient",
                "coeff_abs",
            )
            .orderBy(desc("r2_value"), desc("coeff_abs"), *MODEL_KEY, "input_name")
        )

    def build_skipped_report() -> DataFrame:
        skipped = unfitted_models(model_statuses(matrices, tickers, targets), fits)
        first_failures = (
            pages.failed_days(requests)
            .groupBy("ticker")
            .agg(F.min("page_date").alias("day"))
        )
        return skipped.join(first_failures, "ticker", "left").selectExpr(
            *MODEL_KEY,
            "IF(day IS NULL, status, 'failed_request') AS reason",
            "day AS first_failed_day",
        )

    cells = as_cells(
        pages.records_as_rows(run_stage("observations", build=build_observations))
    )
    matrices = run_stage(
        "matrices",
        build=lambda: build_matrices(candidate_models(cells, tickers, targets)),
    )
    training_data = training_sets(filter_valid_matrices(matrices))
    fits = run_stage(
        "results",
        build=lambda: filter_successful_fits(fit_least_squares(training_data)),
    )
    qualifying_coefficients = explode_coefficients(
        fits.filter(qualifies_for_leaderboard(col("r2_value"), ZERO_TOLERANCE)),
        WEIGHT_TOLERANCE,
    )
    leaderboard, *_ = run_concurrently(
        spark,
        lambda: run_stage("leaderboard", build=build_leaderboard),
        lambda: run_stage("predictions", build=lambda: explode_predictions(fits)),
        lambda: run_stage("skipped", build=build_skipped_report),
        lambda: _write_leaderboard(
            fits_as_lines(qualifying_coefficients, targets), root_out, month
        ),
    )
    return leaderboard


def collect_and_fit_history(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    run_day: datetime.date | None = None,
) -> DataFrame:
    """Merge pages up to `run_day` (default: today) into the history and fit every model on it.

    Each collected ticker-month fully replaces its downloaded data. Results and predictions are
    written to `history_results` and `history_predictions`. Months blocked by a failed day and
    skipped models are reported. `n_collected` is the number of a model's days sourced from pages.
    """
    inputs = Inputs.of(spark, data)
    out = OutputFolder(spark, out_dir)
    within_cutoff = col("page_date") <= (run_day or today())
    requests = inputs.pruned_table("scanner_pages").filter(within_cutoff)
    _, history, _ = merge_into_history(inputs, out, requests)
    history_inputs = dataclasses.replace(inputs, typed_table=out.path(HISTORY_TABLE))
    preparation = ModelPreparation(spark, history_inputs)
    matrices = preparation.stored_matrices(out)
    tickers = preparation.tickers
    fits = materialise(
        filter_successful_fits(
            fit_least_squares(training_sets(filter_valid_matrices(matrices)))
        )
    )

    collected = history.filter(col("row_id") >= pages.FIRST_COLLECTED_ID)
    page_days = collected.groupBy("ticker").agg(
        collect_set("obs_date").alias("page_days")
    )
    results = explode_coefficients(
        fits.join(page_days, "ticker", "left"), WEIGHT_TOLERANCE
    ).select(
        *MODEL_KEY,
        "input_name",
        "model_month",
        array_max("dates").alias("last_date"),
        zeroifnull(array_size(array_intersect("dates", "page_days"))).alias(
            "n_collected"
        ),
        "n_train",
        "n_test",
        "coefficient",
        "r2_value",
    )
    published_results, *_ = run_concurrently(
        spark,
        lambda: publish_results(out, "history_results", results, tickers),
        lambda: publish_predictions(
            out, "history_predictions", explode_predictions(fits), tickers
        ),
        lambda: out.report(
            "failed_days", filter_by_tickers(pages.failed_days(requests), tickers)
        ),
        lambda: out.report("unfitted_models", preparation.skipped(matrices, fits)),
    )
    return published_results


def observations_to_charts(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str = "202109",
) -> DataFrame:
    """Fit a month's models and export the results, predictions, charts and leaderboard.

    Writes a result file, one prediction file per target and a chart page to each ticker's folder.
    Returns the chart series.
    """
    preparation = ModelPreparation(spark, data, month)
    out = OutputFolder(spark, out_dir)
    fits = materialise(fit_least_squares(preparation.training_sets()))
    tickers = preparation.tickers
    result_lines = fits_as_lines(explode_coefficients(fits), preparation.targets)
    series = fitted_series(explode_predictions(fits, "r2_value"), preparation.targets)
    run_concurrently(
        spark,
        lambda: _write_leaderboard(
            result_lines.filter(qualifies_for_leaderboard(col("r2_value"))), out, month
        ),
        lambda: out.export(
            "results",
            ticker_folders.build_result_files(result_lines, month),
            tickers,
            month,
        ),
        lambda: out.export(
            "predictions", ticker_folders.build_prediction_files(series), tickers
        ),
        lambda: out.export(
            "charts",
            ticker_folders.build_chart_files(render_chart_pages(series)),
            tickers,
        ),
    )
    return series.drop("target_no")


def _write_leaderboard(lines: DataFrame, out: OutputFolder, month: str) -> None:
    leaderboard = lines.withColumn("coeff_abs", F.abs("coefficient_value"))
    sort_columns = board_order(ties=[*MODEL_KEY, "coefficient_field"])
    ticker_folders.write_leaderboard(
        leaderboard, out.ticker_folders(), month, sort_columns
    )
