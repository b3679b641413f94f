"""Reporting jobs: leaderboards, chart series and summaries of stored results and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapefit.operators import charts, results
from tapefit.operators.drawing import render_chart_pages
from tapefit.operators.frames import split_by_row_id, materialise_distinct_keys
from tapefit.operators.ranking import get_top_n_per_group
from tapefit.session import materialise, run_concurrently
from tapefit.sources.inputs import DataSource, Inputs
from tapefit.sources.outputs import OutputFolder
from tapefit.sources.text_files import build_csv_files, write_text_files
from tapefit.sources.ticker_folders import build_chart_files, write_leaderboard

CHART_MONTH = "202109"


def results_leaderboard(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str = "202108"
) -> DataFrame:
    """Combine a month's result files for all watchlist tickers into one ranked leaderboard.

    Overwrites the month's combined CSV, a directory of part files that is never read back in.
    Reports tickers without result files and the row counts before and after filtering.
    """
    inputs = Inputs.of(spark, data)
    out = OutputFolder(spark, out_dir)
    tickers = inputs.tickers()
    lines = materialise(
        results.month_lines(inputs.pruned_table("past_results"), tickers, month)
    )
    leaderboard = results.leaderboard(lines)
    count_before, count_after, *_ = run_concurrently(
        spark,
        lines.count,
        leaderboard.count,
        lambda: write_leaderboard(leaderboard, out.ticker_folders(), month),
        lambda: out.report(
            "tickers_without_results", tickers.join(lines, "ticker", "left_anti")
        ),
    )
    out.summarise(
        "results_leaderboard", rows_before=count_before, rows_after=count_after
    )
    return leaderboard.select(
        "row_id", "board_rank", *results.MODEL_MONTH, *results.FIGURES, "coeff_abs"
    )


def prediction_chart_series(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str = CHART_MONTH
) -> DataFrame:
    """Build each ticker's actual-versus-predicted chart series, titled with the month's score.

    Tickers without results and targets without predictions are reported.
    """
    inputs = Inputs.of(spark, data)
    out = OutputFolder(spark, out_dir)
    chart_specs, points = _load_charts_and_points(inputs, month)
    series = charts.chart_series(chart_specs, points)
    tickers = inputs.tickers()
    sort_order = ["target_no", "obs_date", "row_id"]
    stored_series, _ = run_concurrently(
        spark,
        lambda: out.replace_tickers(
            "chart_series", series, tickers, sort_order, unbounded=True
        ),
        lambda: out.report(
            "chart_gaps", charts.find_incomplete_charts(chart_specs, points)
        ),
    )
    return stored_series.drop("target_no")


def draw_prediction_charts(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str = CHART_MONTH
) -> DataFrame:
    """Render one SVG page per ticker, with a panel of actual and predicted values for each target.

    Returns the number of panels and days on each page.
    """
    inputs = Inputs.of(spark, data)
    series = charts.chart_series(*_load_charts_and_points(inputs, month))
    chart_pages = materialise(render_chart_pages(charts.latest_point_per_day(series)))
    OutputFolder(spark, out_dir).export(
        "charts", build_chart_files(chart_pages), inputs.tickers()
    )
    return chart_pages.drop("svg")


def chart_gap_report(
    spark: SparkSession, data: DataSource, *, month: str = CHART_MONTH
) -> DataFrame:
    """List the watchlist tickers and targets whose chart is missing or lacks a score, and why."""
    return charts.find_incomplete_charts(
        *_load_charts_and_points(Inputs.of(spark, data), month)
    )


def prediction_error_metrics(spark: SparkSession, data: DataSource) -> DataFrame:
    """Evaluate every stored prediction series and compare it with a naive last-value baseline."""
    predictions = Inputs.of(spark, data).table("past_predictions")
    return charts.series_error_metrics(charts.parse_prediction_points(predictions))


def upsert_result_files(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    batches: int = 3
) -> DataFrame:
    """Upsert result files into a table, keeping each model's fit from the latest run.

    Late-arriving older files and replayed files have no effect.
    """
    out = OutputFolder(spark, out_dir)
    table = out.table("current_results", partition_by=["ticker_date"], by_ticker=True)
    for batch in split_by_row_id(_load_past_results(spark, data), batches):
        lines = results.result_lines(batch)
        table.merge(
            lines,
            materialise_distinct_keys(lines, "ticker", "ticker_date"),
            results.latest_fits,
        )
    return table.read().select(*results.CURRENT_RESULT)


def top_drivers_per_ticker(
    spark: SparkSession, data: DataSource, *, limit: int = 5
) -> DataFrame:
    """Return the top `limit` coefficient rows for each ticker and month."""
    weights = results.useful_weights(
        results.current_results(_load_past_results(spark, data))
    )
    group_keys = ["ticker", "ticker_date"]
    return get_top_n_per_group(
        weights, group_keys, results.board_order(), limit, "driver_rank"
    ).select(
        *group_keys,
        "driver_rank",
        "target_field",
        "coefficient_field",
        "r2_value",
        "coefficient_value"
    )


def derive_field_catalog(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    limit: int = 10
) -> DataFrame:
    """Derive a catalog from the inputs with the largest weights in successful models.

    `derived_field_catalog.csv` can be passed to the other jobs as their catalog.
    """
    out = OutputFolder(spark, out_dir)
    weights = results.useful_weights(
        results.current_results(_load_past_results(spark, data))
    )
    top_inputs = results.heaviest_inputs(materialise(weights), limit)
    catalog = out.publish("derived_field_catalog", top_inputs)
    csv_file = build_csv_files(
        catalog,
        lit("derived_field_catalog"),
        {"Targets": col("target_field"), "Inputs": col("input_name")},
        order=["target_field", "input_pos"],
        even_if_empty=["derived_field_catalog"],
    )
    write_text_files(csv_file, out.path(""))
    return catalog


def target_predictability(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarise how well each target is predicted across tickers, per month and overall."""
    return results.score_summary(
        materialise(results.fit_scores(_load_past_results(spark, data)))
    )


def coefficient_stability(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report how stable each coefficient's sign and magnitude are from month to month."""
    current_results = results.current_results(_load_past_results(spark, data))
    return results.weight_histories(results.known_weights(current_results))


def search_versus_linear(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each model's search result with its linear fit, to find where search scores better."""
    return results.compare_methods(results.fit_scores(_load_past_results(spark, data)))


def _load_past_results(spark: SparkSession, data: DataSource) -> DataFrame:
    return Inputs.of(spark, data).table("past_results")


def _load_charts_and_points(inputs: Inputs, month: str) -> tuple[DataFrame, DataFrame]:
    past_results = inputs.pruned_table("past_results")
    chart_specs = charts.build_chart_specs(
        past_results, inputs.tickers(), inputs.targets(), month
    )
    return chart_specs, charts.parse_prediction_points(
        inputs.pruned_table("past_predictions")
    )
