"""Preparation jobs: build each model's input and target matrices and report on their quality."""

from pyspark.sql import DataFrame, SparkSession

from tapefit.operators import matrix_quality
from tapefit.operators.matrices import (
    FILL_THRESHOLD,
    build_matrices,
    matrix_cells,
    matrix_days,
    filter_valid_matrices,
)
from tapefit.operators.scaling import (
    split_by_date,
    standardise,
    explode_standardised_cells,
)
from tapefit.plans.stages import ModelPreparation
from tapefit.session import run_concurrently
from tapefit.sources.inputs import DataSource
from tapefit.sources.outputs import OutputFolder
from tapefit.sources.ticker_folders import build_matrix_files


def prepare_target_matrices(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str | None = None,
    threshold: float = FILL_THRESHOLD,
    export_csv: bool = False,
) -> DataFrame:
    """Build aligned, zero-filled matrices for every watchlist ticker and catalog target.

    A column is retained if its fill rate over the model's input days is at least `threshold`.
    Models that can't be prepared are reported. Returns one row per model, day and retained input.
    """
    preparation = ModelPreparation(spark, data, month, threshold)
    return matrix_cells(
        _prepare_matrices(preparation, OutputFolder(spark, out_dir), export_csv)
    )


def prepare_month_matrices(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str = "202109",
    threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Build one month's matrices and export them as CSV. Returns one row per model and day."""
    preparation = ModelPreparation(spark, data, month, threshold)
    return matrix_days(
        _prepare_matrices(preparation, OutputFolder(spark, out_dir), export_csv=True)
    )


def standardised_split_cells(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """Return every model's standardised train and test cells, with the statistics to invert scaling."""
    matrices = ModelPreparation(spark, data, month).matrices()
    return explode_standardised_cells(standardise(split_by_date(matrices)))


def column_fill_profile(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """Report the fill rate of each model's declared columns and whether they are retained."""
    return matrix_quality.fill_profile(
        ModelPreparation(spark, data, month).candidates()
    )


def matrix_shape_profile(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """Report each model's matrix shapes before and after reduction, and its zero-filled cells."""
    return matrix_quality.shape_profile(
        ModelPreparation(spark, data, month).candidates()
    )


def date_mismatch_audit(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """List the days dropped during alignment because they have only inputs or only a target."""
    return matrix_quality.unaligned_days(
        ModelPreparation(spark, data, month).candidates()
    )


def fill_threshold_sweep(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """Count the inputs and models retained at each fill threshold, to help choose one."""
    return matrix_quality.sweep_fill_thresholds(
        ModelPreparation(spark, data, month).candidates()
    )


def export_name_collisions(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """Find the models whose export file names would collide once punctuation is stripped."""
    return matrix_quality.find_file_name_collisions(
        ModelPreparation(spark, data, month).matrices()
    )


def model_status_report(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str | None = None,
) -> DataFrame:
    """Report whether each watchlist ticker and catalog target can be modelled and, if not, why."""
    preparation = ModelPreparation(spark, data, month)
    statuses = preparation.statuses(build_matrices(preparation.candidates()))
    statuses = matrix_quality.mark_tickers_without_data(statuses, preparation.rows())
    out = OutputFolder(spark, out_dir)
    return out.replace_tickers(
        "model_status", statuses, preparation.tickers, ["target_name"]
    )


def _prepare_matrices(
    preparation: ModelPreparation, out: OutputFolder, export_csv: bool
) -> DataFrame:
    stored_matrices = preparation.stored_matrices(out)
    valid_matrices = filter_valid_matrices(stored_matrices)
    tasks = [
        lambda: out.report(
            "unprepared_models", preparation.skipped(stored_matrices, valid_matrices)
        )
    ]
    if export_csv:
        tasks.append(
            lambda: out.export(
                "matrices", build_matrix_files(valid_matrices), preparation.tickers
            )
        )
    run_concurrently(valid_matrices.sparkSession, *tasks)
    return valid_matrices
