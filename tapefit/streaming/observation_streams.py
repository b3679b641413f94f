"""Observation streams: incremental updates of daily cells, input fill rates and monthly models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tapefit.operators.frames import materialise_distinct_keys
from tapefit.operators.observations import (
    TICKER_MONTH_KEY,
    as_cells,
    merge_cells,
    parse_valid_rows,
)
from tapefit.operators.roles import compute_input_fill_rates
from tapefit.plans.loading import quarantine_lines
from tapefit.plans.stages import fit_models_from_cells
from tapefit.session import run_concurrently
from tapefit.sources.dictionaries import get_catalog_fields
from tapefit.sources.inputs import DataSource
from tapefit.streaming.runner import LandingZone, StreamJob


def stream_daily_cells(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Upsert incoming lines into daily cells, resolving conflicts by row id, not arrival order."""
    job = StreamJob("daily_cells", "observations", spark, data, out_dir, landing)
    table = job.out.table("cells", partition_by=["obs_date"], by_ticker=True)

    def aggregate_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
        return merge_cells(cells, ["ticker", *keys])

    def process_batch(lines: DataFrame) -> None:
        cells = as_cells(parse_valid_rows(lines))
        run_concurrently(
            spark,
            lambda: table.upsert(
                cells,
                materialise_distinct_keys(cells, "ticker", "obs_date"),
                aggregate_cells,
            ),
            lambda: quarantine_lines(job.out, lines),
        )

    job.run(process_batch)
    return table.read()


def stream_fill_monitor(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Monitor which inputs of each ticker-month meet the fill rate threshold."""
    job = StreamJob("fill_monitor", "observations", spark, data, out_dir, landing)
    inputs = job.inputs.roles().inputs
    merge_batch = _make_monthly_merge_step(job, inputs)
    fill_rates_table = job.out.table(
        "fill", partition_by=["file_month"], by_ticker=True
    )

    def process_batch(lines: DataFrame) -> None:
        affected_keys, cells = merge_batch(lines)
        fill_rates_table.replace_groups(
            compute_input_fill_rates(cells, inputs), affected_keys
        )

    job.run(process_batch)
    return fill_rates_table.read()


def stream_model_refresh(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Refit the monthly models of the ticker-months affected by incoming lines.

    Their stored scores and coefficients are replaced, so models that no longer qualify are deleted.
    """
    job = StreamJob("model_refresh", "observations", spark, data, out_dir, landing)
    tickers = job.inputs.tickers()
    targets = job.inputs.targets()
    merge_batch = _make_monthly_merge_step(job, get_catalog_fields(targets))
    models_table = job.out.table(
        "models", partition_by=["file_month"], by_ticker=True, order=["target_name"]
    )
    summary_cols = [
        *TICKER_MONTH_KEY,
        "target_name",
        "n_inputs",
        "n_train",
        "n_test",
        "r2_value",
    ]

    def process_batch(lines: DataFrame) -> None:
        affected_keys, cells = merge_batch(lines)
        fits = fit_models_from_cells(cells, tickers, targets, TICKER_MONTH_KEY)
        fits = fits.withColumn("n_inputs", size("input_names"))
        models_table.replace_groups(
            fits.select(*summary_cols, "input_names", "coefficients"), affected_keys
        )

    job.run(process_batch)
    return models_table.read().select(*summary_cols)


def _make_monthly_merge_step(
    job: StreamJob, fields: list[str]
) -> Callable[..., DataFrame]:
    """Build a step that upserts daily cells and returns the affected ticker-months and their cells.

    Only the given fields are stored, so a stream can't be resumed with additional fields.
    """
    table = job.out.table(
        "cells", partition_by=["file_month", "obs_date"], by_ticker=True
    )
    added_fields = sorted(
        set(fields).difference(table.manifest().notes.get("fields", fields))
    )
    if added_fields:
        raise ValueError(
            f"earlier lines of {added_fields} were not kept; start in a new output folder"
        )
    is_selected_field = col("field_name").isin(fields)

    def aggregate_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
        return merge_cells(cells, [*TICKER_MONTH_KEY, *keys])

    def merge_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        cells = as_cells(parse_valid_rows(lines).filter(is_selected_field))
        affected_days = materialise_distinct_keys(cells, *TICKER_MONTH_KEY, "obs_date")
        table.upsert(cells, affected_days, aggregate_cells, fields=fields)
        affected_keys = materialise_distinct_keys(affected_days, *TICKER_MONTH_KEY)
        return affected_keys, table.read_groups(affected_keys)

    return merge_batch
