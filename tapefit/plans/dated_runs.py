"""Jobs that default to the current date, pinned to dates in autumn 2021 for reproducible results."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tapefit.plans import collection, model_upkeep, whole_runs
from tapefit.sources.inputs import DataSource

MONTH_START = datetime.date(2021, 10, 1)
RUN_DAY = datetime.date(2021, 10, 29)
LAST_PAGE_DAY = datetime.date(2021, 11, 3)


def request_manifest(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Build the request manifest for the run on `RUN_DAY`."""
    return collection.request_manifest(spark, data, out_dir, run_day=RUN_DAY)


def refetch_backlog(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """List the pages still missing for the run on `RUN_DAY`."""
    return collection.refetch_backlog(spark, data, out_dir, run_day=RUN_DAY)


def refit_changed_tickers(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Refit the tickers with rows saved on or after `MONTH_START` and return all models."""
    return model_upkeep.refit_changed_tickers(spark, data, out_dir, since=MONTH_START)


def pages_to_leaderboard(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Build the leaderboard for the month starting on `MONTH_START`."""
    return whole_runs.pages_to_leaderboard(
        spark, data, out_dir, month=f"{MONTH_START:%Y%m}"
    )


def collect_and_fit_history(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Fit models on the full history, including pages up to `LAST_PAGE_DAY`."""
    return whole_runs.collect_and_fit_history(
        spark, data, out_dir, run_day=LAST_PAGE_DAY
    )
