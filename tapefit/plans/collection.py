"""Collection jobs: plan page requests and extract observations from stored pages."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tapefit.functions.names import month_key, ticker_day_key
from tapefit.operators import pages
from tapefit.operators.audits import page_fields
from tapefit.operators.fetching import (
    PAGE_URL,
    month_to_date_requests,
    pending_requests,
    today,
)
from tapefit.operators.frames import filter_by_tickers
from tapefit.operators.observations import MEASURES, TICKER_MONTH_KEY
from tapefit.session import materialise, run_concurrently
from tapefit.sources.inputs import DataSource, Inputs
from tapefit.sources.outputs import OutputFolder
from tapefit.sources.ticker_folders import write_observation_files

RECORD_COLUMNS = ["record_no", "field_name", *MEASURES]


def request_manifest(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    run_day: datetime.date | None = None,
    url_format: str = PAGE_URL,
) -> DataFrame:
    """List one request per watchlist ticker and day of the month up to `run_day` (default: today)."""
    tickers = Inputs.of(spark, data).tickers()
    manifest = month_to_date_requests(tickers, run_day or today(), url_format)
    sorted_manifest = manifest.sortWithinPartitions(*pages.PAGE_DAY_KEY)
    return OutputFolder(spark, out_dir).publish("request_manifest", sorted_manifest)


def refetch_backlog(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    run_day: datetime.date | None = None,
) -> DataFrame:
    """List the ticker-days that are still missing a page, for the next run to fetch."""
    inputs = Inputs.of(spark, data)
    run_day = run_day or today()
    manifest = month_to_date_requests(inputs.tickers(), run_day)
    requests = inputs.pruned_table("scanner_pages").filter(
        pages.in_page_month(f"{run_day:%Y%m}")
    )
    backlog = pending_requests(manifest, requests).sortWithinPartitions(
        *pages.PAGE_DAY_KEY
    )
    return OutputFolder(spark, out_dir).publish("refetch_backlog", backlog)


def extract_page_records(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """Extract the alert and filter records of every page that was fetched successfully."""
    requests = (
        Inputs.of(spark, data).table("scanner_pages").filter(pages.in_page_month(month))
    )
    return pages.page_records(pages.successful_pages(requests)).select(
        "fetch_id", "record_no", *pages.PAGE_DAY_KEY, "kind", "field_name", *MEASURES
    )


def discover_page_fields(
    spark: SparkSession, data: DataSource, *, month: str | None = None
) -> DataFrame:
    """List the fields on the pages, to find those missing from the allow-list and the catalog."""
    inputs = Inputs.of(spark, data)
    records = extract_page_records(spark, inputs, month=month)
    return page_fields(records, inputs.alerts(), inputs.targets())


def collect_month_observations(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str | None = None,
) -> DataFrame:
    """Convert the latest pages of the watchlist tickers into monthly observations and CSV files.

    Each collected ticker-month fully overwrites its previous output. A month with a failed day is
    skipped and reported, and keeps its previous output. Non-numeric values are set to null and
    recorded in `page_quarantine`.
    """
    inputs = Inputs.of(spark, data)
    out = OutputFolder(spark, out_dir)
    requests = inputs.pruned_table("scanner_pages").filter(pages.in_page_month(month))
    tickers = inputs.tickers()
    records = materialise(pages.collected_records(requests, tickers, inputs.alerts()))
    records = records.withColumn(
        "ticker_date", ticker_day_key(col("ticker"), col("page_date"))
    )
    observations = records.select(*TICKER_MONTH_KEY, "ticker_date", *RECORD_COLUMNS)
    sort_order = [desc("ticker_date"), "record_no"]
    table = out.table(
        "collected", partition_by=["file_month"], by_ticker=True, order=sort_order
    )
    csv_rows = observations.withColumnsRenamed(
        {
            "field_name": "alert_filter_name",
            "value1": "filter_value1",
            "value2": "filter_value2",
        }
    )
    stored_observations, n_tickers, *_ = run_concurrently(
        spark,
        lambda: table.replace_groups(
            observations, records.select(*TICKER_MONTH_KEY).distinct()
        ),
        lambda: records.select("ticker").distinct().count(),
        lambda: write_observation_files(csv_rows, out.ticker_folders(), sort_order),
        lambda: quarantine_page_values(out, records),
        lambda: out.report(
            "failed_days", filter_by_tickers(pages.failed_days(requests), tickers)
        ),
    )
    out.summarise("collect_month_observations", tickers_processed=n_tickers)
    return stored_observations


def quarantine_page_values(out: OutputFolder, records: DataFrame) -> None:
    """Append non-numeric values to `page_quarantine`, skipping those already recorded."""
    quarantine = out.table("page_quarantine", partition_by=["file_month"])
    errors = pages.find_invalid_values(records).withColumn(
        "file_month", month_key(col("page_date"))
    )
    quarantine.append_new(errors, ["fetch_id", "record_no", "column_name"])
