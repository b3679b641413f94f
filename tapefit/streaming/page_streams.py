"""Page streams: latest records, live scores and collection run health."""

from pyspark.sql import DataFrame, SparkSession

from tapefit.operators import fetching, pages
from tapefit.operators.frames import filter_by_tickers
from tapefit.operators.observations import MEASURES
from tapefit.operators.scoring import score_pages
from tapefit.plans.collection import quarantine_page_values
from tapefit.plans.stages import ModelPreparation
from tapefit.session import materialise, run_concurrently
from tapefit.sources.inputs import DataSource
from tapefit.streaming.runner import LandingZone, StreamJob


def stream_page_ingest(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None
) -> DataFrame:
    """Maintain the latest page's records for each watched ticker and day as pages arrive.

    A newer page replaces all records for its day, even if it is empty; older pages are ignored.
    """
    job = StreamJob("page_ingest", "scanner_pages", spark, data, out_dir, landing)
    tickers = job.inputs.tickers()
    alerts = job.inputs.alerts()
    table = job.out.table("records", partition_by=["page_date"], by_ticker=True)

    def process_batch(requests: DataFrame) -> None:
        parsed_records = pages.page_records(
            filter_by_tickers(pages.get_latest_pages(requests), tickers)
        )
        records, latest_pages = run_concurrently(
            spark,
            lambda: materialise(parsed_records.filter(pages.is_collected(alerts))),
            lambda: materialise(
                filter_by_tickers(
                    pages.get_latest_pages(requests.drop("html")), tickers
                )
            ),
        )
        records_with_markers = pages.with_page_markers(records, latest_pages)
        run_concurrently(
            spark,
            lambda: table.merge(
                records_with_markers,
                latest_pages.select(*pages.PAGE_DAY_KEY),
                pages.newest_page_records,
            ),
            lambda: quarantine_page_values(job.out, records),
        )

    job.run(process_batch)
    columns = [*pages.PAGE_DAY_KEY, "record_no", "fetch_id", "field_name", *MEASURES]
    return table.read().filter("record_no > 0").select(*columns)


def stream_page_scoring(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None
) -> DataFrame:
    """Score each incoming page with the saved linear models and flag days with large errors."""
    job = StreamJob("page_scoring", "scanner_pages", spark, data, out_dir, landing)
    models = ModelPreparation(spark, data).saved_linear_models(job.shared_out)
    alerts = job.inputs.alerts()
    table = job.out.table("scores", partition_by=["page_date"])

    def process_batch(requests: DataFrame) -> None:
        records = pages.page_records(pages.successful_pages(requests))
        scores = score_pages(records.filter(pages.is_collected(alerts)), models)
        table.append_new(scores, ["fetch_id"], within=requests)

    job.run(process_batch)
    return table.read()


def stream_fetch_health(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None
) -> DataFrame:
    """Count requests, failures and empty pages per hour while pages are collected.

    Requests are deduplicated and partitioned by day. Each batch recomputes only the affected hours.
    """
    job = StreamJob("fetch_health", "scanner_pages", spark, data, out_dir, landing)
    requests_table = job.out.table("requests", partition_by=["fetch_day"])
    health_table = job.out.table(
        "hours", partition_by=["fetch_day"], order=["window_start"]
    )

    def process_batch(requests: DataFrame) -> None:
        outcomes = materialise(fetching.request_outcomes(requests))
        requests_table.append_new(outcomes, ["fetch_id"])
        affected_hours = outcomes.select("fetch_day", "window_start").distinct()
        health_table.replace_groups(
            fetching.hourly_health(requests_table.read_groups(affected_hours)),
            affected_hours,
        )

    job.run(process_batch)
    return health_table.read().drop("fetch_day")


def stream_collection_runs(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None
) -> DataFrame:
    """Sessionise each ticker's incoming requests into collection runs and detect interrupted runs.

    Requests are deduplicated and partitioned by day. Each batch recomputes only the affected
    ticker-days, so a late request can merge two runs. Stored runs are split at midnight and merged
    across days in the result.
    """
    job = StreamJob("collection_runs", "scanner_pages", spark, data, out_dir, landing)
    requests_table = job.out.table("requests", partition_by=["fetch_day"])
    runs_table = job.out.table(
        "runs", partition_by=["fetch_day"], by_ticker=True, order=["started_at"]
    )

    def process_batch(requests: DataFrame) -> None:
        unique_requests = materialise(
            fetching.with_fetch_day(requests.drop("html").distinct())
        )
        requests_table.append_new(unique_requests, ["fetch_id"])
        affected_days = unique_requests.select(*fetching.TICKER_DAY_KEY).distinct()
        runs_table.replace_groups(
            fetching.sessionise_daily_requests(
                requests_table.read_groups(affected_days)
            ),
            affected_days,
        )

    job.run(process_batch)
    return fetching.merge_runs_across_days(runs_table.read())
