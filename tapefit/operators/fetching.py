"""Plan the requests for a collection run and summarise their outcomes."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tapefit.functions.names import ticker_day_key
from tapefit.operators.pages import (
    PAGE_DAY_KEY,
    has_records,
    request_sort_key,
    is_successful_request,
)

PAGE_URL = "https://scanner.example/day?symbol=%s&start_date=%d"
# UTC hour of the timestamp that identifies a day's page in the request URL.
PAGE_HOUR = 3
# Session gap: a longer interval between a ticker's requests ends its collection run.
RUN_GAP_SECONDS = 60
DAY_SECONDS = 86_400
TICKER_DAY_KEY = ["ticker", "fetch_day"]


def today() -> datetime.date:
    """Return the current UTC date."""
    return datetime.datetime.now(datetime.UTC).date()


def month_to_date_requests(
    tickers: DataFrame, run_day: datetime.date, url_format: str = PAGE_URL
) -> DataFrame:
    """Build one request per ticker and calendar day from the 1st of the month through `run_day`."""
    days = sequence(lit(run_day.replace(day=1)), lit(run_day))
    epoch_seconds = (unix_date("page_date").cast("bigint") * 24 + PAGE_HOUR) * 3600
    return (
        tickers.filter("ticker != ''")
        .select("ticker", explode(days).alias("page_date"))
        .select(
            *PAGE_DAY_KEY,
            ticker_day_key(col("ticker"), col("page_date")).alias("ticker_date"),
            epoch_seconds.alias("epoch_seconds"),
            format_string(url_format, "ticker", epoch_seconds).alias("url"),
        )
    )


def pending_requests(manifest: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the manifest entries not yet fetched successfully, with their latest attempt."""
    attempts = (
        requests.drop("html")
        .distinct()
        .groupBy(*PAGE_DAY_KEY)
        .agg(
            bool_or(is_successful_request()).alias("fetched"),
            count("*").alias("n_attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            max_by("http_status", request_sort_key()).alias("last_status"),
        )
    )
    return (
        manifest.join(attempts, PAGE_DAY_KEY, "left")
        .filter("fetched IS NOT TRUE")
        .select(
            *PAGE_DAY_KEY,
            when(isnull("fetched"), "never_requested")
            .otherwise("failed")
            .alias("reason"),
            zeroifnull("n_attempts").alias("n_attempts"),
            "last_fetched_at",
            "last_status",
        )
    )


def with_fetch_day(requests: DataFrame) -> DataFrame:
    """Add `fetch_day`, the UTC day on which a request was made."""
    epoch_day = floor(unix_seconds("fetched_at") / DAY_SECONDS).cast("int")
    return requests.withColumn("fetch_day", date_from_unix_date(epoch_day))


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, adding their UTC hour and a flag for fetched pages with no records."""
    hour = timestamp_seconds(floor(unix_seconds("fetched_at") / 3600) * 3600)
    is_empty = (is_successful_request() & ~has_records()).alias("is_empty")
    columns = [
        "fetch_id",
        "fetch_day",
        hour.alias("window_start"),
        "http_status",
        is_empty,
    ]
    return with_fetch_day(requests).select(*columns).distinct()


def hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count requests per hour by outcome."""
    return outcomes.groupBy("fetch_day", "window_start").agg(
        count("*").alias("n_requests"),
        count_if(is_successful_request()).alias("n_ok"),
        count_if(isnull("http_status")).alias("n_no_answer"),
        count_if(isnotnull("http_status") & ~is_successful_request()).alias("n_errors"),
        count_if("is_empty").alias("n_empty"),
    )


def sessionise_daily_requests(requests: DataFrame) -> DataFrame:
    """Sessionise distinct requests into runs per ticker and `fetch_day`.

    Requests in the same `RUN_GAP_SECONDS` time bucket always share a run, so they are aggregated
    first. Even a hot ticker then contributes at most one span per bucket to the window step.
    """
    time_bucket = floor(unix_seconds("fetched_at") / RUN_GAP_SECONDS)
    spans = requests.groupBy(*TICKER_DAY_KEY, time_bucket).agg(
        F.min("fetched_at").alias("started_at"),
        F.max(
            struct("fetched_at", "fetch_id", (~is_successful_request()).alias("failed"))
        ).alias("last"),
        count("*").alias("n_requests"),
        count_if(~is_successful_request()).alias("n_failed"),
    )
    return _merge_spans(spans, TICKER_DAY_KEY)


def merge_runs_across_days(daily_runs: DataFrame) -> DataFrame:
    """Merge daily runs across midnight. Only the few runs near midnight are shuffled."""
    start, end = (
        pmod(unix_seconds(timestamp_column), lit(DAY_SECONDS))
        for timestamp_column in ("started_at", "last.fetched_at")
    )
    is_near_midnight = (start <= RUN_GAP_SECONDS) | (
        end >= DAY_SECONDS - RUN_GAP_SECONDS
    )
    runs = daily_runs.drop("fetch_day")
    merged = _merge_spans(runs.filter(is_near_midnight), ["ticker"]).unionByName(
        runs.filter(~is_near_midnight)
    )
    return merged.selectExpr(
        "ticker",
        "started_at",
        "last.fetched_at AS ended_at",
        "n_requests",
        "n_failed",
        "last.failed AS broke_off",
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's spans that overlap or lie within the run gap, keeping the span schema."""
    start_window = Window.partitionBy(*keys).orderBy("started_at")
    preceding_window = start_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = unix_micros("started_at") - unix_micros(
        F.max("last.fetched_at").over(preceding_window)
    )
    return (
        spans.withColumn("opens_run", gap_micros > RUN_GAP_SECONDS * 1_000_000)
        .withColumn("run_no", count_if("opens_run").over(start_window))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last").alias("last"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_failed").alias("n_failed"),
        )
        .drop("run_no")
    )
