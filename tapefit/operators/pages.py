"""Parse stored scanner pages into alert and filter records."""

import datetime
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    last_day,
    lit,
    max_by,
    posexplode,
    rank,
    replace,
    size,
    struct,
    transform,
    when,
)

from tapefit.functions.markup import cell_text, contains_link, extract_table_rows
from tapefit.functions.names import month_key
from tapefit.functions.parsing import is_not_a_number, to_number
from tapefit.operators.frames import with_columns_evaluated_once, filter_by_tickers
from tapefit.operators.observations import DOWNLOAD_KEY, MEASURES, TICKER_MONTH_KEY

HTTP_OK = 200
# Table rows with this many cells are alerts; longer rows are filters and shorter ones are layout.
ALERT_CELLS = 4
PAGE_DAY_KEY = ["ticker", "page_date"]
# Collected rows get the highest row IDs in the history, so they sort after all downloaded rows.
FIRST_COLLECTED_ID = (1 << 63) - (1 << 32)


def is_successful_request() -> Column:
    """Check whether a request returned HTTP 200. Never null."""
    return col("http_status").eqNullSafe(HTTP_OK)


def in_page_month(month: str | None) -> Column:
    """Match pages in a yyyyMM month (all pages if unset), using a date range to allow pushdown."""
    if not month:
        return lit(True)
    first_day = lit(datetime.datetime.strptime(month, "%Y%m").date())
    return col("page_date").between(first_day, last_day(first_day))


def request_sort_key() -> Column:
    """Return a sort key that orders requests by fetch time, then by fetch ID."""
    return struct("fetched_at", "fetch_id")


def has_records() -> Column:
    """Check whether a page contains at least one record. Never null."""
    return col("html").isNotNull() & (
        size(extract_table_rows(col("html"), ALERT_CELLS)) > 0
    )


def is_collected(allowed_alerts: list[str]) -> Column:
    """Check whether a record is a filter or an alert on the allow-list."""
    return (col("kind") == "filter") | col("field_name").isin(allowed_alerts)


def successful_pages(requests: DataFrame) -> DataFrame:
    """Return the successfully fetched pages, deduplicated by `fetch_id`."""
    pages = requests.filter(is_successful_request()).select(
        "fetch_id", *PAGE_DAY_KEY, "html"
    )
    return pages.dropDuplicates(["fetch_id"])


def get_latest_pages(requests: DataFrame) -> DataFrame:
    """Return the latest page per ticker and day. Older pages are dropped before the shuffle."""
    payload_columns = requests.drop(*PAGE_DAY_KEY, "http_status").columns
    latest_page = max_by(struct(*payload_columns), request_sort_key())
    return (
        requests.filter(is_successful_request())
        .groupBy(*PAGE_DAY_KEY)
        .agg(latest_page.alias("page"))
        .select(*PAGE_DAY_KEY, "page.*")
    )


def failed_days(requests: DataFrame) -> DataFrame:
    """Return the ticker-days for which every request failed. Does not read page bodies."""
    return (
        requests.groupBy(*PAGE_DAY_KEY)
        .agg(bool_or(is_successful_request()).alias("fetched"))
        .filter("NOT fetched")
        .select("ticker", month_key(col("page_date")).alias("file_month"), "page_date")
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Parse each page into one row per record, passing through all columns except `html`.

    Alert rows have the layout (value, -, name, -) and filter rows (name, -, low, high, ...), where
    a link may replace `high`. Values are parsed as numbers; non-numeric text goes to `bad_<value>`.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    table_rows = pages.select(
        *passthrough_columns,
        posexplode(extract_table_rows(col("html"), ALERT_CELLS)).alias(
            "position", "cells"
        ),
    )
    return with_columns_evaluated_once(table_rows, **_extract_cell_columns()).select(
        *passthrough_columns, *_build_record_columns()
    )


def find_invalid_values(records: DataFrame) -> DataFrame:
    """Return one row per record value that is neither blank nor numeric."""
    id_columns = ["fetch_id", "record_no", *PAGE_DAY_KEY, "field_name"]
    value_columns = [col(f"bad_{name}").alias(name) for name in MEASURES]
    return records.unpivot(id_columns, value_columns, "column_name", "raw_text").dropna(
        subset="raw_text"
    )


def collected_records(
    requests: DataFrame, tickers: DataFrame, allowed_alerts: list[str]
) -> DataFrame:
    """Return the filter and allowed alert records from the watchlist tickers' latest pages.

    Ticker-months with a failed day are excluded, so that an incomplete download never
    replaces a complete one.
    """
    pages = filter_by_tickers(get_latest_pages(requests), tickers)
    pages = pages.withColumn("file_month", month_key(col("page_date")))
    complete_month_pages = pages.join(
        failed_days(requests), TICKER_MONTH_KEY, "left_anti"
    )
    return page_records(complete_month_pages).filter(is_collected(allowed_alerts))


def records_as_rows(records: DataFrame) -> DataFrame:
    """Rename record columns to match parsed rows. Position on the page orders rows within a day."""
    return records.withColumnsRenamed({"page_date": "obs_date", "record_no": "row_id"})


def records_as_downloads(records: DataFrame) -> DataFrame:
    """Convert collected months to downloads timestamped by their last fetch. Reads `records` twice."""
    latest_fetch_times = records.groupBy(*TICKER_MONTH_KEY).agg(
        F.max("fetched_at").alias("saved_at")
    )
    rows = records_as_rows(records).join(latest_fetch_times, TICKER_MONTH_KEY)
    row_id = (col("row_id") + FIRST_COLLECTED_ID).alias("row_id")
    return rows.select(row_id, *DOWNLOAD_KEY, "obs_date", "field_name", *MEASURES)


def with_page_markers(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a marker row (`record_no` 0) per page, so that pages without records are still tracked."""
    page_columns = [*PAGE_DAY_KEY, "fetched_at", "fetch_id"]
    markers = pages.select(*page_columns, lit(0).alias("record_no"))
    record_rows = records.select(*page_columns, "record_no", "field_name", *MEASURES)
    return record_rows.unionByName(markers, allowMissingColumns=True)


def newest_page_records(marked: DataFrame) -> DataFrame:
    """Keep the distinct rows of the latest page per ticker and day, across stored and new pages."""
    page_rank = rank().over(
        Window.partitionBy(*PAGE_DAY_KEY).orderBy(request_sort_key().desc())
    )
    latest_records = marked.withColumn("page_rank", page_rank).filter("page_rank = 1")
    return latest_records.drop("page_rank").distinct()


@functools.cache
def _extract_cell_columns() -> dict[str, Column]:
    """Derive the alert flag and the text of cells 1, 3 and 4 from a table row's `cells`."""
    cells = col("cells")
    high_cell = when((size(cells) > ALERT_CELLS) & ~contains_link(cells[3]), cells[3])
    return {
        "is_alert": size(cells) == ALERT_CELLS,
        "shown": transform(array(cells[0], cells[2], high_cell), cell_text),
    }


@functools.cache
def _build_record_columns() -> list[Column]:
    is_alert = col("is_alert")
    first_cell, third_cell, fourth_cell = (col("shown")[index] for index in range(3))
    columns = [
        (col("position") + 1).alias("record_no"),
        when(is_alert, "alert").otherwise("filter").alias("kind"),
        when(is_alert, third_cell).otherwise(first_cell).alias("field_name"),
    ]
    for name, raw_text in zip(
        MEASURES, [when(is_alert, first_cell), when(~is_alert, third_cell), fourth_cell]
    ):
        cleaned_text = replace(raw_text, lit(","), lit(""))
        columns.append(to_number(cleaned_text).alias(name))
        columns.append(
            when(is_not_a_number(cleaned_text), raw_text).alias(f"bad_{name}")
        )
    return columns
