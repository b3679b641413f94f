"""Parse, validate and deduplicate observation lines."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    min_by,
    stack,
    substring,
    when,
)

from tapefit.functions.parsing import (
    digits_to_date,
    is_not_a_number,
    to_number,
    parse_trailing_digits,
)
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.session import materialise

MEASURES = ["alert_value", "value1", "value2"]
RAW_MEASURES = ["alert_value", "filter_value1", "filter_value2"]
TICKER_MONTH_KEY = ["ticker", "file_month"]
DOWNLOAD_KEY = [*TICKER_MONTH_KEY, "saved_at"]

# If no month is given, jobs read the stored history: all months with this prefix.
HISTORY_MONTH_PREFIX = "202"


def in_months(month: str | None) -> Column:
    """Return a predicate matching one `file_month`, or the stored history if none is given."""
    file_month = col("file_month")
    return file_month == month if month else file_month.startswith(HISTORY_MONTH_PREFIX)


def is_valid_line() -> Column:
    """Check whether a parsed line has a date and a non-empty field name."""
    return expr("obs_date IS NOT NULL AND field_name != ''")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed columns. Invalid dates and values become null."""
    return _with_day(lines).select(
        "row_id",
        *DOWNLOAD_KEY,
        "obs_date",
        col("alert_filter_name").alias("field_name"),
        *(
            to_number(col(raw_name)).alias(name)
            for raw_name, name in zip(RAW_MEASURES, MEASURES)
        ),
    )


def parse_valid_rows(lines: DataFrame) -> DataFrame:
    """Parse raw lines and keep the valid ones.

    Duplicates are retained to avoid a shuffle. Most jobs select one row per day and field, so
    duplicates don't affect their results; jobs that count rows add `distinct()`.
    """
    return parse_lines(lines).filter(is_valid_line())


def find_line_errors(lines: DataFrame) -> DataFrame:
    """Return one row per line and invalid column, with the error reason and the raw text."""
    ticker_date = col("ticker_date")
    field_name = col("alert_filter_name")
    invalid_date = col("obs_date").isNull()
    missing_name = field_name.isNull() | (field_name == "")
    ticker_mismatch = ticker_date != concat(
        "ticker", lit("_"), substring(ticker_date, -8, 8)
    )
    reasons = {
        "ticker_date": when(invalid_date, "bad_date").when(
            ticker_mismatch, "ticker_mismatch"
        ),
        "alert_filter_name": when(missing_name, "no_name"),
        **{
            name: when(is_not_a_number(col(name)), "not_a_number")
            for name in RAW_MEASURES
        },
    }
    stack_args = [
        arg
        for name, reason in reasons.items()
        for arg in (lit(name), reason, col(name))
    ]
    return (
        _with_day(lines)
        .filter(coalesce(*reasons.values()).isNotNull())
        .select(
            "row_id",
            *TICKER_MONTH_KEY,
            (invalid_date | missing_name).alias("row_dropped"),
            stack(lit(len(reasons)), *stack_args).alias(
                "column_name", "reason", "raw_text"
            ),
        )
        .dropna(subset="reason")
        .select(
            "row_id",
            "column_name",
            *TICKER_MONTH_KEY,
            "reason",
            "raw_text",
            "row_dropped",
        )
        .distinct()
    )


def newest_downloads(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each ticker-month's latest download by `saved_at`.

    Invalid lines are included, so the latest download supersedes older ones even if it has no
    valid lines. An aggregate and a join are used because Spark can split both for a skewed ticker,
    which it can't do for a window. The latest keys are materialised first: if they are small enough
    to broadcast, older downloads are pruned at the scan. One shuffle on the download key serves the
    join and the deduplication, and co-locates each download's lines for downstream steps.
    """
    latest_keys = materialise(
        parsed.groupBy(*TICKER_MONTH_KEY).agg(F.max("saved_at").alias("saved_at"))
    )
    distinct_lines = parsed.repartition(*DOWNLOAD_KEY).distinct()
    return distinct_lines.join(latest_keys, DOWNLOAD_KEY, "left_semi").select(
        *parsed.columns
    )


def count_rows_per_month(rows: DataFrame) -> DataFrame:
    """Count the rows in each ticker-month."""
    return rows.groupBy(*TICKER_MONTH_KEY).agg(count("*").alias("n_rows"))


def month_changes(
    counts_before: DataFrame, table_after: DataFrame, merged_months: DataFrame
) -> DataFrame:
    """Report the outcome and counts for each ticker-month after upserting `merged_months`."""
    stats_before = counts_before.withColumnRenamed("n_rows", "rows_before")
    stats_after = table_after.groupBy(*TICKER_MONTH_KEY).agg(
        count("*").alias("rows_after"),
        count_distinct("obs_date").cast("int").alias("n_days"),
        F.max("obs_date").alias("last_date"),
        sum(map(count, MEASURES)).alias("n_values"),
    )
    outcome_sql = """CASE WHEN merged IS NULL THEN 'kept' WHEN rows_before IS NULL THEN 'inserted'
                      ELSE 'replaced' END AS outcome"""
    return (
        stats_after.join(stats_before, TICKER_MONTH_KEY, "left")
        .join(merged_months.withColumn("merged", lit(True)), TICKER_MONTH_KEY, "left")
        .selectExpr(
            *TICKER_MONTH_KEY,
            outcome_sql,
            "zeroifnull(rows_before) AS rows_before",
            "rows_after",
            "n_days",
            "last_date",
            "n_values",
        )
    )


def as_cells(rows: DataFrame) -> DataFrame:
    """Convert each parsed row to a single-row cell for merging or pivoting."""
    return rows.withColumns(
        {"first_row_id": col("row_id"), "last_row_id": col("row_id")}
    )


def merge_cells(cells: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Merge cells per day and field, keeping the last alert value and the first filter values.

    Nulls in the selected row are preserved. The merge is associative and idempotent, so it works
    for both map-side aggregation and streaming.
    """
    return cells.groupBy(*keys, "obs_date", "field_name").agg(
        *_cell_merge_aggregations()
    )


def daily_cells(rows: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Aggregate parsed rows into one cell per day and field."""
    return merge_cells(as_cells(rows), keys)


def daily_cells_with_repeats(rows: DataFrame) -> DataFrame:
    """Return the daily cells with their counts of source rows and distinct value combinations.

    One shuffle on the cell key serves all three aggregation levels (line, variant, cell). Most
    cells have a single line, so a shuffle per level would move nearly all rows three times. A
    frequently re-downloaded ticker is still distributed by day and field, which limits skew.
    """
    cell_key = ["ticker", "obs_date", "field_name"]
    variants = (
        rows.select("row_id", *cell_key, *MEASURES)
        .repartition(*cell_key)
        .distinct()
        .groupBy(*cell_key, *MEASURES)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            count("*").alias("n_rows"),
        )
    )
    return (
        variants.groupBy(*cell_key)
        .agg(
            *_cell_merge_aggregations(),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_variants"),
        )
        .drop("first_row_id", "last_row_id")
    )


@functools.cache
def _day_columns() -> tuple[Column, Column]:
    return parse_trailing_digits(col("ticker_date")), digits_to_date(col("digits"))


def _with_day(lines: DataFrame) -> DataFrame:
    """Add `obs_date`, evaluated once so that filtering on it doesn't repeat the parsing."""
    digits, obs_date = _day_columns()
    return with_columns_evaluated_once(
        lines.withColumn("digits", digits), obs_date=obs_date
    )


def _cell_merge_aggregations() -> list[Column]:
    return [
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
        max_by("alert_value", "last_row_id").alias("alert_value"),
        min_by("value1", "first_row_id").alias("value1"),
        min_by("value2", "first_row_id").alias("value2"),
    ]
