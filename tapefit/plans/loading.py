"""Loading jobs: parse raw observation lines and keep the stored observations up to date."""

from pyspark.sql import DataFrame, SparkSession

from tapefit.operators.frames import split_by_row_id, materialise_distinct_keys
from tapefit.operators.observations import (
    TICKER_MONTH_KEY,
    daily_cells_with_repeats,
    is_valid_line,
    find_line_errors,
    month_changes,
    count_rows_per_month,
    newest_downloads,
    parse_lines,
    parse_valid_rows,
)
from tapefit.operators.pages import collected_records, records_as_downloads
from tapefit.plans.stages import load_valid_observations
from tapefit.session import materialise, run_concurrently
from tapefit.sources.inputs import DataSource, Inputs
from tapefit.sources.outputs import OutputFolder
from tapefit.sources.stored_table import StoredTable

DEFAULT_BATCHES = 3
HISTORY_TABLE = "merged_observations"


def load_observations(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into a table partitioned by month. Errors are quarantined, not raised.

    The load is idempotent: only lines that aren't already in the table are appended.
    """
    lines = Inputs.of(spark, data).table("observations")
    out = OutputFolder(spark, out_dir)
    table = out.table("typed_observations", partition_by=["file_month"])
    run_concurrently(
        spark,
        lambda: table.append_new(
            parse_valid_rows(lines).distinct(), ["row_id"], within=lines
        ),
        lambda: quarantine_lines(out, lines),
    )
    return table.read()


def observation_quarantine(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """List every validation error in the raw lines with its reason and original text."""
    lines = Inputs.of(spark, data).table("observations")
    return quarantine_lines(OutputFolder(spark, out_dir), lines).read()


def quarantine_lines(out: OutputFolder, lines: DataFrame) -> StoredTable:
    """Append validation errors to `observation_quarantine`, skipping those already recorded."""
    quarantine = out.table("observation_quarantine", partition_by=["file_month"])
    quarantine.append_new(
        find_line_errors(lines), ["row_id", "column_name"], within=lines
    )
    return quarantine


def daily_field_cells(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate observations to one cell per ticker, day and field, and count the repeats."""
    return daily_cells_with_repeats(load_valid_observations(Inputs.of(spark, data)))


def replace_month_downloads(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert downloads so that the latest for each ticker-month fully replaces all older ones.

    Batches may arrive out of order, contain part of a download, or be replayed.
    """
    out = OutputFolder(spark, out_dir)
    table = out.table("current_downloads", partition_by=["file_month"], by_ticker=True)
    for batch in split_by_row_id(Inputs.of(spark, data).table("observations"), batches):
        table.merge(
            parse_lines(batch),
            materialise_distinct_keys(batch, *TICKER_MONTH_KEY),
            newest_downloads,
        )
    return table.read().filter(is_valid_line())


def merge_page_observations(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Merge newly collected months into the stored downloads and report the changes to each."""
    inputs = Inputs.of(spark, data)
    out = OutputFolder(spark, out_dir)
    return month_changes(
        *merge_into_history(inputs, out, inputs.table("scanner_pages"))
    )


def merge_into_history(
    inputs: Inputs, out: OutputFolder, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge page records into the history table, `merged_observations`.

    The table is seeded with the latest downloads and reseeded only when those change. Collected
    ticker-months then replace their stored rows in a single update.

    Returns the pre-merge row counts, the updated table's rows and the merged ticker-month keys.
    """
    table = out.table(HISTORY_TABLE, partition_by=["file_month"], by_ticker=True)
    source_fingerprint = inputs.fingerprint(["observations"])

    def seed_history() -> DataFrame:
        if table.manifest().notes.get("start") != source_fingerprint:
            downloads = newest_downloads(parse_lines(inputs.table("observations")))
            table.overwrite(downloads.filter(is_valid_line()), start=source_fingerprint)
        return out.stage(
            "months_before_merge",
            source_fingerprint,
            lambda: count_rows_per_month(table.read()),
        )

    records = collected_records(requests, inputs.tickers(), inputs.alerts())
    counts_before, records = run_concurrently(
        inputs.spark, seed_history, lambda: materialise(records)
    )
    collected_keys = records.select(*TICKER_MONTH_KEY).distinct()
    table.replace_groups(
        records_as_downloads(records), collected_keys, start=source_fingerprint
    )
    return counts_before, table.read(), collected_keys
