"""Model maintenance jobs: incrementally refit and backfill stored models."""

import datetime
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapefit.functions.literals import create_local_dataframe
from tapefit.functions.scores import WEIGHT_TOLERANCE
from tapefit.operators.fetching import today
from tapefit.operators.frames import filter_by_tickers
from tapefit.operators.matrices import MODEL_KEY
from tapefit.operators.observations import TICKER_MONTH_KEY, as_cells
from tapefit.operators.regression import explode_coefficients
from tapefit.plans.stages import (
    ModelPreparation,
    fit_models_from_cells,
    load_valid_observations,
)
from tapefit.session import materialise, run_concurrently
from tapefit.sources.inputs import DataSource, Inputs, checksum, digest
from tapefit.sources.outputs import OutputFolder

DEFAULT_MONTHS_PER_STEP = 12
COEFFICIENT_KEYS = [*MODEL_KEY, "input_name"]


def refit_changed_tickers(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    since: datetime.date | None = None,
) -> DataFrame:
    """Refit and upsert models for tickers with rows saved on or after `since` (UTC, default: today).

    Their stored models are fully replaced, so inputs and models may be added or removed. If no
    results are stored yet, the table is first seeded with models fitted on the earlier rows.
    """
    preparation = ModelPreparation(spark, data)
    since = since or today()
    table = OutputFolder(spark, out_dir).table("refitted_results", by_ticker=True)
    is_new = col("saved_at") >= datetime.datetime.combine(
        since, datetime.time(), datetime.UTC
    )
    metric_columns = ["n_train", "coefficient", "r2_value"]

    def fit_models(
        rows: DataFrame, tickers: DataFrame, update_date: datetime.date | None
    ) -> DataFrame:
        fits = explode_coefficients(
            fit_models_from_cells(as_cells(rows), tickers, preparation.targets)
        )
        return fits.select(
            *COEFFICIENT_KEYS,
            *metric_columns,
            lit(update_date).cast("date").alias("update"),
        )

    def seed_results() -> None:
        if not table.manifest().version:
            table.overwrite(
                fit_models(
                    preparation.rows().filter(~is_new), preparation.tickers, None
                )
            )

    def find_changed_tickers() -> DataFrame:
        new_rows = load_valid_observations(preparation.inputs).filter(is_new)
        return materialise(
            filter_by_tickers(new_rows.select("ticker").distinct(), preparation.tickers)
        )

    _, changed_tickers = run_concurrently(spark, seed_results, find_changed_tickers)
    table.replace_groups(
        fit_models(preparation.rows(), changed_tickers, since), changed_tickers
    )
    is_refitted = col("update").eqNullSafe(since).alias("refitted")
    return table.read().select(*COEFFICIENT_KEYS, is_refitted, *metric_columns)


def monthly_model_backfill(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str | None = None,
    months_per_step: int = DEFAULT_MONTHS_PER_STEP,
) -> DataFrame:
    """Backfill the models of every stored month, using only that month's rows.

    Each batch fits several months in one pass and checkpoints them together with their results.
    A restart skips completed months unless their lines, the watchlist or the catalog have changed.
    Passing `month` forces a refit of that month and leaves the others unchanged.
    """
    inputs = Inputs.of(spark, data)
    rows = load_valid_observations(inputs).filter(inputs.may_be_watched())
    tickers = inputs.tickers()
    targets = inputs.targets()
    out = OutputFolder(spark, out_dir)
    table = out.table(
        "monthly_results",
        partition_by=["file_month"],
        by_ticker=True,
        order=["target_name"],
    )
    finished_months = table.manifest().notes.get("finished_months", {})
    fingerprints = _compute_month_fingerprints(inputs, month)
    pending_months = (
        [month]
        if month
        else sorted(m for m, _ in fingerprints.items() - finished_months.items())
    )

    batches = list(itertools.batched(pending_months, months_per_step))
    if not batches and not finished_months:
        # Run one empty batch so that the table is created even when there are no observations.
        batches = [()]
    for batch in batches:
        cells = as_cells(rows.filter(col("file_month").isin(list(batch))))
        fits = fit_models_from_cells(cells, tickers, targets, TICKER_MONTH_KEY)
        metric_columns = ["n_train", "n_test", "coefficient", "r2_value"]
        finished_months |= {m: fingerprints.get(m) for m in batch}
        table.replace_groups(
            explode_coefficients(fits, WEIGHT_TOLERANCE).select(
                *TICKER_MONTH_KEY, "target_name", "input_name", *metric_columns
            ),
            create_local_dataframe(spark, [(m,) for m in batch], "file_month string"),
            finished_months=finished_months,
        )
    return table.read()


def _compute_month_fingerprints(inputs: Inputs, month: str | None) -> dict[str, str]:
    """Fingerprint the inputs of `month`, or of each stored month, without parsing observations."""
    typed_table = inputs.typed()
    tickers = inputs.tickers()
    lines = typed_table.read() if typed_table else inputs.table("observations")
    lines = lines.filter(col("file_month") == month) if month else lines
    shared_dependencies = (
        tickers.agg(checksum(tickers)).collect()[0][0],
        inputs.targets(),
    )
    month_checksums = lines.groupBy("file_month").agg(checksum(lines)).collect()
    return {
        m: digest(month_checksum, shared_dependencies)
        for m, month_checksum in month_checksums
    }
