"""Data quality reports on what matrix preparation kept or dropped, and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from tapefit.functions.names import (
    INPUT_MATRIX_SUFFIX,
    PREDICTIONS_SUFFIX,
    TARGET_MATRIX_SUFFIX,
    model_file_name,
)
from tapefit.operators.matrices import MODEL_KEY, min_filled_days, explode_targets
from tapefit.operators.scaling import held_out
from tapefit.sources.dictionaries import Target

SWEPT_PERCENTS = range(10, 100, 10)


def fill_profile(candidates: DataFrame) -> DataFrame:
    """Report the fill threshold result for each declared column of every model with input rows."""
    column_stats_sql = """array_append(
        transform(inputs, input ->
            named_struct('side', 'input', 'column_name', input.name, 'n_filled', input.n_filled)),
        named_struct('side', 'target', 'column_name', target_field, 'n_filled', target_filled))"""
    return (
        candidates.filter("size(input_days) > 0")
        .selectExpr(
            *MODEL_KEY,
            "size(input_days) AS n_input_days",
            "n_needed",
            f"inline({column_stats_sql})",
        )
        .selectExpr(
            *MODEL_KEY,
            "side",
            "column_name",
            "n_input_days",
            "n_filled",
            "n_needed",
            """CASE WHEN n_filled = 0 THEN 'empty' WHEN n_filled < n_needed THEN 'sparse'
                    ELSE 'kept' END AS verdict""",
        )
    )


def shape_profile(candidates: DataFrame) -> DataFrame:
    """Count each model's days and columns before and after filtering, and its zero-filled cells."""
    zero_filled_count_sql = """aggregate(kept.slot, 0L, (total, slot) ->
        total + size(filter(aligned_days, day -> nanvl(grid[day][slot], NULL) IS NULL)))"""
    return candidates.filter("size(input_days) + size(target_days) > 0").selectExpr(
        *MODEL_KEY,
        "size(input_days) AS input_days",
        "size(target_days) AS target_days",
        "size(aligned_days) AS aligned_days",
        "size(inputs) AS inputs_declared",
        "size(kept) AS inputs_kept",
        "target_kept",
        f"{zero_filled_count_sql} AS zero_filled",
    )


def unaligned_days(candidates: DataFrame) -> DataFrame:
    """Return the days on which a model has input rows or target rows, but not both."""
    unaligned_days_sql = """stack(2,
        'target', array_except(input_days, target_days),
        'input', array_except(target_days, input_days)) AS (missing_side, days)"""
    return candidates.selectExpr(*MODEL_KEY, "dates", unaligned_days_sql).selectExpr(
        *MODEL_KEY,
        "explode(transform(days, day -> dates[day])) AS obs_date",
        "missing_side",
    )


def sweep_fill_thresholds(
    candidates: DataFrame, percents: Sequence[int] = SWEPT_PERCENTS
) -> DataFrame:
    """Count the kept inputs, kept targets and usable models per target and fill threshold."""
    with_thresholds = candidates.filter("size(input_days) > 0").select(
        "*", explode(lit(list(percents))).alias("threshold_percent")
    )
    n_needed = min_filled_days(size("input_days"), col("threshold_percent") / 100.0)
    inputs_kept = size(
        F.filter("inputs.n_filled", lambda n_filled: n_filled >= n_needed)
    )
    target_kept = col("target_filled") >= n_needed
    return with_thresholds.groupBy("target_name", "threshold_percent").agg(
        count("*").alias("n_models"),
        F.sum(inputs_kept).alias("inputs_kept"),
        count_if(target_kept).alias("targets_kept"),
        count_if(target_kept & (inputs_kept > 0)).alias("usable_models"),
    )


def model_statuses(
    matrices: DataFrame, tickers: DataFrame, targets: Sequence[Target]
) -> DataFrame:
    """Return a status per watchlist ticker and target. `matrices` must still include `obstacle`."""
    n_test = held_out(size("dates"))
    holdout_status = (
        when(n_test == 0, "no_test_rows").when(n_test == 1, "unscored").otherwise("ok")
    )
    statuses = matrices.select(
        *MODEL_KEY,
        size("dates").alias("n_days"),
        coalesce("obstacle", holdout_status).alias("status"),
    )
    return (
        tickers.select("ticker", explode_targets(targets))
        .select(*MODEL_KEY)
        .join(statuses, MODEL_KEY, "left")
        .fillna({"n_days": 0, "status": "no_input_rows"})
    )


def unfitted_models(statuses: DataFrame, fits: DataFrame) -> DataFrame:
    """Return the statuses of models without a fit, using `fit_failed` if no other cause applies."""
    unfitted = statuses.join(fits, MODEL_KEY, "left_anti")
    return unfitted.replace(["ok", "unscored"], "fit_failed", subset="status")


def mark_tickers_without_data(statuses: DataFrame, rows: DataFrame) -> DataFrame:
    """Set the status to `no_data` for tickers that have no parsed rows for any field."""
    observed_tickers = (
        rows.select("ticker").distinct().withColumn("observed", lit(True))
    )
    status = when(col("observed"), col("status")).otherwise("no_data")
    return (
        statuses.join(observed_tickers, "ticker", "left")
        .withColumn("status", status)
        .drop("observed")
    )


def find_file_name_collisions(matrices: DataFrame) -> DataFrame:
    """Find output file names that collide across a ticker's models once punctuation is stripped."""
    ticker = col("ticker")
    target_name = col("target_name")
    target_field = col("target_field")
    files = matrices.select(
        *MODEL_KEY,
        model_file_name(ticker, target_name, INPUT_MATRIX_SUFFIX).alias("input"),
        model_file_name(ticker, target_name, TARGET_MATRIX_SUFFIX).alias("target"),
        model_file_name(ticker, target_field, PREDICTIONS_SUFFIX).alias("predictions"),
    ).unpivot(MODEL_KEY, None, "file_kind", "file_name")
    n_sharing = count("*").over(Window.partitionBy("ticker", "file_name")).cast("int")
    return files.withColumn("n_sharing", n_sharing).filter("n_sharing > 1")
