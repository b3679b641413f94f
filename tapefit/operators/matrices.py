"""Build a matrix per ticker and catalog target: apply the fill threshold, align dates, zero-fill.

Each model keeps different inputs, so no single wide schema fits them all. A matrix is one row:
`input_names`, `dates` (ascending), `x` (one daily series per input) and `y` (the target series).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    floor,
    greatest,
    inline,
    lit,
    size,
)

from tapefit.functions.literals import typed_literal
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.operators.histories import (
    Slot,
    filled_count_sql,
    build_ticker_histories,
    zero_filled_series_sql,
)
from tapefit.sources.dictionaries import Target

FILL_THRESHOLD = 0.5
MODEL_KEY = ["ticker", "target_name"]


def min_filled_days(n_input_days: Column, threshold: float | Column) -> Column:
    """Return the filled days required to keep a column. Uses doubles, so 0.7 of 90 days is 62."""
    if not isinstance(threshold, Column) and not 0 < threshold < 1:
        raise ValueError(
            f"the fill threshold must lie strictly between 0 and 1, not {threshold}"
        )
    return greatest(lit(1), floor(n_input_days * threshold)).cast("int")


def explode_targets(targets: Sequence[Target]) -> Column:
    """Explode the catalog targets into rows of `target_no`, `target_name` and `target_field`."""
    target_records = [
        {
            "target_no": target_no,
            "target_name": target.name,
            "target_field": target.field,
        }
        for target_no, target in enumerate(targets, start=1)
    ]
    data_type = (
        "array<struct<target_no: int, target_name: string, target_field: string>>"
    )
    return inline(typed_literal(target_records, data_type))


def catalog_position(targets: Sequence[Target]) -> Column:
    """Return the 1-based position of a row's `target_name` in the catalog."""
    target_names = typed_literal([target.name for target in targets], "array<string>")
    return array_position(target_names, col("target_name"))


def candidate_models(
    cells: DataFrame,
    tickers: DataFrame,
    targets: Sequence[Target],
    threshold: float = FILL_THRESHOLD,
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Return one row per watchlist ticker history and target, with fill and alignment results.

    Inputs use the alert value from their last row of the day; targets use their first row's value.
    `input_days`, `target_days` and `aligned_days` are indices into `dates`. `inputs` describes the
    declared inputs, and `kept` those filled on at least `n_needed` days. The catalog is applied
    after the shuffles, so an input shared by many targets is not shuffled once per target.
    """
    n_needed = min_filled_days(size("input_days"), threshold)
    slots, target_specs = _build_target_slots(targets)
    histories = build_ticker_histories(cells, slots, keys, tickers)
    all_slots_sql = f"sequence(0, {max(len(slots) - 1, 0)})"
    fill_counts = expr(
        f"transform({all_slots_sql}, slot -> {filled_count_sql('slot')})"
    )
    models = with_columns_evaluated_once(histories, fill_counts=fill_counts).select(
        "*", inline(target_specs)
    )

    all_days_sql = "sequence(0, size(dates) - 1)"
    models = with_columns_evaluated_once(
        models,
        input_days=expr(
            f"filter({all_days_sql}, day -> exists(input_slots, slot -> grid[day][slot] IS NOT NULL))"
        ),
        target_days=expr(
            f"filter({all_days_sql}, day -> grid[day][target_slot] IS NOT NULL)"
        ),
        target_filled=expr("coalesce(fill_counts[target_slot], 0)"),
        inputs=expr(
            """zip_with(declared_names, input_slots, (name, slot) ->
                named_struct('name', name, 'slot', slot, 'n_filled', fill_counts[slot]))"""
        ),
    )
    return models.withColumn("n_needed", n_needed).selectExpr(
        "*",
        "array_intersect(input_days, target_days) AS aligned_days",
        "filter(inputs, input -> input.n_filled >= n_needed) AS kept",
        "target_filled >= n_needed AS target_kept",
    )


def build_matrices(
    candidates: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Extract each candidate's kept columns and aligned days from its grid, zero-filling gaps.

    Invalid candidates are retained with null `x` and `y` and the reason in `obstacle`.
    """
    validated = with_columns_evaluated_once(
        candidates,
        obstacle=expr("""CASE WHEN size(input_days) = 0 THEN 'no_input_rows'
                    WHEN size(target_days) = 0 THEN 'no_target_rows'
                    WHEN NOT target_kept THEN 'target_dropped'
                    WHEN size(kept) = 0 THEN 'inputs_dropped'
                    WHEN size(aligned_days) = 0 THEN 'no_common_days' END"""),
    )
    x_sql = f"transform(kept.slot, slot -> {zero_filled_series_sql('slot', 'aligned_days')})"
    y_sql = zero_filled_series_sql("target_slot", "aligned_days")
    return validated.selectExpr(
        *keys,
        "target_name",
        "target_field",
        "obstacle",
        "kept.name AS input_names",
        "transform(aligned_days, day -> dates[day]) AS dates",
        f"IF(obstacle IS NULL, {x_sql}, NULL) AS x",
        f"IF(obstacle IS NULL, {y_sql}, NULL) AS y",
    )


def filter_valid_matrices(matrices: DataFrame) -> DataFrame:
    """Keep the matrices whose `obstacle` is null, and drop that column."""
    return matrices.filter("obstacle IS NULL").drop("obstacle")


def matrix_cells(matrices: DataFrame) -> DataFrame:
    """Convert matrices to long format: one row per model, day and input."""
    explode_inputs_sql = "inline(arrays_zip(input_names, x)) AS (input_name, series)"
    explode_days_sql = "inline(arrays_zip(dates, series, y)) AS (obs_date, x, y)"
    return (
        matrices.selectExpr("*", explode_inputs_sql)
        .selectExpr(*MODEL_KEY, "input_name", explode_days_sql)
        .select(*MODEL_KEY, "obs_date", "input_name", "x", "y")
    )


def matrix_days(matrices: DataFrame) -> DataFrame:
    """Convert to wide format: one row per model and day, with an input array in catalog order."""
    days_sql = """transform(dates, (obs_date, day) -> named_struct(
        'obs_date', obs_date, 'input_values', transform(x, series -> series[day]), 'y', y[day]))"""
    return matrices.selectExpr(
        *MODEL_KEY, "input_names", "target_field", f"inline({days_sql})"
    ).select(*MODEL_KEY, "obs_date", "input_names", "input_values", "target_field", "y")


def _build_target_slots(targets: Sequence[Target]) -> tuple[list[Slot], Column]:
    """Return the slots the targets need and an array literal of targets that indexes into them."""
    slot_indices: dict[Slot, int] = {}

    def register_slot(slot: Slot) -> int:
        return slot_indices.setdefault(slot, len(slot_indices))

    def register_target_slot(target: Target) -> int | None:
        # If a target is one of its own inputs, its rows count as input rows, leaving no target rows.
        if target.field in target.inputs:
            return None
        return register_slot(Slot(target.field, target.measure, last_wins=False))

    target_specs = [
        {
            "target_name": target.name,
            "target_field": target.field,
            "measure": target.measure,
            "target_slot": register_target_slot(target),
            "declared_names": target.inputs,
            "input_slots": [register_slot(Slot(name)) for name in target.inputs],
        }
        for target in targets
    ]
    data_type = """array<struct<target_name: string, target_field: string, measure: string,
        target_slot: int, declared_names: array<string>, input_slots: array<int>>>"""
    return list(slot_indices), typed_literal(target_specs, data_type)
