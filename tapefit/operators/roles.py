"""Build input and target matrices per ticker-month, and find features common across tickers."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    bool_and,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    size,
    sort_array,
)

from tapefit.functions.literals import typed_literal
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.operators.histories import (
    Slot,
    filled_count_sql,
    build_ticker_histories,
    zero_filled_series_sql,
)
from tapefit.operators.matrices import min_filled_days
from tapefit.operators.observations import TICKER_MONTH_KEY
from tapefit.session import get_total_cores, materialise
from tapefit.sources.dictionaries import FieldRoles

ROLE_FILL_THRESHOLD = 0.7
MIN_ITEMSET_SUPPORT = 0.5
SIDES = ["input", "target"]
COLUMN_KEYS = ["side", "column_name"]


def build_role_matrices(
    cells: DataFrame,
    tickers: DataFrame,
    roles: FieldRoles,
    threshold: float = ROLE_FILL_THRESHOLD,
) -> DataFrame:
    """Return one row per watchlist ticker-month that retains both input and target columns.

    The `input` and `target` matrices each have their own `dates`, the retained `column_names` in
    dictionary order, and a zero-filled series of `values` per column. On both sides, the fill
    threshold is relative to the number of input days.
    """
    min_filled = min_filled_days(size("input_days"), threshold)

    def observed_days(side: str) -> Column:
        has_row = f"array_max({side}_grid[day]) IS NOT NULL"
        return expr(f"filter(sequence(0, size(dates) - 1), day -> {has_row})")

    def retained_slots(side: str) -> Column:
        slots = f"transform({side}_names, (name, slot) -> slot)"
        return expr(
            f"filter({slots}, slot -> {filled_count_sql('slot', f'{side}_grid')} >= n_needed)"
        )

    def matrix_sql(side: str) -> str:
        series = zero_filled_series_sql("slot", f"{side}_days", f"{side}_grid")
        return f"""named_struct(
            'dates', transform({side}_days, day -> dates[day]),
            'column_names', transform({side}_kept, slot -> {side}_names[slot]),
            'values', transform({side}_kept, slot -> {series})) AS {side}"""

    grids = _build_role_grids(cells, tickers, roles)
    grids = with_columns_evaluated_once(
        grids, input_days=observed_days("input"), target_days=observed_days("target")
    )
    grids = grids.withColumn("n_needed", min_filled)
    grids = with_columns_evaluated_once(
        grids, input_kept=retained_slots("input"), target_kept=retained_slots("target")
    )
    valid_grids = grids.filter("size(input_kept) > 0 AND size(target_kept) > 0")
    return valid_grids.selectExpr(*TICKER_MONTH_KEY, *map(matrix_sql, SIDES))


def explode_matrix_sides(matrices: DataFrame) -> DataFrame:
    """Unpivot the input and target matrices to one row per ticker-month and `side`."""
    sides = matrices.unpivot(TICKER_MONTH_KEY, SIDES, "side", "matrix")
    return sides.select(*TICKER_MONTH_KEY, "side", "matrix.*")


def explode_side_cells(sides: DataFrame) -> DataFrame:
    """Explode each side's matrix to long format, with one row per column and day."""
    return sides.selectExpr(
        "*", "inline(arrays_zip(column_names, values)) AS (column_name, series)"
    ).selectExpr(
        *TICKER_MONTH_KEY,
        *COLUMN_KEYS,
        "inline(arrays_zip(dates, series)) AS (obs_date, cell_value)",
    )


def build_role_model_matrices(matrices: DataFrame) -> DataFrame:
    """Build a model matrix per retained target, using all retained inputs on their common dates."""

    def aligned_values_sql(side: str) -> str:
        return f"""transform({side}.values, series ->
            filter(series, (value, day) -> array_contains(dates, {side}.dates[day])))"""

    return (
        with_columns_evaluated_once(
            matrices, dates=array_intersect("input.dates", "target.dates")
        )
        .withColumn("x", expr(aligned_values_sql("input")))
        .selectExpr(
            *TICKER_MONTH_KEY,
            "input.column_names AS input_names",
            "dates",
            "x",
            f"inline(arrays_zip(target.column_names, {aligned_values_sql('target')})) AS (target_column, y)",
        )
    )


def select_retained_column_names(matrices: DataFrame) -> DataFrame:
    """Select the names of the retained `input` and `target` columns for each ticker-month."""
    return matrices.selectExpr(
        *TICKER_MONTH_KEY, *(f"{side}.column_names AS {side}" for side in SIDES)
    )


def find_common_columns(retained: DataFrame) -> DataFrame:
    """Find the columns retained by every ticker in a single month. Scans `retained` twice."""
    return (
        retained.unpivot([], SIDES, "side", "names")
        .select("side", explode("names").alias("column_name"))
        .groupBy(*COLUMN_KEYS)
        .agg(count("*").alias("n_tickers"))
        .filter(col("n_tickers") == retained.agg(count("*")).scalar())
    )


def find_common_columns_by_watchlist(
    retained: DataFrame, watchlists: DataFrame, roles: FieldRoles
) -> DataFrame:
    """Count tickers retaining each column per watchlist and month, and find the first missing it."""
    declared_columns = [{"side": "input", "column_name": name} for name in roles.inputs]
    declared_columns += [
        {"side": "target", "column_name": name} for name in roles.target_columns
    ]
    exploded_columns = inline(
        typed_literal(
            declared_columns, "array<struct<side: string, column_name: string>>"
        )
    )
    is_retained = expr("array_contains(IF(side = 'input', input, target), column_name)")
    return (
        retained.join(watchlists.distinct(), "ticker")
        .select("*", exploded_columns)
        .withColumn("is_kept", is_retained)
        .groupBy("list_name", "file_month", *COLUMN_KEYS)
        .agg(
            count("*").alias("n_tickers"),
            count_if("is_kept").alias("n_kept"),
            bool_and("is_kept").alias("is_common"),
            expr("min(ticker) FILTER (WHERE NOT is_kept) AS first_blocker"),
        )
        .filter("n_kept > 0")
    )


def find_frequent_input_sets(
    retained: DataFrame, min_support: float = MIN_ITEMSET_SUPPORT
) -> DataFrame:
    """Find all sets of inputs retained together in at least `min_support` of the ticker-months."""
    baskets = materialise(retained.select(col("input").alias("items")))
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_total_cores(retained.sparkSession)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("items"), "freq"
    )
    # Subsets of a frequent itemset are frequent, so maximality only depends on immediate supersets.
    non_maximal = itemsets.selectExpr(
        "explode(transform(items, item -> array_remove(items, item))) AS items",
        "true AS extended",
    ).distinct()
    return itemsets.join(non_maximal, "items", "left").select(
        array_join("items", "|").alias("input_set"),
        size("items").alias("set_size"),
        col("freq").alias("support"),
        lit(baskets.count()).cast("bigint").alias("n_baskets"),
        isnull("extended").alias("is_maximal"),
    )


def compute_input_fill_rates(
    cells: DataFrame, inputs: list[str], threshold: float = ROLE_FILL_THRESHOLD
) -> DataFrame:
    """Count filled days per ticker-month and observed input, and flag those meeting `threshold`."""
    fill_stats_sql = f"""transform(names, (name, slot) -> named_struct(
        'input_name', name,
        'n_filled', {filled_count_sql("slot")},
        'is_seen', exists(grid, day -> day[slot] IS NOT NULL)))"""
    return (
        build_ticker_histories(cells, [Slot(name) for name in inputs], TICKER_MONTH_KEY)
        .withColumn("names", typed_literal(inputs, "array<string>"))
        .selectExpr(
            *TICKER_MONTH_KEY,
            "size(dates) AS n_input_days",
            f"inline({fill_stats_sql})",
        )
        .filter("is_seen")
        .select(*TICKER_MONTH_KEY, "input_name", "n_input_days", "n_filled")
        .withColumn(
            "kept", col("n_filled") >= min_filled_days(col("n_input_days"), threshold)
        )
    )


def _build_role_grids(
    cells: DataFrame, tickers: DataFrame, roles: FieldRoles
) -> DataFrame:
    """Build `dates` and each side's column `names` and value `grid` per ticker-month.

    Rows are deduplicated by day and field, keeping the last. An input maps to one column; a target
    F maps to F (low) and F_Max (high). One quirk of the existing matrices is preserved: when the
    retained row is also the day's first target row, F holds the high value and F_Max is null.
    """
    first_row_slots = [Slot(name, "value1", last_wins=False) for name in roles.targets]
    slots = [Slot(name) for name in roles.inputs] + first_row_slots
    slots += [
        Slot(name, measure)
        for name in roles.targets
        for measure in ("value1", "value2")
    ]
    slot_index = {slot: position for position, slot in enumerate(slots)}
    sources = [
        {
            "usual": slot_index[Slot(field, measure)],
            "opening": (
                slot_index[Slot(field, "value2")] if measure == "value1" else None
            ),
        }
        for field, measure in roles.target_columns.values()
    ]
    histories = build_ticker_histories(
        cells, slots, TICKER_MONTH_KEY, tickers, with_precedences=True
    )
    n_inputs = len(roles.inputs)
    first_target_row = f"~array_max(slice(day, {n_inputs + 1}, {len(first_row_slots)}))"
    histories = with_columns_evaluated_once(
        histories,
        input_names=typed_literal(roles.inputs, "array<string>"),
        target_names=typed_literal(list(roles.target_columns), "array<string>"),
        sources=typed_literal(sources, "array<struct<usual: int, opening: int>>"),
        opening_rows=expr(f"transform(precedences, day -> {first_target_row})"),
    )
    return with_columns_evaluated_once(
        histories,
        input_grid=expr(f"transform(grid, day -> slice(day, 1, {n_inputs}))"),
        target_grid=expr(
            """transform(grid, (values, day) -> transform(sources, slot -> values[
                IF(precedences[day][slot.usual] = opening_rows[day], slot.opening, slot.usual)]))"""
        ),
    )
