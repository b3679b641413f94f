"""Pivot long-format observations into one day-by-field grid per ticker."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tapefit.functions.literals import create_local_dataframe
from tapefit.operators.frames import filter_by_tickers

# A pivot updates every one of its columns for every row. Pivoting blocks of this many slots keeps
# that cost, and the size of the generated code, independent of the number of fields.
BLOCK_WIDTH = 16
# Grid sentinel for a selected row with no numeric value. Spark sorts NaN above all numbers.
BLANK = "double('NaN')"

# SQL aggregation template for each history layer, applied to the slot at `place` within a block.
_LAYER_AGGREGATIONS = {
    "grid": "max_by(value, IF(place = {place}, precedence, NULL))",
    "precedences": "max(IF(place = {place}, precedence, NULL))",
}


class Slot(NamedTuple):
    """A grid column: one measure of a field, taken from its last or first row of each day."""

    field_name: str
    measure: str = "alert_value"
    last_wins: bool = True


def build_ticker_histories(
    cells: DataFrame,
    slots: Sequence[Slot],
    keys: Sequence[str] = ("ticker",),
    tickers: DataFrame | None = None,
    *,
    with_precedences: bool = False,
) -> DataFrame:
    """Build ascending `dates` and `grid[day][slot]` per `keys`, filtered to `tickers` if given.

    `cells` may have duplicates per day and field. In the grid, null means there was no row and NaN
    that the selected row was blank. Only days with a row for some slot are included. `precedences`
    is a second grid holding each selected row's id, bitwise inverted where the first row wins.

    Deduplication starts before the first shuffle, whose keys include the day. A history's size is
    therefore bounded by calendar days x slots, however often its ticker was downloaded.
    """
    layers = list(_LAYER_AGGREGATIONS) if with_precedences else ["grid"]
    n_blocks = max(1, math.ceil(len(slots) / BLOCK_WIDTH))

    def build_block_sql(layer: str) -> str:
        aggregations = (
            _LAYER_AGGREGATIONS[layer].format(place=offset)
            for offset in range(BLOCK_WIDTH)
        )
        return f"array({', '.join(aggregations)}) AS {layer}"

    def build_day_sql(layer: str) -> str:
        null_block = f"array_repeat(NULL, {BLOCK_WIDTH})"
        block_exprs = (
            f"coalesce(blocks[{block}].{layer}, {null_block})"
            for block in range(n_blocks)
        )
        return f"concat({', '.join(block_exprs)}) AS {layer}"

    blocks = (
        _map_cells_to_slots(cells, slots, keys)
        .groupBy(*keys, "obs_date", "block")
        .agg(expr(f"struct({', '.join(map(build_block_sql, layers))}) AS layers"))
    )
    day_struct = f"struct(obs_date, {', '.join(map(build_day_sql, layers))})"
    return (
        (blocks if tickers is None else filter_by_tickers(blocks, tickers))
        .repartition(*keys)
        .groupBy(*keys, "obs_date")
        .agg(expr("map_from_entries(collect_list(struct(block, layers))) AS blocks"))
        .groupBy(*keys)
        .agg(expr(f"sort_array(collect_list({day_struct})) AS days"))
        .selectExpr(
            *keys, "days.obs_date AS dates", *(f"days.{layer}" for layer in layers)
        )
    )


def filled_count_sql(slot: str, grid: str = "grid") -> str:
    """Return SQL that counts the days on which a slot has a numeric value."""
    return f"size(filter({grid}, day -> day[{slot}] < {BLANK}))"


def zero_filled_series_sql(slot: str, day_indices: str, grid: str = "grid") -> str:
    """Return SQL for a slot's series at the given day indices, replacing null and NaN with 0."""
    return (
        f"transform({day_indices}, day -> coalesce(nanvl({grid}[day][{slot}], 0D), 0D))"
    )


def _map_cells_to_slots(
    cells: DataFrame, slots: Sequence[Slot], keys: Sequence[str]
) -> DataFrame:
    """Return one row per cell and matching slot. The highest precedence per day and slot wins."""
    # Safe to broadcast: slots come from a dictionary whose size was checked when it was read.
    slot_lookup = create_local_dataframe(
        cells.sparkSession,
        [(*slot, *divmod(index, BLOCK_WIDTH)) for index, slot in enumerate(slots)],
        "field_name string, measure string, last_wins boolean, block int, place int",
    )
    # Reference only the required measures, so the others are pruned and never read or parsed.
    measures = sorted({slot.measure for slot in slots})
    measure_exprs = [
        f"IF(measure = '{measure}', {measure}, NULL)" for measure in measures
    ]
    return (
        cells.filter(
            col("field_name").isin(sorted({slot.field_name for slot in slots}))
        )
        .join(broadcast(slot_lookup), "field_name")
        .selectExpr(
            *keys,
            "obs_date",
            "block",
            "place",
            "IF(last_wins, last_row_id, ~first_row_id) AS precedence",
            f"coalesce({', '.join([*measure_exprs, BLANK])}) AS value",
        )
    )
