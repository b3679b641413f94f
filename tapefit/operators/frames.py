"""General-purpose DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from tapefit.session import materialise


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row.

    After `withColumns`, Catalyst inlines a column's expression into every filter that references
    it. The output of a generator is never inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def filter_by_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter rows to the given tickers with a semi join.

    Apply it after an aggregation: Spark pushes the join down to the scan if the tickers are few
    enough to broadcast, and otherwise joins only after a hot ticker's rows have been aggregated.
    """
    return rows.join(tickers, "ticker", "left_semi").select(*rows.columns)


def materialise_distinct_keys(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Materialise the distinct keys of a batch.

    This gives Spark their size when it plans joins between them and a large table.
    """
    return materialise(rows.select(*key_columns).distinct())


def split_by_row_id(rows: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a table into `row_id` ranges, so each scan can skip data using Parquet statistics."""
    min_id, max_id = rows.agg(F.min("row_id"), F.max("row_id")).first()
    if min_id is None:
        return [rows]
    step = (max_id - min_id) // n_batches + 1
    return [
        rows.filter(col("row_id").between(start, min(start + step - 1, max_id)))
        for start in range(min_id, max_id + 1, step)
    ]
