"""Row numbers, top-N and exact medians without shuffling a whole table or group to one task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tapefit.functions.literals import typed_literal
from tapefit.session import materialise

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given sort order.

    The sort range-partitions the data. Rows are numbered within each partition, then offset by the
    sizes of the preceding partitions. The sorted rows are materialised first, because recomputing
    the sort could produce different partition boundaries.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).select(
            "*",
            spark_partition_id().alias("range_no"),
            monotonically_increasing_id().bitwiseAND(_POSITION_MASK).alias(output_col),
        )
    )
    sizes = dict(sorted_df.groupBy("range_no").count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = typed_literal(
        list(itertools.accumulate(ordered_sizes, initial=1)), "array<bigint>"
    )
    return sorted_df.withColumn(
        output_col, col(output_col) + offsets[col("range_no")]
    ).drop("range_no")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, numbered. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def compute_exact_medians(
    df: DataFrame, keys: list[str], value: Column, output_col: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls and averaging the middle two for even counts.

    Spark's `median` buffers a whole group in one task. This uses a range-partitioned sort instead
    and looks up the middle values by row number. A row hash salts the sort key, so a heavily
    skewed value can span several partitions.
    """
    values = df.select(*keys, value.alias("value"), F.hash(*df.columns).alias("tie"))
    numbered = add_global_row_number(
        values.dropna(subset="value"), [*keys, "value", "tie"], "position"
    )
    endpoint_sum = F.min("position") + F.max("position")
    median_positions = numbered.groupBy(*keys).agg(
        array(shiftright(endpoint_sum, 1), shiftright(endpoint_sum + 1, 1)).alias(
            "positions"
        )
    )
    return (
        numbered.join(
            median_positions.select(explode("positions").alias("position")), "position"
        )
        .groupBy(*keys)
        .agg(F.sum(col("value") / 2).alias(output_col))
    )
