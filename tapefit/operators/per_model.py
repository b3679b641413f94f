"""Apply a NumPy solver to rows that each hold one model's matrix, using an Arrow UDF."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType


def apply_solver_per_model(
    models: DataFrame,
    solver: Callable[..., Iterable[dict]],
    reads: Sequence[str],
    adds: str,
) -> DataFrame:
    """Call `solver` with the `reads` columns of every row, and emit one row per dict it yields.

    `adds` is the DDL schema of the new columns the dicts populate. There is no shuffle, only the
    `reads` columns leave the JVM, and thousands of models share an Arrow batch. If `adds` includes
    `failure`, a `LinAlgError` produces one row with the message there and other new columns null.
    """
    solutions_type = ArrayType(StructType.fromDDL(adds))
    arrow_type = to_arrow_type(solutions_type)
    has_failure_column = "failure" in solutions_type.elementType.names

    def solve_row(args: tuple) -> list[dict]:
        try:
            return list(solver(*args))
        except np.linalg.LinAlgError as error:
            if not has_failure_column:
                raise
            return [{"failure": str(error)}]

    def solve_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [solve_row(args) for args in iter_numpy_rows(columns)], arrow_type
        )

    return models.select("*", inline(arrow_udf(solve_batch, solutions_type)(*reads)))


def iter_numpy_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Iterate over a batch's rows, converting double arrays to vectors and nested ones to matrices."""
    return zip(*map(_convert_arrow_column, columns))


def _convert_arrow_column(column: pa.Array) -> list:
    if _is_vector(column.type):
        return _unflatten(column.flatten().to_numpy(zero_copy_only=False), column)
    if pa.types.is_list(column.type) and _is_vector(column.type.value_type):
        return [
            np.array(vectors)
            for vectors in _unflatten(_convert_arrow_column(column.flatten()), column)
        ]
    return column.to_pylist()


def _unflatten(flat_values: Sequence, list_array: pa.ListArray) -> list:
    """Split `flat_values` into slices that match the list lengths in `list_array`."""
    end_offsets = np.cumsum(list_array.value_lengths().to_numpy()).tolist()
    return [
        flat_values[start:end] for start, end in zip([0, *end_offsets], end_offsets)
    ]


def _is_vector(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) and pa.types.is_float64(data_type.value_type)
