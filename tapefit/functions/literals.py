"""Helpers for embedding settings and small datasets in a query plan as literals."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Return a list or dict as a literal column of the given type, even if it is empty."""
    return from_json(lit(json.dumps(value)), data_type)


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimiser."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
