"""Shared helpers for corpus operators: Arrow batch UDFs, caching and result materialisation."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapefit.session import apply_defaults, create_scratch_folder, short_lived_scratch

BATCH_BYTES = 4 << 20
MEMO_ENTRIES = 500_000
MEMO_KEY_LENGTH = 64
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchFunction = Callable[[pa.Array], Sequence]


def configure_session(spark: SparkSession) -> None:
    """Enable skew join handling, and limit Arrow batches by bytes because text lengths vary."""
    apply_defaults(spark)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    batch_fn_factory: Callable[[], BatchFunction],
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. Only `input_col` leaves the JVM.

    Each task calls `batch_fn_factory` once. The returned function maps a batch of values to one
    sequence per output column.
    """
    configure_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            columns = zip(batch_fn(batch), fields, strict=True)
            arrays = [pa.array(column, field.type) for column, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or Catalyst would inline it in a later filter and run it twice.
    temp_col = f"added_{uuid.uuid4().hex}"
    result = df.withColumn(temp_col, compute.asNondeterministic()(input_col))
    return result.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def materialise_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `build` to the shared scratch folder and delete its intermediate tables.

    Steps pass data through these tables, so each step's shuffle files are removed when it finishes.
    """
    path = f"{create_scratch_folder(spark)}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with short_lived_scratch():
            df = build()
            df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class WordCache(dict):
    """Per-task cache of a function's results, keyed by word and cleared when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, word):
        result = self._function(word)
        if len(word) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[word] = result
        return result
