"""Read and write results as bulk CSV files in two layouts: with and without coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapefit.sources.csv_dialect import READ_OPTIONS, WRITE_OPTIONS

_SCORE_COLUMNS = {
    "row_id": "bigint",
    "ticker": "string",
    "file_name": "string",
    "ticker_date": "string",
    "target_field": "string",
    "r2_value": "double",
}
LAYOUTS = {
    "linear": {
        **_SCORE_COLUMNS,
        "coefficient_field": "string",
        "coefficient_value": "double",
    },
    "search": _SCORE_COLUMNS,
}


def write_layout(past_results: DataFrame, folder: str, layout: str) -> None:
    """Write the deduplicated rows that match `layout` to a new subfolder named after it."""
    has_coefficient = col("coefficient_field").isNotNull()
    layout_df = past_results.filter(
        has_coefficient == ("coefficient_field" in LAYOUTS[layout])
    )
    layout_df.select(*LAYOUTS[layout]).distinct().write.csv(
        f"{folder}/{layout}", **WRITE_OPTIONS
    )


def read_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Read both layouts and union them by column name, filling missing columns with null.

    Each file's header is validated against its layout's schema to prevent column misalignment.
    """

    def read_layout(layout: str) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in LAYOUTS[layout].items()
        )
        df = spark.read.csv(
            f"{folder}/{layout}", schema, enforceSchema=False, **READ_OPTIONS
        )
        # A layout's string columns are never null, so an empty field means an empty string.
        return df.fillna("")

    return read_layout("linear").unionByName(
        read_layout("search"), allowMissingColumns=True
    )
