"""The CSV exchange layout: one folder per ticker, with its monthly and per-model files.

    BRK.B/BRK.B_202109.csv                               monthly observations
    BRK.B/BRKBJitter InputVar.csv, ...OutputVar.csv      a model's input and target matrices
    BRK.B/BRK.B_Input_Var.csv, BRK.B_Output_Var.csv      role matrices
    BRK.B/BRK.B_InputToTarget_202109_regr_results.csv    scores and coefficients
    BRK.B/BRKBJitter PREDICTIONS.csv                     actual and predicted values per test day
    BRK.B/BRK.B_plot_predictions.svg                     prediction charts
    202109_InputToTarget_RegressionResults_Combined.csv/ monthly leaderboard, as part files

The `build_*_files` functions return (file, header, text) rows, ready to be written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    desc,
    encode,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    transform,
    when,
)

from tapefit.functions import names
from tapefit.functions.series import bind
from tapefit.sources.csv_dialect import READ_OPTIONS, WRITE_OPTIONS, quoted
from tapefit.sources.part_folder import PartFolder
from tapefit.sources.text_files import build_csv_files, csv_header, write_text_files

# CSV headings for each file type, in file order, mapped to DataFrame column names.
OBSERVATION_HEADINGS = {
    "Ticker_Date": "ticker_date",
    "Alert_Filter_Name": "alert_filter_name",
    "Alert_Value": "alert_value",
    "Filter_Value1": "filter_value1",
    "Filter_Value2": "filter_value2",
}
RESULT_HEADINGS = {
    "Ticker": "ticker",
    "Ticker_Date": "ticker_date",
    "Target_Field": "target_field",
    "R2_Value": "r2_value",
    "Coefficient Field": "coefficient_field",
    "Coefficient Value": "coefficient_value",
}
LEADERBOARD_HEADINGS = {**RESULT_HEADINGS, "Coeff_Abs": "coeff_abs"}
PREDICTION_HEADINGS = {
    "Date": "date_value",
    "Actual": "actual",
    "Predictions": "predicted",
}
MATRIX_DAY_HEADING = "DATE_VALUE"

CHART_ENDING = "_plot_predictions.svg"
LEADERBOARD_NAME = "%s_InputToTarget_RegressionResults_Combined.csv"


def ticker_folder() -> Column:
    """Return the folder name for each row's ticker."""
    return bind(names.to_folder_name(col("ticker")), names.shortened)


def ticker_file_path(name: Column) -> Column:
    """Return the path of the file `name` in each row's ticker folder."""
    return concat(ticker_folder(), lit("/"), bind(name, names.shortened))


def with_checksum(target: Column) -> Column:
    """Append a checksum so targets that differ only in punctuation get distinct file names."""
    return concat(
        target, format_string(" %08x ", crc32(encode("target_name", "UTF-8")))
    )


def write_observation_files(
    lines: DataFrame, folder: str, order: list[Column | str], *, archive: bool = False
) -> int:
    """Write observation lines by ticker and month, and return the number of files.

    An `archive` holds the deduplicated lines of every download. It nests ticker folders under month
    folders, so reading one month does not list the others, and splits large files into parts. A
    single range repartition groups rows by file, splits large files, and colocates duplicates.
    """
    if archive:
        lines = lines.repartitionByRange("ticker", "file_month", *order).distinct()
    ticker, month = (
        names.to_folder_name(col(name)) for name in ("ticker", "file_month")
    )
    stem = ticker_file_path(concat(ticker, lit("_"), month))
    stem = concat(month, lit("/"), stem) if archive else stem
    columns = _map_headings_to_columns(OBSERVATION_HEADINGS)
    files = build_csv_files(
        lines, stem, columns, order, split_large=archive, laid_out=archive
    )
    return write_text_files(files, folder)


def read_observation_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the monthly observation files in the ticker folders. Other files are never opened."""
    lines = _read(spark, folders, "*_[0-9]*.csv", OBSERVATION_HEADINGS)
    month = regexp_extract(
        "path", r"(?s)\A([^/]*)/\1_([0-9].*?)(?:\.part[0-9]+)?\.csv\z", 2
    )
    return lines.withColumn("file_month", names.percent_decode(month)).filter(
        "file_month != ''"
    )


def build_matrix_files(matrices: DataFrame) -> DataFrame:
    """Build the input and target matrix files for each model."""
    ticker = col("ticker")
    target = _disambiguate_target_name(col("target_name"))
    return _build_matrix_side_files(
        matrices.withColumn("target", target).selectExpr(
            "ticker",
            "target",
            "dates",
            """stack(2, 'input', input_names, x, 'target', array(target_field), array(y))
               AS (side, column_names, values)""",
        ),
        input_name=names.model_file_name(
            ticker, col("target"), names.INPUT_MATRIX_SUFFIX
        ),
        target_name=names.model_file_name(
            ticker, col("target"), names.TARGET_MATRIX_SUFFIX
        ),
    )


def build_role_matrix_files(matrices: DataFrame) -> DataFrame:
    """Build the input and target role matrix files for each ticker."""
    ticker = names.to_folder_name(col("ticker"))
    return _build_matrix_side_files(
        matrices,
        input_name=concat(ticker, lit(f"{names.INPUT_MATRIX_SUFFIX}.csv")),
        target_name=concat(ticker, lit(f"{names.TARGET_MATRIX_SUFFIX}.csv")),
    )


def build_result_files(
    lines: DataFrame, month: str | None = None, suffix: str = ""
) -> DataFrame:
    """Build one result file per ticker, sorted by descending score.

    If `month` is omitted, file names use the month of the ticker's first model in catalog order.
    Model search results have no coefficient columns; use `suffix` to distinguish their files.
    """
    order = [desc("r2_value"), desc("target_field")]
    first_month = min_by("ticker_date", "target_no").over(Window.partitionBy("ticker"))
    lines = lines.withColumn("file_month", lit(month) if month else first_month)
    name = concat(names.result_file_stem(col("ticker"), col("file_month")), lit(suffix))
    headings = {
        heading: name
        for heading, name in RESULT_HEADINGS.items()
        if name in lines.columns
    }
    stem = ticker_file_path(names.to_folder_name(name))
    return build_csv_files(lines, stem, _map_headings_to_columns(headings), order)


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all result files. Coefficients are null for model search results."""
    lines = _read(spark, [folder], "*_regr_results*", RESULT_HEADINGS)
    return _cast_columns(lines, r2_value="double", coefficient_value="double")


def write_leaderboard(
    leaderboard: DataFrame,
    folder: str,
    month: str,
    order: Sequence[Column | str] = ("board_rank",),
) -> None:
    """Overwrite the month's combined CSV: part files in rank order, each with a header."""
    columns = [
        column.alias(heading)
        for heading, column in _map_headings_to_columns(LEADERBOARD_HEADINGS).items()
    ]
    path = f"{folder}/{LEADERBOARD_NAME % month}"
    parts = PartFolder(leaderboard.sparkSession, path, "csv", **WRITE_OPTIONS)
    parts.replace(leaderboard.orderBy(*order).select(*columns))


def build_prediction_files(predictions: DataFrame, suffix: str = "") -> DataFrame:
    """Build per-model files of daily actuals and predictions. `suffix` marks search output."""
    labelled_df = predictions.withColumns(
        {
            "target": _disambiguate_target_name(names.target_field(col("target_name"))),
            "date_value": names.day_key(col("obs_date")),
        }
    )
    stem = names.model_file_stem(col("ticker"), col("target"), names.PREDICTIONS_SUFFIX)
    path = ticker_file_path(concat(stem, lit(suffix)))
    return build_csv_files(
        labelled_df, path, _map_headings_to_columns(PREDICTION_HEADINGS), ["obs_date"]
    )


def read_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all prediction files."""
    lines = _read(
        spark, [folder], f"*{names.PREDICTIONS_SUFFIX}.csv", PREDICTION_HEADINGS
    )
    return _cast_columns(lines, date_value="int", actual="double", predicted="double")


def build_chart_files(charts: DataFrame) -> DataFrame:
    """Build one SVG chart file per ticker."""
    name = concat(names.to_folder_name(col("ticker")), lit(CHART_ENDING))
    return charts.select(
        ticker_file_path(name).alias("file"),
        lit("").alias("header"),
        col("svg").alias("text"),
    )


def _map_headings_to_columns(headings: dict[str, str]) -> dict[str, Column]:
    return {heading: col(name) for heading, name in headings.items()}


def _cast_columns(df: DataFrame, **dtypes: str) -> DataFrame:
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )


def _disambiguate_target_name(target: Column) -> Column:
    """Append a checksum to the target name if its file name would collide with another model's."""
    stem = names.model_file_stem(col("ticker"), target, "")
    stem_window = Window.partitionBy("ticker", stem)
    is_unique = F.min("target_name").over(stem_window) == F.max("target_name").over(
        stem_window
    )
    return when(is_unique, target).otherwise(with_checksum(target))


def _build_matrix_side_files(
    matrices: DataFrame, input_name: Column, target_name: Column
) -> DataFrame:
    """Build one file per (ticker, side, dates, column_names, values) row."""

    def format_line(first_field: Column, quoted_fields: Column) -> Column:
        return concat_ws(",", quoted(first_field), quoted_fields)

    def format_day_line(date: Column, index: Column) -> Column:
        return format_line(
            names.day_key(date),
            transform("values", lambda series: quoted(series[index])),
        )

    name = when(col("side") == "input", input_name).otherwise(target_name)
    header_line = format_line(
        lit(MATRIX_DAY_HEADING), transform("column_names", quoted)
    )
    return matrices.select(
        ticker_file_path(name).alias("file"),
        csv_header(header_line).alias("header"),
        array_join(transform("dates", format_day_line), "\n").alias("text"),
    )


def _read(
    spark: SparkSession, folders: Sequence[str], pattern: str, headings: dict[str, str]
) -> DataFrame:
    """Read CSV columns as strings, adding the source file's `ticker`, `file_name` and `saved_at`.

    Each file is read by a single task, so `line_id` increases in line order within a file.
    """
    lines = spark.read.csv(
        list(map(str, folders)),
        ", ".join(f"{name} string" for name in headings.values()),
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
        **READ_OPTIONS,
    )
    # Spark reports paths as URIs, which adds percent-encoding on top of the names' own escaping.
    path = names.percent_decode(substring_index("_metadata.file_path", "/", -2))
    return lines.withColumns(
        {
            "path": path,
            "ticker": names.from_folder_name(substring_index(path, "/", 1)),
            "file_name": names.percent_decode(substring_index(path, "/", -1)),
            "saved_at": col("_metadata.file_modification_time"),
            "line_id": monotonically_increasing_id(),
        }
    )
