"""Reader for the per-model matrix CSV files, each of which has its own columns.

The files share no schema, so each is read as a single row and parsed with Spark expressions. The
row size is bounded by the file's number of days and columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    get,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tapefit.functions import names
from tapefit.functions.parsing import number_to_date, to_number
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.sources.text_files import BYTE_ORDER_MARK, read_whole_files
from tapefit.sources.ticker_folders import (
    MATRIX_DAY_HEADING,
    ticker_file_path,
    with_checksum,
)

# The header may contain quoted line breaks; the data rows contain only numbers.
_HEADER_AND_BODY = rf'(?s)\A{BYTE_ORDER_MARK}?((?:"[^"]*+"|[^"\r\n]++)*+)(.*)'
_HEADING = r',((?:"[^"]*+")++|[^,]*+)'
_SIDES = {"input": names.INPUT_MATRIX_SUFFIX, "target": names.TARGET_MATRIX_SUFFIX}


def read_matrix_files(models: DataFrame, folder: str) -> DataFrame:
    """Read one matrix per (ticker, target_name, target_field), with any skip reason in `obstacle`.

    Input and target rows are aligned by date, and rows with invalid dates are dropped. Duplicate
    dates keep the last input row and the first target row. Non-numeric cells default to 0, and a
    file with no data rows is treated as missing.
    """
    # Force a sort-merge join: Spark can't estimate how much the tasks read and would broadcast it.
    parsed_files = _read_files(models.sparkSession, folder).hint("merge")
    candidates = _build_candidate_paths(models).join(parsed_files, "path", "left")

    def select_file(side: str) -> Column:
        """Select a side's file, preferring the checksummed name, which is unique to the model."""
        file_exists = (col("side") == side) & col("file").isNotNull()
        file_struct = struct("file.headings", "file.days", "file.lines", "is_shared")
        return max_by(file_struct, when(file_exists, col("has_checksum"))).alias(side)

    paired = candidates.groupBy("ticker", "target_name", "target_field").agg(
        *map(select_file, _SIDES)
    )
    aligned = with_columns_evaluated_once(
        paired,
        input_names=expr(
            "array_distinct(slice(input.headings, 2, size(input.headings)))"
        ),
        dates=expr(
            "sort_array(array_compact(array_intersect(input.days, target.days)))"
        ),
    )
    last_input_row = (
        "element_at(input.lines, -int(array_position(reverse(input.days), day)))"
    )
    first_target_row = "element_at(target.lines, int(array_position(target.days, day)))"
    cell = "try_element_at(line, int(array_position(input.headings, name)))"
    return with_columns_evaluated_once(
        aligned, lines=expr(f"transform(dates, day -> {last_input_row})")
    ).selectExpr(
        "ticker",
        "target_name",
        "get(target.headings, 1) AS target_field",
        """CASE WHEN input IS NULL THEN 'no_input_file'
                WHEN target IS NULL THEN 'no_target_file'
                WHEN target.is_shared AND target.headings[1] != target_field THEN 'no_target_file'
                WHEN size(dates) = 0 THEN 'no_common_days' END AS obstacle""",
        "input_names",
        "coalesce(dates, array()) AS dates",
        f"transform(input_names, name -> transform(lines, line -> coalesce({cell}, 0D))) AS x",
        f"transform(dates, day -> coalesce(get({first_target_row}, 1), 0D)) AS y",
    )


def _build_candidate_paths(models: DataFrame) -> DataFrame:
    """List each model's candidate file paths. `is_shared` paths may belong to another target."""
    ticker = col("ticker")
    target = col("target_name")
    stem_window = Window.partitionBy(
        "ticker", names.model_file_stem(ticker, target, "")
    )
    has_checksum = col("has_checksum")
    suffix = col("ending")
    label = when(has_checksum, with_checksum(target)).otherwise(target)
    suffix_by_side = create_map(
        *(lit(text) for pair in _SIDES.items() for text in pair)
    )
    return (
        models.withColumn("n_alike", count("*").over(stem_window))
        .withColumn("has_checksum", explode(lit([False, True])))
        .select("*", explode(suffix_by_side).alias("side", "ending"))
        .withColumn("is_shared", (col("n_alike") > 1) & ~has_checksum)
        .withColumn("name", names.model_file_name(ticker, concat(label, suffix), ""))
        .withColumn("path", ticker_file_path(col("name")))
    )


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each file into a relative `path` and a `file` struct of headings, dates and numeric rows."""
    files = read_whole_files(spark, folder, "putVar.csv")
    text = col("content").cast("string")
    header, body = (regexp_extract(text, _HEADER_AND_BODY, group) for group in (1, 2))
    headings = regexp_extract_all(concat(lit(","), header), lit(_HEADING), 1)
    lines = regexp_extract_all(replace(body, lit('"')), lit(r"[^\r\n]+"), 0)
    parsed = with_columns_evaluated_once(
        files,
        headings=transform(headings, _unquote),
        lines=transform(lines, lambda line: transform(split(line, ","), to_number)),
    )
    days = transform("lines", lambda line: number_to_date(line[0].try_cast("int")))
    return parsed.filter(
        (size("headings") > 1)
        & (get("headings", 0) == MATRIX_DAY_HEADING)
        & (size("lines") > 0)
    ).select(
        substring_index("path", "/", -2).alias("path"),
        struct("headings", days.alias("days"), "lines").alias("file"),
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
