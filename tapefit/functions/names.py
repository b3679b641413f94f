"""Build keys and file names from tickers, dates and field names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    format_string,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    right,
    try_url_decode,
    url_encode,
    when,
)

# Suffix that marks a filter's high value in target and column names.
HIGH_SUFFIX = "_Max"

# Characters stripped from file names: all ASCII punctuation except the backslash.
FILE_NAME_PUNCTUATION = r"[\p{Punct}&&[^\\]]"

# The fixed parts of the file names in a ticker's folder.
INPUT_MATRIX_SUFFIX = "_Input_Var"
TARGET_MATRIX_SUFFIX = "_Output_Var"
PREDICTIONS_SUFFIX = "PREDICTIONS"
RESULT_FILE_STEM = "%s_InputToTarget_%s_regr_results"

# File systems limit names to 255 bytes; the remainder is reserved for suffixes.
MAX_NAME_BYTES = 226


def day_key(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return date_format(day, "yyyyMMdd")


def month_key(day: Column) -> Column:
    """Format a date as yyyyMM."""
    return date_format(day, "yyyyMM")


def ticker_day_key(ticker: Column, day: Column) -> Column:
    """Build the key of an observation line, `<ticker>_<yyyyMMdd>`."""
    return concat(ticker, lit("_"), day_key(day))


def target_field(target_name: Column) -> Column:
    """Return the observation field name for a catalog target by stripping `HIGH_SUFFIX`."""
    return regexp_replace(target_name, rf"{HIGH_SUFFIX}\z", "")


def model_file_stem(ticker: Column, target: Column, suffix: str) -> Column:
    """Build a model's file name without `.csv`. Names for different targets can collide."""
    return regexp_replace(
        concat(ticker, target, lit(suffix)), FILE_NAME_PUNCTUATION, ""
    )


def model_file_name(ticker: Column, target: Column, suffix: str) -> Column:
    """Build the name of a model's matrix or prediction file."""
    return concat(model_file_stem(ticker, target, suffix), lit(".csv"))


def result_file_stem(ticker: Column, month: Column) -> Column:
    """Build the file name prefix for a ticker's monthly results."""
    return format_string(RESULT_FILE_STEM, ticker, month)


def is_result_file(file_name: Column) -> Column:
    """Check whether a file is an individual result CSV, excluding backups and combined files."""
    return file_name.endswith(".csv") & ~file_name.rlike(r"(?i)_combined\.csv")


def to_folder_name(text: Column) -> Column:
    """Percent-encode text as a safe path segment. Ordinary tickers such as `BRK.B` are unchanged.

    Spark skips names that start with a dot or an underscore, so those are escaped too. An empty
    string is encoded as a single percent sign.
    """
    escaped = url_encode(text)
    for pattern, code in {
        r"\+": "%20",
        r"\*": "%2A",
        r"\A\.": "%2E",
        r"\A_": "%5F",
    }.items():
        escaped = regexp_replace(escaped, pattern, code)
    is_safe = text.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]*\z")
    return when(is_safe, text).when(text == "", "%").otherwise(escaped)


def shortened(name: Column) -> Column:
    """Shorten a file or folder name over `MAX_NAME_BYTES` by replacing its middle with a hash."""
    parts = left(name, lit(32)), left(md5(name), lit(16)), right(name, lit(20))
    return when(octet_length(name) > MAX_NAME_BYTES, concat_ws("-", *parts)).otherwise(
        name
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Plus signs and malformed input are left unchanged."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), coalesce(decoded, text)).otherwise(text)


def from_folder_name(name: Column) -> Column:
    """Decode a folder name produced by `to_folder_name`."""
    return when(name == "%", "").otherwise(percent_decode(name))
