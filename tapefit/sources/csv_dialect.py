"""The shared CSV dialect: a header row, all values quoted, and quotes escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace

_SHARED_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {**_SHARED_OPTIONS, "multiLine": True}
WRITE_OPTIONS = {**_SHARED_OPTIONS, "quoteAll": True}


def quoted(value: Column) -> Column:
    """Format a value as a quoted CSV field. Null is written as an empty field."""
    escaped = replace(value.cast("string"), lit('"'), lit('""'))
    return concat_ws("", lit('"'), escaped, lit('"'))


def to_csv_line(*values: Column) -> Column:
    """Format the values as one CSV line, without a line terminator."""
    return concat_ws(",", *map(quoted, values))
