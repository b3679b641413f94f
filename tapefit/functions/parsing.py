"""Strict parsing of scanner numbers and dates. Malformed input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, make_date, substring, trim, when

# A plain Spark cast would also accept "5d", "0x1p3", "NaN" and "Infinity".
DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Fast path: nearly all values have this form, which is cheaper to match and too short to overflow.
PLAIN_NUMBER = r"\A-?[0-9]{1,30}+(?:\.[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return (
        when(text == "", None)
        .when(text.rlike(PLAIN_NUMBER), number)
        .when(text.rlike(DECIMAL_NUMBER), finite_or_null(number))
    )


def is_not_a_number(text: Column) -> Column:
    """Check whether text is non-blank and fails to parse as a number. Null input returns null."""
    return (trim(text) != "") & to_number(text).isNull()


def parse_trailing_digits(text: Column) -> Column:
    """Parse the last eight characters as an integer; null or negative unless they are eight digits.

    This runs on every observation line, and slicing bytes and casting is several times faster than
    parsing with a date pattern. Padding both ends with a digit makes signs and spaces invalid.
    """
    last_eight = substring(text.cast("binary"), -8, 8).cast("string")
    padded = concat(lit("1"), last_eight, lit("0")).try_cast("int")
    return (padded / 10).cast("int") - 100_000_000


def digits_to_date(digits: Column) -> Column:
    """Convert a yyyyMMdd integer (leading zeros implied) to a date, or null if invalid."""
    year = (digits / 10_000).cast("int")
    month = (digits / 100).cast("int") % 100
    day = digits % 100
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        when(month == 2, is_leap.cast("int") + 28)
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = (year > 0) & month.between(1, 12) & day.between(1, days_in_month)
    return when(is_valid, make_date(year, month, day))


def number_to_date(number: Column) -> Column:
    """Convert a yyyyMMdd integer of exactly eight digits to a date, or null if invalid."""
    return when(number.between(10_000_000, 99_999_999), digits_to_date(number))
