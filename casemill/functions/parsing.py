"""Parse raw strings into typed values. Each parser returns null for invalid input and never raises.

Spark's casts accept more than the source format allows (``'5d'``, ``'NaN'``, tabs around a number),
so every cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, substring, when

_REPORT_ID = r"^ *\d{1,18} *\z"
_NUMBER = r"^ *[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_DAY = r"^(?!0000)\d{8}\z"
_DAY_MONTH_OR_YEAR = r"^(?!0000)\d{4}(\d\d){0,2}\z"


def parse_report_id(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, ignoring surrounding spaces and leading zeros."""
    return when(text.rlike(_REPORT_ID), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a finite 32-bit float."""
    number = text.try_cast("float")
    return when(text.rlike(_NUMBER) & is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def parse_compact_date(text: Column) -> Column:
    """Parse exactly eight digits as a valid ``yyyyMMdd`` date in year 1 or later."""
    return when(text.rlike(_DAY), _leading_date(text))


def parse_partial_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd``, ``yyyyMM`` or ``yyyy`` date. A missing month or day defaults to 1."""
    return when(
        text.rlike(_DAY_MONTH_OR_YEAR), _leading_date(concat(text, lit("0101")))
    )


def _leading_date(digits: Column) -> Column:
    # Casting is cheaper than parsing with a date format and is independent of the session time zone.
    parts = substring(digits, 1, 4), substring(digits, 5, 2), substring(digits, 7, 2)
    return concat_ws("-", *parts).try_cast("date")
