"""Date and arithmetic expressions shared by the analyses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    month,
    pmod,
    trunc,
    unix_micros,
    when,
    year,
)

MAX_AGE_YEARS = 120
_MICROSECONDS_PER_DAY = 86_400_000_000

# Years per age unit, as (numerator, denominator).
_YEARS_PER_UNIT = {
    "decade": (10, 1),
    "year": (1, 1),
    "month": (1, 12),
    "week": (7, 365.25),
    "day": (1, 365.25),
    "hour": (1, 8766),
}


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increments by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def utc_date(moment: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    epoch_micros = unix_micros(moment)
    micros_per_day = lit(_MICROSECONDS_PER_DAY)
    midnight_micros = epoch_micros - pmod(epoch_micros, micros_per_day)
    return date_from_unix_date((midnight_micros / micros_per_day).cast("int"))


def percentage(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` to one decimal, rounding half up with integer arithmetic."""
    return call_function("div", part * 2000 + total, total * 2) / 10.0


def age_in_years(age: Column, unit: Column) -> Column:
    """Convert an age to years, returning null for an unknown unit or an out-of-range age."""
    age_double = age.cast("double")
    years = coalesce(
        *[
            when(unit == unit_name, age_double * numerator / denominator)
            for unit_name, (numerator, denominator) in _YEARS_PER_UNIT.items()
        ]
    )
    return when(years.between(0, MAX_AGE_YEARS), years)
