"""Parse and build landing file names. Data files are named ``YYYY-MM-DD_<page>.<extension>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

_DATE_AND_PAGE = r"^\d{4}-\d\d-\d\d_\d+\."


def is_data_file(name: Column) -> Column:
    """Check whether the name consists of a date, a page number and any single extension."""
    return name.rlike(_DATE_AND_PAGE + r"[^.]+\z")


def is_page_file(name: Column) -> Column:
    """Check whether the name matches a JSON page file, the only file type that is loaded."""
    return name.rlike(_DATE_AND_PAGE + r"json\z")


def page_file_name(day: Column, page: Column) -> Column:
    """Build the landing file name for a date and page number."""
    return format_string("%s_%d.json", day.cast("string"), page)


def file_date(name: Column) -> Column:
    """Extract the date from a data file name, returning null for an invalid date."""
    return when(~name.startswith("0000"), substring(name, 1, 10).try_cast("date"))


def page_number(name: Column) -> Column:
    """Extract the page number from a data file name."""
    return substring_index(substr(name, lit(12)), ".", 1).try_cast("int")


def file_order(name: Column) -> Column:
    """Build a data file sort key: date string, then numeric page (2 before 10), then name."""
    return struct(
        substring(name, 1, 10).alias("day"),
        page_number(name).alias("page"),
        name.alias("name"),
    )
