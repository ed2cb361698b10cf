"""Validation rules for publishing a report: its id, dates, age and weight must be parseable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode_outer,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from casemill.functions.file_names import file_order
from casemill.functions.parsing import parse_compact_date, parse_number, parse_report_id
from casemill.runtime import built_once

_OPTIONAL_FIELD_PARSERS = {
    "transmissiondate": parse_compact_date,
    "receivedate": parse_compact_date,
    "patientonsetage": parse_number,
    "patientweight": parse_number,
}


class InvalidReportsError(ValueError):
    """Raised in strict mode, before any of a batch is written, if it contains an invalid report."""

    def __init__(
        self,
        reports: int,
        invalid_reports: int,
        example: str,
        first_file: str | None = None,
    ):
        super().__init__(
            f"{invalid_reports} of {reports} reports are invalid, such as {example}."
        )
        self.reports = reports
        self.invalid_reports = invalid_reports
        self.first_file = first_file


@built_once
def report_id() -> Column:
    """Return a staged row's numeric report id, or null if it is missing or invalid."""
    return parse_report_id(col("safetyreportid"))


@built_once
def _failure_conditions() -> dict[str, Column]:
    conditions = {"safetyreportid": report_id().isNull()}
    for name, parse in _OPTIONAL_FIELD_PARSERS.items():
        conditions[name] = isnotnull(name) & isnull(parse(col(name)))
    return conditions


@built_once
def is_valid() -> Column:
    """Return whether a flattened report row passes validation. Only the id is required."""
    valid = lit(True)
    for failure in _failure_conditions().values():
        valid &= ~failure
    return valid


@built_once
def _failed_fields() -> Column:
    field_names = [
        when(failure, name) for name, failure in _failure_conditions().items()
    ]
    return array_compact(array(*field_names))


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the invalid rows, with the names of their invalid fields in ``failed_fields``."""
    return reports.filter(~is_valid()).withColumn("failed_fields", _failed_fields())


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the staged drug or reaction rows without a valid report id."""
    return entries.filter(report_id().isNull())


def find_invalid_fields(reports: DataFrame) -> DataFrame:
    """Return one row per unparseable field, with its raw value and source location."""
    raw_value = coalesce(
        *[when(col("field_name") == name, col(name)) for name in _failure_conditions()]
    )
    return (
        get_rejected_reports(reports)
        .withColumn("field_name", explode_outer("failed_fields"))
        .withColumn("raw_value", raw_value)
        .select(
            "source_file", "report_pos", "field_name", "raw_value", "safetyreportid"
        )
        .distinct()
    )


def require_valid(reports: DataFrame) -> None:
    """Raise :class:`InvalidReportsError` unless every row is valid."""
    location = when(
        ~is_valid(), format_string("report %d of %s", "report_pos", "source_file")
    )
    first_invalid_file = F.min(when(~is_valid(), file_order(col("source_file"))))[
        "name"
    ]
    summary = reports.agg(
        count("*"), count(location), F.min(location), first_invalid_file
    )
    total_count, invalid_count, example, first_file = summary.first()
    if invalid_count:
        raise InvalidReportsError(total_count, invalid_count, example, first_file)
