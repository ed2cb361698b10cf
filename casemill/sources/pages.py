"""JSON page parsing. Each file is a single object with a ``results`` array of nested reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    when,
)

from casemill.functions.file_names import is_page_file
from casemill.runtime import built_once
from casemill.schemas import NESTED_REPORT
from casemill.sources.folder import Folder

OK, EMPTY, MALFORMED = "ok", "empty", "malformed"

# Spark's JSON parser ignores trailing content after the first value. Wrapped in this envelope, a
# body yields one page and the "closed" sentinel only if it is exactly one object.
_ENVELOPE_START = '{"pages":['
_ENVELOPE_END = '],"closed":true}'
_ENVELOPE_SCHEMA = (
    f"pages array<struct<results: array<{NESTED_REPORT.simpleString()}>>>,"
    " closed boolean, unparsed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Matches numeric field values, which are quoted so the parser cannot normalize them (1.50 to 1.5).
_UNQUOTED_NUMBER_PATTERN = (
    r'("(?<=[a-z]")\s*+:\s*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)


@built_once
def _parse_envelope() -> Column:
    quoted_body = regexp_replace("body", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    envelope_json = concat(lit(_ENVELOPE_START), quoted_body, lit(_ENVELOPE_END))
    # Use a generator so each file is parsed once, however many filters reference the result.
    return explode(
        array(from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    ).alias("envelope")


@built_once
def _status_and_results_columns() -> dict[str, Column]:
    page = get("envelope.pages", 0)
    is_well_formed = (
        col("envelope.closed")
        & isnull("envelope.unparsed")
        & (size("envelope.pages") == 1)
        & page.isNotNull()
    )
    results = when(is_well_formed, page["results"])
    status = (
        when(size(results) > 0, OK).when(is_well_formed, EMPTY).otherwise(MALFORMED)
    )
    return {"status": status, "results": coalesce(results, array())}


def parse_pages(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``body`` and add ``status`` and ``results`` columns.

    Fields are matched by name to the all-string schema; missing ones are null, extras are ignored.
    A file is malformed if it is not a single JSON object or a declared array or struct has the
    wrong type. Malformed files yield no results, even if valid reports precede the corrupt data.
    """
    return (
        files_df.select("*", _parse_envelope())
        .withColumns(_status_and_results_columns())
        .drop("envelope")
    )


def filter_page_files(files_df: DataFrame) -> DataFrame:
    """Filter to JSON page files, excluding backups, copies and state files."""
    return files_df.filter(is_page_file(col("file_name")))


def read_pages(folder: Folder, files_df: DataFrame | None = None) -> DataFrame:
    """Read and parse the page files listed in ``files_df`` (default: all pages in ``folder``)."""
    return parse_pages(
        folder.read_files(
            filter_page_files(folder.listing() if files_df is None else files_df)
        )
    )


def explode_reports(
    pages_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode pages into one nested row per report, with ``source_file`` and ``report_pos``."""
    exploded_df = pages_df.selectExpr(
        "file_name", *extra_columns, "posexplode(results) AS (report_pos, report)"
    )
    return exploded_df.selectExpr(
        "report.*", "file_name AS source_file", "report_pos", *extra_columns
    )
