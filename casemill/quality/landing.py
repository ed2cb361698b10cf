"""Audits of the landing folder: page contents, field usage and missing pages."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, when

from casemill.functions.file_names import file_date, page_number
from casemill.runtime import repartition_by_key, stored
from casemill.sources.folder import Folder
from casemill.sources.pages import (
    MALFORMED,
    OK,
    explode_reports,
    parse_pages,
    read_pages,
)

_PAGES_PER_SPAN = 10_000


def _add_file_date_and_page(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    return df.withColumns(
        {"file_date": file_date(col(file_col)), "page": page_number(col(file_col))}
    )


def _entry_count_sql(prefix: str, kind: str) -> str:
    return f"coalesce(array_size({prefix}patient.{kind}), 0)"


def scan_summary(landing: Folder) -> DataFrame:
    """Return the status and record counts of every ``.json`` file, including non-page files."""
    files = landing.listing().filter(col("file_name").endswith(".json"))
    count_exprs = {
        "reports": "1",
        "serious_reports": "IF(report.serious = '1', 1, 0)",
        "drug_entries": _entry_count_sql("report.", "drug"),
        "reaction_entries": _entry_count_sql("report.", "reaction"),
    }
    return parse_pages(landing.read_files(files)).selectExpr(
        "file_name AS source_file",
        "status",
        *[
            f"aggregate(results, 0L, (total, report) -> total + {expr}) AS {name}"
            for name, expr in count_exprs.items()
        ],
    )


def read_landed_reports(landing: Folder) -> DataFrame:
    """Return one row per landed report with its position, raw id, and drug and reaction counts."""
    return _add_file_date_and_page(
        explode_reports(read_pages(landing)), "source_file"
    ).selectExpr(
        "file_date",
        "page",
        "report_pos",
        "safetyreportid",
        f"{_entry_count_sql('', 'drug')} AS drug_entries",
        f"{_entry_count_sql('', 'reaction')} AS reaction_entries",
    )


def summarize_landed_pages(landing: Folder) -> DataFrame:
    """Return one row per page file with its report count and its first and last raw report ids."""
    return _add_file_date_and_page(read_pages(landing)).selectExpr(
        "file_name",
        "file_date",
        "page",
        "size(results) AS reports",
        "try_element_at(results, 1).safetyreportid AS first_id",
        "try_element_at(results, -1).safetyreportid AS last_id",
    )


def page_gaps(landing: Folder) -> DataFrame:
    """Return ``missing`` or ``malformed`` pages to download again, up to each day's highest page."""
    landed_pages = stored(
        _add_file_date_and_page(read_pages(landing))
        .filter("file_date IS NOT NULL")
        .groupBy("file_date", "page")
        .agg(bool_or(col("status") != MALFORMED).alias("readable"))
    )
    # Generate each day's page numbers in spans, so that a very large range is spread across tasks.
    spans = (
        landed_pages.groupBy("file_date")
        .agg(F.max("page").cast("bigint").alias("last_page"))
        .selectExpr(
            "*", f"explode(sequence(0L, last_page, {_PAGES_PER_SPAN}L)) AS span_start"
        )
        .selectExpr(
            "*", f"least(span_start + {_PAGES_PER_SPAN - 1}, last_page) AS span_end"
        )
    )
    expected_pages = repartition_by_key(spans, "file_date", "span_start").selectExpr(
        "file_date", "explode(sequence(int(span_start), int(span_end))) AS page"
    )
    reason = when(isnull("readable"), "missing").otherwise(MALFORMED)
    return (
        expected_pages.join(landed_pages, ["file_date", "page"], "left")
        .filter("readable IS NOT TRUE")
        .select("file_date", "page", reason.alias("reason"))
    )


def field_usage(landing: Folder) -> DataFrame:
    """Return usage counts and first and last dates for each field path populated in readable pages.

    Includes fields that are not declared in the schema.
    """
    bodies = read_pages(landing).filter(col("status") == OK).select("file_name", "body")
    return (
        _add_file_date_and_page(_count_populated_fields(bodies))
        .groupBy("field_path")
        .agg(
            count("*").alias("files"),
            F.sum("reports").alias("reports"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
    )


def _count_populated_fields(pages: DataFrame) -> DataFrame:
    """Count the ``reports`` that populate each ``field_path``, per page.

    No built-in function traverses JSON of arbitrary depth, so this step runs in Python.
    """
    schema = pa.schema(
        {"file_name": pa.string(), "field_path": pa.string(), "reports": pa.int64()}
    )

    def get_populated_paths(report: dict | None) -> set[str]:
        paths, stack = set(), list((report or {}).items())
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack.extend((f"{path}.{key}", child) for key, child in value.items())
            elif isinstance(value, list):
                stack.extend((path, child) for child in value)
            elif value is not None:
                paths.add(path)
        return paths

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: [] for name in schema.names}
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"], strict=True
            ):
                page = json.loads(body.as_py().decode(errors="replace"), parse_int=str)
                path_counts = Counter(
                    path
                    for report in page["results"]
                    for path in get_populated_paths(report)
                )
                columns["file_name"] += [name] * len(path_counts)
                columns["field_path"] += path_counts.keys()
                columns["reports"] += path_counts.values()
            yield pa.record_batch(columns, schema=schema)

    encoded_df = pages.selectExpr("file_name", "CAST(body AS binary) AS body")
    return encoded_df.mapInArrow(
        count_paths, "file_name string, field_path string, reports bigint"
    )
