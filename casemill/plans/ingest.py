"""Ingestion: write source reports to the landing folder as daily JSON pages."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
)

from casemill.functions.file_names import page_file_name
from casemill.functions.parsing import parse_compact_date
from casemill.operators.numbering import add_row_numbers
from casemill.runtime import prevent_broadcast, materialize_with_metrics
from casemill.schemas import NESTED_REPORT
from casemill.sources.folder import Folder

DEFAULT_FIRST_DAY = date(2024, 1, 1)
DEFAULT_PAGE_SIZE = 100
_STATE_FILE = "download.state"


class PagePosition(NamedTuple):
    """A day and a zero-based page number within it."""

    day: date
    page: int


def read_position(landing: Folder) -> PagePosition | None:
    """Return the position at which ingestion resumes, or ``None`` if none has been saved."""
    state = landing.read_state(_STATE_FILE)
    return (
        None
        if state is None
        else PagePosition(date.fromisoformat(state["day"]), state["page"])
    )


def save_position(landing: Folder, position: PagePosition) -> None:
    """Record that every page before ``position`` has been written."""
    landing.save_state(
        _STATE_FILE, {"day": position.day.isoformat(), "page": position.page}
    )


def assign_pages(
    feed: DataFrame, first_day: date, last_day: date, page_size: int
) -> DataFrame:
    """Return ``feed_seq``, ``day`` and ``page`` for feed records transmitted in the date range.

    One day can hold much of the feed, so a window partitioned by day would be skewed. Instead,
    records are numbered globally and each day's first row number is subtracted.
    """
    if page_size < 1:
        raise ValueError(f"The page size must be at least 1, not {page_size}.")
    feed_dates = feed.select(
        "feed_seq", parse_compact_date(col("transmissiondate")).alias("day")
    )
    in_range = feed_dates.filter(col("day").between(first_day, last_day))
    numbered = add_row_numbers(in_range, ["day", "feed_seq"], "place")
    day_offsets = numbered.groupBy("day").agg(F.min("place").alias("day_start"))
    return numbered.join(day_offsets, "day").selectExpr(
        "feed_seq", "day", f"(place - day_start) DIV {page_size} AS page"
    )


def render_pages(feed: DataFrame, page_assignments: DataFrame) -> DataFrame:
    """Group reports by assigned page and return each page's ``file_name`` and JSON ``body``."""
    entry = struct("feed_seq", to_json(struct(*NESTED_REPORT.names)).alias("json"))
    reports_json = array_join(sort_array(collect_list(entry))["json"], ",")
    return (
        feed.join(prevent_broadcast(page_assignments), "feed_seq")
        .groupBy("day", "page")
        .agg(concat(lit('{"results":['), reports_json, lit("]}")).alias("body"))
        .select(page_file_name(col("day"), col("page")).alias("file_name"), "body")
    )


def ingest(
    feed: DataFrame,
    landing: Folder,
    last_day: date,
    first_day: date = DEFAULT_FIRST_DAY,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Ingest the feed through ``last_day`` and return the ``file_name`` of each page written.

    The first run starts at ``first_day``. Later runs resume at the saved page, even partway through
    a day, and leave earlier pages untouched. The saved page is rewritten because it may have been
    incomplete. The position advances only after all pages are written.
    """
    start = read_position(landing) or PagePosition(first_day, 0)
    is_pending = (col("day") > start.day) | (col("page") >= start.page)
    page_assignments, metrics = materialize_with_metrics(
        assign_pages(feed, max(first_day, start.day), last_day, page_size).filter(
            is_pending
        ),
        last=F.max(struct("day", "page")),
    )
    pages = render_pages(feed, page_assignments)
    landing.write_files(pages)
    if metrics["last"] is not None:
        save_position(landing, PagePosition(*metrics["last"]))
    file_name = page_file_name(col("day"), col("page")).alias("file_name")
    return page_assignments.select("day", "page").distinct().select(file_name)
