"""Selection and batching of files to load from a directory listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by, substring_index

from casemill.functions.file_names import (
    file_date,
    file_order,
    is_data_file,
    is_page_file,
    page_number,
)
from casemill.operators.numbering import add_row_numbers
from casemill.runtime import prevent_broadcast

DEFAULT_BATCH_SIZE = 50


class UnknownCursorError(LookupError):
    """The saved cursor matches no file in the folder, so it is not valid for that folder."""


def build_manifest(listing: DataFrame) -> DataFrame:
    """Return data files of any extension, with file name metadata and the ``order`` sort key."""
    file_name = col("file_name")
    return listing.filter(is_data_file(file_name)).withColumns(
        {
            "file_date": file_date(file_name),
            "page": page_number(file_name),
            "extension": substring_index(file_name, ".", -1),
            "order": file_order(file_name),
        }
    )


def is_after_cursor(cursor: str | None) -> Column:
    """Return a predicate matching manifest rows after the cursor, or all rows if it is None."""
    return lit(True) if cursor is None else col("order") > file_order(lit(cursor))


def get_pending_files(files: DataFrame, cursor: str | None) -> DataFrame:
    """Return the manifest rows after the cursor, which must itself be in the manifest."""
    if cursor is not None and files.filter(col("file_name") == cursor).isEmpty():
        raise UnknownCursorError(
            f"The cursor {cursor!r} names no file in the landing folder."
        )
    return files.filter(is_after_cursor(cursor))


def get_first_batch(
    files: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the first ``batch_size`` manifest rows in file order."""
    return files.orderBy("order").limit(_validate_batch_size(batch_size))


def assign_batches(files: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Split manifest rows into consecutive batches with 1-based ``batch_no`` and ``batch_pos``."""
    size = _validate_batch_size(batch_size)
    return add_row_numbers(files, ["order"], "place").selectExpr(
        "* EXCEPT (place)",
        f"CAST(place DIV {size} + 1 AS int) AS batch_no",
        f"CAST(place % {size} + 1 AS int) AS batch_pos",
    )


def summarize_batches(batched_files: DataFrame) -> DataFrame:
    """Return each batch's file count, total bytes, first file and cursor to save on completion."""
    return batched_files.groupBy("batch_no").agg(
        count("*").cast("int").alias("files"),
        F.sum("size").alias("total_bytes"),
        min_by("file_name", "batch_pos").alias("first_file"),
        max_by("file_name", "batch_pos").alias("cursor_after"),
    )


def get_new_files(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the page files not yet ``loaded``, matching only by name against ``source_file``."""
    loaded_names = prevent_broadcast(loaded.selectExpr("source_file AS file_name"))
    return files.filter(is_page_file(col("file_name"))).join(
        loaded_names, "file_name", "left_anti"
    )


def get_changed_files(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the files whose size or modification time has changed since they were loaded."""
    loaded_metadata = loaded.selectExpr(
        "source_file", "size AS size_then", "modified_at AS modified_then"
    )
    has_changed = "file_name = source_file AND (size <> size_then OR modified_at <> modified_then)"
    return files.join(loaded_metadata, expr(has_changed), "left_semi")


def _validate_batch_size(batch_size: int) -> int:
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}.")
    return batch_size
