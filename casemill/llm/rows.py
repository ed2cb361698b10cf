"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from casemill.runtime import repartition_by_key, stored

BROADCAST_BYTES = 32 << 20

# Spark cannot track millions of shuffle partitions, so above this limit each task gets more rows.
MAX_TASKS = 1 << 17

_COPIES_PER_CHUNK = 1024


def row_key(*extra_cols: Column | str) -> Column:
    """Build a key from ``doc_id`` and a content hash, so null or duplicate ids do not collide.

    Only exact duplicates share a key. It joins results from narrow tables back to the texts.
    """
    content_hash = xxhash64("text", *extra_cols).alias("content")
    return struct(col("doc_id").cast("long").alias("doc_id"), content_hash).alias(
        "row_key"
    )


def text_bytes(docs: DataFrame) -> int:
    """Return total text bytes, adding a fixed overhead per row, even for null or empty texts."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + 32
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame of at most ``BROADCAST_BYTES`` as JSON.

    This avoids shuffling the texts on the other side of the join. Larger inputs use a shuffle join.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def with_row_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``row_key`` and nest all input columns in a ``row`` struct to avoid name conflicts."""
    return docs.select(key, struct("*").alias("row"))


def repeat_rows(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``copy``.

    Copies are generated in chunks, repartitioned by ``keys`` and chunk start to avoid task skew.
    """
    chunk_starts = sequence(lit(1), count_col, lit(_COPIES_PER_CHUNK))
    chunks = df.filter(col(count_col) > 0).withColumn("copy", explode(chunk_starts))
    copy_numbers = sequence(
        "copy", least(col("copy") + _COPIES_PER_CHUNK - 1, count_col)
    )
    return repartition_by_key(chunks, *keys, "copy").withColumn(
        "copy", explode(copy_numbers)
    )


def resample_rows(docs: DataFrame, key: Column, row_counts: DataFrame) -> DataFrame:
    """Replicate or drop rows of ``docs`` to match the target counts in ``row_counts``.

    ``row_counts`` has one row per ``row_key``: ``given`` is the number of input rows with that key,
    and ``copies`` is the total number to output for it. Zero copies drops the key.
    """
    changes = stored(
        row_counts.filter("given <> copies").select(
            "row_key", "given", col("copies").cast("long")
        )
    )
    keyed_docs = with_row_key(docs, key)
    unique_or_unchanged = (
        keyed_docs.join(broadcast_if_small(changes), "row_key", "left")
        .filter("given IS NULL OR given = 1")
        .selectExpr("row", "explode(array_repeat(0, int(coalesce(copies, 1))))")
    )
    duplicates = keyed_docs.join(
        broadcast_if_small(changes.filter("given > 1")), "row_key"
    )
    duplicates = repeat_rows(
        duplicates.dropDuplicates(["row_key"]), "copies", "row_key"
    )
    return (
        unique_or_unchanged.select("row")
        .union(duplicates.select("row"))
        .select("row.*")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    name: str,
    *,
    group: list[str],
    part: Column,
    order: list[str]
) -> DataFrame:
    """Add column ``name``, the exclusive prefix sum of ``value`` within each ``group``.

    Rows are ordered by ``part``, then ``order``. Each part is summed in its own window partition
    and only the part totals are combined, so a large group is not shuffled to a single task.
    """
    part_keys = [*group, "part"]
    df = df.withColumns({"part": part, "step": value.cast("long")})

    def prefix_sum(column: str, window: Window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    offsets = (
        df.groupBy(part_keys)
        .agg(F.sum("step").alias("total"))
        .select(
            *part_keys,
            prefix_sum("total", Window.partitionBy(*group).orderBy("part")).alias(
                "base"
            )
        )
    )
    local_sum = prefix_sum("step", Window.partitionBy(part_keys).orderBy(order))
    result = df.join(offsets, part_keys).withColumn(name, col("base") + local_sum)
    return result.drop("part", "step", "base")
