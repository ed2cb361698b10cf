"""Compaction: merge the small files left by repeated loads into files of a target size."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from casemill.runtime import run_concurrently
from casemill.sources.folder import Folder
from casemill.sources.partitioned import PartitionedTable
from casemill.sources.warehouse import ALL_TABLES, Warehouse

DEFAULT_FILE_BYTES = 128 << 20

_CHECKSUM_BUCKETS = 1024
_MAX_SIZING_ATTEMPTS = 4


class CompactionError(RuntimeError):
    """Raised when a compacted copy's rows differ from the table's. The table is left unchanged."""


def compact(warehouse: Warehouse, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Rewrite every partition that has an oversized file or multiple small files.

    A file is oversized above twice ``file_bytes`` and small below a quarter of it. Partitions are
    first compacted into a scratch copy, which must match them row for row. The copy's size sets
    the output file count when it is written back. Rows, ids and the cursor are unchanged.
    """
    tasks = [
        partial(_compact_table, warehouse[table], file_bytes) for table in ALL_TABLES
    ]
    run_concurrently(warehouse.spark, *tasks)


def count_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with ``changed_rows``, the count of added or removed rows, duplicates included.

    Each row adds its 128-bit hash to a bucket checksum. Only rows in buckets with mismatched
    checksums are shuffled for an exact comparison.
    """
    signed_rows = _hash_rows(before, -1).union(_hash_rows(after, 1))
    hash_halves = [
        half
        for name in ("a", "b")
        for half in (f"{name} >> 32", f"{name} & {2**32 - 1}")
    ]
    mismatch_sql = " OR ".join(
        f"sum(sign * ({term})) <> 0" for term in ["1", *hash_halves]
    )
    mismatched_buckets = (
        signed_rows.groupBy("bucket")
        .agg(expr(mismatch_sql).alias("differs"))
        .filter("differs")
    )
    candidate_rows = signed_rows.join(broadcast(mismatched_buckets), "bucket")
    count_diffs = candidate_rows.groupBy("row").agg(
        F.abs(F.sum("sign")).alias("balance")
    )
    return count_diffs.selectExpr("coalesce(sum(balance), 0) AS changed_rows")


def _hash_rows(df: DataFrame, sign: int) -> DataFrame:
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_inputs = [isnull(name) for name in df.columns] + [
        (
            col(field.name)
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name)
        )
        for field in df.schema
    ]
    hashes = [xxhash64(lit(name), *hash_inputs).alias(name) for name in ("a", "b")]
    hashed = df.select(struct("*").alias("row"), lit(sign).alias("sign"), *hashes)
    return hashed.withColumn("bucket", pmod("a", lit(_CHECKSUM_BUCKETS)))


def _compact_table(table: PartitionedTable, file_bytes: int) -> None:
    def has_oversized_file(partition: int) -> bool:
        return any(size > 2 * file_bytes for size in table.files(partition).values())

    def needs_compaction(partition: int) -> bool:
        num_small_files = sum(
            4 * size < file_bytes for size in table.files(partition).values()
        )
        return num_small_files > 1 or has_oversized_file(partition)

    def estimate_num_files(source: PartitionedTable, partition: int) -> int:
        return max(1, math.ceil(sum(source.files(partition).values()) / file_bytes))

    def compact_to_scratch(partition: int) -> None:
        df = table.read([partition])
        num_files = estimate_num_files(table, partition)
        compacted = (
            _repartition_evenly(df, num_files)
            if has_oversized_file(partition)
            else df.coalesce(num_files)
        )
        scratch_table.overwrite_partition(compacted, partition)

    def write_back(partition: int) -> None:
        df = scratch_table.read([partition])
        num_files = estimate_num_files(scratch_table, partition)
        # Repartitioning changes the compression ratio, so the first estimate can be off.
        for _ in range(_MAX_SIZING_ATTEMPTS):
            repartitioned = (
                _repartition_evenly(df, num_files) if num_files > 1 else df.coalesce(1)
            )
            table.overwrite_partition(repartitioned, partition)
            if not needs_compaction(partition):
                return
            num_files = estimate_num_files(table, partition)

    spark = table.folder.spark
    partitions = list(filter(needs_compaction, table.partitions()))
    if not partitions:
        return
    scratch_table = PartitionedTable(
        Folder.for_work(spark, None), table.schema, table.partitioning
    )
    run_concurrently(
        spark, *[partial(compact_to_scratch, partition) for partition in partitions]
    )
    if num_changed := count_changed_rows(
        table.read(partitions), scratch_table.read(partitions)
    ).first()[0]:
        raise CompactionError(
            f"Compacting {table.folder.uri} would change {num_changed} rows."
        )
    run_concurrently(
        spark, *[partial(write_back, partition) for partition in partitions]
    )


def _repartition_evenly(df: DataFrame, num_files: int) -> DataFrame:
    """Distribute a table partition's rows evenly, with one task per output file.

    Rows are assigned by position in the input files, so hot keys and duplicates cause no skew.
    """
    row_position = expr("_metadata.row_index + hash(_metadata.file_name)")
    return (
        df.withColumn("file_no", pmod(row_position, lit(num_files)).cast("int"))
        .repartitionById(num_files, "file_no")
        .sortWithinPartitions(
            "source_file" if "source_file" in df.columns else df.columns[0]
        )
    )
