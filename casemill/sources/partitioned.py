"""A plain partitioned Parquet table, updated by overwriting the affected partitions.

The directory contains only the current rows, so any Parquet reader can use it. All changes go
through Spark's writer, whose dynamic partition overwrite deletes old files only after the whole
job succeeds. Concurrent writers are not supported.
"""

import secrets
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from casemill.runtime import create_empty_df, set_conf_if_unset, prevent_broadcast
from casemill.sources.folder import Folder

_OPEN_FILES_PER_TASK = 16
_SMALL_FILE_BYTES = 32 << 20
_SMALL_FILES_PER_PARTITION = 16
_MIN_ROWS_PER_FILE = 100_000


class Partitioning(NamedTuple):
    """A partition column name and the SQL expression for its non-null integer value."""

    name: str
    value: str

    def of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [
            partition
            for (partition,) in rows.selectExpr(self.value).distinct().collect()
        ]

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so each table partition spans as few tasks as its size allows."""
        with_partition_df = rows.withColumn(self.name, expr(self.value))
        return with_partition_df.hint("rebalance", col(self.name)).drop(self.name)


SINGLE_PARTITION = Partitioning("part", "0")


def by_id_range(
    column: str, range_size: int = 1_000_000, num_ranges: int = 4096
) -> Partitioning:
    """Partition by ranges of ``range_size`` ids, with null ids in partition -1.

    New reports have nearby ids, so they touch few partitions. Range numbers wrap around, which
    bounds the number of partition directories even for sparse ids.
    """
    return Partitioning(
        "id_range", f"coalesce(pmod({column} DIV {range_size}, {num_ranges}), -1)"
    )


class PartitionedTable:
    """A partitioned Parquet table in ``folder``. A missing directory is read as an empty table."""

    def __init__(self, folder: Folder, schema: StructType, partitioning: Partitioning):
        self.folder = folder
        self.schema = schema
        self.partitioning = partitioning

    def partitions(self) -> list[int]:
        """Return the sorted partition values that exist in storage."""
        prefix = f"{self.partitioning.name}="
        dir_names = [
            name for name in self.folder.subfolders() if name.startswith(prefix)
        ]
        return sorted(int(name.removeprefix(prefix)) for name in dir_names)

    def files(self, partition: int) -> dict[str, int]:
        """Return the name and size of each data file in a partition."""
        return self._partition(partition).data_files()

    def file_sizes(self, partitions: Collection[int] | None = None) -> list[int]:
        """Return the size of each data file in the given partitions (default: all)."""
        return [
            size
            for partition in self._existing(partitions)
            for size in self.files(partition).values()
        ]

    def is_fragmented(self, partitions: Collection[int]) -> bool:
        """Return whether the given partitions have enough small files to need compaction."""
        num_small_files = sum(
            size < _SMALL_FILE_BYTES for size in self.file_sizes(partitions)
        )
        return num_small_files > _SMALL_FILES_PER_PARTITION * len(partitions)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        paths = [
            self._partition(partition).uri for partition in self._existing(partitions)
        ]
        spark = self.folder.spark
        if not paths:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def append(self, rows: DataFrame) -> None:
        """Append rows, rebalancing them to control output file sizes."""
        self._write(self._sized(rows), "append")
        self._ensure_readable()

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        laid_out: bool = False,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``rows``.

        ``rows`` may be read from this same table. If ``laid_out`` is true, the rebalance is
        skipped and each task writes one file per table partition.
        """
        previous_files = {
            partition: self.files(partition) for partition in self._existing(partitions)
        }
        self._write(self._placed(rows) if laid_out else self._sized(rows), "overwrite")
        for partition, files in previous_files.items():
            # Dynamic overwrite skips partitions that received no rows, so truncate them explicitly.
            if files.keys() & self.files(partition).keys():
                self._clear(partition)
        self._ensure_readable()

    def copy_from(self, rows: DataFrame) -> None:
        """Overwrite with another table's rows, shuffling only to avoid many small files."""
        partition_expr = self.partitioning.value
        layout_df = rows.selectExpr(
            "spark_partition_id() AS task", f"{partition_expr} AS part"
        )
        output_files_df = layout_df.groupBy("task", "part").agg(
            count("*").alias("size")
        )
        max_files_expr = f"2 * (max(task) + 1 + size(collect_set(part))) + sum(size) DIV {_MIN_ROWS_PER_FILE}"
        is_clustered = output_files_df.selectExpr(
            f"count(*) <= {max_files_expr}"
        ).first()[0]
        self.overwrite(rows, laid_out=bool(is_clustered))

    def overwrite_partition(self, rows: DataFrame, partition: int) -> None:
        """Overwrite one partition with one file per task. Others may be written concurrently."""
        previous_files = self.files(partition)
        self._write(self._placed(rows), "overwrite")
        if previous_files.keys() & self.files(partition).keys():
            self._clear(partition)

    def replace(
        self, keys: DataFrame, rows: DataFrame, partitions: Collection[int]
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``rows``, within the given partitions.

        This is idempotent, so it is safe to retry after any failure.
        """
        if self._existing(partitions):
            retained_df = self.read(partitions).join(
                prevent_broadcast(keys), keys.columns, "left_anti"
            )
            rows = retained_df.unionByName(rows.select(self.schema.names))
        self.overwrite(rows, partitions)

    def _existing(self, partitions: Collection[int] | None) -> list[int]:
        return (
            self.partitions()
            if partitions is None
            else sorted({*self.partitions()} & {*partitions})
        )

    def _partition(self, partition: int) -> Folder:
        return self.folder.child(f"{self.partitioning.name}={partition}")

    def _placed(self, rows: DataFrame) -> DataFrame:
        partition_column, partition_expr = self.partitioning
        return rows.selectExpr(
            *self.schema.names, f"{partition_expr} AS {partition_column}"
        )

    def _sized(self, rows: DataFrame) -> DataFrame:
        return self._placed(self.partitioning.gather(rows))

    def _write(self, df: DataFrame, mode: str) -> None:
        # Concurrent output writers let a task write several partitions without sorting or spilling.
        max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
        set_conf_if_unset(df.sparkSession, max_writers_key, _OPEN_FILES_PER_TASK)
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        # With the default attempt id, this job would also commit a killed job's leftover output.
        writer.option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
        writer.parquet(self.folder.uri, mode, partitionBy=self.partitioning.name)

    def _clear(self, partition: int) -> None:
        empty_df = create_empty_df(self.folder.spark, self.schema)
        empty_df.write.parquet(self._partition(partition).uri, "overwrite")

    def _ensure_readable(self) -> None:
        """Write an empty file if the table has no partitions, so readers can infer its schema."""
        if not self.partitions():
            self._clear(0)
