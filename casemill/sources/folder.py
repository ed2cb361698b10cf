"""Distributed file I/O for a directory on storage shared by all executors.

Page files are identified by name, which Spark's file sources handle poorly: writers cannot set
file names, readers silently skip empty and underscore-prefixed files, and a reader cannot take
its file list from a DataFrame. Tasks therefore do their I/O through PyArrow filesystems, while
Spark assigns files to tasks and does all parsing.
"""

import json
import math
import os
import uuid
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from casemill.runtime import (
    file_system,
    make_scratch_path,
    get_shuffle_partitions,
    stored,
)

_MIN_TASK_BYTES = 2 << 20
_MAX_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 8 << 10
_ARROW_BATCH_BYTES = 8 << 20
_NAMES_PER_CHUNK = 10_000


def _qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path as Spark would, so Spark and PyArrow resolve it to the same location."""
    if urlsplit(location).scheme:
        return location.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if urlsplit(default_fs).scheme in ("", "file"):
        return "file:" + os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI instead of {location!r}.")
    return default_fs.rstrip("/") + location.rstrip("/")


class Folder:
    """A flat directory identified by a path or URI. It need not exist before the first write."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self.uri = _qualify_path(spark, os.fspath(location))
        self.storage, self.path = file_system(self.uri)

    @classmethod
    def for_work(cls, spark: SparkSession, location: str | None) -> "Folder":
        """Return a working directory at ``location``, defaulting to a new shared scratch path."""
        return cls(spark, location or make_scratch_path(spark, "work"))

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``."""
        return Folder(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self.storage.get_file_info(self.path).type == fs.FileType.Directory

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self.storage.create_dir(self.path)

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subdirectories."""
        return [entry.base_name for entry in self._entries() if not entry.is_file]

    def data_files(self) -> dict[str, int]:
        """Map name to size for the files Spark would read from a single partition directory."""
        files = [entry for entry in self._entries() if entry.is_file]
        return {
            file.base_name: file.size for file in files if file.base_name[0] not in "._"
        }

    def listing(self) -> DataFrame:
        """Return the ``file_name``, ``size`` and ``modified_at`` (in nanoseconds) of every file.

        Empty files are included, and no file is opened. Directory listing is sequential, so one
        task streams the file names in chunks; the metadata lookups then run in parallel.
        """
        storage = self.storage
        path = self.path
        chunk_size = _NAMES_PER_CHUNK

        def list_file_names(
            _batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if isinstance(storage, fs.LocalFileSystem) and os.path.isdir(path):
                file_names = (entry.name for entry in os.scandir(path))
            else:
                entries = storage.get_file_info(
                    fs.FileSelector(path, allow_not_found=True)
                )
                file_names = (entry.base_name for entry in entries)
            while chunk := list(islice(file_names, chunk_size)):
                yield pa.record_batch({"file_name": chunk})

        def fetch_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = [f"{path}/{name}" for name in batch["file_name"].to_pylist()]
                if files := [
                    entry for entry in storage.get_file_info(paths) if entry.is_file
                ]:
                    yield pa.record_batch(
                        {
                            "file_name": [file.base_name for file in files],
                            "size": [file.size for file in files],
                            "modified_at": pa.array(
                                [file.mtime_ns for file in files], pa.int64()
                            ),
                        }
                    )

        return stored(
            self.spark.range(1, numPartitions=1)
            .mapInArrow(list_file_names, "file_name string")
            .hint("rebalance")
            .mapInArrow(fetch_metadata, "file_name string, size long, modified_at long")
        )

    def read_files(self, files_df: DataFrame) -> DataFrame:
        """Read only the files listed in ``files_df``, adding their contents as ``body``."""
        storage = self.storage
        path = self.path
        batch_bytes = _ARROW_BATCH_BYTES

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bodies, buffered_bytes = [], 0
                for num_read, name in enumerate(
                    batch["file_name"].to_pylist(), start=1
                ):
                    with storage.open_input_stream(
                        f"{path}/{name}", compression=None
                    ) as stream:
                        bodies.append(stream.readall())
                    buffered_bytes += len(bodies[-1])
                    if buffered_bytes >= batch_bytes or num_read == len(batch):
                        batch_slice = batch.slice(num_read - len(bodies), len(bodies))
                        yield batch_slice.append_column(
                            "body", pa.array(bodies, pa.binary())
                        )
                        bodies, buffered_bytes = [], 0

        # Range-partition by file name so that downstream tables are ordered by date.
        return (
            files_df.repartitionByRange(self._read_tasks(files_df), "file_name")
            .mapInArrow(
                read_batches, StructType(list(files_df.schema)).add("body", "binary")
            )
            .withColumn("body", expr("CAST(body AS string)"))
        )

    def write_files(self, files_df: DataFrame) -> None:
        """Write each row's ``body`` to its ``file_name``, overwriting any existing file.

        Each file is written to a temporary path and renamed, so task failures and retries are safe.
        Files with identical content are skipped, so loads do not detect them as modified.
        """
        storage, path = self.storage, self.path
        self.create()

        def has_same_content(file_path: str, body: bytes) -> bool:
            if storage.get_file_info(file_path).size != len(body):
                return False
            with storage.open_input_stream(file_path, compression=None) as stream:
                return stream.readall() == body

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, body in zip(
                    batch["file_name"].to_pylist(), batch["body"], strict=True
                ):
                    if "/" in name or name in ("", ".", ".."):
                        raise ValueError(f"{name!r} is not the base name of a file.")
                    if has_same_content(f"{path}/{name}", body.as_py()):
                        continue
                    temp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
                    with storage.open_output_stream(temp_path) as stream:
                        stream.write(body.as_py())
                    storage.move(temp_path, f"{path}/{name}")
                yield batch.select(["file_name"])

        encoded_df = files_df.selectExpr("file_name", "CAST(body AS binary) AS body")
        encoded_df.mapInArrow(write_batches, "file_name string").write.format(
            "noop"
        ).mode("append").save()

    def read_state(self, name: str) -> dict | None:
        """Read the small JSON state file ``name``, or return None if it does not exist."""
        path = f"{self.path}/{name}"
        if not self.storage.get_file_info(path).is_file:
            return None
        with self.storage.open_input_stream(path) as stream:
            return json.loads(stream.readall())

    def save_state(self, name: str, state: dict) -> None:
        """Atomically overwrite the small JSON state file ``name``."""
        self.create()
        temp_path = f"{self.path}/.{uuid.uuid4().hex}.tmp"
        with self.storage.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(state, indent=2).encode())
        self.storage.move(temp_path, f"{self.path}/{name}")

    def _entries(self) -> list[fs.FileInfo]:
        return self.storage.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )

    def _read_tasks(self, files_df: DataFrame) -> int:
        num_files, total_bytes = files_df.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        cost_bytes = total_bytes + num_files * _OPEN_COST_BYTES
        bytes_per_task = min(
            _MAX_TASK_BYTES,
            max(_MIN_TASK_BYTES, cost_bytes / get_shuffle_partitions(self.spark)),
        )
        return max(1, math.ceil(cost_bytes / bytes_per_task))
