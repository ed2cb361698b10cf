"""Spark session configuration and fault-tolerant materialization of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyarrow import fs
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import inline, lit, xxhash64
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

_MAX_CONCURRENT_STEPS = 20

_tables_to_release: ContextVar[list[str]] = ContextVar("tables_to_release")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets SQL users query gold.fact_event without a metastore.
    "spark.sql.globalTempDatabase": "gold",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch runs the same few hundred generated classes; compile them once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("casemill")
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache the expressions returned by ``build`` for the lifetime of the SparkContext.

    Each expression node requires a JVM call, so rebuilding them for every batch is expensive.
    """

    @lru_cache(maxsize=1)
    def build_for_context(_sc: SparkContext) -> T:
        return build()

    @wraps(build)
    def wrapper() -> T:
        return build_for_context(SparkContext.getOrCreate())

    return wrapper


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="casemill-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which Spark's ContextCleaner can reclaim."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table.

    A checkpoint inherits the planner's size estimate, whose error is large after an explode and
    compounds in a loop. A table has a measured size, so it is broadcast only if it really is small.
    """
    path = make_scratch_path(rows.sparkSession, "table")
    materialized_df = write_table(rows, path)
    _tables_to_release.get([]).append(path)
    return materialized_df


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On normal exit, delete only the scratch tables that :func:`stored` created in this context.

    Intended for streaming or backlog steps that repeat indefinitely and return no DataFrame.
    """
    scratch_paths: list[str] = []
    token = _tables_to_release.set(scratch_paths)
    try:
        yield
    finally:
        _tables_to_release.reset(token)
    for storage, path in map(file_system, scratch_paths):
        storage.delete_dir(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` with :func:`stored` and return the result with its aggregate metrics.

    Uses a separate query because an Observation hangs if a busy listener bus drops its event.
    """
    df = stored(rows)
    return df, df.agg(*[metric.alias(name) for name, metric in metrics.items()]).first()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    empty_generator = inline(lit(None).cast(ArrayType(schema)))
    return spark.range(0).select(empty_generator).limit(0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that are compute-heavy relative to their input size."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_key(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Hash ``rows`` into :func:`get_shuffle_partitions` partitions, which AQE will not coalesce."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), xxhash64(*key_columns)
    )


def set_conf_if_unset(spark: SparkSession, key: str, value: object) -> None:
    """Set a Spark config value unless the session already sets it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


def allows_broadcasts(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the data is never collected to the driver.

    Spark estimates a projection's size as a fraction of the compressed file size, and would
    broadcast many millions of ids as if they were a few megabytes.
    """
    return rows.hint("merge")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back on a potentially skewed key.

    AQE splits skewed partitions only if both join sides read directly from a shuffle. An aggregate
    on the join key is already partitioned by it and would skip that shuffle, so one is forced.
    """
    return aggregated_df.hint("rebalance")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all steps before returning or raising, so no write continues after a failed run.
    """
    with ThreadPoolExecutor(max_workers=min(len(steps), _MAX_CONCURRENT_STEPS)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(step)) for step in steps
        ]
        return [future.result() for future in futures]
