"""Table-backed streaming: replay a table as a source, or maintain running counts in a sink table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casemill.runtime import create_empty_df, releasing_scratch, make_scratch_path
from casemill.sources.folder import Folder
from casemill.sources.partitioned import SINGLE_PARTITION, PartitionedTable
from casemill.streaming.changes import build_changelog


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay all rows as a stream of ``num_batches`` micro-batches, in no particular order."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files_per_batch = max(parallelism, len(df.inputFiles()) // num_batches)
    path = make_scratch_path(spark, "replay")
    df.repartition(num_batches * files_per_batch).write.parquet(path)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class CountSpec(NamedTuple):
    """Specification of a streaming count aggregation.

    ``count`` aggregates a micro-batch by ``keys``, returning the deltas to add to the totals.
    For versioned rows, ``versions`` selects ``id``, ``version`` and the columns to aggregate, and
    ``count`` receives the output of :func:`~casemill.streaming.changes.build_changelog` instead.
    """

    keys: list[str]
    count: Callable[[DataFrame], DataFrame]
    versions: Callable[[DataFrame], DataFrame] | None = None


class RunningCounts:
    """Running counts over a stream, with totals, state and checkpoint stored in ``folder``.

    The totals are a single table whose rows record the last applied batch ID. After a failure
    Spark replays the last micro-batch, which is skipped if it has already been applied.
    """

    def __init__(self, stream: DataFrame, spec: CountSpec, folder: Folder):
        self._stream = stream
        self._tally = spec
        self._folder = folder
        empty_df = create_empty_df(folder.spark, stream.schema)
        if spec.versions is not None:
            empty_df = spec.versions(empty_df).withColumn("change", lit(0).cast("long"))
        counts = spec.count(empty_df)
        self._measures = counts.drop(*spec.keys).columns
        self._totals = PartitionedTable(
            folder.child("totals"),
            counts.selectExpr("*", "0L AS increment").schema,
            SINGLE_PARTITION,
        )

    def catch_up(self, after_each: Callable[[int], None] | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the counts.

        ``after_each`` is called with each batch ID once that batch has been applied to the totals.
        """

        @releasing_scratch()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._add(batch_df, batch_id)
            if after_each is not None:
                after_each(batch_id)

        (
            self._stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self._folder.child("checkpoint").uri)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        return self.current()

    def current(self) -> DataFrame:
        """Return the current totals, excluding keys whose counts are all zero."""
        nonzero_filter = " OR ".join(f"{name} <> 0" for name in self._measures)
        return self._totals.read().filter(nonzero_filter).drop("increment")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._totals.read().filter(col("increment") == batch_id).isEmpty():
            return
        keys, aggregate, get_versions = self._tally
        if get_versions is not None:
            batch_df = build_changelog(
                get_versions(batch_df), batch_id, self._folder.child("reports")
            )
        sums = [F.sum(name).alias(name) for name in self._measures]
        totals = (
            self.current().unionByName(aggregate(batch_df)).groupBy(keys).agg(*sums)
        )
        self._totals.overwrite(totals.selectExpr("*", f"{batch_id}L AS increment"))
