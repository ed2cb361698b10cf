"""Streaming ingestion of page files into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casemill.operators.manifest import get_new_files
from casemill.plans.load import load_pages
from casemill.runtime import set_conf_if_unset, get_shuffle_partitions
from casemill.sources.folder import Folder
from casemill.sources.pages import filter_page_files, parse_pages
from casemill.sources.warehouse import LOADED_FILES, Warehouse

DEFAULT_FILES_PER_INCREMENT = 1000
# Capped because the driver holds the status of every file in a micro-batch.
_MAX_FILES_PER_INCREMENT = 50_000

# By default the file source ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def start_loading(
    warehouse: Warehouse,
    landing: Folder,
    files_per_increment: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load page files as they arrive, in any order; older versions never overwrite newer ones.

    The query stops after processing all available files, unless a trigger ``interval`` such as
    ``'1 minute'`` is given. The checkpoint is stored in the warehouse, so a restart reads only new
    files. If a micro-batch is replayed after it was published, its files are already recorded as
    loaded and are skipped.

    Revisions cause each micro-batch to rewrite most of the fact data, so ``files_per_increment``
    defaults to half the number of files in the landing folder at startup, clamped between
    1,000 and 50,000.
    """
    spark = warehouse.spark
    num_partitions = get_shuffle_partitions(warehouse.spark)
    if files_per_increment is None:
        half_file_count = (landing.listing().count() + 1) // 2
        files_per_increment = min(
            max(DEFAULT_FILES_PER_INCREMENT, half_file_count), _MAX_FILES_PER_INCREMENT
        )
    # By default, Spark launches one listing task per file and one read task per few files.
    set_conf_if_unset(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        num_partitions,
    )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_files = get_new_files(
            batch_df.coalesce(num_partitions), warehouse.read(LOADED_FILES)
        )
        load_pages(warehouse, parse_pages(new_files))

    file_stream = (
        spark.readStream.option("maxFilesPerTrigger", files_per_increment)
        .option("maxFileAge", _MAX_FILE_AGE)
        .text(landing.uri, wholetext=True, pathGlobFilter="*.json")
        .selectExpr("_metadata.file_name", "value AS body")
    )
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        filter_page_files(file_stream)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", warehouse.folder.child("stream_checkpoint").uri)
        .trigger(**trigger)
        .start()
    )
