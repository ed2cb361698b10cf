"""Convert micro-batches of report versions into a changelog of inserts and retractions.

Revisions can arrive arbitrarily late, so there is no watermark and state is never evicted. Each
report's current version is stored in a table partitioned by id range, and a micro-batch reads and
rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from casemill.operators.versions import keep_latest_versions
from casemill.runtime import stored
from casemill.sources.folder import Folder
from casemill.sources.partitioned import PartitionedTable, by_id_range


def build_changelog(
    versions_df: DataFrame, batch_id: int, state_folder: Folder
) -> DataFrame:
    """Upsert the highest ``version`` per ``id`` into the state table and return the changes.

    Versions may arrive out of order. When one becomes current, its payload is emitted with
    ``change`` 1 and the previous payload is retracted with -1. Stale and duplicate versions emit
    nothing, so summing ``change`` counts each report once.

    Each state row records the micro-batch it arrived in and the payload it replaced, so replaying
    the last micro-batch after a failure produces the same changes.
    """
    content = struct(*versions_df.drop("id", "version").columns).alias("content")
    incoming_df = stored(
        keep_latest_versions(versions_df.select("id", "version", content)).withColumn(
            "increment", lit(batch_id).cast("long")
        )
    )
    schema = incoming_df.withColumn("replaced", col("content")).schema
    state_table = PartitionedTable(state_folder, schema, by_id_range("id"))
    affected_partitions = state_table.partitioning.of(incoming_df)

    existing_df = state_table.read(affected_partitions).selectExpr(
        "id", "struct(*) AS held"
    )
    new_state_expr = "struct(id, version, content, increment, held.content AS replaced)"
    state_table.overwrite(
        existing_df.join(incoming_df, "id", "full")
        .selectExpr(
            f"IF(held IS NULL OR version > held.version, {new_state_expr}, held) AS report"
        )
        .select("report.*"),
        affected_partitions,
    )
    return (
        state_table.read(affected_partitions)
        .filter(f"increment = {batch_id} AND NOT content <=> replaced")
        .selectExpr("id", "stack(2, content, 1L, replaced, -1L) AS (content, change)")
        .filter("content IS NOT NULL")
        .select("id", "content.*", "change")
    )
