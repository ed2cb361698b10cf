"""Per-report summary of the warehouse contents, for auditing a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from casemill.runtime import prevent_broadcast
from casemill.sources.warehouse import REPORT_VERSIONS, Warehouse


def published_reports(warehouse: Warehouse, loaded_only: bool = False) -> DataFrame:
    """Return every event row with its ``source_file`` and aggregates of its child rows.

    ``source_file`` is null for reports not written by a load. The aggregates are ``drug_rows``,
    ``substances`` (distinct count), ``first_substance`` (first in sort order), ``reaction_rows``
    and ``fatal`` (whether any reaction was fatal). ``loaded_only`` filters out reports not written
    by a load before their child rows are aggregated.
    """
    star = warehouse.star()
    source_files = warehouse.read(REPORT_VERSIONS).select("id", "source_file")
    if loaded_only:
        loaded_ids = prevent_broadcast(source_files.selectExpr("id AS event_id"))
        star = star._replace(
            drugs=star.drugs.join(loaded_ids, "event_id", "left_semi"),
            reactions=star.reactions.join(loaded_ids, "event_id", "left_semi"),
        )
    drug_summary = (
        star.drugs.join(
            star.ingredients.withColumnRenamed("id", "drug_id"), "drug_id", "left"
        )
        .groupBy(col("event_id").alias("id"))
        .agg(
            count("*").alias("drug_rows"),
            count_distinct("active_substance").alias("substances"),
            F.min("active_substance").alias("first_substance"),
        )
    )
    reaction_summary = star.reactions.groupBy(col("event_id").alias("id")).agg(
        count("*").alias("reaction_rows"),
        expr("bool_or(reaction_outcome = 'fatal') AS fatal"),
    )
    return (
        star.events.join(
            prevent_broadcast(source_files), "id", "inner" if loaded_only else "left"
        )
        .join(prevent_broadcast(drug_summary), "id", "left")
        .join(prevent_broadcast(reaction_summary), "id", "left")
        .fillna({"drug_rows": 0, "substances": 0, "reaction_rows": 0, "fatal": False})
    )
