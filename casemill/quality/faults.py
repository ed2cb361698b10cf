"""Flag fact rows with the first error-severity data quality check they fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct, when

from casemill.quality.checks import (
    CHECKS,
    ERROR,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
)
from casemill.runtime import prepare_for_skew_join, stored
from casemill.schemas import StarSchema


def add_quarantine_reasons(star: StarSchema) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the events, drugs and reactions with a quarantine ``reason``, null for valid rows.

    Events that pass the not-null checks are deduplicated by id, keeping the latest transmission
    date. Child rows must reference a retained event, so the remaining rows pass all fact checks.
    """
    columns = star.events.columns
    events = stored(star.events.withColumn("row_no", monotonically_increasing_id()))
    has_missing_value = expr(_missing_value_sql("events"))
    latest_row_no = F.max(
        struct("transmission_date", struct(*columns), "row_no")
    ).row_no
    valid_events = stored(
        events.filter(~has_missing_value)
        .groupBy("id")
        .agg(latest_row_no.alias("kept_no"))
    )
    reason = when(has_missing_value, NOT_NULL).when(
        col("row_no") != col("kept_no"), UNIQUE
    )
    flagged_events = events.join(valid_events, "id", "left").select(
        *columns, reason.alias("reason")
    )
    drug_ids = prepare_for_skew_join(star.ingredients.select("id").distinct())
    parents = star._replace(events=valid_events, ingredients=drug_ids)
    return (
        flagged_events,
        _flag_child_rows("drugs", parents),
        _flag_child_rows("reactions", parents),
    )


def _get_error_checks(kind: str, table: str) -> list[Check]:
    return [c for c in CHECKS if (c.kind, c.table, c.severity) == (kind, table, ERROR)]


def _missing_value_sql(table: str) -> str:
    return " OR ".join(
        f"{check.column} IS NULL" for check in _get_error_checks(NOT_NULL, table)
    )


def _flag_child_rows(table: str, star: StarSchema) -> DataFrame:
    df, orphan_conditions = getattr(star, table), []
    columns = df.columns
    for check in _get_error_checks(RELATIONSHIPS, table):
        parent_ids = getattr(star, check.parent).selectExpr(f"id AS {check.parent}_id")
        df = df.join(parent_ids, expr(f"{check.column} = {check.parent}_id"), "left")
        orphan_conditions.append(
            f"{check.column} IS NOT NULL AND {check.parent}_id IS NULL"
        )
    reason = when(expr(_missing_value_sql(table)), NOT_NULL).when(
        expr(" OR ".join(orphan_conditions)), RELATIONSHIPS
    )
    return df.select(*columns, reason.alias("reason"))
