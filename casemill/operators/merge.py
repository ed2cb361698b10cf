"""Unions and upserts for merging incoming rows into existing data."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from casemill.runtime import prevent_broadcast, prepare_for_skew_join

INSERTED = "inserted"
UPDATED = "updated"
IGNORED = "ignored"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key_columns: list[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Drop the existing rows whose key matches an incoming row, then append all incoming rows.

    The last write always wins. Set ``nulls_match`` to use null-safe equality for nullable keys,
    which would otherwise never match and accumulate duplicates.
    """
    operator = "<=>" if nulls_match else "="
    join_condition = expr(
        " AND ".join(
            f"standing.{name} {operator} incoming.{name}" for name in key_columns
        )
    )
    incoming_keys = prevent_broadcast(
        prepare_for_skew_join(incoming.select(key_columns).distinct())
    ).alias("incoming")
    return (
        existing.alias("standing")
        .join(incoming_keys, join_condition, "left_anti")
        .unionByName(incoming)
    )


def guard_against_backfill(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``stored_date`` and the merge ``action`` to cleaned events with unique ids.

    An event is ignored if the existing rows for its id have a transmission date and its own is
    null or earlier, so a report's date never moves backwards.
    """
    stored_dates = existing.groupBy("id").agg(
        F.max("transmission_date").alias("stored_date"), count("*").alias("stored_rows")
    )
    not_older = isnull("stored_date") | (col("transmission_date") >= col("stored_date"))
    action = (
        when(isnull("stored_rows"), INSERTED)
        .when(not_older, UPDATED)
        .otherwise(IGNORED)
    )
    joined = incoming.join(stored_dates, "id", "left")
    return joined.withColumn("action", action).drop("stored_rows")
