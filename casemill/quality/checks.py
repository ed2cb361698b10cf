"""Data quality checks for the star schema, with a summary report and failure details.

Checks refer to tables by their :class:`~casemill.schemas.StarSchema` field. ``names`` maps each
field to the table name used in the output, which defaults to its warehouse name.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from casemill.functions.codes import DRUG_ROLES
from casemill.functions.names import UNKNOWN
from casemill.operators.merge import union_all
from casemill.schemas import StarSchema
from casemill.sources.warehouse import STAR_TABLES

UNIQUE, NOT_NULL = "unique", "not_null"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"
PASS, WARN, ERROR = "pass", "warn", "error"

WAREHOUSE_TABLE_NAMES = dict(
    zip(StarSchema._fields, (table.name for table in STAR_TABLES), strict=True)
)
ACCEPTED_ROLES = (*DRUG_ROLES.values(), UNKNOWN)


@dataclass(frozen=True)
class Check:
    """A check on a single column. Relationship checks reference the ``id`` of ``parent``."""

    kind: str
    table: str
    column: str
    severity: str = ERROR
    parent: str | None = None
    accepted: tuple[str, ...] = ()


CHECKS = (
    Check(UNIQUE, "events", "id"),
    Check(UNIQUE, "ingredients", "id"),
    Check(NOT_NULL, "events", "id"),
    Check(NOT_NULL, "events", "transmission_date"),
    Check(NOT_NULL, "events", "serious"),
    Check(NOT_NULL, "drugs", "event_id"),
    Check(NOT_NULL, "drugs", "drug_id", WARN),
    Check(NOT_NULL, "reactions", "event_id"),
    Check(NOT_NULL, "reactions", "reaction_name"),
    Check(NOT_NULL, "ingredients", "id"),
    Check(NOT_NULL, "ingredients", "medicinal_product"),
    Check(NOT_NULL, "ingredients", "active_substance"),
    Check(RELATIONSHIPS, "drugs", "event_id", parent="events"),
    Check(RELATIONSHIPS, "drugs", "drug_id", parent="ingredients"),
    Check(RELATIONSHIPS, "reactions", "event_id", parent="events"),
    Check(ACCEPTED_VALUES, "drugs", "drug_role", WARN, accepted=ACCEPTED_ROLES),
)

# The child facts have no primary key, but should have one row per combination of these columns.
GRAINS = {
    "drugs": ["event_id", "drug_id", "drug_role", "drug_start_date", "dosage"],
    "reactions": ["event_id", "reaction_name"],
}

# SQL expressions for the report id and drug id that identify each table's rows in the output.
_ROW_IDS = {
    "events": ("id", "NULL"),
    "drugs": ("event_id", "drug_id"),
    "reactions": ("event_id", "NULL"),
    "ingredients": ("NULL", "id"),
}


def _get_checks_by_kind(kind: str) -> list[Check]:
    return [check for check in CHECKS if check.kind == kind]


def _group_not_null_checks_by_table() -> list[tuple[str, list[Check]]]:
    grouped = groupby(_get_checks_by_kind(NOT_NULL), lambda check: check.table)
    return [(table, list(checks)) for table, checks in grouped]


def _count_rows_by_key(
    star: StarSchema, key_check: Check, other_checks: Sequence[Check] = ()
) -> DataFrame:
    """Return the row ``count`` per value of the checked key, plus ``parent_id`` for foreign keys.

    ``other_checks`` share the scan: not-null checks add null counts, and accepted-values checks add
    grouping columns.
    """
    group_cols = [
        check.column for check in other_checks if check.kind == ACCEPTED_VALUES
    ]
    null_count_exprs = [
        f"count_if({c.column} IS NULL) AS no_{c.column}"
        for c in other_checks
        if c.kind == NOT_NULL
    ]
    grouped = getattr(star, key_check.table).groupBy(key_check.column, *group_cols)
    counts = grouped.agg(*map(expr, ["count(*) AS count", *null_count_exprs]))
    if key_check.parent is None:
        return counts
    # Use an outer join, because the optimizer would push an anti-join below the aggregation.
    parent_ids = (
        getattr(star, key_check.parent).selectExpr("id AS parent_id").distinct()
    )
    return counts.join(parent_ids, expr(f"{key_check.column} = parent_id"), "left")


def _failure_count_sql(check: Check) -> str:
    """Return the SQL aggregate that counts a check's failures from :func:`_count_rows_by_key`."""
    column = check.column
    accepted_sql = ", ".join(map(repr, check.accepted))
    return {
        UNIQUE: f"count_if({column} IS NOT NULL AND count > 1)",
        NOT_NULL: f"sum(no_{column})",
        RELATIONSHIPS: f"sum(count) FILTER (WHERE {column} IS NOT NULL AND parent_id IS NULL)",
        ACCEPTED_VALUES: f"count(DISTINCT IF({column} IN ({accepted_sql}), NULL, {column}))",
    }[check.kind]


def build_quality_report(
    star: StarSchema, names: dict[str, str] = WAREHOUSE_TABLE_NAMES
) -> DataFrame:
    """Run every check and return its ``failures`` and its ``status``: pass, warn or error.

    Uniqueness and accepted values count failing values; the other checks count failing rows. A
    table is scanned once for each of its keys, and its other checks share the last of these scans.
    """
    key_checks = _get_checks_by_kind(UNIQUE) + _get_checks_by_kind(RELATIONSHIPS)
    last_key_check = {key_check.table: key_check for key_check in key_checks}

    def run_checks(key_check: Check) -> DataFrame:
        other_checks = [
            check
            for check in CHECKS
            if check not in key_checks and last_key_check[check.table] == key_check
        ]
        structs_sql = ", ".join(
            f"struct('{names[check.table]}' AS table_name, '{check.column}' AS column_name,"
            f" '{check.kind}' AS check_name, '{check.severity}' AS severity,"
            f" coalesce({_failure_count_sql(check)}, 0) AS failures)"
            for check in (key_check, *other_checks)
        )
        results_df = _count_rows_by_key(star, key_check, other_checks).selectExpr(
            f"array({structs_sql}) AS verdicts"
        )
        return results_df.selectExpr("inline(verdicts)")

    status = expr(f"IF(failures = 0, '{PASS}', severity)")
    return union_all(map(run_checks, key_checks)).withColumn("status", status)


def repeated_ids(
    star: StarSchema, names: dict[str, str] = WAREHOUSE_TABLE_NAMES
) -> DataFrame:
    """Return duplicate primary keys; ``distinct_rows`` is 1 if the rows are exact duplicates."""

    def find_duplicates(check: Check) -> DataFrame:
        df = getattr(star, check.table).filter(isnotnull(check.column))
        return (
            df.groupBy(df.columns)
            .count()
            .groupBy(lit(names[check.table]).alias("table_name"), check.column)
            .agg(F.sum("count").alias("occurrences"), count("*").alias("distinct_rows"))
            .filter("occurrences > 1")
        )

    return union_all(map(find_duplicates, _get_checks_by_kind(UNIQUE)))


def missing_values(
    star: StarSchema, names: dict[str, str] = WAREHOUSE_TABLE_NAMES
) -> DataFrame:
    """Return one row for each null value in a required column."""

    def find_nulls(table: str, checks: list[Check]) -> DataFrame:
        report_id, drug_id = _ROW_IDS[table]
        required_cols = [check.column for check in checks]
        null_cols = array_compact(array(*[when(isnull(c), c) for c in required_cols]))
        return (
            getattr(star, table)
            .filter(" OR ".join(f"{column} IS NULL" for column in required_cols))
            .select(
                lit(names[table]).alias("table_name"),
                explode(null_cols).alias("column_name"),
                expr(f"CAST({report_id} AS bigint) AS report_id"),
                expr(f"CAST({drug_id} AS bigint) AS drug_id"),
            )
        )

    return union_all(
        find_nulls(table, checks) for table, checks in _group_not_null_checks_by_table()
    )


def orphan_keys(
    star: StarSchema, names: dict[str, str] = WAREHOUSE_TABLE_NAMES
) -> DataFrame:
    """Return the non-null foreign key values that have no parent row."""
    return union_all(
        _count_rows_by_key(star, check)
        .filter(f"{check.column} IS NOT NULL AND parent_id IS NULL")
        .select(lit(names[check.table]), lit(check.column), check.column, "count")
        .toDF("table_name", "column_name", "orphan_key", "orphan_rows")
        for check in _get_checks_by_kind(RELATIONSHIPS)
    )


def unaccepted_roles(
    star: StarSchema, accepted: tuple[str, ...] = ACCEPTED_ROLES
) -> DataFrame:
    """Return the drug roles outside the accepted set, with their row and report counts."""
    return (
        star.drugs.filter(isnotnull("drug_role") & ~col("drug_role").isin(*accepted))
        .groupBy("drug_role")
        .agg(
            count("*").alias("occurrences"), count_distinct("event_id").alias("reports")
        )
    )


def broken_grain(
    star: StarSchema, names: dict[str, str] = WAREHOUSE_TABLE_NAMES
) -> DataFrame:
    """Count duplicate grain keys and their extra rows per child fact table and report."""
    return union_all(
        getattr(star, table)
        .groupBy(grain)
        .count()
        .filter("count > 1")
        .groupBy(lit(names[table]).alias("table_name"), "event_id")
        .agg(expr("count(*) AS broken_keys"), expr("sum(count - 1) AS surplus_rows"))
        for table, grain in GRAINS.items()
    )
