"""Warehouse-wide maintenance jobs: rebuild, refresh and repair."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, isnull, lit

from casemill.functions.names import NameRules
from casemill.operators.merge import union_all
from casemill.operators.validate import get_rejected_reports
from casemill.operators.versions import get_current_versions
from casemill.plans.publish import Release
from casemill.quality import checks
from casemill.quality.faults import add_quarantine_reasons
from casemill.runtime import run_concurrently, stored
from casemill.schemas import Staging
from casemill.sources import warehouse as tables
from casemill.sources.warehouse import Table, Warehouse

PUBLISHED_TABLES = (*tables.CLEANED_TABLES, *tables.STAR_TABLES)


def rebuild(warehouse: Warehouse, staged: Staging | None = None) -> None:
    """Rebuild the cleaned tables and the star schema from staging alone.

    The previous build is discarded: dimension ids restart at 1, and reports that are not in
    staging are dropped. ``staged`` defaults to the warehouse's own staging tables.
    """
    overwrite_tables = (*PUBLISHED_TABLES, tables.REPORT_VERSIONS)
    _republish(warehouse, staged or warehouse.staging(), overwrite_tables)


def refresh(
    warehouse: Warehouse, rules: NameRules, release: Release | None = None
) -> None:
    """Reprocess and publish all staged data under new ``rules``, which also apply to later loads.

    Unlike a rebuild, this preserves all drug ids and any reports that are not in staging.

    ``release`` is the result of a preceding :func:`casemill.plans.load.publish_pending` call. Its
    selected versions are reused unless staging has changed since.
    """
    rules.check(warehouse.spark)
    warehouse.save_progress(removals=asdict(rules))
    _republish(warehouse, warehouse.staging(), tables.CLEANED_TABLES, release)


def _republish(
    warehouse: Warehouse,
    staged: Staging,
    overwrite_tables: tuple[Table, ...],
    release: Release | None = None,
) -> None:
    if release is not None and release.was_published_from(staged):
        release.republish(overwrite_tables)
        return
    run_concurrently(
        warehouse.spark,
        lambda: Release(
            warehouse, get_current_versions(staged.reports), anew=overwrite_tables
        ).publish(staged),
        lambda: warehouse[tables.REJECTED_REPORTS].overwrite(
            get_rejected_reports(staged.reports)
        ),
    )
    warehouse.save_progress(staging_pending=False)


def repair(warehouse: Warehouse) -> DataFrame:
    """Quarantine the fact rows that fail a data quality check of severity 'error'.

    Only id ranges with failing rows are rewritten, and only after those rows are quarantined. The
    repair is idempotent, even after a partial run. The dimension table is unchanged. Returns the
    results of all data quality checks on the repaired tables.
    """
    spark, star = warehouse.spark, warehouse.star()
    flagged_dfs = run_concurrently(
        spark, *[partial(stored, df) for df in add_quarantine_reasons(star)]
    )

    def quarantine_failing_rows(fact: Table, df: DataFrame) -> None:
        quarantine = warehouse[tables.QUARANTINE_TABLES[fact]]
        failing_rows = df.filter("reason IS NOT NULL")
        ranges = fact.partitioning.of(failing_rows)
        quarantine.append(failing_rows.exceptAll(quarantine.read(ranges)))
        in_ranges = expr(fact.partitioning.value).isin(ranges)
        warehouse[fact].overwrite(df.filter(in_ranges & isnull("reason")), ranges)

    facts = zip(tables.FACT_TABLES, flagged_dfs, strict=True)
    run_concurrently(
        spark, *[partial(quarantine_failing_rows, fact, df) for fact, df in facts]
    )
    return stored(checks.build_quality_report(warehouse.star()))


def get_table_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct report count of each cleaned and gold table."""

    def get_counts(table: Table) -> DataFrame:
        report_count = (
            count_distinct(table.report_key) if table.report_key else lit(None)
        )
        return warehouse.read(table).agg(
            lit(table.full_name).alias("table_name"),
            count("*").alias("row_count"),
            report_count.cast("bigint").alias("reports"),
        )

    return union_all(map(get_counts, PUBLISHED_TABLES))
