"""Single-table refresh jobs, for repairs and for testing rule changes.

Since each job populates only one table, none marks a file as loaded or a version as published. A
later load therefore still processes those files and versions for all the other tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemill.functions.names import NameRules
from casemill.operators import clean, flatten, validate
from casemill.operators.manifest import get_new_files
from casemill.operators.merge import IGNORED, guard_against_backfill, upsert
from casemill.operators.versions import get_current_versions
from casemill.plans.publish import (
    Release,
    extend_dimension,
    build_partitioned_drug_facts,
)
from casemill.runtime import run_concurrently, stored
from casemill.schemas import Staging
from casemill.sources import warehouse as tables
from casemill.sources.folder import Folder
from casemill.sources.pages import explode_reports, read_pages
from casemill.sources.warehouse import Table, Warehouse

_FLATTENERS = {
    tables.STAGED_REPORTS: flatten.flatten_reports,
    tables.STAGED_DRUGS: flatten.flatten_drugs,
    tables.STAGED_REACTIONS: flatten.flatten_reactions,
}

# Upsert keys: an incoming row replaces a staged row when these raw columns match.
_STAGING_KEYS = {
    tables.STAGED_REPORTS: ["safetyreportid"],
    tables.STAGED_DRUGS: [
        "safetyreportid",
        "medicinalproduct",
        "activesubstancename",
        "drugcharacterization",
        "drugstartdate",
        "drugstructuredosagenumb",
    ],
    tables.STAGED_REACTIONS: ["safetyreportid", "reactionmeddrapt", "reactionoutcome"],
}


def _replace_tables(warehouse: Warehouse, dfs_by_table: dict[Table, DataFrame]) -> None:
    writes = [
        partial(warehouse[table].overwrite, df) for table, df in dfs_by_table.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def _load_name_rules(warehouse: Warehouse) -> NameRules:
    return NameRules(**warehouse.progress().removals)


def _count_drug_spellings(warehouse: Warehouse, drugs: DataFrame) -> DataFrame:
    return clean.count_drug_spellings(
        drugs.filter(validate.report_id().isNotNull()), _load_name_rules(warehouse)
    )


def upsert_staging(warehouse: Warehouse, table: Table, landing: Folder) -> None:
    """Upsert rows from page files not yet in a staging table, matching on the table's raw key.

    Unlike a load, which only appends to staging, this rewrites the table and drops existing rows
    that match incoming ones. The next load stages these files again in all three tables.
    """
    existing_df = warehouse.read(table)
    new_files = stored(
        get_new_files(landing.listing(), existing_df.select("source_file").distinct())
    )
    incoming_df = stored(
        _FLATTENERS[table](explode_reports(read_pages(landing, new_files)))
    )
    months = {
        *warehouse.progress().unfinished_months,
        *table.partitioning.of(incoming_df),
    }
    warehouse.save_progress(unfinished_months=sorted(months))
    # Entry keys have nullable columns and match null-safely; reports with null ids must not match.
    merged_df = upsert(
        existing_df, incoming_df, _STAGING_KEYS[table], table != tables.STAGED_REPORTS
    )
    warehouse[table].overwrite(merged_df)


def refresh_cleaned_events(
    warehouse: Warehouse, reports: DataFrame, strict: bool = False
) -> None:
    """Rebuild the cleaned events from all valid staged versions, rejecting invalid ones.

    In ``strict`` mode an invalid row fails the run before anything is written.
    """
    if strict:
        validate.require_valid(reports)
    cleaned_df = clean.clean_events(reports.filter(validate.is_valid()))
    rejected_df = validate.get_rejected_reports(reports)
    _replace_tables(
        warehouse,
        {tables.CLEANED_EVENTS: cleaned_df, tables.REJECTED_REPORTS: rejected_df},
    )


def refresh_cleaned_drugs(warehouse: Warehouse, drugs: DataFrame) -> None:
    """Rebuild the cleaned drugs from all versions, rejecting rows without an id."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[tables.REJECTED_DRUGS].overwrite(
            validate.get_rejected_entries(drugs)
        ),
        lambda: warehouse[tables.CLEANED_DRUGS].overwrite(
            clean.clean_drugs(drugs, _load_name_rules(warehouse))
        ),
    )


def refresh_cleaned_reactions(warehouse: Warehouse, reactions: DataFrame) -> None:
    """Rebuild the cleaned reactions from all versions, rejecting rows without an id."""
    cleaned_df = clean.clean_reactions(reactions, _load_name_rules(warehouse))
    rejected_df = validate.get_rejected_entries(reactions)
    _replace_tables(
        warehouse,
        {tables.CLEANED_REACTIONS: cleaned_df, tables.REJECTED_REACTIONS: rejected_df},
    )


def merge_dimension(warehouse: Warehouse, drugs: DataFrame) -> None:
    """Assign ids to new product/substance pairs in staging, including superseded versions."""
    extend_dimension(warehouse, _count_drug_spellings(warehouse, drugs))


def _merge_events(warehouse: Warehouse, versions: DataFrame) -> None:
    release = Release(warehouse, versions)
    release.put(tables.EVENT_FACT, release.events)


def merge_event_fact(warehouse: Warehouse, reports: DataFrame) -> None:
    """Upsert the current staged versions into the event fact table by id (last write wins)."""
    _merge_events(warehouse, get_current_versions(reports))


def merge_event_fact_guarded(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Like :func:`merge_event_fact`, but ignore versions transmitted before the stored one.

    Returns each incoming ``id`` with its ``action``, ``incoming_date`` and ``stored_date``.
    """
    versions = stored(get_current_versions(reports))
    classified_df = guard_against_backfill(
        clean.clean_events(versions), warehouse.read(tables.EVENT_FACT)
    )
    actions = stored(
        classified_df.selectExpr(
            "id", "action", "transmission_date AS incoming_date", "stored_date"
        )
    )
    _merge_events(
        warehouse,
        versions.join(actions.filter(col("action") == IGNORED), "id", "left_anti"),
    )
    return actions


def merge_drug_fact(warehouse: Warehouse, staged: Staging) -> None:
    """Replace the drug rows of every staged report with those of its current version."""
    release, spellings = run_concurrently(
        warehouse.spark,
        lambda: Release(warehouse, get_current_versions(staged.reports)),
        lambda: _count_drug_spellings(warehouse, staged.drugs),
    )
    extend_dimension(warehouse, spellings)
    cleaned_df = release.cleaned(clean.clean_drugs, staged.drugs)
    release.put(tables.DRUG_FACT, build_partitioned_drug_facts(warehouse, cleaned_df))


def merge_reaction_fact(warehouse: Warehouse, staged: Staging) -> None:
    """Replace the reaction rows of every staged report with those of its current version."""
    release = Release(warehouse, get_current_versions(staged.reports))
    release.put(
        tables.REACTION_FACT, release.cleaned(clean.clean_reactions, staged.reactions)
    )
