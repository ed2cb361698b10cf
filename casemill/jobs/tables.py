"""Jobs that refresh a single warehouse table and return its rows as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count

from casemill.jobs.workspace import Workspace
from casemill.plans import single_table
from casemill.sources import warehouse as tables
from casemill.sources.warehouse import Table


def _stage(workspace: Workspace, table: Table) -> DataFrame:
    # Always include the staged reports, because they track which files are already loaded.
    warehouse = workspace.warehouse(table, tables.STAGED_REPORTS)
    single_table.upsert_staging(warehouse, table, workspace.restored_bronze())
    return warehouse.read(table)


def stage_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten reports from new page files and upsert them into staging by raw id."""
    return _stage(Workspace(spark, data_dir, work_dir), tables.STAGED_REPORTS)


def stage_drugs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode drugs from new page files and upsert them into staging by a six-column key."""
    return _stage(Workspace(spark, data_dir, work_dir), tables.STAGED_DRUGS)


def stage_reactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode reactions from new page files and upsert them by id, term and outcome."""
    return _stage(Workspace(spark, data_dir, work_dir), tables.STAGED_REACTIONS)


def clean_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the cleaned report table. Invalid rows are rejected, or fail a ``strict`` run."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse()
    single_table.refresh_cleaned_events(
        warehouse, workspace.data.table("staged_reports"), strict
    )
    return warehouse.read(tables.CLEANED_EVENTS)


def clean_drugs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned drug table: normalize names, decode fields and deduplicate rows."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse()
    single_table.refresh_cleaned_drugs(warehouse, workspace.data.staging().drugs)
    return warehouse.read(tables.CLEANED_DRUGS)


def clean_reactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned reaction table: one row per report and normalized term."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse()
    single_table.refresh_cleaned_reactions(
        warehouse, workspace.data.staging().reactions
    )
    return warehouse.read(tables.CLEANED_REACTIONS)


def dim_drug_ingredient(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add new name pairs to the drug dimension with sequential ids; existing ids never change."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse(tables.DRUG_DIMENSION)
    single_table.merge_dimension(warehouse, workspace.data.table("staged_drugs"))
    return warehouse.read(tables.DRUG_DIMENSION)


def fact_event(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the current staged versions into the event fact table by id (last write wins)."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse(tables.EVENT_FACT)
    single_table.merge_event_fact(warehouse, workspace.data.table("staged_reports"))
    return warehouse.read(tables.EVENT_FACT)


def fact_event_drug(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve drug names to dimension ids and replace each staged report's drug fact rows."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse(tables.DRUG_FACT, tables.DRUG_DIMENSION)
    single_table.merge_drug_fact(warehouse, workspace.data.staging())
    return warehouse.read(tables.DRUG_FACT)


def fact_event_reaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace each staged report's reaction fact rows, removing any stale reactions."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse(tables.REACTION_FACT)
    single_table.merge_reaction_fact(warehouse, workspace.data.staging())
    return warehouse.read(tables.REACTION_FACT)


def backfill_guarded_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert reports without overwriting newer versions, and return the merge actions taken."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse(tables.EVENT_FACT)
    actions = single_table.merge_event_fact_guarded(
        warehouse, workspace.data.table("staged_reports")
    )
    merged = (
        warehouse.read(tables.EVENT_FACT)
        .groupBy("id")
        .agg(count("*").alias("final_rows"), bool_or("serious").alias("final_serious"))
    )
    return actions.join(merged, "id")
