"""Jobs that load the whole warehouse. Each reads its result back from the published tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from casemill.analytics.published import published_reports
from casemill.analytics.relations import count_by, drugs_with_names
from casemill.functions.names import NameRules
from casemill.jobs.landing import SNAPSHOT_DAY
from casemill.jobs.workspace import DATASET_NAMES, Workspace
from casemill.operators.manifest import DEFAULT_BATCH_SIZE
from casemill.operators.merge import union_all
from casemill.plans import backlog, maintenance
from casemill.plans.ingest import DEFAULT_FIRST_DAY
from casemill.plans.load import load_late, load_unseen, publish_pending
from casemill.runtime import run_concurrently, prevent_broadcast, stored
from casemill.sources.warehouse import (
    QUARANTINE_TABLES,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)

# Strip dosage form suffixes from product names; the standard rules keep them.
WITHOUT_DOSAGE_FORMS = NameRules(
    product=r"\s(tablets|injection|oral solution|soft-cap|patch)$"
)


def load_warehouse_initial(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all page files into an empty warehouse as one batch; return one row per drug fact."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse()
    load_unseen(warehouse, workspace.restored_bronze())
    reports = published_reports(warehouse).withColumnRenamed("id", "event_id")
    return reports.join(drugs_with_names(warehouse.star()), "event_id", "left").select(
        "event_id",
        "drug_id",
        "medicinal_product",
        "active_substance",
        "drug_role",
        "drug_start_date",
        "dosage",
        "transmission_date",
        "serious",
        "reaction_rows",
    )


def load_warehouse_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage new files and merge all unpublished staging rows into the existing star schema."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse, bronze = run_concurrently(
        spark,
        lambda: workspace.warehouse(*STAGING_TABLES, *STAR_TABLES),
        workspace.restored_bronze,
    )
    load_unseen(warehouse, bronze)
    return published_reports(warehouse).select(
        "id",
        "transmission_date",
        "serious",
        isnotnull("source_file").alias("loaded"),
        "drug_rows",
        "reaction_rows",
        "first_substance",
    )


def drain_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    batches_at_once: int | None = None,
) -> DataFrame:
    """Merge all files after the saved cursor into the existing star schema in batches."""
    workspace = Workspace(spark, data_dir, work_dir)
    cursor = workspace.data.cursor("load").last_file
    warehouse, bronze = run_concurrently(
        spark,
        lambda: workspace.warehouse(*STAR_TABLES, cursor=cursor),
        workspace.restored_bronze,
    )
    backlog.drain_backlog(warehouse, bronze, batch_size, batches_at_once)
    prior_ids = (
        workspace.data.table("history_events")
        .selectExpr("id", "true AS revised")
        .distinct()
    )
    return (
        published_reports(warehouse, loaded_only=True)
        .select(
            "id",
            "source_file",
            "transmission_date",
            "serious",
            "drug_rows",
            "reaction_rows",
        )
        .join(prevent_broadcast(prior_ids), "id", "left")
        .fillna({"revised": False})
    )


def load_late_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Drain the backlog, then load files behind the cursor without overwriting newer versions."""
    workspace = Workspace(spark, data_dir, work_dir)
    cursor = workspace.data.cursor("load").last_file
    bronze = workspace.restored_bronze()
    warehouse = workspace.warehouse(*STAGING_TABLES, *STAR_TABLES, cursor=cursor)
    publish_pending(warehouse)
    backlog.drain_backlog(warehouse, bronze, batch_size)
    actions = load_late(warehouse, bronze)
    return (
        published_reports(warehouse, loaded_only=True)
        .select(
            "id",
            "source_file",
            "transmission_date",
            "serious",
            "drug_rows",
            "reaction_rows",
        )
        .join(actions, "id", "left")
    )


def strict_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    batches_at_once: int | None = None,
) -> DataFrame:
    """Load each batch atomically, stopping at the first batch that contains an invalid report."""
    workspace = Workspace(spark, data_dir, work_dir)
    bronze = workspace.restored_bronze()
    return backlog.drain_backlog_strict(
        workspace.warehouse(), bronze, batch_size, batches_at_once
    )


def ingest_and_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = SNAPSHOT_DAY,
    batch_size: int = DEFAULT_BATCH_SIZE,
    batches_at_once: int | None = None,
) -> DataFrame:
    """Run the pipeline end to end, from the feed through JSON pages to the star schema."""
    workspace = Workspace(spark, data_dir, work_dir)
    feed = workspace.data.table("feed_reports")
    warehouse = workspace.warehouse()
    backlog.ingest_and_load(
        feed,
        workspace.bronze,
        warehouse,
        last_day,
        first_day,
        batch_size,
        batches_at_once,
    )
    return published_reports(warehouse).select(
        "id",
        "transmission_date",
        "serious",
        "patient_sex",
        "drug_rows",
        "reaction_rows",
        "substances",
        "fatal",
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned tables and the star schema from staging, and return table counts."""
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse()
    maintenance.rebuild(warehouse, workspace.data.staging())
    return maintenance.get_table_counts(warehouse)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: NameRules = WITHOUT_DOSAGE_FORMS,
) -> DataFrame:
    """Publish staging, refresh with new name rules, and compare fact row counts per drug id."""
    warehouse = Workspace(spark, data_dir, work_dir).warehouse(
        *STAGING_TABLES, *STAR_TABLES
    )

    def count_rows_per_drug(count_col: str) -> DataFrame:
        star = warehouse.star()
        counts = count_by(star.drugs, ["drug_id"], count_col).withColumnRenamed(
            "drug_id", "id"
        )
        return star.ingredients.join(prevent_broadcast(counts), "id", "left").fillna(
            0, count_col
        )

    published = publish_pending(warehouse)
    counts_before = stored(
        count_rows_per_drug("drug_rows_before").select("id", "drug_rows_before")
    )
    maintenance.refresh(warehouse, rules, published)
    return (
        count_rows_per_drug("drug_rows_after")
        .join(prevent_broadcast(counts_before), "id", "left")
        .selectExpr(
            "id",
            "medicinal_product",
            "active_substance",
            "drug_rows_before IS NULL AS added",
            "zeroifnull(drug_rows_before) AS drug_rows_before",
            "drug_rows_after",
        )
    )


def repair_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail a data quality check, and count all rows by report and outcome."""
    warehouse = Workspace(spark, data_dir, work_dir).warehouse(*STAR_TABLES)
    maintenance.repair(warehouse)

    def count_outcomes(fact: Table) -> DataFrame:
        valid_rows = warehouse.read(fact).withColumn("reason", lit("kept"))
        all_rows = valid_rows.unionByName(warehouse.read(QUARANTINE_TABLES[fact]))
        date_expr = (
            "transmission_date"
            if "transmission_date" in all_rows.columns
            else "date(NULL)"
        )
        return all_rows.groupBy(
            lit(DATASET_NAMES[fact]).alias("table_name"),
            col(fact.report_key).alias("report_id"),
            col("reason").alias("outcome"),
        ).agg(
            expr("count(*) AS row_count"),
            expr(f"max({date_expr}) AS transmission_date"),
        )

    return union_all(map(count_outcomes, QUARANTINE_TABLES))
