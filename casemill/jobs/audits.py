"""Read-only jobs that run data quality checks on the star schema and audit staging."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.validate import find_invalid_fields
from casemill.operators.versions import summarize_versions
from casemill.quality import checks, completeness, doses, raw_values, revisions
from casemill.sources.dataset import STAR_TABLE_NAMES, Dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 declared data quality checks and report pass, warn or error for each."""
    return checks.build_quality_report(
        Dataset(spark, data_dir).star(), STAR_TABLE_NAMES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary key values."""
    return checks.repeated_ids(Dataset(spark, data_dir).star(), STAR_TABLE_NAMES)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null in a required column."""
    return checks.missing_values(Dataset(spark, data_dir).star(), STAR_TABLE_NAMES)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that have no parent row."""
    return checks.orphan_keys(Dataset(spark, data_dir).star(), STAR_TABLE_NAMES)


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    accepted: tuple[str, ...] = checks.ACCEPTED_ROLES,
) -> DataFrame:
    """Find drug roles outside the accepted set."""
    return checks.unaccepted_roles(Dataset(spark, data_dir).star(), accepted)


def check_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose drug or reaction rows have duplicate keys at the fact table's grain."""
    return checks.broken_grain(Dataset(spark, data_dir).star(), STAR_TABLE_NAMES)


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness, including 'unknown' placeholders that pass not-null checks."""
    return completeness.column_profile(
        Dataset(spark, data_dir).star(), STAR_TABLE_NAMES
    )


def dose_outliers(
    spark: SparkSession, data_dir: str, min_orders_off: float = 3
) -> DataFrame:
    """Find per-substance dose outliers extreme enough to suggest a unit error."""
    return doses.dose_outliers(Dataset(spark, data_dir).star(), min_orders_off)


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid ids, dates, ages and weights that block a staged report from being published."""
    return find_invalid_fields(Dataset(spark, data_dir).table("staged_reports"))


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each staged report, by file order."""
    return summarize_versions(Dataset(spark, data_dir).table("staged_reports"))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff pending revisions against published reports on seriousness, substances and reactions."""
    dataset = Dataset(spark, data_dir)
    return revisions.find_revision_changes(dataset.staging(), dataset.star())


def stale_children_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substances and reactions that remain in staging after a revision removed them."""
    return revisions.find_stale_child_rows(Dataset(spark, data_dir).staging())


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged rows per file as current, superseded, invalid or orphaned."""
    return revisions.reconcile_loads(Dataset(spark, data_dir).staging())


def normalize_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product name to its normalized form."""
    return raw_values.profile_product_spellings(
        Dataset(spark, data_dir).table("staged_drugs")
    )


def normalize_substance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw substance name to its normalized form."""
    return raw_values.profile_substance_spellings(
        Dataset(spark, data_dir).table("staged_drugs")
    )


def normalize_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw reaction term to its normalized form, showing which terms are merged."""
    return raw_values.profile_reaction_spellings(
        Dataset(spark, data_dir).table("staged_reactions")
    )


def parse_partial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw treatment date (day, month or year precision) to its parsed date."""
    return raw_values.profile_treatment_dates(
        Dataset(spark, data_dir).table("staged_drugs")
    )


def parse_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw dose to its parsed amount and unit."""
    return raw_values.profile_doses(Dataset(spark, data_dir).table("staged_drugs"))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw codes that are missing from the lookup tables."""
    return raw_values.find_unmapped_codes(Dataset(spark, data_dir).staging())


def drug_dedup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug entries that are deduplicated despite conflicting values, such as 5 mg and 5 g."""
    return raw_values.find_drug_dedup_conflicts(
        Dataset(spark, data_dir).staging().drugs
    )


def product_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product name misspellings that remain distinct after normalization."""
    return raw_values.cluster_product_variants(
        Dataset(spark, data_dir).table("staged_drugs")
    )
