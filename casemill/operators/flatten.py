"""Flattening of nested reports into staging rows. Source values are left unchanged."""

from pyspark.sql import DataFrame

from casemill.schemas import STAGED_DRUGS, STAGED_REACTIONS, STAGED_REPORTS, Staging


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Return one row per report with its top-level and patient fields."""
    return reports.selectExpr("*", "patient.*").selectExpr(*STAGED_REPORTS.names)


def flatten_drugs(reports: DataFrame) -> DataFrame:
    """Return one row per drug entry. A null or empty array produces no rows."""
    entries = reports.selectExpr("*", "inline(patient.drug)")
    return entries.selectExpr("*", "activesubstance.*").selectExpr(*STAGED_DRUGS.names)


def flatten_reactions(reports: DataFrame) -> DataFrame:
    """Return one row per reaction entry. A null or empty array produces no rows."""
    entries = reports.selectExpr("*", "inline(patient.reaction)")
    return entries.selectExpr(*STAGED_REACTIONS.names)


def flatten(reports: DataFrame) -> Staging:
    """Build the three staging tables separately to avoid a drug-reaction Cartesian product."""
    return Staging(
        flatten_reports(reports), flatten_drugs(reports), flatten_reactions(reports)
    )
