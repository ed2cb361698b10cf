"""Analytics jobs over a dataset's existing star schema."""

from pyspark.sql import DataFrame, SparkSession

from casemill.analytics import (
    adhoc,
    co_reporting,
    duplicates,
    exports,
    network,
    profiles,
    signals,
    sketches,
    volume,
)
from casemill.jobs.workspace import Workspace
from casemill.runtime import write_table
from casemill.sources.dataset import Dataset


def top_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 substances by report count, with the percentage of serious reports."""
    return volume.top_substances(Dataset(spark, data_dir).star())


def ingredient_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per ingredient, including those that list it only within a combination."""
    return volume.ingredient_report_counts(Dataset(spark, data_dir).star())


def monthly_report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by transmission month."""
    return volume.monthly_report_volume(Dataset(spark, data_dir).star())


def substance_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by substance and month."""
    return volume.substance_monthly_volume(Dataset(spark, data_dir).star())


def co_reported_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 substance pairs by serious reports, each pair ordered by dimension id."""
    return co_reporting.co_reported_drugs(Dataset(spark, data_dir).star())


def co_reported_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all substance pairs in serious reports, each pair ordered by name."""
    return co_reporting.co_reported_substances(Dataset(spark, data_dir).star())


def substance_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each substance's top 20 co-reported substances in serious reports."""
    return co_reporting.substance_partners(Dataset(spark, data_dir).star())


def drug_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge list of all pairs of distinct drugs within each report."""
    return co_reporting.drug_pairs(Dataset(spark, data_dir).star())


def gold_sql_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reports by substance and role with subtotals, using ad hoc SQL."""
    return adhoc.substance_role_rollup(Dataset(spark, data_dir).star())


def substance_seriousness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each substance's reports by seriousness flag, such as death or hospitalization."""
    return profiles.substance_seriousness_profile(Dataset(spark, data_dir).star())


def reaction_outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes per reaction: recovered, ongoing or fatal."""
    return profiles.reaction_outcome_profile(Dataset(spark, data_dir).star())


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each substance's reports by sex and ten-year age band."""
    return profiles.patient_demographics(Dataset(spark, data_dir).star())


def treatment_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize treatment duration per substance."""
    return profiles.treatment_duration(Dataset(spark, data_dir).star())


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from first receipt to transmission, by month and seriousness."""
    return profiles.reporting_lag(Dataset(spark, data_dir).star())


def top_reactions_per_substance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 reactions most often reported with each substance."""
    return signals.top_reactions_per_substance(Dataset(spark, data_dir).star())


def disproportionality_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting ratios to detect reactions disproportionately reported with a substance."""
    return signals.disproportionality_signals(Dataset(spark, data_dir).star())


def signal_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first month in which each safety signal was detectable."""
    return signals.signal_onsets(Dataset(spark, data_dir).star())


def adjusted_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting odds ratios adjusted for sex and age, to identify confounded signals."""
    return signals.adjusted_signals(Dataset(spark, data_dir).star())


def pair_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reaction rates for a substance pair with the rates for each substance alone."""
    return signals.pair_reaction_signals(Dataset(spark, data_dir).star())


def duplicate_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports that are exact duplicates of one case under different ids."""
    return duplicates.duplicate_case_groups(Dataset(spark, data_dir).star())


def substance_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate cases inflate each substance's report count."""
    return duplicates.substance_case_counts(Dataset(spark, data_dir).star())


def link_near_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link probable duplicate reports whose dates or details differ slightly."""
    return duplicates.link_near_duplicate_cases(Dataset(spark, data_dir).star())


def approx_substance_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct report counts per product, per substance and overall."""
    return sketches.approx_substance_reports(Dataset(spark, data_dir).star())


def approx_dose_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dose quantiles per substance and unit."""
    return sketches.approx_dose_quantiles(Dataset(spark, data_dir).star())


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent substance pairs in serious reports without counting every pair."""
    return sketches.approx_frequent_pairs(Dataset(spark, data_dir).star())


def co_report_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of co-reported substances."""
    return network.co_report_components(Dataset(spark, data_dir).star())


def substance_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each substance's centrality in the co-reporting graph of serious events."""
    return network.substance_centrality(Dataset(spark, data_dir).star())


def co_report_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of substances frequently co-reported in serious events."""
    return network.co_report_communities(Dataset(spark, data_dir).star())


def feed_top_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 substances by report count from the nested feed, without a warehouse."""
    return volume.feed_top_substances(Dataset(spark, data_dir).table("feed_reports"))


def substance_volume_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_months: int = 6,
    min_reports: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Find months where a substance's report volume spikes above its trailing baseline."""
    star = Dataset(spark, data_dir).star()
    return volume.substance_volume_spikes(star, baseline_months, min_reports, factor)


def frequent_substance_sets(
    spark: SparkSession, data_dir: str, min_reports: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of two or more substances across reports."""
    star = Dataset(spark, data_dir).star()
    return co_reporting.frequent_substance_sets(star, min_reports, min_share)


def serious_drug_extract(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a flat table of drug entries in serious reports, overwriting any previous extract."""
    workspace = Workspace(spark, data_dir, work_dir)
    extract = exports.serious_drug_extract(workspace.data.star())
    return write_table(extract, workspace.folder.child("serious_drugs").uri)


def report_case_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one nested record per report for case assessment, overwriting any previous export."""
    workspace = Workspace(spark, data_dir, work_dir)
    return write_table(
        exports.report_cases(workspace.data.star()), workspace.folder.child("cases").uri
    )
