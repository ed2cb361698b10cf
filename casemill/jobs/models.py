"""Jobs that fit a model to a dataset and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemill.models import clusters, forecast, imputation, seriousness, shrinkage
from casemill.sources.dataset import Dataset


def serious_report_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Train on earlier reports and predict the probability that each later report is serious."""
    return seriousness.score_reports(Dataset(spark, data_dir).star(), train_before)


def impute_missing_substance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a substance for the products that were reported without one."""
    return imputation.impute_missing_substance(
        Dataset(spark, data_dir).table("staged_drugs")
    )


def substance_reaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster substances with similar reaction profiles."""
    return clusters.substance_reaction_clusters(Dataset(spark, data_dir).star())


def forecast_substance_volume(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    training_months: int = 21,
) -> DataFrame:
    """Forecast each substance's report volume three months ahead and compare it with actuals."""
    star = Dataset(spark, data_dir).star()
    return forecast.forecast_substance_volume(star, first_month, training_months)


def shrunk_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score substance-reaction pairs with shrinkage so low counts do not dominate the ranking."""
    return shrinkage.shrunk_signal_scores(Dataset(spark, data_dir).star())
