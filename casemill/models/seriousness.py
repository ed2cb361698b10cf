"""Triage model that predicts report seriousness from drug, reaction and patient features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from casemill.analytics.exports import report_cases
from casemill.analytics.relations import report_rows
from casemill.functions.measures import age_in_years
from casemill.runtime import make_scratch_path, materialize_with_metrics
from casemill.schemas import StarSchema

_NUM_HASHED_FEATURES = 1 << 16

# Precision of the Gaussian prior on each weight (L2 regularization). A feature needs a few dozen
# reports to outweigh the prior.
_PRIOR_PRECISION = 4.0

# Seriousness flags and reaction outcomes must be excluded to avoid label leakage.
_FEATURES_SQL = """concat(
    transform(substances, name -> 'substance=' || name),
    transform(reactions, name -> 'reaction=' || name),
    array_compact(array(
        'sex=' || sex,
        'decade=' || floor(age / 10),
        'substances=' || floor(log2(1 + size(substances))),
        'reactions=' || floor(log2(1 + size(reactions)))
    ))
)"""


def extract_report_features(star: StarSchema) -> DataFrame:
    """Return ``id``, ``transmission_date``, ``serious`` and string ``traits`` per dated report."""
    age_years = age_in_years(col("patient_onset_age"), col("patient_onset_age_unit"))
    patients = (
        report_rows(star)
        .groupBy(col("event_id").alias("id"))
        .agg(F.min("patient_sex").alias("sex"), F.min(age_years).alias("age"))
    )
    dated_reports = (
        report_cases(star).filter("transmission_date IS NOT NULL").join(patients, "id")
    )
    return dated_reports.selectExpr(
        "id", "transmission_date", "serious", f"{_FEATURES_SQL} AS traits"
    )


def score_reports(
    star: StarSchema, train_before: date, max_steps: int = 1000
) -> DataFrame:
    """Train a logistic regression on reports before ``train_before`` and ``score`` the rest.

    Feature hashing keeps the model size independent of the vocabulary and handles unseen names.
    Training runs until the loss converges and raises ``RuntimeError`` if it reaches ``max_steps``
    iterations.
    """
    is_training = col("transmission_date") < train_before
    features, metrics = materialize_with_metrics(
        extract_report_features(star),
        reports=count_if(is_training),
        serious=count_if(is_training & col("serious")),
    )
    if metrics["serious"] in (0, metrics["reports"]):
        # With fewer than two classes in the training set, fall back to the smoothed base rate.
        base_rate = (metrics["serious"] + 1) / (metrics["reports"] + 2)
        return features.filter(~is_training).select(
            "id", "serious", lit(base_rate).alias("score")
        )

    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    examples = hashing_tf.transform(features).withColumn(
        "label", col("serious").cast("double")
    )
    estimator = LogisticRegression(
        regParam=_PRIOR_PRECISION / metrics["reports"],
        standardization=False,
        maxIter=max_steps,
    )
    # Save and reload the model: a newly fitted one references its session, which is not always
    # serializable.
    model_path = make_scratch_path(features.sparkSession, "model")
    model = estimator.fit(examples.filter(is_training))
    if model.summary.totalIterations >= max_steps:
        raise RuntimeError(
            f"The logistic regression did not converge in {max_steps} steps."
        )
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        examples.filter(~is_training)
    )
    return scored.select(
        "id", "serious", vector_to_array(col("probability"))[1].alias("score")
    )
