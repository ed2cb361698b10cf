"""Detection of duplicate cases: one case reported under several ids inflates every count.

Matching avoids pairwise comparison and collecting values into arrays. Each report is treated as a
set of traits and fingerprinted by the XOR of their 128-bit hashes. XOR is a simple,
order-independent aggregate, and one more XOR removes any single trait from the fingerprint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    floor,
    lead,
    lit,
    log2,
    nullif,
    rint,
    unix_date,
    when,
    xxhash64,
)

from casemill.analytics.relations import (
    count_by,
    reaction_mentions,
    report_rows,
    report_substances,
    substance_mentions,
)
from casemill.functions.measures import age_in_years
from casemill.functions.names import UNKNOWN
from casemill.operators.components import connected_components
from casemill.runtime import prepare_for_skew_join, stored
from casemill.schemas import StarSchema

_CASE_FIELDS = [
    "receive_date",
    "patient_sex",
    "patient_onset_age",
    "patient_onset_age_unit",
]
_HASHES = ["hash_1", "hash_2"]


def _clinical_traits(star: StarSchema) -> DataFrame:
    substances = substance_mentions(star, known_only=True).selectExpr(
        "event_id", "'substance' AS kind", "active_substance AS value"
    )
    reactions = reaction_mentions(star).selectExpr(
        "event_id", "'reaction' AS kind", "reaction_name AS value"
    )
    return substances.unionByName(reactions)


def _hash_traits(traits: DataFrame) -> DataFrame:
    return traits.withColumns(
        {name: xxhash64(lit(name), "kind", "value") for name in _HASHES}
    )


def _fingerprints(hashed_traits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute one fingerprint per report that has a known substance and a reaction."""
    return (
        hashed_traits.groupBy("event_id")
        .agg(
            *[bit_xor(name).alias(name) for name in _HASHES],
            expr("count_if(kind = 'substance') AS substances"),
            expr("count_if(kind = 'reaction') AS reactions"),
            *extra_aggs,
        )
        .filter("substances > 0 AND reactions > 0")
    )


def duplicate_case_groups(star: StarSchema) -> DataFrame:
    """Find exact duplicate reports by receive date, sex, age, known substances and reactions.

    A report is eligible only if its patient details are complete and agree across its event rows.
    """
    variants = report_rows(star).select("event_id", *_CASE_FIELDS).distinct()
    patients = (
        variants.groupBy("event_id")
        .agg(
            count("*").alias("variants"),
            *[F.max(name).alias(name) for name in _CASE_FIELDS],
        )
        .filter("variants = 1")
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in _CASE_FIELDS))
    )
    case_keys = [*_CASE_FIELDS, *_HASHES]
    fingerprints = _fingerprints(_hash_traits(_clinical_traits(star)))
    reports = stored(
        patients.join(fingerprints, "event_id").select("event_id", *case_keys)
    )
    cases = reports.groupBy(case_keys).agg(
        F.min("event_id").alias("case_id"), count("*").alias("case_reports")
    )
    duplicates = reports.join(
        prepare_for_skew_join(cases.filter("case_reports > 1")), case_keys
    )
    return duplicates.selectExpr("event_id AS id", "case_id", "case_reports")


def substance_case_counts(star: StarSchema) -> DataFrame:
    """Count ``reports`` and ``cases`` per substance, treating exact duplicates as one case."""
    cases = duplicate_case_groups(star).selectExpr("id AS event_id", "case_id")
    return (
        report_substances(star)
        .join(cases, "event_id", "left")
        .groupBy("active_substance")
        .agg(
            expr("count(*) AS reports"),
            expr("count_if(case_id IS NULL) + count(DISTINCT case_id) AS cases"),
        )
    )


def link_near_duplicate_cases(
    star: StarSchema, max_days_apart: int = 7, min_bits: float = 20.0
) -> DataFrame:
    """Cluster near-duplicate reports that probably describe the same case.

    A report's traits are its known substances, its reactions, and the patient's sex, age in whole
    years and weight in whole kilograms. Two reports are linked if

    * their traits match after dropping at most one from each, which covers one added, missing or
      changed drug, reaction or patient field;
    * they were received at most ``max_days_apart`` days apart, falling back to the transmission
      date if the receive date is missing; and
    * their shared traits include a substance and a reaction and provide at least ``min_bits`` of
      evidence: given each trait's frequency, at most one report in ``2 ** min_bits`` would have
      them all by chance.

    Exact duplicates from :func:`duplicate_case_groups` are linked regardless of trait frequency.
    Each connected component is a case. Returns ``id``, ``case_id`` (the minimum id in the case),
    ``case_reports`` and ``evidence_bits``, the evidence for the report's strongest match.
    """
    match_keys = stored(_match_keys(star, stored(_patient_match_attributes(star))))
    fuzzy_links = _link_reports_within_days(
        match_keys.filter(col("bits") >= min_bits), max_days_apart
    )
    exact_links = (
        duplicate_case_groups(star)
        .join(match_keys, expr("id = event_id"))
        .groupBy(col("id").alias("src"), col("case_id").alias("dst"))
        .agg(F.max("bits").alias("bits"))
    )
    links = stored(fuzzy_links.unionByName(exact_links))
    evidence = links.groupBy(col("src").alias("node")).agg(F.round(F.max("bits"), 3))
    cases = connected_components(links).join(evidence, "node")
    return cases.toDF("id", "case_id", "case_reports", "evidence_bits")


def _link_reports_within_days(match_keys: DataFrame, max_days_apart: int) -> DataFrame:
    """Build a sparse edge list of reports that share a match key within ``max_days_apart`` days.

    Reports with the same key and day link to the one with the minimum id (``head``), which links
    to the nearest earlier head in range. This yields the same connected components as linking all
    matching pairs. A head with no predecessor has a null ``dst``, so every linked report appears
    as a ``src``.
    """
    day_window = Window.partitionBy(_HASHES).orderBy("day")

    def get_adjacent_head(offset: int) -> Column:
        days_apart = F.abs(lead("day", offset).over(day_window) - col("day"))
        return when(days_apart <= max_days_apart, lead("head", offset).over(day_window))

    daily_groups = (
        match_keys.groupBy(*_HASHES, "day")
        .agg(F.min("event_id").alias("head"), count("*").alias("reports"))
        .withColumns({"earlier": get_adjacent_head(-1), "later": get_adjacent_head(1)})
        .filter("reports > 1 OR earlier IS NOT NULL OR later IS NOT NULL")
    )
    return (
        match_keys.join(daily_groups, [*_HASHES, "day"])
        .groupBy(
            expr("event_id AS src"), expr("IF(event_id = head, earlier, head) AS dst")
        )
        .agg(F.max("bits").alias("bits"))
    )


def _patient_match_attributes(star: StarSchema) -> DataFrame:
    """Return the epoch ``day``, ``sex``, and bucketed ``age`` and ``weight`` per dated report."""
    age_years = age_in_years(col("patient_onset_age"), col("patient_onset_age_unit"))
    report_date = coalesce(F.min("receive_date"), F.min("transmission_date"))
    return (
        report_rows(star)
        .groupBy("event_id")
        .agg(
            unix_date(report_date).alias("day"),
            F.min(nullif("patient_sex", lit(UNKNOWN))).alias("sex"),
            floor(F.min(age_years)).cast("string").alias("age"),
            rint(F.min("patient_weight")).cast("string").alias("weight"),
        )
        .filter("day IS NOT NULL")
    )


def _match_keys(star: StarSchema, patients: DataFrame) -> DataFrame:
    """Return each report's full and leave-one-out fingerprints, with their evidence in ``bits``."""
    patient_traits = patients.unpivot(
        "event_id", ["sex", "age", "weight"], "kind", "value"
    ).dropna()
    clinical_traits = _clinical_traits(star).join(patients, "event_id", "left_semi")
    traits = stored(
        _hash_traits(clinical_traits.unionByName(patient_traits)).drop("value")
    )
    report_count = patients.selectExpr("count(*)").scalar()
    trait_weights = count_by(traits, _HASHES, "holders").select(
        *_HASHES, log2(report_count / col("holders")).alias("bits")
    )
    weighted_traits = traits.join(prepare_for_skew_join(trait_weights), _HASHES)
    full_keys = stored(
        _fingerprints(weighted_traits, F.sum("bits").alias("bits")).join(
            patients.select("event_id", "day"), "event_id"
        )
    )
    leave_one_out_keys = (
        full_keys.alias("whole")
        .join(weighted_traits.alias("trait"), "event_id")
        .filter(
            "NOT (kind = 'substance' AND substances = 1 OR kind = 'reaction' AND reactions = 1)"
        )
        .selectExpr(
            "event_id",
            "day",
            *[f"whole.{name} ^ trait.{name} AS {name}" for name in _HASHES],
            "whole.bits - trait.bits AS bits",
        )
    )
    return full_keys.select(leave_one_out_keys.columns).unionByName(leave_one_out_keys)
