"""Cleaning of staged rows: type casting, decoding, name normalization and deduplication.

Both deduplication keys include the report id, so each batch can be cleaned independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, element_at, expr, lit

from casemill.functions import codes, names
from casemill.functions.names import NameRules, remove_first
from casemill.functions.parsing import (
    parse_compact_date,
    parse_number,
    parse_partial_date,
)
from casemill.operators.validate import report_id
from casemill.runtime import built_once, repartition_by_key, stored
from casemill.schemas import (
    CLEANED_DRUGS,
    DRUG_NAME_COLUMNS,
    SERIOUSNESS_FLAGS,
    VERSION_KEY,
)

# Deduplication key for drug entries. It excludes the unit, so 5 mg and 5 g count as duplicates.
DRUG_KEY = ["event_id", *DRUG_NAME_COLUMNS, "drug_role", "drug_start_date", "dosage"]
DRUG_DETAILS = [
    "drug_end_date",
    "dosage_unit",
    "cumulative_dosage",
    "cumulative_dosage_unit",
]

_SPELLING_SQL = "struct(medicinalproduct, activesubstancename) AS spelling"

# Filters parsed entries by ``VERSION_KEY``. Its output is partitioned by report id and may include
# extra columns that are functionally dependent on that id.
RowFilter = Callable[[DataFrame], DataFrame]


@built_once
def _event_columns() -> list[Column]:
    return [
        report_id().alias("id"),
        parse_compact_date(col("transmissiondate")).alias("transmission_date"),
        parse_compact_date(col("receivedate")).alias("receive_date"),
        *[
            codes.decode_flag(col(raw)).alias(flag)
            for raw, flag in SERIOUSNESS_FLAGS.items()
        ],
        parse_number(col("patientonsetage")).alias("patient_onset_age"),
        codes.decode_age_unit(col("patientonsetageunit")).alias(
            "patient_onset_age_unit"
        ),
        codes.decode_sex(col("patientsex")).alias("patient_sex"),
        parse_number(col("patientweight")).alias("patient_weight"),
    ]


@built_once
def _drug_name_columns() -> list[Column]:
    return [
        names.normalize_product(col("medicinalproduct")).alias("medicinal_product"),
        names.normalize_substance(col("activesubstancename")).alias("active_substance"),
    ]


@built_once
def _drug_columns() -> list[Column | str]:
    return [
        report_id().alias("event_id"),
        *DRUG_NAME_COLUMNS,
        codes.decode_drug_role(col("drugcharacterization")).alias("drug_role"),
        parse_partial_date(col("drugstartdate")).alias("drug_start_date"),
        parse_partial_date(col("drugenddate")).alias("drug_end_date"),
        parse_number(col("drugstructuredosagenumb")).alias("dosage"),
        codes.decode_dose_unit(col("drugstructuredosageunit")).alias("dosage_unit"),
        parse_number(col("drugcumulativedosagenumb")).alias("cumulative_dosage"),
        codes.decode_dose_unit(col("drugcumulativedosageunit")).alias(
            "cumulative_dosage_unit"
        ),
    ]


@built_once
def _reaction_columns() -> list[Column]:
    return [
        report_id().alias("event_id"),
        names.normalize_reaction(col("reactionmeddrapt")).alias("reaction_name"),
        codes.decode_outcome(col("reactionoutcome")).alias("reaction_outcome"),
    ]


@built_once
def _first_outcome_column() -> Column:
    # min() over positions in the sorted labels uses a hash aggregate; over strings it needs a sort.
    labels = lit(sorted([*codes.OUTCOMES.values(), names.UNKNOWN]))
    min_position = F.min(array_position(labels, col("reaction_outcome")))
    return element_at(labels, min_position.cast("int")).alias("reaction_outcome")


def clean_events(valid_reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and decode validated reports, one row per input row. Ages keep their reported unit."""
    return valid_reports.select(*_event_columns(), *keep)


def _add_cleaned_names(drugs: DataFrame, rules: NameRules) -> DataFrame:
    cleaned_names = {
        name: names.unknown_if_blank(remove_first(col(name), rule))
        for name, rule in zip(
            DRUG_NAME_COLUMNS, (rules.product, rules.substance), strict=True
        )
    }
    return drugs.select("*", *_drug_name_columns()).withColumns(cleaned_names)


def _parse_entries(
    entries: DataFrame, columns: list[Column | str], pick: RowFilter | None
) -> DataFrame:
    valid_entries = entries.filter(report_id().isNotNull())
    if pick is None:
        return valid_entries.select(columns)
    return pick(valid_entries.select(*columns, *VERSION_KEY)).drop(*VERSION_KEY)


def count_drug_spellings(drugs: DataFrame, rules: NameRules = NameRules()) -> DataFrame:
    """Count ``entries`` per raw product and substance ``spelling``, and add the cleaned names.

    Aggregating first applies the name rules once per spelling instead of once per row.
    """
    counts = drugs.groupBy(expr(_SPELLING_SQL)).agg(count("*").alias("entries"))
    spellings = repartition_by_key(counts, "spelling").select("*", "spelling.*")
    return stored(
        _add_cleaned_names(spellings, rules).select(
            "spelling", *DRUG_NAME_COLUMNS, "entries"
        )
    )


def parse_drugs(
    drugs: DataFrame, rules: NameRules = NameRules(), pick: RowFilter | None = None
) -> DataFrame:
    """Clean the staged drug rows that have a valid report id, without deduplicating them.

    Names are cleaned row by row. Spellings are free text, so joining to a lookup table would
    shuffle all the raw rows.
    """
    return _parse_entries(_add_cleaned_names(drugs, rules), _drug_columns(), pick)


def clean_drugs(
    drugs: DataFrame, rules: NameRules = NameRules(), pick: RowFilter | None = None
) -> DataFrame:
    """Clean and deduplicate on ``DRUG_KEY``, keeping the first by ``DRUG_DETAILS``, nulls last."""
    sort_fields = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in DRUG_DETAILS
    )
    parsed = parse_drugs(drugs, rules, pick)
    return (
        parsed.groupBy(parsed.drop(*DRUG_DETAILS).columns)
        .agg(expr(f"min(struct({sort_fields})) AS kept"))
        .selectExpr("*", "kept.*")
        .selectExpr(*CLEANED_DRUGS.names)
    )


def clean_reactions(
    reactions: DataFrame, rules: NameRules = NameRules(), pick: RowFilter | None = None
) -> DataFrame:
    """Clean reactions and deduplicate them by report and term.

    The alphabetically first outcome is kept, so a fatal outcome takes precedence.
    """
    parsed = _parse_entries(reactions, _reaction_columns(), pick)
    return (
        parsed.withColumn(
            "reaction_name", remove_first(col("reaction_name"), rules.reaction)
        )
        .groupBy(parsed.drop("reaction_outcome").columns)
        .agg(_first_outcome_column())
        .select("event_id", "reaction_name", "reaction_outcome")
    )


def count_drug_names(drugs: DataFrame) -> DataFrame:
    """Count staged ``entries`` per cleaned product and substance."""
    return (
        count_drug_spellings(drugs)
        .groupBy(DRUG_NAME_COLUMNS)
        .agg(F.sum("entries").alias("entries"))
    )
