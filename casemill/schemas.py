"""Report schemas for every layer, from the nested source record to the star schema.

A report has one patient, many drugs and many reactions. Drugs and reactions are siblings: the
source does not record which drug caused which reaction, so no table links them. A revision is a
full resubmission of the report with the same id.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps source seriousness fields (original spelling preserved) to warehouse column names.
SERIOUSNESS_FLAGS = {
    "serious": "serious",
    "seriousnessdeath": "seriousness_death",
    "seriousnesshospitalization": "seriousness_hospitalization",
    "seriousnesslifethreatening": "seriousness_life_threatening",
    "seriousnessdisabling": "seriousness_disabling",
    "seriousnesscongenitalanomali": "seriousness_congenital_anomaly",
    "seriousnessother": "seriousness_other",
}

# Source field names. All are read as strings to preserve leading zeros in codes.
REPORT_FIELDS = [
    "safetyreportid",
    "transmissiondate",
    "receivedate",
    *SERIOUSNESS_FLAGS,
]
PATIENT_FIELDS = [
    "patientonsetage",
    "patientonsetageunit",
    "patientsex",
    "patientweight",
]
DRUG_FIELDS = [
    "medicinalproduct",
    "activesubstancename",
    "drugcharacterization",
    "drugstartdate",
    "drugenddate",
    "drugstructuredosagenumb",
    "drugstructuredosageunit",
    "drugcumulativedosagenumb",
    "drugcumulativedosageunit",
]
REACTION_FIELDS = ["reactionmeddrapt", "reactionoutcome"]

# Composite key that joins a staged drug or reaction to its report version.
VERSION_KEY = ["safetyreportid", "source_file", "report_pos"]


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(names: list[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


_NESTED_DRUG = _struct(
    medicinalproduct=StringType(),
    activesubstance=_struct(activesubstancename=StringType()),
    **_string_fields(DRUG_FIELDS[2:]),
)
_NESTED_PATIENT = _struct(
    **_string_fields(PATIENT_FIELDS),
    drug=ArrayType(_NESTED_DRUG),
    reaction=ArrayType(_struct(**_string_fields(REACTION_FIELDS))),
)
NESTED_REPORT = _struct(**_string_fields(REPORT_FIELDS), patient=_NESTED_PATIENT)
FEED = _struct(
    feed_seq=LongType(), **_string_fields(REPORT_FIELDS), patient=_NESTED_PATIENT
)
FILE_ARCHIVE = _struct(
    file_name=StringType(), landed_at=TimestampType(), body=StringType()
)
CURSORS = _struct(
    cursor_name=StringType(),
    last_file=StringType(),
    last_date=DateType(),
    last_page=IntegerType(),
)

_LINEAGE_FIELDS = {"source_file": StringType(), "report_pos": IntegerType()}
STAGED_REPORTS = _struct(
    **_string_fields(REPORT_FIELDS + PATIENT_FIELDS), **_LINEAGE_FIELDS
)
STAGED_DRUGS = _struct(
    safetyreportid=StringType(), **_string_fields(DRUG_FIELDS), **_LINEAGE_FIELDS
)
STAGED_REACTIONS = _struct(
    safetyreportid=StringType(), **_string_fields(REACTION_FIELDS), **_LINEAGE_FIELDS
)
REJECTED_REPORTS = _struct(
    **_string_fields(REPORT_FIELDS + PATIENT_FIELDS),
    **_LINEAGE_FIELDS,
    failed_fields=ArrayType(StringType()),
)
REPORT_VERSIONS = _struct(id=LongType(), **_LINEAGE_FIELDS)
LOADED_FILES = _struct(
    source_file=StringType(),
    size=LongType(),
    modified_at=LongType(),
    batch_no=IntegerType(),
    reports=LongType(),
)

EVENTS = _struct(
    id=LongType(),
    transmission_date=DateType(),
    receive_date=DateType(),
    **dict.fromkeys(SERIOUSNESS_FLAGS.values(), BooleanType()),
    patient_onset_age=FloatType(),
    patient_onset_age_unit=StringType(),
    patient_sex=StringType(),
    patient_weight=FloatType(),
)
DRUG_NAME_COLUMNS = ["medicinal_product", "active_substance"]
_TREATMENT_FIELDS = {
    "drug_role": StringType(),
    "drug_start_date": DateType(),
    "drug_end_date": DateType(),
    "dosage": FloatType(),
    "dosage_unit": StringType(),
    "cumulative_dosage": FloatType(),
    "cumulative_dosage_unit": StringType(),
}
CLEANED_DRUGS = _struct(
    event_id=LongType(), **_string_fields(DRUG_NAME_COLUMNS), **_TREATMENT_FIELDS
)
DRUG_FACTS = _struct(event_id=LongType(), drug_id=LongType(), **_TREATMENT_FIELDS)
REACTIONS = _struct(
    event_id=LongType(), reaction_name=StringType(), reaction_outcome=StringType()
)
INGREDIENTS = _struct(id=LongType(), **_string_fields(DRUG_NAME_COLUMNS))


class Staging(NamedTuple):
    """Raw flattened rows for every report version, tagged with their source file and position."""

    reports: DataFrame
    drugs: DataFrame
    reactions: DataFrame


class StarSchema(NamedTuple):
    """The star schema: the event fact, its two child facts and the drug dimension."""

    events: DataFrame
    drugs: DataFrame
    reactions: DataFrame
    ingredients: DataFrame
