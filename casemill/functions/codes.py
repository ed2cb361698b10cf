"""Lookup tables and decoding expressions for source system codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    trim,
    try_element_at,
)

from casemill.functions.names import UNKNOWN

# Source system codes and their labels.
YES, NO = "1", "2"
AGE_UNITS = {
    "800": "decade",
    "801": "year",
    "802": "month",
    "803": "week",
    "804": "day",
    "805": "hour",
}
SEXES = {"1": "male", "2": "female"}
DRUG_ROLES = {"1": "suspect", "2": "concomitant", "3": "interacting"}
DOSE_UNITS = {"001": "kg", "002": "g", "003": "mg", "004": "mcg"}
OUTCOMES = {
    "1": "recovered",
    "2": "recovering",
    "3": "not recovered",
    "4": "recovered with sequelae",
    "5": "fatal",
}


def _decode(code: Column, labels: dict[str, str], default: str | None = None) -> Column:
    lookup_map = create_map(*[lit(text) for entry in labels.items() for text in entry])
    return coalesce(try_element_at(lookup_map, code), lit(default))


def decode_flag(code: Column) -> Column:
    """Return true only for exactly ``'1'``. Null is false because the source omits unset flags."""
    return code.eqNullSafe(YES)


def decode_age_unit(code: Column) -> Column:
    """Decode an age unit, defaulting to null."""
    return _decode(code, AGE_UNITS)


def decode_sex(code: Column) -> Column:
    """Decode the patient's sex, defaulting to ``'unknown'``."""
    return _decode(code, SEXES, UNKNOWN)


def decode_drug_role(code: Column) -> Column:
    """Decode the drug role assigned by the reporter, defaulting to ``'unknown'``."""
    return _decode(code, DRUG_ROLES, UNKNOWN)


def decode_dose_unit(code: Column) -> Column:
    """Decode a dose unit, defaulting to null. Leading zeros are significant."""
    return _decode(code, DOSE_UNITS)


def outcome_code(code: Column) -> Column:
    """Trim an outcome code and strip its leading zeros, since outcome codes are numeric."""
    return regexp_replace(trim(code), "^0+", "")


def decode_outcome(code: Column) -> Column:
    """Decode a reaction outcome, defaulting to ``'unknown'``."""
    return _decode(outcome_code(code), OUTCOMES, UNKNOWN)
