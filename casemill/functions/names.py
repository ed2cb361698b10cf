"""Normalization of free-text product, substance and reaction names."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

UNKNOWN = "unknown"

# Rewrite rules as (pattern, replacement). In Java, \b treats accented letters as word characters,
# \s matches a vertical tab and $ matches before a trailing newline. The rules use lookarounds,
# _WHITESPACE and \z to avoid these behaviors.
# Character runs are matched only from their start, so long runs take linear, not quadratic, time.
_WHITESPACE = r"[ \t\n\f\r]"
_WHITESPACE_RUN = rf"(?:(?<!{_WHITESPACE}){_WHITESPACE}++)"
_ONE_BACKSLASH = r"\\"
_SEPARATORS = (
    rf"[\\/]+|{_WHITESPACE_RUN}?(,|(?<!\w)and(?!\w)){_WHITESPACE}*",
    _ONE_BACKSLASH,
)
_FORM_OR_STRENGTH = (
    rf"{_WHITESPACE_RUN}(xr|er|sr|cr|dr|ir|xl|\d+{_WHITESPACE}*(mg|ml)){_WHITESPACE}*\z",
    "",
)
_PRODUCT_PUNCTUATION = (r"[^a-z0-9 \t\n\f\r\-\\]", "")
_TERM_PUNCTUATION = (r"[^a-z0-9 \t\n\f\r\-]", "")
_STANDALONE_NUMBERS = (r"(?<!\w)\d+(?!\w)", "")
_REPEATED_SEPARATORS = (r"\\+", _ONE_BACKSLASH)
_REPEATED_WHITESPACE = (rf"{_WHITESPACE}+", " ")
_OUTER_HYPHENS = (
    rf"^{_WHITESPACE}*-+{_WHITESPACE}*|{_WHITESPACE}*(?<!-)-+{_WHITESPACE}*\z",
    "",
)

_PRODUCT_RULES = (
    _SEPARATORS,
    _FORM_OR_STRENGTH,
    _PRODUCT_PUNCTUATION,
    _STANDALONE_NUMBERS,
    _REPEATED_SEPARATORS,
    _REPEATED_WHITESPACE,
    _OUTER_HYPHENS,
)
_SUBSTANCE_RULES = (_SEPARATORS, _STANDALONE_NUMBERS, _REPEATED_SEPARATORS)
_REACTION_RULES = (_TERM_PUNCTUATION, _STANDALONE_NUMBERS, _REPEATED_WHITESPACE)

# Fast path: most names are plain words that no rule changes, so one match lets them skip the rules.
_PLAIN_DRUG_NAME = r"(?i)^(?!and\z)[a-z]++\z"
_PLAIN_TERM = r"(?i)^[a-z]++(?: [a-z]++)*+\z"


def _apply_rules(
    name: Column, rules: tuple[tuple[str, str], ...], fast_path_pattern: str
) -> Column:
    lowercased = normalized = lower(trim(name))
    for pattern, replacement in rules:
        normalized = regexp_replace(normalized, pattern, replacement)
    return when(name.rlike(fast_path_pattern), lowercased).otherwise(trim(normalized))


def unknown_if_blank(name: Column) -> Column:
    """Replace null and empty names with ``'unknown'``, so joins do not need null-safe equality."""
    return coalesce(nullif(name, lit("")), lit(UNKNOWN))


def normalize_product(name: Column) -> Column:
    """Normalize a product name.

    Lowercases it and strips punctuation, standalone numbers and one trailing form or strength.
    """
    return unknown_if_blank(_apply_rules(name, _PRODUCT_RULES, _PLAIN_DRUG_NAME))


def normalize_substance(name: Column) -> Column:
    """Normalize a substance name to lowercase. A combination stays one backslash-delimited name."""
    return unknown_if_blank(_apply_rules(name, _SUBSTANCE_RULES, _PLAIN_DRUG_NAME))


def normalize_reaction(term: Column) -> Column:
    """Lowercase a reaction term and strip punctuation and standalone numbers.

    The result may be null or empty.
    """
    return _apply_rules(term, _REACTION_RULES, _PLAIN_TERM)


@dataclass(frozen=True)
class NameRules:
    """Custom normalization rules that extend the built-in ones.

    Each is a regular expression whose first match is removed from the normalized name.
    """

    product: str | None = None
    substance: str | None = None
    reaction: str | None = None

    def check(self, spark: SparkSession) -> None:
        """Evaluate each pattern in Spark and raise if any is invalid."""
        validation_exprs = [
            remove_first(lit("name"), pattern) for pattern in astuple(self)
        ]
        spark.range(1).select(validation_exprs).collect()


def remove_first(name: Column, pattern: str | None) -> Column:
    """Remove the first match of ``pattern`` from the name. No-op if ``pattern`` is None."""
    return (
        name
        if pattern is None
        else regexp_replace(name, rf"\A((?s:.*?))(?:{pattern})", "$1")
    )
