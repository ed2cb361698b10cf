"""Tests comparing column expressions with hand-computed expected values."""

import math
import re
from datetime import UTC, date, datetime
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from casemill.functions import codes, file_names, gamma, measures, names, parsing
from casemill.jobs.cross_checks import shared_sql
from tests.helpers import frame

EXAMPLES = {
    names.normalize_product: {
        "ZELVYX 200MG": "zelvyx",
        "Zelvyx Liqui-Gel": "zelvyx liqui-gel",
        "Zelvyx XR 500 mg": "zelvyx xr",
        "Zelvyx 2.5mg": "zelvyx 25mg",
        "Zelvyx 2.5 mg": "zelvyx mg",
        "Zelvyx XR\n": "zelvyx",
        "Kandozol": "kandozol",
        "A, B, and C": "a\\b\\c",
        "A / B": "a \\ b",
        "Zelvin 70/30": "zelvin \\",
        "5-Korvax-3": "korvax",
        "Zélvyx®": "zlvyx",
        "AND": "\\",
        "???": "unknown",
        "": "unknown",
        None: "unknown",
    },
    names.normalize_substance: {
        "Zelvin XR 500 mg": "zelvin xr  mg",
        "Zelvin 2.5mg": "zelvin .5mg",
        "A, B, and C": "a\\b\\c",
        "ZÉLVINE": "zélvine",
        "é5": "é",
        "\tzelvin": "\tzelvin",
        "???": "???",
        "123": "unknown",
        None: "unknown",
    },
    names.normalize_reaction: {
        "Korva's disease": "korvas disease",
        "KORVA-23": "korva-",
        "Type 2 velgosis": "type velgosis",
        "Dry  mouth ": "dry mouth",
        "very " * 5000 + "dry": "very " * 5000 + "dry",
        "123": "",
        None: None,
    },
    parsing.parse_report_id: {"42": 42, " 042 ": 42, "9" * 18: 10**18 - 1}
    | dict.fromkeys(["9" * 19, "42-1", "\t42", "42\n", "+42", "", None]),
    parsing.parse_number: {
        "2.5": 2.5,
        ".5": 0.5,
        "5.": 5.0,
        " -1e3 ": -1000,
        "16777217": 2**24,
    }
    | dict.fromkeys(["1,5", "5d", "NaN", "Infinity", "1e50", ".", "", None]),
    parsing.parse_compact_date: {
        "20240229": date(2024, 2, 29),
        "00010101": date(1, 1, 1),
    }
    | dict.fromkeys(["20230229", "00000101", "202402", " 20240229", None]),
    parsing.parse_partial_date: {
        "20240315": date(2024, 3, 15),
        "202403": date(2024, 3, 1),
        "2024": date(2024, 1, 1),
    }
    | dict.fromkeys(["20243", "202413", "20230229", "0000", "", None]),
    codes.decode_flag: {"1": True, "2": False, "01": False, None: False},
    codes.decode_age_unit: {"800": "decade", "805": "hour", "806": None, None: None},
    codes.decode_sex: {"1": "male", "2": "female", "0": "unknown", None: "unknown"},
    codes.decode_drug_role: {"3": "interacting", "4": "unknown", None: "unknown"},
    codes.decode_dose_unit: {"003": "mg", "3": None, "012": None, None: None},
    codes.decode_outcome: {"5": "fatal", " 01 ": "recovered"}
    | dict.fromkeys(["6", "10", "0", "+1", "x", None], "unknown"),
    file_names.is_page_file: {"2024-01-05_10.json": True}
    | dict.fromkeys(
        ["2024-01-05_1.bak", "2024-01-05_1.json.tmp", "2024-01-05_.json"], False
    ),
    file_names.file_date: {
        "2024-01-05_1.bak": date(2024, 1, 5),
        "2024-02-30_1.json": None,
    },
}


def apply_column_function(
    spark, function, values: list, schema: str = "a string"
) -> list:
    df = frame(spark, schema, [v if isinstance(v, tuple) else (v,) for v in values])
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    inputs = list(EXAMPLES[function])
    assert (
        dict(zip(inputs, apply_column_function(spark, function, inputs)))
        == EXAMPLES[function]
    )


TEXT_FRAGMENTS = ["and", "xr", "mg", *"aZé5 \t\n\x0b\xa0,/-_"]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join), min_size=60
    )
)
def test_normalize_product_restricts_charset_and_ignores_case(spark, raw_names):
    normalized = apply_column_function(spark, names.normalize_product, raw_names)
    assert normalized == apply_column_function(
        spark, names.normalize_product, [name.upper() for name in raw_names]
    )
    assert all(
        re.fullmatch(r"[a-z0-9\\-]+( [a-z0-9\\-]+)*", name) for name in normalized
    )


def test_name_normalization_matches_reference_sql_on_short_names(spark):
    raw_names = ["".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=4)]
    fields = ("medicinalproduct", "activesubstancename", "reactionmeddrapt")
    raw_table = pa.table(dict.fromkeys(fields, raw_names))
    rules = {
        names.normalize_product: (
            "product_names",
            "medicinalproduct, medicinal_product",
        ),
        names.normalize_substance: (
            "substance_names",
            "activesubstancename, active_substance",
        ),
        names.normalize_reaction: ("reaction_names", "reactionmeddrapt, reaction_name"),
    }
    with duckdb.connect() as connection:
        connection.register("raw_drugs", raw_table).register("raw_reactions", raw_table)
        for function, (sql_name, columns) in rules.items():
            query = f"SELECT {columns} FROM ({shared_sql(sql_name)})"
            expected = connection.sql(query).fetchall()
            assert dict(
                zip(raw_names, apply_column_function(spark, function, raw_names))
            ) == dict(expected)


def test_normalize_product_does_not_hang_on_long_character_runs(spark):
    spaces = "a" + " " * 200_000 + "b"
    hyphens = "a" + "-" * 200_000 + "b"
    assert apply_column_function(spark, names.normalize_product, [spaces, hyphens]) == [
        "a b",
        hyphens,
    ]


def test_percentage_rounds_half_up(spark):
    fractions = [(2, 3), (1, 16), (201, 2000), (0, 7), (7, 7)]
    assert apply_column_function(
        spark, measures.percentage, fractions, "a long, b long"
    ) == [66.7, 6.3, 10.1, 0, 100]


def test_age_converts_to_years_or_null(spark):
    ages = [
        (4.0, "decade"),
        (18.0, "month"),
        (8766.0, "hour"),
        (121.0, "year"),
        (4.0, None),
    ]
    years = apply_column_function(
        spark, measures.age_in_years, ages, "a float, b string"
    )
    assert years == [40, 1.5, 1, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 5, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert apply_column_function(
        spark, measures.utc_date, timestamps, "a timestamp"
    ) == [ts.date() for ts in timestamps]


def test_gamma_functions_match_standard_library(spark):
    points_df = frame(spark, "x double", [(0.3,), (1.0,), (2.5,), (40.0,)])
    for x, log_gamma, digamma, trigamma in points_df.selectExpr(
        "x", gamma.log_gamma("x"), gamma.digamma("x"), gamma.trigamma("x")
    ).collect():
        step = x * 1e-4
        left, center, right = (math.lgamma(x + offset) for offset in (-step, 0, step))
        assert log_gamma == pytest.approx(center, abs=1e-6)
        assert digamma == pytest.approx((right - left) / (2 * step), abs=1e-6)
        assert trigamma == pytest.approx(
            (right - 2 * center + left) / step**2, abs=1e-5
        )
