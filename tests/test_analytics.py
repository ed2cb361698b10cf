"""Test analytics on small synthetic star schemas, covering cases the SQL cross-checks miss."""

import math
from datetime import date, timedelta

import pytest

from casemill.analytics import adhoc, co_reporting, duplicates, signals, volume
from casemill.jobs import analyses
from casemill.jobs.cross_checks import cross_check_sql
from casemill.quality.doses import dose_outliers
from casemill.schemas import DRUG_FACTS
from tests.helpers import query_duckdb_rows, make_event, frame, rows, make_star_schema

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture(scope="module")
def star(spark):
    cases = [
        (make_event(1, serious=True), ["a", "b", "c"], []),
        (make_event(2, serious=True, transmission_date=FEBRUARY), ["a", "a", "b"], []),
        (make_event(3, transmission_date=None), ["a", "c"], []),
        (make_event(4), ["b"], []),
    ]
    return make_star_schema(spark, cases)


def test_substance_volume_is_sorted_by_month(star):
    monthly_counts = volume.monthly_report_volume(star, "a").collect()
    assert monthly_counts == [(JANUARY, 1), (FEBRUARY, 1), (None, 1)]
    assert rows(volume.substance_monthly_volume(star, "c")) == [("c", JANUARY, 1, 1)]


def test_single_substance_partners_match_filtered_full_table(star):
    expected = [("a", "b", 1, 2, 2), ("a", "c", 2, 1, 2)]
    assert rows(co_reporting.substance_partners(star, "a")) == expected
    assert (
        rows(co_reporting.substance_partners(star).filter("active_substance = 'a'"))
        == expected
    )


def test_sql_resolves_qualified_and_unqualified_table_names(star):
    query = "SELECT count(DISTINCT id) FROM gold.fact_event JOIN fact_event_drug ON id = event_id"
    assert rows(adhoc.run_sql(star, query)) == [(4,)]


def test_export_overwrites_previous_output(spark, data_root, tmp_path):
    small_dir = str(data_root / "sf0.001")
    large_dir = str(data_root / "sf0.01")
    analyses.report_case_export(spark, large_dir, str(tmp_path))
    exported = analyses.report_case_export(spark, small_dir, str(tmp_path))
    [(report_count,)] = query_duckdb_rows(
        small_dir, "SELECT count(DISTINCT id) FROM history_events"
    )
    assert exported.count() == report_count


def test_near_duplicates_may_differ_by_one_feature_and_seven_days(spark):
    def make_case(event_id, day, substances, reactions, age=40.0, unit="year"):
        patient = dict(
            patient_sex="female", patient_onset_age=age, patient_onset_age_unit=unit
        )
        return (
            make_event(event_id, receive_date=JANUARY + timedelta(day), **patient),
            substances,
            reactions,
        )

    # Frequent features alone do not link cases. The first two match because their dates also agree.
    background_cases = [
        make_case(100 + i, max(i, 1), ["common"], ["itch"]) for i in range(400)
    ]
    drugs, terms = ["p", "q", "r"], ["x", "y", "z"]
    candidate_cases = [
        make_case(1, 0, drugs, terms),
        make_case(2, 7, drugs, terms, age=485.0, unit="month"),
        make_case(3, 14, ["p", "q"], terms),
        make_case(4, 0, drugs, ["x", "y", "w"]),
        make_case(5, 1, [*drugs, "unknown"], terms, age=None),
        make_case(6, 30, drugs, terms),
        make_case(7, 0, ["p", "s", "t"], terms),
    ]
    linked = duplicates.link_near_duplicate_cases(
        make_star_schema(spark, candidate_cases + background_cases)
    )
    expected = [(event_id, 1, 5) for event_id in range(1, 6)] + [
        (100, 100, 2),
        (101, 100, 2),
    ]
    assert rows(linked, "id", "case_id", "case_reports") == expected


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_near_duplicates_include_all_exact_duplicates_with_few_extra_matches(
    spark, data_root, size
):
    data_dir = str(data_root / size)
    exact_duplicates = query_duckdb_rows(
        data_dir, cross_check_sql()["duplicate_case_groups"]
    )
    case_ids = dict(
        rows(analyses.link_near_duplicate_cases(spark, data_dir), "id", "case_id")
    )
    assert all(
        case_ids[event_id] == case_ids[case_id]
        for event_id, case_id, _ in exact_duplicates
    )
    assert len(case_ids) <= 3 * len(exact_duplicates)


def test_exact_duplicates_count_as_one_case(spark):
    patient = dict(
        receive_date=JANUARY, patient_onset_age=40.0, patient_onset_age_unit="year"
    )
    cases = [(make_event(i, **patient), ["a", "b"], ["itch"]) for i in (1, 2, 3)]
    cases += [
        (make_event(4, **patient), ["a"], ["itch"]),
        (make_event(5), ["a", "b"], ["itch"]),
    ]
    counts = duplicates.substance_case_counts(make_star_schema(spark, cases))
    assert rows(counts) == [("a", 5, 3), ("b", 4, 2)]


def test_ingredient_report_counts_include_combination_drugs(spark):
    substance_lists = [["a"], ["a\\b"], ["a", "a\\b"]]
    star = make_star_schema(
        spark, [(make_event(i), names, []) for i, names in enumerate(substance_lists)]
    )
    assert rows(volume.ingredient_report_counts(star)) == [
        ("a", 3, 0, 1),
        ("b", 2, 0, 2),
    ]


def test_dose_outliers_differ_from_median_by_at_least_1000x(spark):
    doses = [(0, 9.0, "mg")] * 5 + [(0, 1000.0, "mg"), (0, 9.0, "g"), (0, 0.009, "mg")]
    doses += [
        (0, 10.0, "mcg"),
        (0, 0.0, "mg"),
        (1, 2.0, "mcg"),
        (1, 2.0, "mcg"),
        (1, 2.0, "g"),
    ]
    facts = [dict(zip(("drug_id", "dosage", "dosage_unit"), dose)) for dose in doses]
    star = make_star_schema(spark, [(make_event(1), ["a", "b"], [])])
    star = star._replace(drugs=frame(spark, DRUG_FACTS, facts))
    outliers = dose_outliers(star).selectExpr(
        "active_substance",
        "dosage_unit",
        "median_mg",
        "entries",
        "round(orders_off, 3)",
    )
    assert rows(outliers) == [
        ("a", "g", 9, 9, 3),
        ("a", "mg", 9, 9, -3),
        ("b", "g", 0.002, 3, 6),
    ]


def test_signal_onset_can_occur_in_month_without_reports_for_pair(spark):
    cases = [(make_event(i), ["a"], ["itch"]) for i in range(3)]
    cases += [
        (make_event(3), ["a"], ["rash"]),
        (make_event(4), ["b"], ["itch"]),
        (make_event(5), ["b"], ["rash"]),
    ]
    cases += [
        (make_event(i, transmission_date=FEBRUARY), ["b"], [f"x{i}"])
        for i in range(10, 39)
    ]
    # The odds ratio rises from 3 * 1 / (1 * 1) in January to 3 * 30 / (1 * 1) in February.
    ci_lower = pytest.approx(90 * math.exp(-1.96 * math.sqrt(1 / 3 + 1 + 1 + 1 / 30)))
    assert rows(signals.signal_onsets(make_star_schema(spark, cases))) == [
        ("a", "itch", FEBRUARY, 3, ci_lower)
    ]


def test_adjustment_removes_signal_confounded_by_sex(spark):
    # Report counts for (a, itch), (a, rash), (b, itch) and (b, rash). The odds ratio is 1 for each sex.
    counts_by_sex = {"female": (16, 4, 4, 1), "male": (1, 4, 4, 16)}
    pairs = [("a", "itch"), ("a", "rash"), ("b", "itch"), ("b", "rash")]
    cases = [
        (sex, *p)
        for sex in counts_by_sex
        for p, n in zip(pairs, counts_by_sex[sex])
        for _ in range(n)
    ]
    star = make_star_schema(
        spark,
        [
            (make_event(i, patient_sex=sex), [s], [r])
            for i, (sex, s, r) in enumerate(cases)
        ],
    )
    actual = rows(signals.adjusted_signals(star))[0]
    assert actual == ("a", "itch", 17, pytest.approx(17 * 17 / 64), pytest.approx(1))
