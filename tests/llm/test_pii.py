"""Test baseline PII spans against reference regexes, and the weakly supervised classifier.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from casemill.llm import jobs
from casemill.llm.pii import (
    estimate_reliability,
    find_personal_data,
    mask_personal_data,
)
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    make_records_with_ids,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return sum(digit - 9 * (digit > 9) for digit in weighted_digits) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def summarize_spans(spans: list[str]) -> tuple:
    counts = [
        sum(span.startswith(kind) for span in spans) for kind in BASELINE_DETECTORS
    ]
    return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_baseline_spans_match_reference_regexes(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "x_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (2",
        "1.2.3",
        "0255",
        "256",
        "7",
    ]
    fragments += ["4111 1111", "1111-1111", "00000", "😀", "٣"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    records = make_records_with_ids(
        [*EDGE_CASE_TEXTS, "1.2.3.4.5.6.7.8", "a@b.c_d@e.f", *texts]
    )
    actual = rows(
        jobs.personal_data_spans(spark, folder_of(documents=documents(spark, records)))
    )
    expected = sort_records(
        (doc_id, find_baseline_spans(text)) for doc_id, text in records
    )
    assert [row[:6] for row in actual] == [
        (doc_id, *summarize_spans(spans)) for doc_id, spans in expected
    ]
    assert all(
        set(spans) <= set(row[6].split(","))
        for row, (_, spans) in zip(actual, expected)
    )
    assert all(sum(row[column] for row in actual) > 10 for column in range(1, 5))


def test_long_character_runs_are_scanned_in_linear_time(spark):
    runs = [
        "a" * 500_000,
        "7" * 500_000,
        "1." * 2 + "1 " * 250_000,
        "+1" + "(" * 500_000,
    ]
    records = [
        (doc_id, f"{run}, to ann@mail.org from 1.2.3.4")
        for doc_id, run in enumerate(runs)
    ]
    result = find_personal_data(documents(spark, records))
    assert rows(result, "spans.kind") == [(["email", "ip"],)] * 4


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.8, 0.6])
    true_labels = np.where(rng.random((200_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((200_000, 3)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    fitted = estimate_reliability(
        *np.unique(votes, axis=0, return_counts=True), share=0.5
    )
    assert fitted.share == pytest.approx(0.3, abs=0.02)
    assert fitted.accuracies == pytest.approx(accuracies, abs=0.02)


def test_classifier_masks_pii_without_false_positives(spark):
    pii_cases = {
        "Dear Maria Lopez, thanks": "Dear <NAME>, thanks",
        "please call (415) 555-0134 today": "please call <PHONE> today",
        "reach me: ann [at] mail [dot] org": "reach me: <EMAIL>",
        "my SSN is 512-34-9876": "my SSN is <SSN>",
        "to account DE89 3704 0044 0532 0130 00.": "to account <IBAN>.",
        "who lives at 12 Quiet Maple Street now": "who lives at <ADDRESS> now",
        "+1 (415) 555-0134 or 4111111111111111": "<PHONE> or <CARD>",
    }
    clean_texts = [
        "order 123-456-7890 is late",
        "version 1.2.3.400",
        "ISBN 9780306406158",
        None,
    ]
    clean_texts += [
        "under the General Public License",
        "Tamo Tamo Tamo",
        "in 1999 Big Things came",
    ]
    cases = pii_cases | dict(zip(clean_texts, clean_texts))
    masked = mask_personal_data(documents(spark, list(enumerate(cases))))
    assert rows(masked) == rows(documents(spark, list(enumerate(cases.values()))))


def test_adds_no_spans_to_documents_without_baseline_spans(spark, medium_data):
    result = jobs.personal_data_spans(spark, medium_data)
    assert result.filter(
        "n_email + n_ip + n_card + n_phone = 0 AND spans <> ''"
    ).isEmpty()


@pytest.mark.parametrize("records", [[], [(1, "nothing here")]])
def test_returns_no_spans_without_candidates(spark, records):
    result = find_personal_data(documents(spark, records))
    assert rows(result, "doc_id", "spans") == [(1, [])] * len(records)
