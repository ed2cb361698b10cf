"""Test the license scan against a naive sliding-window phrase search."""

import random
import re

import pytest

from casemill.llm import jobs
from casemill.llm.license_templates import TEMPLATES, Template
from casemill.llm.licenses import scan_licenses
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    sort_records,
    make_records_with_ids,
    generate_prose,
)

BASELINE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def summarize_baseline_matches(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in zip(
            map(str.split, BASELINE_LICENSE_PHRASES), BASELINE_LICENSE_PHRASES.values()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_baseline_matches_agree_with_sliding_window_search(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        *BASELINE_LICENSE_PHRASES,
        "UNDER the",
        "MIT",
        "License",
        "cc",
        "by",
        "NC",
        "20",
        "é",
        "K",
        "LİCENSE",
    ]
    separators = [" ", "-", "_", "\n * ", ", ", "", " ", "\x7f"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(1, 12))
        )
        for _ in range(300)
    ]
    records = make_records_with_ids(
        [*EDGE_CASE_TEXTS, generate_prose(rng, 200_000) + " CC BY-NC" * 20_000, *texts]
    )
    result = rows(
        jobs.license_labels(spark, folder_of(documents=documents(spark, records)))
    )
    assert [row[:6] for row in result] == sort_records(
        (doc_id, *summarize_baseline_matches(text)) for doc_id, text in records
    )
    for *_, base_labels, labels, score in result:
        assert (labels, score) == (base_labels, float(bool(labels)))


@pytest.mark.parametrize("anchors", [1, 3])
def test_fuzzy_match_requires_exact_key_phrases(spark, anchors):
    notice = (
        "# under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License"
    )
    texts = [
        notice,
        notice.replace("published", "issued"),
        notice.replace("General", "Special"),
    ]
    texts += ["GNU General Public License version 3", "reserved rights all"]
    texts += [re.sub(r"[\[\]]", "", template.text) for template in TEMPLATES]
    scanned = scan_licenses(documents(spark, list(enumerate(texts))), anchors=anchors)
    exact, reworded, altered_phrase, partial, shuffled, *template_matches = (
        matches for *_, matches in rows(scanned)
    )

    assert [(match.start, match.label, match.score) for match in exact] == [
        (5, "gpl-3", 1.0)
    ]
    assert [match.label for match in reworded + partial] == ["gpl-3", "gpl-3"]
    assert 0.5 < partial[0].score < reworded[0].score < 1
    assert altered_phrase == shuffled == []
    for template_index, matches in enumerate(template_matches):
        assert [(match.template, match.score) for match in matches] == [
            (template_index, 1.0)
        ]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), (Template("x", "free for all"),))


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
