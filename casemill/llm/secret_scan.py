"""Secret scanning that uses corpus-wide owner counts to separate credentials from examples.

Regular expressions extract candidates, and values are hashed before they leave the task. Distinct
repositories and owners are then counted per hash. A value shared by several unrelated owners is
assumed to come from documentation or tests; a high-entropy value with one owner is probably live.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from casemill.llm.rows import row_key
from casemill.llm.spans import Detector, Match, find_spans, mask_spans
from casemill.runtime import prepare_for_skew_join, stored

_SECRET_ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ASSIGNMENT_PREFIX = rf"""(?ai){_SECRET_ASSIGNMENT}\x20*["']?"""

# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign", f"(?i){_SECRET_ASSIGNMENT}", f"{_ASSIGNMENT_PREFIX}[A-Za-z0-9+/_.=-]+"
    ),
    Detector("access", "AKIA[A-Z0-9]{14}", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16}", "[0-9a-f]{16,}"),
)
# Documented formats of common service tokens, JWTs, bearer tokens, URL passwords and private keys.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "service",
        "gh[opsru]_|glpat-|xox[abprs]-|k_live_|AIza",
        r"\b(?:gh[opsru]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector("jwt", r"\.eyJ", r"(?a)\beyJ[\w-]++(*SKIP)\.eyJ[\w-]+\.[\w-]{16,}"),
    Detector("bearer", "Bearer ", r"\bBearer (?P<value>[A-Za-z0-9._~+/-]{20,}=*)"),
    Detector("url", r"://[^\s/]+@", r"://[^\s:/@]++:(?P<value>[^\s/@]{8,}+)@"),
    Detector(
        "private_key",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+(?P<value>[A-Za-z0-9+/=\s]{40,}+)-----END",
    ),
)

_MIN_ASSIGNED_CHARS = 12
_MIN_ENTROPY_BITS = 2.25
_PLACEHOLDER = "example|sample|dummy|placeholder|changeme|your[_-]|xxxx"
_CANDIDATE_FIELDS = {
    "start": pa.int32(),
    "rank": pa.int32(),
    "end": pa.int32(),
    "value_start": pa.int32(),
    "kind": pa.string(),
    "is_base": pa.bool_(),
    "looks_live": pa.bool_(),
    "value_hash": pa.binary(),
}


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and ``spans`` (sorted by start, then detector) for each row.

    ``repository`` and ``owner`` are column names in ``docs``. Each span has ``kind``, ``start``,
    ``end``, ``is_base``, its value's ``n_repositories`` and ``n_owners``, and a ``verdict``:
    ``example`` if at least ``example_owners`` owners share the value, ``placeholder`` if it has low
    entropy or contains a placeholder keyword, and otherwise ``live``. An assignment's span starts
    at its name and its value at ``value_start``; for other kinds the two offsets are equal.

    A null text has no spans. All null owners count as one, as do an owner's null repositories.
    Duplicate rows each produce an output row but do not increase the counts. Other columns are
    ignored, and empty input returns no rows.
    """
    scanned = stored(
        docs.select(
            row_key(),
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            find_spans("text", DETECTORS, _build_candidates, _CANDIDATE_FIELDS).alias(
                "candidates"
            ),
        ).withColumn("row", monotonically_increasing_id())
    )
    candidates = scanned.select("row", "repository", "owner", inline("candidates"))
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    span_cols = [
        "start",
        "rank",
        "end",
        "kind",
        "is_base",
        "n_repositories",
        "n_owners",
    ]
    span_struct = struct(*span_cols, verdict.alias("verdict"), "value_start")
    spans_by_row = (
        candidates.join(
            prepare_for_skew_join(count_repositories_and_owners(candidates)),
            "value_hash",
        )
        .groupBy("row")
        .agg(collect_list(span_struct).alias("spans"))
    )
    sorted_spans = transform(sort_array("spans"), lambda span: span.dropFields("rank"))
    return scanned.join(spans_by_row, "row", "left").select(
        "row_key", "row_key.doc_id", coalesce(sorted_spans, array()).alias("spans")
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Return the exact distinct counts ``n_repositories`` and ``n_owners`` per ``value_hash``.

    Aggregating in stages avoids sending every occurrence of a hot key to a single task.
    """
    return (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def mask_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
) -> DataFrame:
    """Return ``docs`` with every candidate value masked, except those classified as examples.

    Placeholders with few owners are masked too, since they may be weak but real passwords.
    """
    findings = scan_secrets(docs, repository, owner, example_owners)
    secret_spans = F.filter("spans", lambda span: span.verdict != "example")
    value_spans = transform(
        secret_spans, lambda span: span.withField("start", span.value_start)
    )
    return mask_spans(docs, findings.withColumn("spans", value_spans))


def _build_candidates(_text: str, matches: list[Match]) -> Iterator[dict]:
    for detector, start, end, matched in matches:
        prefix_len = (
            re.match(_ASSIGNMENT_PREFIX, matched).end()
            if detector.kind == "assign"
            else 0
        )
        value = matched[prefix_len:]
        if detector.kind != "assign" or len(value) >= _MIN_ASSIGNED_CHARS:
            yield {
                "start": start,
                "rank": DETECTORS.index(detector),
                "end": end,
                "value_start": start + prefix_len,
                "kind": detector.kind,
                "is_base": detector in BASE_DETECTORS,
                "looks_live": _is_likely_secret(value),
                "value_hash": hashlib.sha256(value.encode()).digest(),
            }


def _is_likely_secret(value: str) -> bool:
    char_probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in char_probabilities)
    return entropy >= _MIN_ENTROPY_BITS and not re.search(_PLACEHOLDER, value.lower())
