"""Regex-based span detection and masking for full documents.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are in code points.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from casemill.llm.batches import request_small_batches, text_slices
from casemill.llm.rows import broadcast_if_small, with_row_key, row_key
from casemill.runtime import stored


class Detector(NamedTuple):
    """A regex for one kind of span: its ``value`` group if defined, otherwise the full match.

    ``trigger`` is a simpler prefilter regex that must match every text that ``pattern`` matches.
    Arrow evaluates it on whole batches in linear time, so only a few texts are scanned in Python.
    """

    kind: str
    trigger: str
    pattern: str


class Match(NamedTuple):
    """The offsets and text of a detector match."""

    detector: Detector
    start: int
    end: int
    value: str


def find_spans(
    text: Column | str,
    detectors: Sequence[Detector],
    build_spans: Callable[[str, list[Match]], Iterator[dict]],
    fields: dict[str, pa.DataType],
) -> Column:
    """Return an array of the spans, if any, that ``build_spans`` yields for a text and its matches.

    Matches are ordered by detector, and each detector's matches are leftmost and non-overlapping.
    """
    request_small_batches(SparkSession.active())
    array_type = pa.list_(pa.struct(fields))

    def scan(texts: pa.Array) -> pa.Array:
        searches_by_row = defaultdict(list)
        for detector in detectors:
            pattern = regex.compile(detector.pattern)
            group = pattern.groupindex.get("value", 0)
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.trigger)
            )
            for row in candidate_rows.to_pylist():
                searches_by_row[row].append((detector, pattern, group))
        span_lists = [[]] * len(texts)
        for row, searches in searches_by_row.items():
            row_text = texts[row].as_py()
            matches = [
                Match(detector, *match.span(group), match[group])
                for detector, pattern, group in searches
                for match in pattern.finditer(row_text)
            ]
            span_lists[row] = list(build_spans(row_text, matches))
        return pa.array(span_lists, array_type)

    def scan_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([scan(texts[chunk]) for chunk in text_slices(texts)])

    return arrow_udf(scan_in_slices, from_arrow_type(array_type))(text)


def span_list(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def mask_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Mask the ``spans`` of each ``row_key`` in ``docs`` with placeholders such as ``<EMAIL>``.

    Overlapping spans merge into one placeholder, which takes the kind of the earliest span (the
    longest on ties). Texts without spans, including nulls, and all other columns are unchanged.
    """
    mask_fields = transform(
        "spans", lambda span: struct(span.start, span.end, span.kind)
    )
    flagged = findings.where(size("spans") > 0).select(
        "row_key", mask_fields.alias("spans")
    )
    masks = broadcast_if_small(stored(flagged.dropDuplicates(["row_key"])))
    joined = with_row_key(docs, row_key()).join(masks, "row_key", "left")
    masked = arrow_udf(_mask, "string")(
        when(isnotnull("spans"), col("row.text")), "spans"
    )
    masked_row = col("row").withField("text", coalesce(masked, "row.text"))
    return joined.select(masked_row.alias("row")).select("row.*")


def _mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    masked = [None] * len(texts)
    for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
        text, parts, cursor = texts[row].as_py(), [], 0
        for span in sorted(
            span_lists[row].as_py(), key=lambda span: (span["start"], -span["end"])
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        masked[row] = "".join(parts) + text[cursor:]
    return pa.array(masked, pa.string())
