"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol ratios differ between languages, and between prose and markup. Each
metric therefore gets a quantile sketch per language and source. Outlier thresholds (Tukey fences)
are derived from the quartiles and joined back to the documents to evaluate them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from casemill.llm.batches import (
    Words,
    split_batches,
    request_small_batches,
    split_words,
)
from casemill.llm.quantile_sketch import merge, quantiles, sketch
from casemill.llm.rows import broadcast_if_small, row_key, resample_rows
from casemill.runtime import prepare_for_skew_join, stored

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
]

_SYMBOL = "[#*$%&|<>]"
_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50


class Rule(NamedTuple):
    """A SQL metric over ``COUNT_COLUMNS`` with an upper fence, and a lower one if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range (IQR). Without it, a single symbol would
    be an outlier in a group where most documents have none.
    """

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", least_spread=0.5, two_sided=True),
    Rule("symbols", "n_symbols / n_words", least_spread=0.03),
    Rule("repeated_lines", "n_dup_lines / n_words", least_spread=0.01),
    Rule("repeated_words", "n_repeat_words / n_words", least_spread=0.1),
    Rule("upper_case", "n_upper_words / n_words", least_spread=0.05),
)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return ``row_key``, ``peers``, ``COUNT_COLUMNS`` and ``base_failed`` for each row.

    ``peers`` is the grouping key, a struct of ``lang`` and ``source``.
    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` the
    words in any trigram that occurs more than once in the text, and ``n_upper_words`` the uppercase
    words. ``base_failed`` is true if a text has fewer than 50 words or over half are repeated.
    """
    request_small_batches(docs.sparkSession)
    texts = docs.select(row_key(), struct("lang", "source").alias("peers"), "text")
    schema = (
        texts.drop("text")
        .withColumns(dict.fromkeys(COUNT_COLUMNS, lit(None).cast("long")))
        .schema
    )
    failed = f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEAT_PERCENT} * n_words"
    return texts.mapInArrow(_compute_text_counts, schema).withColumn(
        "base_failed", expr(failed)
    )


def fit_fences(
    stats: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    iqr_factor: float = 3.0,
    prior_docs: int = 20,
) -> DataFrame:
    """Fit ``low`` and ``high`` fences per ``peers`` and ``rule`` on texts passing the base checks.

    Fences lie ``iqr_factor`` times the IQR beyond the quartiles. A group's quartiles are shrunk
    towards those of its language, which come from the merged sketches and carry the weight of
    ``prior_docs`` documents. This stops a very small source from determining its own thresholds.
    """
    values = stats.filter("NOT base_failed").select("peers", inline(_measures(rules)))
    sketches = stored(sketch(values, ["peers", "rule"], "value"))
    sketches = sketches.withColumn("language", struct("peers.lang"))
    by_group = quantiles(sketches, ["peers", "language", "rule"], q1=0.25, q3=0.75)
    lang_sketches = merge(sketches, ["language", "rule"])
    by_lang = quantiles(
        lang_sketches, ["language", "rule"], wider_q1=0.25, wider_q3=0.75
    ).drop("n")

    q1, q3 = (
        (col("n") * col(name) + prior_docs * col(f"wider_{name}"))
        / (col("n") + prior_docs)
        for name in ("q1", "q3")
    )
    min_iqr = coalesce(
        *[when(col("rule") == rule.name, rule.least_spread) for rule in rules]
    )
    margin = iqr_factor * greatest(q3 - q1, min_iqr)
    two_sided = col("rule").isin([rule.name for rule in rules if rule.two_sided])
    return by_group.join(prepare_for_skew_join(by_lang), ["language", "rule"]).select(
        "peers",
        "rule",
        when(two_sided, q1 - margin).alias("low"),
        (q3 + margin).alias("high"),
    )


def evaluate_documents(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, iqr_factor: float = 3.0
) -> DataFrame:
    """Evaluate each row against the base checks and the fences for its language and source.

    Returns ``row_key``, ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``broken_rules`` and
    ``kept``. A document is kept if it passes the base checks and lies within all fences, inclusive.
    A null text is treated as empty, so it fails the base checks. A null language or source forms
    its own group. Duplicate rows are each counted and evaluated, other columns are ignored, and
    empty input returns no rows.
    """
    stats = stored(measure_texts(docs))
    fence_map = map_from_entries(collect_list(struct("rule", struct("low", "high"))))
    rule_fences = fit_fences(stats, rules, iqr_factor)
    group_fences = stored(rule_fences.groupBy("peers").agg(fence_map.alias("fences")))

    def is_outlier(metric: Column) -> Column:
        fence = col("fences")[metric.rule]
        return (metric.value < fence.low) | (metric.value > fence.high)

    return (
        stats.join(broadcast_if_small(group_fences), "peers", "left")
        .withColumn("broken_rules", F.filter(_measures(rules), is_outlier).rule)
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
        .select(
            "row_key",
            "row_key.doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            "broken_rules",
            "kept",
        )
    )


def filter_documents(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, iqr_factor: float = 3.0
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their columns."""
    results_by_key = evaluate_documents(docs, rules, iqr_factor).groupBy("row_key")
    row_counts = results_by_key.agg(
        count("*").alias("given"), count_if("kept").alias("copies")
    )
    return resample_rows(docs, row_key(), row_counts)


def _measures(rules: tuple[Rule, ...]) -> Column:
    """Build an array of (``rule``, ``value``) structs. Values are null for a text with no words."""
    values = [
        when(col("n_words") > 0, expr(rule.measure)).cast("double") for rule in rules
    ]
    return array(
        *[
            struct(lit(rule.name).alias("rule"), value.alias("value"))
            for rule, value in zip(rules, values, strict=True)
        ]
    )


def _compute_text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].fill_null("")
        words = split_words(texts)
        vocabulary_stats = {
            "word_chars": pc.utf8_length(words.vocabulary),
            "n_symbols": pc.count_substring_regex(words.vocabulary, _SYMBOL),
            "n_upper_words": pc.utf8_is_upper(words.vocabulary).cast(pa.int8()),
        }
        counts = {
            name: words.sum_by_text(values.to_numpy()[words.ids])
            for name, values in vocabulary_stats.items()
        }
        counts["n_words"] = words.counts
        counts["n_dup_lines"] = _count_duplicate_lines(texts)
        counts["n_repeat_words"] = _count_repeated_words(words)
        result = batch.drop_columns("text")
        for name in COUNT_COLUMNS:
            result = result.append_column(name, pa.array(counts[name].astype(np.int64)))
        yield result


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct (``first``, ``second``) pair as a dense integer id."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(non_blank).to_numpy()
    line_ids = lines.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    _, first_occurrences = np.unique(
        _factorize_pairs(text_indices, line_ids), return_index=True
    )
    return np.bincount(np.delete(text_indices, first_occurrences), minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= 3)
    prefix_ids = words.owners[starts]
    # Prune early: a trigram can only repeat within a text if its prefix does.
    for offset in range(3):
        prefix_ids = _factorize_pairs(prefix_ids, words.ids[starts + offset])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    repeat_mask = np.zeros(len(words.ids), bool)
    repeat_mask[starts[:, None] + np.arange(3)] = True
    return words.sum_by_text(repeat_mask)
