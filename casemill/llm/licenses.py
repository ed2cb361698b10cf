"""Detect licence notices with a positional index of their rarest words, using Spark built-ins.

1. Extract each document's positions of the words that occur in any template.
2. Compute the inverse document frequency (IDF) of those words over the corpus, and index each
   template by its anchors: the rarest words in its key phrases.
3. Join document words to that index. Each posting implies a start position for its template, and
   a position on which all of the template's anchors agree is a candidate.
4. Accept a candidate if every key phrase is at its expected position. Other words may differ.

Only key phrase words are anchors, so word frequencies affect cost and scores but not recall.
"""

import json
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    translate,
    when,
)

from casemill.llm.license_templates import TEMPLATES, Template
from casemill.llm.rows import broadcast_if_small
from casemill.runtime import stored

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_KEYS = ["row", "template", "start"]


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, anchors: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence ``matches``, sorted by start position.

    Each match has ``start`` (the zero-based word position of its first key phrase), the
    ``template`` index, the ``label`` and a ``score`` (the IDF-weighted fraction of template words
    found at their expected positions). Each template is looked up by its ``anchors`` rarest key
    phrase words.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so line breaks
    and comment markers do not prevent a match. Matches may overlap. Null text is treated as empty.
    Each row is a separate document, even with a null or duplicate id. Other columns are ignored,
    and empty input returns no rows.
    """
    postings = [
        posting
        for template_id, template in enumerate(templates)
        for posting in _postings(template_id, template)
    ]
    tokenized_docs = stored(
        _find_license_words(docs, sorted({posting["word"] for posting in postings}))
    )
    # Safe to broadcast: the index has one row per template word, regardless of corpus size.
    index = broadcast(
        stored(
            _build_index(
                tokenized_docs, _postings_to_df(docs.sparkSession, postings), anchors
            )
        )
    )

    candidates = stored(
        tokenized_docs.select("row", inline("places"))
        .join(index.filter("is_anchor"), "word")
        .groupBy(
            "row",
            "template",
            (col("position") - col("offset")).alias("start"),
            "anchors",
        )
        .count()
        .filter("count = anchors")
        .select(_MATCH_KEYS)
    )
    candidate_docs = tokenized_docs.join(
        broadcast_if_small(candidates.select("row")), "row", "left_semi"
    )
    word_positions = candidate_docs.select(
        "row", inline("places"), lit(True).alias("present")
    )
    matches = (
        candidates.join(index, "template")
        .withColumn("position", col("start") + col("offset"))
        .join(word_positions, ["row", "position", "word"], "left")
        .groupBy(*_MATCH_KEYS, "label")
        .agg(
            expr("count_if(is_key AND present IS NULL) AS missing"),
            expr("sum(if(present, idf, 0)) / sum(idf) AS score"),
        )
        .filter("missing = 0")
        .groupBy("row")
        .agg(
            expr(
                "sort_array(collect_list(struct(start, template, label, score))) AS matches"
            )
        )
    )
    return tokenized_docs.join(matches, "row", "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _postings(template_id: int, template: Template) -> list[dict]:
    """Return one posting per template word, with its offset from the first key phrase word."""
    lowercase_text = template.text.translate(
        str.maketrans(_CAPITALS, _CAPITALS.lower())
    )
    words = [
        (word, phrase_index % 2 == 1)
        for phrase_index, phrase in enumerate(re.split(r"[\[\]]", lowercase_text))
        for word in re.findall(_WORD, phrase)
    ]
    key_positions = [position for position, (_, is_key) in enumerate(words) if is_key]
    if not key_positions:
        raise ValueError(
            f"The template {template.text!r} has no key phrase in brackets."
        )
    return [
        {
            "template": template_id,
            "label": template.label,
            "offset": offset,
            "word": word,
            "is_key": is_key,
        }
        for offset, (word, is_key) in enumerate(words, start=-key_positions[0])
    ]


def _postings_to_df(spark: SparkSession, postings: list[dict]) -> DataFrame:
    fields = "template: int, label: string, offset: int, word: string, is_key: boolean"
    postings_array = from_json(lit(json.dumps(postings)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(postings_array))


def _find_license_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return a ``row`` id, ``doc_id``, ``n_words`` and licence word positions (``places``)."""
    lowercase_text = translate(coalesce("text", lit("")), _CAPITALS, _CAPITALS.lower())
    tokenized_docs = docs.select(
        "doc_id", regexp_extract_all(lowercase_text, lit(_WORD), 0).alias("words")
    )
    word_positions = transform(
        "words",
        lambda word, position: when(
            word.isin(vocabulary),
            struct(position.alias("position"), word.alias("word")),
        ),
    )
    return tokenized_docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        array_compact(word_positions).alias("places"),
    )


def _build_index(
    tokenized_docs: DataFrame, postings: DataFrame, anchors: int
) -> DataFrame:
    """Add ``idf``, ``is_anchor`` and the template's anchor count (``anchors``) to each posting.

    IDF is scaled by 1e6 and stored as an integer so that sums do not depend on row order.
    """
    doc_words = tokenized_docs.select(
        explode(array_distinct("places.word")).alias("word")
    )
    inverse_frequency = lit(tokenized_docs.count() + 1) / (
        coalesce("count", lit(0)) + 1
    )
    template_window = Window.partitionBy("template")
    rank = row_number().over(
        template_window.orderBy(desc("is_key"), desc("idf"), "offset")
    )
    return (
        postings.join(doc_words.groupBy("word").count(), "word", "left")
        .withColumn("idf", ceil((log(inverse_frequency) + 1) * 1e6))
        .withColumn("is_anchor", col("is_key") & (rank <= anchors))
        .withColumn("anchors", count_if("is_anchor").over(template_window))
        .drop("count")
    )
