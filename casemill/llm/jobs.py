"""Preconfigured corpus jobs that run each operator on Parquet tables with production settings.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Each job reads full
tables and summarizes its operator's output for auditing.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from casemill.llm.hamming_search import nearest_codes, sign_code
from casemill.llm.jaccard_join import duplicate_components
from casemill.llm.license_templates import BASE_PHRASES
from casemill.llm.licenses import scan_licenses
from casemill.llm.mixing import Mix, cycled_weights, mix_sources
from casemill.llm.packing import pack_pieces, estimate_shard_count
from casemill.llm.pii import find_personal_data
from casemill.llm.quality_classifier import QualityModel, fit_quality_model
from casemill.llm.quality_rules import evaluate_documents
from casemill.llm.secret_scan import scan_secrets
from casemill.llm.spans import span_list
from casemill.llm.tokens import tokenize_into_pieces
from casemill.llm.warc import base32_sha1, read_records, write_archive
from casemill.runtime import stored
from casemill.sources.folder import Folder

MIN_QUALITY_SCORE = 0.7
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels outside the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def training_mix(docs: DataFrame) -> Mix:
    """Mix to 1.5x the corpus size, cycling weights 5, 2, 1, with at most two epochs per source."""
    return mix_sources(
        docs, cycled_weights(docs, (5, 2, 1)), total_share=1.5, max_epochs=2
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with the word vocabulary, loaded from ``$TOKENIZER_DIR`` by default."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return tokenize_into_pieces(
        docs, vocab_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest sign codes among all rows for each embedding id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(col("embedding"))).toDF("id", "code")
    return nearest_codes(codes.filter("id % 20 = 0"), codes, k=10)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = training_pieces(docs, tokenizer_dir).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces.drop("ids"), estimate_shard_count(docs), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the ids are held out to evaluate the model."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the adaptive rules, and any violations."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and summarize each record's payload."""
    archive = Folder.for_work(spark, work_dir)
    write_archive(read_table(spark, data_dir, "pages"), archive, min_revisit_bytes=0)
    records = stored(
        read_records(archive).select(
            "page_id",
            "record_type",
            coalesce("refers_to_record", "record_id").alias("response_id"),
            length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisit_targets = responses.drop("record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .select("page_id", "record_type", "response_id")
        .join(revisit_targets, "response_id")
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    mix = training_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class under links of 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = duplicate_components(docs, width=3, threshold=0.9)
    return components.select("doc_id", "n_shingles", "component_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase labels and positions, and all detected licence labels."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report base secrets and other live credentials per document, treating sources as owners."""
    findings = scan_secrets(read_table(spark, data_dir, "documents"))
    reported_spans = F.filter(
        "spans", lambda span: span.is_base | (span.verdict == "live")
    )
    return findings.withColumn("spans", reported_spans).select(
        *_span_summary("assign", "access", "hex"),
        _count_spans(col("spans"), "verdict", "live"),
        _count_spans(col("spans"), "verdict", "example"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base PII spans and any additional spans found by the classifier."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return findings.select(_span_summary("email", "ip", "card", "phone"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _count_spans(spans: Column, field: str, value: str) -> Column:
    count = size(F.filter(spans, lambda span: span[field] == value))
    return count.cast("long").alias(f"n_{value}")


def _span_summary(*base_kinds: str) -> list[Column]:
    """Return columns for ``doc_id``, base span counts by kind, a base span hash and ``spans``."""
    base_spans = F.filter("spans", lambda span: span.is_base)
    return [
        col("doc_id"),
        *[_count_spans(base_spans, "kind", kind) for kind in base_kinds],
        sha2(span_list(base_spans), 256).alias("base_sha256"),
        span_list(col("spans")).alias("spans"),
    ]
