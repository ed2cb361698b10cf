"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory of input
tables. All stages but the last preserve the input columns, including any extra ones.

Every stage processes the full text and returns no rows for empty input. A null ID, language or
source gets no special handling. Null or blank text receives the classifier's prior score, is
never treated as a duplicate, and is dropped during mixing because it has no words. Duplicate rows
are scored, masked, mixed and packed once per occurrence; the second stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from casemill.llm import jobs
from casemill.llm.jaccard_join import drop_near_duplicates
from casemill.llm.mixing import mixed_documents
from casemill.llm.packing import pack_pieces, estimate_shard_count
from casemill.llm.secret_scan import mask_secrets
from casemill.runtime import stored


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels in ``sf_dir`` and drop low-scoring documents."""
    return docs.filter(
        jobs.quality_model(docs, sf_dir).score("text") >= jobs.MIN_QUALITY_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping each component's lowest ID."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets except widely copied examples, and recompute ``n_chars``."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample whole documents according to the mixing schedule. Copies keep their ID."""
    return mixed_documents(docs, jobs.training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences, returning each chunk's token ``ids``, sequence and offset."""
    return pack_pieces(
        jobs.training_pieces(docs), estimate_shard_count(docs), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_high_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
