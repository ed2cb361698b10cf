"""Test skew handling: heavily duplicated rows are distributed across tasks without data loss."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from casemill.llm.mixing import mix_sources
from casemill.llm.rows import repeat_rows, row_key, resample_rows
from casemill.llm.warc import read_records, write_archive
from casemill.sources.folder import Folder
from tests.helpers import frame, rows


def test_repeat_rows_numbers_copies_consecutively(spark):
    repeat_counts = [None, 0, 1, 1023, 1024, 1025, 2049]
    copies = repeat_rows(
        frame(spark, "id long, times long", list(enumerate(repeat_counts))),
        "times",
        "id",
    )
    expected = [
        (row_id, i + 1)
        for row_id, count in enumerate(repeat_counts)
        for i in range(count or 0)
    ]
    assert rows(copies, "id", "copy") == expected


def test_resample_rows_distributes_skewed_key_across_tasks(spark):
    docs = spark.range(20_000).selectExpr(
        "7L AS doc_id", "'one text' AS text", "'extra' AS copy"
    )
    copy_counts = docs.select(row_key()).groupBy("row_key").count()
    copy_counts = copy_counts.selectExpr(
        "row_key", "count AS given", "2 * count AS copies"
    )
    resampled = resample_rows(docs, row_key(), copy_counts).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = rows(resampled.groupBy(resampled.columns).count())
    assert {row[:3] for row in partition_counts} == {(7, "one text", "extra")}
    assert (
        sum(row[-1] for row in partition_counts)
        == 40_000
        > 2 * max(row[-1] for row in partition_counts)
    )


def test_mix_distributes_duplicates_evenly_across_blocks(spark):
    docs = spark.range(6000).selectExpr(
        "greatest(id, 2999) AS doc_id", "'w' text", "'a' source"
    )
    weights = frame(spark, "source string, weight double", [("a", 1.0)])
    schedule = mix_sources(docs, weights, block_words=500).schedule
    blocks = rows(
        schedule.groupBy("slot").agg(F.sum("words"), expr("count_if(doc_id = 2999)"))
    )
    assert len(blocks) == 12
    assert all(
        words == 500 and 200 < duplicates < 300 for _, words, duplicates in blocks
    )


def test_duplicate_pages_get_unique_records_across_bundles(spark, tmp_path):
    pages = spark.range(9000).selectExpr(
        "bigint(NULL) page_id", "string(NULL) url", "'<p>' html"
    )
    archive = Folder(spark, tmp_path / "archive")
    index = write_archive(pages, archive)
    assert max(count for _, count in rows(index.groupBy("bundle").count())) < 4500
    records_by_type = read_records(archive).groupBy("record_type")
    counts = rows(records_by_type.agg(F.count("*"), count_distinct("record_id")))
    assert counts == [("response", 1, 1), ("revisit", 8999, 8999)]
