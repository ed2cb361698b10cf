"""Test that each corpus pipeline stage transforms the output of the previous stage."""

import random

import corpus_pipeline
from casemill.runtime import stored
from tests.helpers import frame, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def add_char_counts(docs):
    return docs.selectExpr("*", "bigint(length(text)) AS n_chars")


def test_pipeline_filters_deduplicates_masks_mixes_and_packs(spark, folder_of):
    rng = random.Random(1)
    texts = [generate_prose(rng, 150, (2, 4)) for _ in range(60)]
    # Inject synthetic low-quality text, a fake password, an exact duplicate and a near duplicate.
    texts[:12] = [text.replace(" ", "$$$ ") for text in texts[:12]]
    texts[20] += " password=Vm73_pdRt95Hy"
    texts += [texts[30], f"{texts[31]} and more", *EDGE_CASE_TEXTS[:3]]
    records = [
        (doc_id, text, "xx", ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    records += [records[40], (None, generate_prose(rng, 99, (2, 4)))]
    docs = add_char_counts(documents(spark, records))
    data_dir = folder_of(
        labels=frame(
            spark, LABELS_SCHEMA, [(doc_id, int(doc_id >= 12)) for doc_id in range(60)]
        )
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    _, filtered, deduplicated, masked, mixed, packed = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    assert rows(filtered) == rows(docs.filter("doc_id >= 12 OR doc_id IS NULL"))
    assert rows(deduplicated) == rows(
        filtered.filter("coalesce(doc_id, 0) NOT IN (60, 61)").distinct()
    )
    text = texts[20].replace("Vm73_pdRt95Hy", "<ASSIGN>")
    assert rows(masked.exceptAll(deduplicated), "doc_id", "text", "n_chars") == [
        (20, text, len(text))
    ]
    assert masked.count() == deduplicated.count()
    assert set(rows(mixed)) <= set(rows(masked))
    source_counts = dict(rows(mixed.groupBy("source").count()))
    assert (
        source_counts["a"] == 32
        and abs(source_counts["b"] - 2 * source_counts[None]) <= 2
    )
    assert rows(packed.filter("piece = 0"), "doc_id") == rows(mixed, "doc_id")
    assert packed.filter(
        "length(ids) <> 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_pipeline_handles_empty_corpus(spark, folder_of):
    docs = add_char_counts(documents(spark, []))
    data_dir = folder_of(documents=docs, labels=frame(spark, LABELS_SCHEMA, []))
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
