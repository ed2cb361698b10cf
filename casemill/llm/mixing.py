"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Each source gets an interval proportional to its target, and schedule slot ``i`` is
assigned to the source whose interval contains the ``i``-th van der Corput point. A source's n-th
slot holds its n-th block. Any contiguous range of slots then matches the target proportions to
within a few blocks, whereas random sampling error grows with the square root of the range's length.

The first ``2**k`` points are all multiples of ``2**-k``, so every source gets exactly its quota.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    reverse,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from casemill.llm.rows import (
    broadcast_if_small,
    repeat_rows,
    row_key,
    with_exclusive_prefix_sum,
    resample_rows,
)
from casemill.operators.numbering import add_row_numbers
from casemill.runtime import get_shuffle_partitions, stored, materialize_with_metrics

_WORD = r"[^\x20\x09-\x0D]+"
_PARTS_PER_TASK = 4


class Mix(NamedTuple):
    """The result of mixing sources: a sampling schedule and per-document totals.

    ``schedule`` has one row per document segment in a block: the block's ``slot`` (ordered but not
    contiguous), the ``offset`` within the block, ``source``, ``doc_id``, the zero-based ``epoch``,
    the segment's ``first_word`` in the document and its number of ``words``.

    ``documents`` has one row per input row: ``row_key``, ``doc_id``, ``source``, ``size``,
    ``source_size``, the source's ``target`` and ``taken`` (words sampled across all epochs).
    """

    schedule: DataFrame
    documents: DataFrame


def cycled_weights(docs: DataFrame, weight_cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = array(*map(lit, weight_cycle))[
        (col("place") % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` according to ``weights``, which has one ``weight`` per ``source``.

    Sizes are word counts. A budget of ``total_share`` times the corpus size is allocated to the
    sources by weight. Each target is capped at ``max_epochs`` times the source's size, and the
    excess is redistributed to the other sources by weight. Each source contributes its target,
    rounded to the nearest word, so at most one of its documents is truncated.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing. Null or blank text has size 0 and is never scheduled. Each row is a separate document,
    even with a null or duplicate id. Other columns are ignored, and empty input returns an empty
    mix. The result depends on the seed but not on the input partitioning.
    """
    doc_sizes = stored(_sizes(docs))
    weights = weights.select(_source_join_key(), col("weight").cast("double"))
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    sources = _with_targets(stored(sources), total_share, max_epochs)
    docs_with_targets = doc_sizes.join(broadcast_if_small(sources), "origin")

    segments = _blocks(docs_with_targets, block_words, seed).join(
        _assign_slots(sources, block_words), ["origin", "block"]
    )
    sampled_word_counts = segments.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = docs_with_targets.join(sampled_word_counts, "row", "left").fillna(
        0, "taken"
    )
    return Mix(
        segments.select(
            "slot", "offset", "origin.source", "doc_id", "epoch", "first_word", "words"
        ),
        documents.select(
            "row_key",
            "row_key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "taken",
        ),
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Resample whole rows of ``docs`` to match the mix, rounding counts to the nearest integer."""
    num_copies = F.round(try_divide(F.sum("taken"), F.max("size")))
    copy_counts = mix.documents.groupBy("row_key").agg(
        count("*").alias("given"), coalesce(num_copies, lit(0)).alias("copies")
    )
    return resample_rows(docs, row_key("source"), copy_counts)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _sizes(docs: DataFrame) -> DataFrame:
    """Return a ``row`` id, ``row_key``, ``origin``, ``size`` and ``copy`` index for each row.

    Numbering duplicate rows lets them be shuffled independently, like any other documents.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    doc_sizes = docs.select(
        row_key("source"), _source_join_key(), word_count.alias("size")
    )
    numbered = repeat_rows(
        doc_sizes.groupBy(doc_sizes.columns).count(), "count", "row_key"
    )
    return numbered.drop("count").withColumn("row", monotonically_increasing_id())


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count and ``quota``, the target rounded to an integer.

    Uses water-filling: the words per unit of weight increase until no more sources hit their cap.
    """
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = col("weight") * words_per_weight > cap
        totals = sources.agg(
            count_if(is_capped).alias("limited"),
            F.sum(col("source_size") * total_share - when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        _, remaining_words, uncapped_weight = totals
        if totals.limited == prev_capped_count or not uncapped_weight:
            target = least(col("weight") * words_per_weight, cap)
            return sources.withColumns({"target": target, "quota": floor(target + 0.5)})
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_capped_count = totals.limited


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` an ``origin`` and a ``block`` (its rank among that source's slots)."""
    spark = sources.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    num_blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    intervals, metrics = materialize_with_metrics(
        with_exclusive_prefix_sum(
            sources.filter("quota > 0").select("origin", num_blocks.alias("blocks")),
            col("blocks"),
            "low",
            group=[],
            part=pmod(xxhash64("origin"), lit(1024)),
            order=["origin"],
        ),
        blocks=coalesce(F.sum("blocks"), lit(0)),
        sources=count("*"),
    )
    slot_bits = max(metrics.blocks - 1, 1).bit_length()
    # Turn the range join into an equi-join on the fixed-size cells that each interval overlaps.
    cell_size = max(
        1, metrics.blocks // (metrics.sources + num_partitions * _PARTS_PER_TASK)
    )
    interval_cells = intervals.selectExpr(
        "*",
        f"explode(sequence(low div {cell_size}, (low + blocks - 1) div {cell_size})) AS cell",
    )
    bit_reversed_id = conv(reverse(lpad(F.bin("id"), slot_bits, "0")), 2, 10).cast(
        "long"
    )
    slots = (
        spark.range(1 << slot_bits, numPartitions=num_partitions)
        .select(col("id").alias("slot"), bit_reversed_id.alias("point"))
        .withColumn("cell", expr(f"point div {cell_size}"))
        .join(interval_cells, "cell")
        .filter("point >= low AND point < low + blocks")
        .select("slot", "origin")
    )
    bucket = expr(
        f"slot div {(1 << slot_bits) // (num_partitions * _PARTS_PER_TASK) + 1}"
    )
    return with_exclusive_prefix_sum(
        slots, lit(1), "block", group=["origin"], part=bucket, order=["slot"]
    )


def _blocks(docs_with_targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments in each ``block`` of each source, up to the source's quota."""
    doc_epochs = (
        docs_with_targets.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) div source_size))"))
        .withColumn("draw", xxhash64("row_key", "copy", "epoch", lit(seed)))
        .select("row", "row_key.doc_id", "origin", "size", "quota", "epoch", "draw")
    )
    # Bucket by the leading bits of the sort hash so the bucket count does not affect the order.
    bucket_bits = (
        get_shuffle_partitions(docs_with_targets.sparkSession) * _PARTS_PER_TASK // 2
    ).bit_length()
    bucket = struct("epoch", shiftright("draw", 64 - bucket_bits).alias("leading"))
    docs_with_offsets = with_exclusive_prefix_sum(
        doc_epochs,
        col("size"),
        "start",
        group=["origin"],
        part=bucket,
        order=["draw", "row"],
    )
    block_range_sql = f"sequence(start div {block_words}, (stop - 1) div {block_words})"
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    segment_stop = least("stop", block_start + block_words)
    return (
        docs_with_offsets.filter("start < quota")
        .withColumn("stop", expr("least(start + size, quota)"))
        .withColumn("block", explode(expr(block_range_sql)))
        .withColumns(
            {
                "offset": segment_start - block_start,
                "first_word": segment_start - col("start"),
                "words": segment_stop - segment_start,
            }
        )
    )
