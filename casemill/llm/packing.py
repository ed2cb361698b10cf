"""Best-fit decreasing bin packing of document pieces into training sequences, without truncation.

Pieces are placed in descending length order, each into the open sequence with the least free space
that still fits it. A segment tree indexed by free space finds that sequence in O(log capacity)
steps (Ding et al., "Fewer truncations improve language modeling", 2024).

Pieces are hash-partitioned into shards, so each shard reflects the corpus's length distribution.
Each shard is then sorted and streamed through the packer, which keeps only the open sequences in
memory.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, shiftleft, spark_partition_id, xxhash64

from casemill.llm.rows import MAX_TASKS, text_bytes

SHARD_TEXT_BYTES = 32 << 20


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate the shard count. Each shard fills thousands of sequences and wastes about one."""
    return min(max(1, math.ceil(text_bytes(docs) / SHARD_TEXT_BYTES)), MAX_TASKS)


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, packing contiguously from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Other columns, such as token ids, are passed through, and existing
    ``sequence_id`` and ``offset`` columns are replaced. Length ties are broken by ``doc_id`` and
    ``piece``, nulls first, for deterministic results. Duplicate rows are packed separately, and
    empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sorted_pieces = (
        pieces.repartition(shards, xxhash64("doc_id", "piece", "length"))
        .sortWithinPartitions(desc("length"), "doc_id", "piece")
        .withColumn("sequence_id", shiftleft(spark_partition_id().cast("long"), 32))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in batches:
            base_id = batch["sequence_id"][0].as_py()
            local_ids, offsets = zip(
                *map(packer.place, batch["length"].to_pylist()), strict=True
            )
            yield (
                batch.drop_columns("sequence_id")
                .append_column(
                    "sequence_id",
                    pa.array([base_id + n for n in local_ids], pa.int64()),
                )
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    return sorted_pieces.mapInArrow(
        pack_partition, sorted_pieces.withColumn("offset", col("sequence_id")).schema
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space in a max segment tree."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit sequence or a new one; return ``(sequence_id, offset)``."""
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}."
            )
        if self._most_room[1] >= length:
            free_space = self._tightest(length)
            sequence_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self.capacity
            sequence_id = self.opened
            self.opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
