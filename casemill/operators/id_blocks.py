"""Partitioning of rows by blocks of contiguous report ids.

Co-partitioned tables can be joined, grouped by report and written by id range with a single
shuffle, provided the join and grouping keys include ``TASK_COLUMN``.
"""

import json
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, from_json, get, lit

from casemill.operators.merge import union_all

TASK_COLUMN = "task_no"

# The task number for each block, or None if any block is too large for a single task.
TaskPlan = list[int] | None

# Each warehouse id range spans four blocks, and block numbers wrap around with the ranges.
_BLOCK_IDS, _BLOCKS = 250_000, 16_384
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 50_000, 500_000
_MAX_BLOCK_ROWS = 2_000_000


def plan_tasks(reports: DataFrame, *entries: DataFrame) -> list[TaskPlan]:
    """Return a plan for co-partitioning each ``entries`` table with ``reports`` by ``id``.

    All tables are counted in one pass, so the reports are scanned once for all plans.
    """
    tables = (reports, *entries)
    blocks = union_all(
        rows.select(lit(table_no).alias("table_no"), _block_number("id").alias("block"))
        for table_no, rows in enumerate(tables)
    )
    block_sizes = [Counter() for _ in tables]
    for table_no, block, row_count in (
        blocks.groupBy("table_no", "block").count().collect()
    ):
        if block is not None:
            block_sizes[table_no][block] = row_count
    report_sizes, *entry_sizes = block_sizes
    parallelism = reports.sparkSession.sparkContext.defaultParallelism
    return [
        _assign_blocks_to_tasks(report_sizes + sizes, parallelism)
        for sizes in entry_sizes
    ]


def repartition_by_plan(rows: DataFrame, key: str, plan: list[int]) -> DataFrame:
    """Repartition rows by the task planned for their ``key``, adding it as ``TASK_COLUMN``."""
    task = get(from_json(lit(json.dumps(plan)), "array<int>"), _block_number(key))
    return rows.withColumn(TASK_COLUMN, coalesce(task, lit(0))).repartitionById(
        plan[-1] + 1, TASK_COLUMN
    )


def _assign_blocks_to_tasks(block_sizes: Counter[int], parallelism: int) -> TaskPlan:
    if max(block_sizes.values(), default=0) > _MAX_BLOCK_ROWS:
        return None
    rows_per_task = min(
        max(_MIN_TASK_ROWS, block_sizes.total() // parallelism), _MAX_TASK_ROWS
    )
    preceding_sizes = (
        block_sizes[block] for block in range(max(block_sizes, default=0))
    )
    return [
        offset // rows_per_task for offset in accumulate(preceding_sizes, initial=0)
    ]


def _block_number(key: str) -> Column:
    return expr(f"int(pmod({key} DIV {_BLOCK_IDS}, {_BLOCKS}))")
