"""Global consecutive row numbering without shuffling to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from casemill.runtime import checkpoint_reliably

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_IN_PARTITION_SQL = f"monotonically_increasing_id() & {2**33 - 1}"


def add_row_numbers(
    df: DataFrame, order_by: list[Column | str], output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_column``, counting from ``start`` in the given order.

    A range sort produces evenly sized partitions regardless of key distribution. Each partition
    numbers its rows locally, offset by the sizes of the preceding partitions (one count per task).
    The checkpoint fixes the partitioning, so task retries cannot change the numbering.
    """
    partitioned = checkpoint_reliably(
        df.orderBy(order_by).selectExpr(
            "*",
            "spark_partition_id() AS slice_no",
            f"{_ROW_OFFSET_IN_PARTITION_SQL} AS place_in_slice",
        )
    )
    sizes = dict(partitioned.groupBy("slice_no").count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_number = expr(f"array({offsets})[slice_no] + place_in_slice")
    return partitioned.withColumn(output_column, row_number).drop(
        "slice_no", "place_in_slice"
    )
