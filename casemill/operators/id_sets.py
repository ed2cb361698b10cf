"""Shuffle-free anti joins on id, using a broadcast bitmap with one bit per id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from casemill.runtime import allows_broadcasts, stored

# Each row covers 4,096 consecutive ids in 64 words of 64 bits, so this caps the bitmap at 32 MB.
_MAX_BITMAP_ROWS = 65_536


def build_id_bitmap(rows: DataFrame) -> DataFrame | None:
    """Build a bitmap of the ``id`` values, or return None if it cannot be broadcast."""
    if not allows_broadcasts(rows.sparkSession):
        return None
    if rows.selectExpr("shiftright(id, 12)").distinct().count() > _MAX_BITMAP_ROWS:
        return None
    return stored(
        rows.filter("id IS NOT NULL")
        .groupBy(expr("shiftright(id, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
        .groupBy(expr("shiftright(word, 6) AS stretch"))
        .agg(expr("map_from_entries(collect_list(struct(word & 63, bits))) AS filled"))
        .selectExpr(
            "stretch",
            "transform(sequence(0L, 63L), n -> coalesce(filled[n], 0)) AS words",
        )
    )


def exclude_ids(rows: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``bitmap``, without a shuffle.

    ``bitmap`` is the output of :func:`build_id_bitmap`.
    """
    bit = f"bit_get(words[int(shiftright({key}, 6) & 63)], int({key} & 63))"
    is_in_bitmap = expr(f"shiftright({key}, 12) = stretch AND {bit} = 1")
    return rows.join(broadcast(bitmap), is_in_bitmap, "left_anti")
