"""Skew-resistant pair generation that distributes large groups across tasks.

A group's items are hashed into chunks of about ``chunk_size``, and each pair of chunks forms a tile
that is shuffled independently. This limits each array to one chunk and each tile to roughly
``chunk_size`` squared pairs, regardless of group size. A typical group fits in a single tile, so
only the few larger groups are tracked in a separate table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, xxhash64

from casemill.runtime import (
    repartition_by_key,
    get_shuffle_partitions,
    prepare_for_skew_join,
)

DEFAULT_CHUNK_SIZE = 256

_TILE_KEY = ["tile_row", "tile_column"]


def generate_pairs_within_groups(
    df: DataFrame,
    group_keys: list[str],
    item_column: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Return ``group_keys`` with each unordered item pair per group, as ``lesser`` and ``greater``.

    Items in ``df`` must be unique within each group.
    """
    df = df.selectExpr(*group_keys, f"{item_column} AS item")
    tiled = (
        _add_chunk_counts(
            df, _find_large_groups(df, group_keys, chunk_size), group_keys
        )
        .selectExpr("*", "pmod(hash(item), chunks) AS own")
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS facing")
        .selectExpr(
            "*",
            "least(own, facing) AS tile_row",
            "greatest(own, facing) AS tile_column",
        )
    )
    return (
        _repartition_by_tile(
            tiled.withColumn("tile", xxhash64(*group_keys, *_TILE_KEY)), ["tile"]
        )
        .groupBy("tile", *group_keys, *_TILE_KEY)
        .agg(
            expr("collect_list(IF(own = tile_row, item, NULL)) AS row_items"),
            expr("collect_list(IF(own = tile_column, item, NULL)) AS column_items"),
        )
        .selectExpr(
            *group_keys, *_TILE_KEY, "column_items", "explode(row_items) AS one"
        )
        .selectExpr(*group_keys, *_TILE_KEY, "one", "explode(column_items) AS other")
        .filter("tile_row < tile_column OR one < other")
        .selectExpr(
            *group_keys,
            "least(one, other) AS lesser",
            "greatest(one, other) AS greater",
        )
    )


def generate_cross_pairs(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Inner join two tables that each have ``join_key`` and one item column, salting skewed keys.

    A plain join would compute the entire Cartesian product of a skewed key in one task. Instead,
    that key's left items are split into chunks and its right items are replicated to each chunk.
    All other keys are joined normally.
    """
    (left_item,), (right_item,) = (
        left.drop(join_key).columns,
        right.drop(join_key).columns,
    )
    skewed_keys = _find_large_groups(left, [join_key], chunk_size)
    left = _add_chunk_counts(left, skewed_keys, [join_key]).selectExpr(
        join_key, left_item, f"pmod(hash({left_item}), chunks) AS chunk"
    )
    right = _add_chunk_counts(right, skewed_keys, [join_key]).selectExpr(
        join_key, right_item, "explode(sequence(0, chunks - 1)) AS chunk"
    )
    tile_keys = [join_key, "chunk"]
    return (
        _repartition_by_tile(left, tile_keys)
        .join(_repartition_by_tile(right, tile_keys).hint("merge"), tile_keys)
        .drop("chunk")
    )


def generate_pairs_from_array(
    df: DataFrame, array_column: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Like :func:`generate_pairs_within_groups`, but for a sorted array of distinct items per row.

    Chunks are slices of the array. There is no aggregation, so streaming DataFrames are supported.
    """
    other_columns = [name for name in df.columns if name != array_column]
    tiles = (
        df.filter(f"size({array_column}) > 1")
        .selectExpr(
            "*",
            f"explode(sequence(1, size({array_column}), {chunk_size})) AS low_start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(low_start, size({array_column}), {chunk_size})) AS high_start",
        )
        .selectExpr(
            *other_columns,
            f"slice({array_column}, low_start, {chunk_size}) AS low_items",
            f"slice({array_column}, high_start, {chunk_size}) AS high_items",
        )
    )
    return (
        repartition_by_key(tiles, *tiles.columns)
        .selectExpr(*other_columns, "high_items", "explode(low_items) AS lesser")
        .selectExpr(*other_columns, "lesser", "explode(high_items) AS greater")
        .filter("lesser < greater")
    )


def _find_large_groups(
    df: DataFrame, group_keys: list[str], chunk_size: int
) -> DataFrame:
    """Return the groups larger than one chunk, with their number of ``chunks``."""
    chunk_count = ceil(count("*") / chunk_size).alias("chunks")
    return prepare_for_skew_join(
        df.groupBy(group_keys).agg(chunk_count).filter("chunks > 1")
    )


def _add_chunk_counts(
    df: DataFrame, large_groups: DataFrame, group_keys: list[str]
) -> DataFrame:
    return df.join(large_groups, group_keys, "left").fillna(1, "chunks")


def _repartition_by_tile(df: DataFrame, tile_keys: list[str]) -> DataFrame:
    """Repartition by tile with an explicit partition count.

    Tiles expand far beyond their shuffle size, so AQE must not coalesce their partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
