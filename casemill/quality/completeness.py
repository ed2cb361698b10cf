"""Column completeness metrics for the star schema, including gaps that not-null checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from casemill.functions.names import UNKNOWN
from casemill.operators.merge import union_all
from casemill.quality.checks import WAREHOUSE_TABLE_NAMES
from casemill.schemas import StarSchema


def _count_column_values(df: DataFrame, table_name: str) -> DataFrame:
    """Count rows per column and string value in one scan. Empty tables still list every column."""
    # Adding zero normalizes -0.0 to 0.0.
    cast_exprs = [
        f"CAST({name}{' + 0' if data_type == 'float' else ''} AS string)"
        for name, data_type in df.dtypes
    ]
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(cast_exprs)})) AS (place, value)"
    )
    placeholders = df.sparkSession.range(
        0, len(cast_exprs), numPartitions=1
    ).selectExpr("CAST(id AS int) AS place", "NULL AS value", "0L AS count")
    counts = unpivoted_df.groupBy("place", "value").count().unionByName(placeholders)
    return counts.withColumns(
        {"table_name": lit(table_name), "column_name": get(lit(df.columns), "place")}
    )


def column_profile(
    star: StarSchema, names: dict[str, str] = WAREHOUSE_TABLE_NAMES
) -> DataFrame:
    """Count rows, nulls, ``'unknown'`` or empty strings, and exact distinct values per column."""
    counts = union_all(
        _count_column_values(df, names[table]) for table, df in star._asdict().items()
    )
    return counts.groupBy("table_name", "column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
        expr(f"sum(IF(value IN ('{UNKNOWN}', ''), count, 0)) AS unknown_rows"),
        expr("count(value) AS distinct_values"),
    )
