"""Top-k rankings and exact quantiles that avoid a full sort of each group's rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

DEFAULT_TOP_K = 20


def top_k(
    df: DataFrame, metric_col: str, tiebreak_cols: list[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col``, breaking ties by ``tiebreak_cols`` ascending."""
    return df.orderBy(desc(metric_col), *tiebreak_cols).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_col: str,
    metric_col: str,
    tiebreak_col: str,
    rank_col: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``metric_col``, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle.
    """
    window = Window.partitionBy(group_col).orderBy(desc(metric_col), tiebreak_col)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def summarize_durations(durations: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute exact statistics of the integer column ``days`` per group.

    ``negative`` counts negative durations. ``counted`` counts non-negative ones, which are used for
    ``mean_days``, ``median_days``, ``p90_days`` and ``max_days``. Quantiles use the nearest-rank
    method, ceil(q * n). They are computed from a histogram with one row per distinct duration,
    regardless of group size.
    """
    group_window = Window.partitionBy(group_cols)
    histogram = (
        durations.groupBy(*group_cols, "days")
        .count()
        .withColumn("usable", expr("IF(days >= 0, count, 0)"))
        .withColumn("total", F.sum("usable").over(group_window))
        .withColumn("reached", F.sum("usable").over(group_window.orderBy("days")))
    )
    return histogram.groupBy(group_cols).agg(
        expr("sum(usable) AS counted"),
        expr("sum(count - usable) AS negative"),
        expr(
            "try_divide(sum(CAST(days AS double) * usable), sum(usable)) AS mean_days"
        ),
        expr(
            "min(days) FILTER (WHERE days >= 0 AND reached * 2 >= total) AS median_days"
        ),
        expr(
            "min(days) FILTER (WHERE days >= 0 AND reached * 10 >= total * 9) AS p90_days"
        ),
        expr("max(days) FILTER (WHERE days >= 0) AS max_days"),
    )
