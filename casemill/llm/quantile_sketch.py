"""Mergeable quantile sketches with bounded relative error, represented as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically (Masson, Rim and Lee, "DDSketch",
2019). Sketches merge by summing counts, so tasks pre-aggregate their rows, a hot key shuffles only
a few hundred buckets per task, and the result does not depend on input partitioning.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.01

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(10**6)


def sketch(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Sketch each group as ``keys``, ``bucket``, ``n``. Values must be >= 0; nulls are dropped."""
    bucket = when(col(value_col) > 0, ceil(log(value_col) / math.log(_GROWTH)))
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.otherwise(_ZERO_BUCKET).alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: list[str], **probabilities: float
) -> DataFrame:
    """Return ``keys``, the value count ``n``, and one column for each named quantile."""
    window = Window.partitionBy(keys)
    cumulative = sketches.withColumns(
        {
            "so_far": F.sum("n").over(window.orderBy("bucket")),
            "all": F.sum("n").over(window),
        }
    )
    bucket_value = F.pow(lit(_GROWTH), "bucket") * 2 / (1 + _GROWTH)
    quantile_cols = [
        F.min(when(col("so_far") >= probability * col("all"), bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(keys).agg(F.sum("n").alias("n"), *quantile_cols)
