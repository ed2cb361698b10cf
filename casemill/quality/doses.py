"""Detect per-substance dose outliers, which suggest an incorrect amount or unit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at

from casemill.analytics.relations import drugs_with_names
from casemill.functions.parsing import is_finite
from casemill.runtime import prepare_for_skew_join
from casemill.schemas import StarSchema

_MILLIGRAMS_PER_UNIT = {"kg": 1e6, "g": 1e3, "mg": 1.0, "mcg": 1e-3}

# Allow for rounding error: decimals such as 0.01 have no exact floating-point representation.
_FLOAT_TOLERANCE = 1e-6


def dose_outliers(star: StarSchema, min_orders_off: float = 3) -> DataFrame:
    """Return drug rows with a dose at least ``min_orders_off`` orders of magnitude from the median.

    ``median_mg`` is the exact median of the substance's positive doses in milligrams, computed from
    the counts of distinct doses. Confusing g with mg, or mg with mcg, shifts ``orders_off`` by three.
    Every known substance is evaluated, and ``entries`` gives the sample size of its median.
    """
    mg_per_unit = create_map(
        *[lit(item) for pair in _MILLIGRAMS_PER_UNIT.items() for item in pair]
    )
    doses = (
        drugs_with_names(star, known_only=True)
        .filter(is_finite(col("dosage")))
        .withColumn(
            "mg",
            col("dosage").cast("double") * try_element_at(mg_per_unit, "dosage_unit"),
        )
        .filter("mg > 0")
    )
    substance_window = Window.partitionBy("active_substance")
    lower_median, upper_median = (
        f"min(mg) FILTER (WHERE reached * 2 {op} entries)" for op in (">=", ">")
    )
    medians = (
        doses.groupBy("active_substance", "mg")
        .count()
        .withColumn("entries", F.sum("count").over(substance_window))
        .withColumn("reached", F.sum("count").over(substance_window.orderBy("mg")))
        .groupBy("active_substance", "entries")
        .agg(expr(f"({lower_median} + {upper_median}) / 2 AS median_mg"))
    )
    output_cols = ["event_id", "drug_id", "active_substance", "dosage", "dosage_unit"]
    return (
        doses.join(prepare_for_skew_join(medians), "active_substance")
        .selectExpr(
            *output_cols, "median_mg", "entries", "log10(mg / median_mg) AS orders_off"
        )
        .filter(F.abs("orders_off") >= min_orders_off - _FLOAT_TOLERANCE)
    )
