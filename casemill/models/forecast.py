"""Top-down forecasting of monthly report volume per substance.

Most substances have too few reports to estimate trend or seasonality individually, so the total
volume is forecast and then allocated according to each substance's recent share.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, lit

from casemill.analytics.volume import substance_monthly_volume
from casemill.functions.measures import month_number
from casemill.runtime import materialize_with_metrics
from casemill.schemas import StarSchema

# Candidate monthly decay factors. Lower values favour recent months; 1.0 is an unweighted mean.
_DECAY_FACTORS = (0.3, 0.6, 0.8, 0.9, 1.0)


def forecast_substance_volume(
    star: StarSchema,
    first_month: date,
    training_months: int,
    horizon: int = 3,
    min_reports: int = 20,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` per substance for the ``horizon`` months after training.

    Only substances with at least ``min_reports`` training reports are included. The exponential
    decay factor for the shares is selected by backtesting on the last ``horizon`` training months.
    """
    cutoff = training_months - horizon
    if cutoff < 2:
        raise ValueError(
            "Training must exceed the horizon by two months, to allow a backtest."
        )
    series, metrics = materialize_with_metrics(
        _build_monthly_series(star, first_month, training_months, horizon, min_reports),
        **{
            f"month_{i}": expr(f"round(sum(calm[{i}]), 3)")
            for i in range(training_months)
        },
    )
    totals = np.array([metrics[f"month_{i}"] or 0.0 for i in range(training_months)])

    def build_pairs_sql(num_months: int, decay: float) -> str:
        actual = f"slice(counts, {num_months + 1}, {horizon})"
        forecasts = _build_forecast_sql(totals[:num_months], horizon, decay)
        return f"zip_with({actual}, {forecasts}, (actual, forecast) -> struct(actual, forecast))"

    error_sql = "(error, month) -> error + abs(month.actual - month.forecast)"
    errors = series.selectExpr(
        *[
            f"round(coalesce(sum(aggregate({build_pairs_sql(cutoff, d)}, 0D, {error_sql})), 0), 3)"
            for d in _DECAY_FACTORS
        ]
    ).first()
    _, decay = min(zip(errors, _DECAY_FACTORS, strict=True))

    month = add_months(lit(first_month.replace(day=1)), col("step") + training_months)
    return series.selectExpr(
        "active_substance",
        f"posexplode({build_pairs_sql(training_months, decay)}) AS (step, ahead)",
    ).select("active_substance", month.alias("month"), "ahead.*")


def _build_monthly_series(
    star: StarSchema,
    first_month: date,
    training_months: int,
    horizon: int,
    min_reports: int,
) -> DataFrame:
    """Return each substance's monthly ``counts`` and outlier-capped training counts (``calm``)."""
    last_idx = training_months + horizon - 1
    median = f"sort_array(training)[{training_months // 2}]"
    return (
        substance_monthly_volume(star)
        .withColumn("at", month_number("month") - month_number(lit(first_month)))
        .filter(col("at").between(0, last_idx))
        .groupBy("active_substance")
        .agg(
            expr("map_from_entries(collect_list(struct(at, report_count))) AS by_month")
        )
        .selectExpr(
            "*",
            f"transform(sequence(0, {last_idx}), at -> coalesce(by_month[at], 0)) counts",
        )
        .selectExpr("*", f"slice(counts, 1, {training_months}) AS training")
        .filter(f"aggregate(training, 0L, (total, n) -> total + n) >= {min_reports}")
        .selectExpr("*", f"2 * {median} + 4 * sqrt({median} + 1) AS surge")
        .selectExpr(
            "active_substance",
            "counts",
            "transform(training, n -> least(n, surge)) calm",
        )
    )


def _extrapolate_totals(totals: np.ndarray, horizon: int) -> list[float]:
    """Forecast totals as a linear trend plus a monthly seasonal effect shrunk towards zero."""
    num_months = len(totals)
    trend = np.polyval(
        np.polyfit(range(num_months), totals, 1), range(num_months + horizon)
    )
    residuals = totals - trend[:num_months]
    forecast = []
    for i in range(num_months, num_months + horizon):
        month_residuals = residuals[i % 12 :: 12]
        forecast.append(
            max(0.0, trend[i] + month_residuals.sum() / (len(month_residuals) + 1))
        )
    return forecast


def _build_forecast_sql(totals: np.ndarray, horizon: int, decay: float) -> str:
    """Build the SQL for a substance's forecasts from its first ``len(totals)`` ``calm`` values."""

    def to_sql_array(values) -> str:
        return f"array({', '.join(f'{value}D' for value in values)})"

    decay_weights = decay ** np.arange(len(totals))[::-1]
    weights = to_sql_array(decay_weights / (decay_weights @ totals or 1.0))
    share = (
        f"aggregate(transform({weights}, (w, at) -> w * calm[at]), 0D, (a, b) -> a + b)"
    )
    return f"transform({to_sql_array(_extrapolate_totals(totals, horizon))}, total -> total * {share})"
