"""Exponential smoothing and short-horizon forecasts of monthly metric series.

A series has one value per observed month, so its length is bounded by the
calendar, not by claim volume. Each series is folded in order with the
built-in ``aggregate`` higher-order function, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.parse import safe_div, with_scalar

FORECAST_METRICS = ["total_paid", "total_claims", "pmpm"]
FORECAST_METHOD = "3-month rolling average + exponential smoothing"


def metric_series(monthly: DataFrame, metrics: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per (keys, metric): the month-ordered array of non-NULL values and the last month."""
    keys = keys or []
    long = monthly.select(
        *keys,
        "service_month",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("_m"),
    ).select(*keys, "service_month", "_m.metric", "_m.value")
    series = (
        long.where(F.col("value").isNotNull())
        .groupBy(*keys, "metric")
        .agg(F.array_sort(F.collect_list(F.struct("service_month", "value"))).alias("_s"))
        .select(*keys, "metric", F.transform("_s", lambda x: x["value"]).alias("values"))
    )
    if keys:
        return series
    return with_scalar(series, "latest_month", monthly.agg(F.max("service_month")))


def smoothed(values, alpha: float):
    """Level starts at the first value; each later x gives alpha*x + (1 - alpha)*level."""
    return F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
        F.element_at(values, 1),
        lambda level, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * level,
    )


def exp_smoothing(monthly: DataFrame, alpha: float = 0.35, metrics: list[str] | None = None) -> DataFrame:
    """Smoothed level of each monthly metric series, with the number of values used."""
    series = metric_series(monthly, metrics or FORECAST_METRICS)
    return series.where(F.size("values") > 0).select(
        "metric",
        smoothed(F.col("values"), alpha).alias("smoothed_level"),
        F.size("values").cast("bigint").alias("observations"),
    )


def recent_mean(values: Column, end: Column, recent: int) -> Column:
    """Mean of the last ``recent`` values up to the 1-based place ``end``, or of all if there are fewer."""
    size = F.least(end, F.lit(recent))
    return F.aggregate(F.slice(values, end - size + 1, size), F.lit(0.0), lambda a, x: a + x) / size


def recent_slope(values: Column, end: Column, window: int) -> Column:
    """Mean change from value to value over the last ``window`` values up to the 1-based place ``end``."""
    size = F.least(end, F.lit(window))
    return (F.element_at(values, end) - F.element_at(values, end - size + 1)) / F.greatest(size - 1, F.lit(1))


def forecast_value(level: Column, mean: Column, slope: Column, step: Column) -> Column:
    """max(0, 0.55·smoothed + 0.45·recent mean + slope·step)."""
    return F.greatest(F.lit(0.0), F.lit(0.55) * level + F.lit(0.45) * mean + slope * step)


def forecast_monthly(
    monthly: DataFrame, horizon: int = 3, alpha: float = 0.35, recent: int = 3, slope_window: int = 6
) -> DataFrame:
    """Forecast of each metric (see ``forecast_value``) for steps 1..horizon after the last month."""
    series = metric_series(monthly, FORECAST_METRICS).where(F.size("values") > 0)
    values, n = F.col("values"), F.size("values")
    parts = series.select(
        "metric",
        "latest_month",
        smoothed(values, alpha).alias("_s"),
        recent_mean(values, n, recent).alias("_r"),
        recent_slope(values, n, slope_window).alias("_slope"),
        n.cast("bigint").alias("lookback_months"),
    )
    steps = parts.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    return steps.select(
        F.add_months(F.trunc("latest_month", "month"), F.col("_step")).alias("forecast_month"),
        "metric",
        forecast_value(F.col("_s"), F.col("_r"), F.col("_slope"), F.col("_step")).alias("forecast_value"),
        F.lit(FORECAST_METHOD).alias("method"),
        "lookback_months",
    )


def forecast_backtest(
    monthly: DataFrame, horizon: int = 3, alpha: float = 0.35, recent: int = 3, slope_window: int = 6
) -> DataFrame:
    """The forecast of ``forecast_monthly`` as it was in every past month, against what came and a naive forecast.

    One row per metric, origin month and later month with a value. The naive
    forecast repeats the origin's value. Errors are fractions of the actual value,
    NULL if that is 0. One fold over each series keeps the smoothed level of every
    month, so the work grows with the number of months, and later months can't
    influence an earlier forecast.
    """
    long = monthly.select(
        "service_month", F.explode(F.create_map(*(x for m in FORECAST_METRICS for x in (F.lit(m), F.col(m).cast("double"))))).alias("metric", "value")
    )
    points = F.array_sort(F.collect_list(F.struct("service_month", "value")))
    series = long.where("value IS NOT NULL").groupBy("metric").agg(points.alias("points"))
    values = F.transform("points", lambda p: p["value"])

    def keep_level(levels: Column, value: Column) -> Column:
        last = F.try_element_at(levels, F.lit(-1))
        return F.concat(levels, F.array(F.coalesce(F.lit(alpha) * value + F.lit(1.0 - alpha) * last, value)))

    levels = F.aggregate(values, F.array().cast("array<double>"), keep_level)
    series = series.select("metric", F.map_from_entries("points").alias("actual"), values.alias("values"), levels.alias("levels"), "points")
    origins = series.select("*", F.posexplode("points").alias("at", "origin"), (F.col("at") + 1).alias("place"))
    steps = origins.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    values, place = F.col("values"), F.col("place")
    forecast = forecast_value(
        F.element_at("levels", place), recent_mean(values, place, recent), recent_slope(values, place, slope_window), F.col("months_ahead")
    )
    steps = steps.select(
        "metric",
        F.col("origin.service_month").alias("origin_month"),
        F.add_months(F.trunc("origin.service_month", "month"), F.col("months_ahead")).alias("forecast_month"),
        "months_ahead",
        forecast.alias("forecast_value"),
        F.col("origin.value").alias("naive_value"),
        "actual",
    )
    compared = steps.withColumn("actual_value", F.try_element_at("actual", F.col("forecast_month"))).drop("actual")
    return compared.where("actual_value IS NOT NULL").select(
        "*",
        safe_div(F.abs(F.col("forecast_value") - F.col("actual_value")), F.col("actual_value")).alias("forecast_error_pct"),
        safe_div(F.abs(F.col("naive_value") - F.col("actual_value")), F.col("actual_value")).alias("naive_error_pct"),
    )
