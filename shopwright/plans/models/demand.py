"""Forecasting daily units per category.

A single category's daily sales are too noisy to show a pattern, so only the recent level is
estimated per category. Weekly seasonality and trend are estimated across all categories.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    lit,
    posexplode,
)

from shopwright.plans.analytics.sold import get_sold_lines
from shopwright.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_tables

# Age in weeks at which sales get half weight in the level. Weights then decay fast but never reach 0.
HALF_WEIGHT_WEEKS = 9


def forecast_category_demand(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Forecast the last `days` days from earlier orders, returning forecast and actual units."""
    lines, orders, products = read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    horizon_end = lit(orders.agg(F.max("order_date")).first()[0]).cast("date")
    horizon_start = date_sub(horizon_end, days - 1)

    # Offsets are relative to the start of the forecast horizon, so historical days are negative.
    day_offset = datediff("order_date", horizon_start).alias("day")
    sold_lines = get_sold_lines(
        lines, orders, products, of_order=(day_offset,), of_product=("category",)
    )
    daily_units = materialize(
        sold_lines.groupBy("category", "day").agg(F.sum("quantity").alias("units"))
    )
    past = daily_units.where("day < 0")

    # Sum as decimals so that the result does not depend on row order.
    weighted_units = col("units") * _recency_weight(expr("(-1 - day) DIV 7"))
    recent_units = F.sum(weighted_units.cast("decimal(38,15)")).cast("double")
    shares = lit(forecast_daily_shares(_collect_daily_units(past), days))
    return (
        past.groupBy("category")
        .agg(recent_units.alias("recent_units"))
        .select("*", posexplode(shares).alias("day", "share"))
        .join(daily_units, ["category", "day"], "left")
        .select(
            "category",
            date_add(horizon_start, "day").alias("order_date"),
            coalesce("units", lit(0)).alias("actual_units"),
            (col("recent_units") * col("share")).alias("forecast_units"),
        )
    )


def forecast_daily_shares(history: np.ndarray, days: int) -> list[float]:
    """Forecast each future day as a share of total historical units, weighted by `day_weights`.

    `history` holds daily units across all categories, up to the day before the forecast horizon.
    """
    weeks = history[len(history) % 7 :].reshape(-1, 7)
    weights = day_weights(len(history))
    weighted_total = weights @ history
    if len(weeks) < 2 or weighted_total <= 0:
        return [1 / max(float(weights.sum()), 1)] * days

    # The median slope between distant weeks is robust to holiday spikes.
    weekly_totals = weeks.sum(axis=1)
    lag = len(weeks) // 2
    growth_per_day = np.median(weekly_totals[lag:] - weekly_totals[:-lag]) / lag / 7**2

    day_offsets = np.arange(days)
    mean_age = np.average(np.arange(len(history), 0, -1), weights=weights)
    trend = weighted_total / weights.sum() + growth_per_day * (day_offsets + mean_age)
    return (
        np.maximum(trend, 0)
        * _estimate_weekly_seasonality(weeks)[day_offsets % 7]
        / weighted_total
    ).tolist()


def day_weights(days: int) -> np.ndarray:
    """Return the recency weights for the last `days` days, oldest first."""
    return _recency_weight(np.arange(days)[::-1] // 7)


def _recency_weight(age_weeks: Column | np.ndarray) -> Column | np.ndarray:
    return 1 / (1 + (age_weeks / HALF_WEIGHT_WEEKS) ** 4)


def _estimate_weekly_seasonality(weeks: np.ndarray) -> np.ndarray:
    """Return each weekday's median ratio to the centred 7-day moving average, scaled to mean 1."""
    daily_units = weeks.ravel()
    moving_avg = np.convolve(daily_units, np.ones(7) / 7, mode="same")
    ratios = np.divide(
        daily_units, moving_avg, out=np.ones(len(daily_units)), where=moving_avg > 0
    )
    seasonality = np.median(ratios.reshape(-1, 7), axis=0)
    return seasonality / seasonality.mean() if seasonality.any() else np.ones(7)


def _collect_daily_units(past: DataFrame) -> np.ndarray:
    """Collect historical daily unit totals to the driver, which is only one value per calendar day."""
    units_by_day = dict(past.groupBy("day").agg(F.sum("units")).collect())
    return np.array(
        [units_by_day.get(day, 0) for day in range(min(units_by_day, default=0), 0)],
        dtype=float,
    )
