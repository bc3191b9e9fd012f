"""Top-down forecast of monthly net revenue per store.

Store-level monthly revenue is too noisy to estimate seasonality. Trend and seasonality are fitted
at the chain level instead, and the forecast is allocated to stores by recent revenue share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    desc,
    explode,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    try_divide,
)

from tillhouse.functions.amounts import to_amount_or_zero, coalesce_zero
from tillhouse.functions.dates import month_boundaries
from tillhouse.plans.mart import Mart
from tillhouse.scratch import materialize

# Half-life of the exponential decay applied to past revenue when computing store shares.
_SHARE_HALF_LIFE_MONTHS = 12


def backtest_store_revenue(mart: Mart, cutoff: date) -> DataFrame:
    """Return forecast and actual revenue for each complete month from the cutoff month onward.

    Trains only on earlier months and covers stores with sales in the last twelve training months.
    """
    first_month = cutoff.replace(day=1)
    horizon = (mart.today.year - cutoff.year) * 12 + mart.today.month - cutoff.month
    month = month_boundaries(lit(first_month), col("order_date")).alias("month")
    sales = materialize(
        mart.sold_lines()
        .groupBy("store_id", month)
        .agg(F.sum("net_revenue").alias("net"))
    )
    prior_year_sales = sales.selectExpr(
        "store_id", "month + 12 AS month", "net AS last_year_net"
    )
    return (
        forecast_store_revenue(sales.filter("month < 0"), horizon)
        .join(sales, ["store_id", "month"], "left")
        .join(prior_year_sales, ["store_id", "month"], "left")
        .select(
            "store_id",
            add_months(lit(first_month), col("month")).alias("month_start"),
            to_amount_or_zero("net").alias("actual_net"),
            to_amount_or_zero("last_year_net").alias("last_year_net"),
            "forecast_net",
        )
    )


def forecast_store_revenue(history: DataFrame, horizon: int) -> DataFrame:
    """Return ``forecast_net`` for each active store for months 0 to ``horizon - 1``.

    ``history`` holds ``net`` revenue by ``store_id`` and ``month``, where -1 is the latest month.
    """
    history = history.withColumn("net", col("net").cast("double"))
    # One row per month of history, so unpartitioned windows over it are cheap.
    chain_revenue = history.groupBy("month").agg(F.sum("net").alias("net"))
    months = explode(lit(list(range(horizon))).cast("array<int>"))
    forecast = col("share") * (col("level") + col("growth") * col("month"))
    return (
        _compute_store_shares(history, chain_revenue)
        .withColumn("month", months)
        .withColumn("season", _seasonal_month_index())
        .join(_fit_seasonal_trends(chain_revenue), "season", "left")
        .select("store_id", "month", coalesce_zero(forecast).alias("forecast_net"))
    )


def _fit_seasonal_trends(chain_revenue: DataFrame) -> DataFrame:
    """Fit chain revenue as ``level + growth * month`` for each calendar month.

    Growth is estimated within each calendar month so that a late-year peak is not mistaken for a
    trend. The estimates are then pooled and scaled by each calendar month's mean revenue.
    """
    season_stats = chain_revenue.groupBy(_seasonal_month_index().alias("season")).agg(
        avg("net").alias("mean"),
        avg("month").alias("center"),
        regr_sxy("net", "month").alias("covariation"),
        regr_sxx("net", "month").alias("variation"),
    )
    global_window = Window.partitionBy()
    relative_growth = try_divide(
        F.sum("covariation").over(global_window),
        F.sum(col("variation") * F.abs("mean")).over(global_window),
    )
    trends = season_stats.withColumn(
        "growth", coalesce_zero(relative_growth) * F.abs("mean")
    )
    return trends.selectExpr("season", "mean - growth * center AS level", "growth")


def _compute_store_shares(history: DataFrame, chain_revenue: DataFrame) -> DataFrame:
    """Compute each active store's recency-weighted share of chain revenue since it opened."""
    weighted_net = col("net") * F.pow(2, col("month") / _SHARE_HALF_LIFE_MONTHS)
    chain_totals = chain_revenue.select(
        col("month").alias("opened"),
        F.sum(weighted_net).over(Window.orderBy(desc("month"))).alias("chain_net"),
    )
    stores = history.groupBy("store_id").agg(
        F.min("month").alias("opened"),
        F.max("month").alias("last_sold"),
        F.sum(weighted_net).alias("store_net"),
    )
    active_stores = stores.filter("last_sold >= -12").join(chain_totals, "opened")
    return active_stores.select(
        "store_id", try_divide("store_net", "chain_net").alias("share")
    )


def _seasonal_month_index() -> Column:
    return pmod("month", lit(12))
