"""Entry points that train and apply each model on a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, recommendations, risk, segments
from tillhouse.plans.backfill import build_replay_mart
from tillhouse.settings import ReplaySettings
from tillhouse.sources.warehouse import Warehouse


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each order line sold since the training cutoff."""
    cutoff = ReplaySettings.from_session(spark).training_cutoff
    mart = build_replay_mart(spark, data_dir)
    return risk.score_return_risk(mart, cutoff, Warehouse.in_scratch(spark))


def late_shipment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each recent or open order."""
    cutoff = ReplaySettings.from_session(spark).training_cutoff
    mart = build_replay_mart(spark, data_dir)
    return risk.score_late_shipments(mart, cutoff, Warehouse.in_scratch(spark))


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly revenue per store since the training cutoff."""
    cutoff = ReplaySettings.from_session(spark).training_cutoff
    return forecast.backtest_store_revenue(build_replay_mart(spark, data_dir), cutoff)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM features and one of five segments for each customer with an order."""
    return segments.segment_customers(
        build_replay_mart(spark, data_dir), Warehouse.in_scratch(spark)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unpurchased products for each customer."""
    return recommendations.recommend_products(build_replay_mart(spark, data_dir))
