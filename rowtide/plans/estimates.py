"""Estimates, predictions and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import parse_utc
from rowtide.models.anomalies import detect_incidents
from rowtide.models.cancellation import predict_cancellations, score_open_orders
from rowtide.models.forecast import product_forecast
from rowtide.operators import sketches
from rowtide.operators.changes import prune_after_images
from rowtide.operators.commission import forecast_commission, build_rate_lookup
from rowtide.operators.state import get_current_state
from rowtide.shop import ORDER_KEY, ORDERS, PENDING, SALES_FIELDS
from rowtide.sources.tables import read_table

# A hot key occurs in at least 0.5% of rows. The threshold is slightly lower to allow for sketch error.
HOT_SHARE = 0.0045
SCORING_STARTS = parse_utc("2024-03-01")
FORECAST_STARTS = date(2024, 3, 18)
FORECAST_DAYS = 14


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lake's distinct customer and order counts per day, per month and overall."""
    distinct_cols = {"approx_customers": "customer_name", "approx_orders": "id"}
    lake = read_table(spark, data_dir, "lake_orders")
    return sketches.estimate_distinct_by_period(lake, "order_date", distinct_cols)


def approx_capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency between a database commit and its log record."""
    return sketches.estimate_capture_latency(
        read_table(spark, data_dir, "change_log"), ORDERS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which orders, customers and products in the lake are frequent enough to cause skew."""
    lake = read_table(spark, data_dir, "lake_orders")
    return sketches.estimate_frequent_values(
        lake, ["id", "customer_name", "product_name"], HOT_SHARE
    )


def predict_order_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation probability for orders opened since March, training on earlier orders."""
    changes = read_table(spark, data_dir, "order_changes")
    return predict_cancellations(changes, ORDER_KEY, SCORING_STARTS)


def expected_pending_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected commission on all pending orders, per product."""
    changes = read_table(spark, data_dir, "order_changes")
    orders = get_current_state(prune_after_images(changes, *SALES_FIELDS), ORDER_KEY)
    pending = orders.filter(F.col("status") == PENDING)
    scored = score_open_orders(pending, changes, ORDER_KEY)
    return forecast_commission(
        scored, build_rate_lookup(read_table(spark, data_dir, "commission_rates"))
    )


def forecast_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily new orders per product for two weeks, training on the preceding history."""
    changes = read_table(spark, data_dir, "order_changes")
    return product_forecast(changes, ORDER_KEY, FORECAST_STARTS, FORECAST_DAYS)


def detect_change_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect capture outages, flash sales and mass deletes relative to each topic's baseline rate."""
    return detect_incidents(read_table(spark, data_dir, "change_log"), ORDERS)
