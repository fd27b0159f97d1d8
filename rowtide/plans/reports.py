"""Sales and commission reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import parse_utc
from rowtide.operators import commission, sales
from rowtide.operators.changes import prune_after_images
from rowtide.operators.history import get_completed_state_intervals
from rowtide.operators.quantiles import exact_percentiles
from rowtide.operators.state import get_current_state
from rowtide.shop import ORDER_KEY, SALES_FIELDS
from rowtide.sources.tables import read_table

BOOKS_CLOSED = parse_utc("2024-03-01")
BEST_SELLER_PLACES = 10


def _read_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune_after_images(
        read_table(spark, data_dir, "order_changes"), *SALES_FIELDS
    )


def _read_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_state(_read_sales_changes(spark, data_dir), ORDER_KEY)


def commission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and commission by month and product for orders currently in a sold status."""
    rates = commission.build_rate_lookup(
        read_table(spark, data_dir, "commission_rates")
    )
    return commission.compute_monthly_commission(
        _read_current_orders(spark, data_dir), rates
    )


def commission_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commission to pay or claw back for orders that changed after period close."""
    changes = _read_sales_changes(spark, data_dir)
    rates = commission.build_rate_lookup(
        read_table(spark, data_dir, "commission_rates")
    )
    return commission.compute_post_close_adjustments(
        changes, rates, ORDER_KEY, BOOKS_CLOSED
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current orders by month, status and product into dashboard totals and subtotals."""
    return sales.rollup_by_month(_read_current_orders(spark, data_dir))


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales amount for each day."""
    return sales.rank_top_products(
        _read_current_orders(spark, data_dir), BEST_SELLER_PLACES
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order and product counts, sales, and first and last order dates."""
    orders = get_current_state(read_table(spark, data_dir, "order_changes"), ORDER_KEY)
    return sales.aggregate_customer_totals(orders)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes by source transaction to help identify bulk updates and deletes."""
    return sales.summarize_transactions(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and compute percentiles of time spent in the prior status."""
    changes = read_table(spark, data_dir, "order_changes")
    intervals = get_completed_state_intervals(
        changes, ORDER_KEY, F.col("after_row.status")
    )
    duration_stats = exact_percentiles(
        intervals,
        ["from_state", "deleted", "to_state"],
        "length_us",
        {"median_us": 50, "p95_us": 95, "max_us": 100},
    )
    column_renames = {
        "from_state": "from_status",
        "to_state": "to_status",
        "n": "n_stays",
    }
    return duration_stats.withColumnsRenamed(column_renames)


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day order count and amount for each status."""
    return sales.compute_status_backlog(
        read_table(spark, data_dir, "order_changes"), ORDER_KEY
    )
