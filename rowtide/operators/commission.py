"""Commission on sold orders, using each product's rate as of the order date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructType

from rowtide.functions.amounts import total
from rowtide.functions.times import utc_month
from rowtide.operators.changes import last_per_key
from rowtide.operators.joins import AsOfLookup
from rowtide.operators.state import get_states_as_of
from rowtide.shop import is_sold, order_amount

# Amounts have scale 2 and rates have scale 4, so scale 6 keeps commission exact until payout.
EXACT_SCALE = 6

MOVEMENT_SCHEMA = (
    StructType()
    .add("product_name", StringType())
    .add("net_orders", LongType())
    .add("net_amount", DecimalType(38, 2))
    .add("net_commission", DecimalType(38, EXACT_SCALE))
)


def build_rate_lookup(rate_entries: DataFrame) -> AsOfLookup:
    """Build an as-of lookup of each product's `rate` from manually maintained entries.

    Entries with a null rate are skipped. If several share a product and date, the latest entry is
    treated as a correction and overrides the others.
    """
    valid_entries = rate_entries.filter(F.isnotnull("rate"))
    latest_entries = last_per_key(
        valid_entries, ["product_name", "valid_from"], ["rate_id"]
    )
    valid_from = F.unix_micros("valid_from")
    return AsOfLookup(
        latest_entries, ["product_name"], since=valid_from, values=["rate"]
    )


def _with_rate(orders: DataFrame, rates: AsOfLookup) -> DataFrame:
    return rates.attach(orders, at=F.unix_micros("order_date"))


def _commission() -> Column:
    return order_amount() * F.col("rate")


def compute_monthly_commission(orders: DataFrame, rates: AsOfLookup) -> DataFrame:
    """Aggregate sales and commission by month and product, rounding only after summing."""
    sales_df = _with_rate(orders.filter(is_sold()), rates)
    return sales_df.groupBy(
        utc_month("order_date").alias("order_month"), "product_name"
    ).agg(
        F.count("*").alias("n_orders"),
        F.count_if(F.isnull("rate")).alias("n_unrated"),
        total(order_amount()).alias("amount"),
        total(_commission()).alias("commission"),
    )


def compute_post_close_adjustments(
    changes: DataFrame, rates: AsOfLookup, keys: Sequence[str], close_time: datetime
) -> DataFrame:
    """Return adjustments for closed-period orders whose commission has changed since the close."""
    states = get_states_as_of(changes, keys, [close_time, None])
    sales_df = _with_rate(
        states.filter(is_sold() & (F.col("order_date") < close_time)), rates
    )
    is_at_close = F.isnotnull("as_of")
    commission_df = sales_df.groupBy(*keys).agg(
        total(F.when(is_at_close, _commission()), EXACT_SCALE).alias(
            "closed_commission"
        ),
        total(F.when(~is_at_close, _commission()), EXACT_SCALE).alias(
            "final_commission"
        ),
    )
    adjustment = F.col("final_commission") - F.col("closed_commission")
    return commission_df.withColumn("adjustment", adjustment).filter(
        F.col("adjustment") != 0
    )


def forecast_commission(orders: DataFrame, rates: AsOfLookup) -> DataFrame:
    """Forecast pending commission per product, in full and discounted by `cancel_probability`."""
    expected_commission = _commission() * (1 - F.col("cancel_probability")).cast(
        "decimal(5,4)"
    )
    return (
        _with_rate(orders, rates)
        .groupBy("product_name")
        .agg(
            F.count("*").alias("n_pending"),
            total(order_amount()).alias("pending_amount"),
            total(_commission()).alias("full_commission"),
            total(expected_commission).alias("expected_commission"),
        )
    )


def compute_commission_movements(events: DataFrame, rates: AsOfLookup) -> DataFrame:
    """Compute the net change in sales and commission per product from deduplicated events.

    Sold after images are added and sold before images are subtracted, each using its own product
    and date. Refunds, updates and deletes therefore retract earlier amounts, regardless of
    arrival order.
    """
    signed_images = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("after_row").alias("image")),
        F.struct(F.lit(-1).alias("sign"), F.col("before_row").alias("image")),
    )
    sales_df = (
        events.select(F.inline(signed_images))
        .select("sign", "image.*")
        .filter(is_sold())
    )
    sign = F.col("sign").cast("decimal(1,0)")
    return (
        _with_rate(sales_df, rates)
        .groupBy("product_name")
        .agg(
            F.sum("sign").alias("net_orders"),
            total(sign * order_amount()).alias("net_amount"),
            total(sign * _commission(), EXACT_SCALE).alias("net_commission"),
        )
    )
