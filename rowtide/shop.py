"""CDC table specs for the shop and business definitions shared by its reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from rowtide.functions.text import Template
from rowtide.functions.times import parse_utc
from rowtide.spec import Default, Field, TableSpec

PRICE = DecimalType(10, 2)

PENDING = "PENDING"
CANCELLED = "CANCELLED"
SOLD_STATUSES = ("PAID", "SHIPPED")

# Notification template for new orders, and its placeholder for null values.
_NEW_ORDER_TEXT = "Khách hàng {customer_name} đã mua sản phẩm {product_name} với giá {price} vào lúc {order_date}"
NEW_ORDER_MESSAGE = Template(_NEW_ORDER_TEXT, null_text="None")

# Timestamps of the two orders table dumps, and the month boundaries within the exported quarter.
PREVIOUS_DUMP_TAKEN = parse_utc("2024-03-11")
DUMP_TAKEN = parse_utc("2024-03-18")
MONTH_STARTS = (parse_utc("2024-02-01"), parse_utc("2024-03-01"))

ORDERS = TableSpec(
    database="shop",
    schema="public",
    name="orders",
    keys=("id",),
    fields=(
        Field("id", LongType()),
        Field("order_date", TimestampType(), default=Default.NOW),
        Field("customer_name", StringType(), max_length=100),
        Field("product_name", StringType(), max_length=100),
        Field("price", PRICE),
        Field("quantity", IntegerType()),
        Field("status", StringType(), max_length=20, default=PENDING),
    ),
)

ORDER_FIELDS = tuple(field.name for field in ORDERS.value_fields)
SALES_FIELDS = ("order_date", "product_name", "price", "quantity", "status")
# The order key column in the typed changes table.
ORDER_KEY = ("order_id",)

CUSTOMERS = TableSpec(
    database="shop",
    schema="public",
    name="customers",
    keys=("id",),
    fields=(
        Field("id", LongType()),
        Field("name", StringType()),
        Field("tier", StringType()),
        Field("city", StringType()),
        Field("credit_limit", PRICE),
    ),
)

CUSTOMER_ACCOUNTS = TableSpec(
    database="shop",
    schema="public",
    name="customer",
    keys=("c_custkey",),
    fields=(
        Field("c_custkey", LongType()),
        Field("c_name", StringType()),
        Field("c_nationkey", IntegerType()),
        Field("c_acctbal", DecimalType(18, 2)),
        Field("c_mktsegment", StringType()),
    ),
)


def _order_field(name: str, image: str | None) -> Column:
    return F.col(name) if image is None else F.col(image)[name]


def order_units(image: str | None = None) -> Column:
    """Return an order's quantity as bigint, 0 if null. `image` names the order's struct column."""
    return F.coalesce(_order_field("quantity", image).cast("bigint"), F.lit(0))


def order_amount(image: str | None = None) -> Column:
    """Return an order's exact price times quantity, or 0 if either is null.

    The lake's floating-point prices are first rounded to cents; prices that overflow become null.
    """
    price = _order_field("price", image).try_cast(PRICE)
    return F.coalesce(price * _order_field("quantity", image), F.lit(0))


def is_sold(image: str | None = None) -> Column:
    """Return whether an order counts as a sale, or null if its status is null."""
    return _order_field("status", image).isin(*SOLD_STATUSES)
