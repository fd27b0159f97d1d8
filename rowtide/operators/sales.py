"""Sales reports built from current orders and their change events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.amounts import total
from rowtide.functions.times import utc_day, utc_month
from rowtide.operators.changes import DELETE, INSERT, UPDATE, has_op, last_per_key
from rowtide.shop import is_sold, order_amount, order_units

# Sales rollup levels, indexed by the number of rolled-up grouping columns.
_GRAINS = ["product", "status", "month", "total"]


def net_amount() -> Column:
    """Return a change event's net effect on total order value."""
    return order_amount("after_row") - order_amount("before_row")


def rollup_by_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders by month, status and product, with subtotals and exactly one grand total.

    `grain` distinguishes subtotal nulls from nulls in the data.
    """
    group_cols = ["order_month", "status", "product_name"]
    # Pre-aggregate at the finest grain, because the rollup duplicates every input row per level.
    base_totals = (
        orders.withColumn("order_month", utc_month("order_date"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(order_units()).alias("units"),
            total(order_amount()).alias("amount"),
        )
    )
    zero_row = orders.sparkSession.range(1).select(
        F.lit(0).alias("n_orders"), F.lit(0).alias("units")
    )
    rolled_up = (
        base_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            F.lit(_GRAINS)[F.bit_count(F.grouping_id())].alias("grain"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("units").alias("units"),
            total("amount").alias("amount"),
        )
    )
    report = rolled_up.filter((F.col("n_orders") > 0) | (F.col("grain") == "total"))
    return report.select("grain", *group_cols, "n_orders", "units", "amount")


def rank_top_products(orders: DataFrame, top_n: int) -> DataFrame:
    """Return each day's `top_n` products by sales amount, breaking ties by ascending name."""
    sold = orders.filter(is_sold()).dropna(subset=["order_date", "product_name"])
    daily = sold.groupBy(utc_day("order_date").alias("order_day"), "product_name").agg(
        F.count("*").alias("n_orders"), total(order_amount()).alias("amount")
    )
    # Spark also applies the rank limit within each task, before shuffling by day.
    rank_window = Window.partitionBy("order_day").orderBy(
        F.desc("amount"), "product_name"
    )
    rank = F.row_number().over(rank_window).alias("sales_rank")
    ranked = daily.select("order_day", rank, "product_name", "n_orders", "amount")
    return ranked.filter(F.col("sales_rank") <= top_n)


def aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    """Return order and product counts, sales and first/last order dates per non-null customer."""
    return (
        orders.filter(F.isnotnull("customer_name"))
        .groupBy("customer_name")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("product_name").alias("n_products"),
            F.count_if(is_sold()).alias("n_sold"),
            total(F.when(is_sold(), order_amount())).alias("sold_amount"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def compute_lake_overcount(lake: DataFrame, orders: DataFrame) -> DataFrame:
    """Return, per product, how much the total of all lake versions exceeds that of current orders."""

    def tag_source(df: DataFrame, in_lake: bool) -> DataFrame:
        amount = order_amount().alias("amount")
        return df.select("product_name", amount, F.lit(in_lake).alias("in_lake"))

    in_lake = F.col("in_lake")
    return (
        tag_source(lake, True)
        .union(tag_source(orders, False))
        .groupBy("product_name")
        .agg(
            F.count_if(in_lake).alias("lake_rows"),
            total(F.when(in_lake, F.col("amount"))).alias("lake_amount"),
            F.count_if(~in_lake).alias("current_orders"),
            total(F.when(~in_lake, F.col("amount"))).alias("current_amount"),
        )
        .withColumn("overcount", F.col("lake_amount") - F.col("current_amount"))
    )


def summarize_transactions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per source transaction with its LSN range, operation counts and net amount."""
    events = changes.filter(F.isnotnull("tx_id")).select(
        *keys, "lsn", "tx_id", "op", "commit_time", net_amount().alias("net_amount")
    )
    return (
        events.distinct()
        .groupBy("tx_id")
        .agg(
            F.max("commit_time").alias("commit_time"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.count("*").alias("n_events"),
            F.count_distinct(*keys).alias("n_orders"),
            F.count_if(has_op(INSERT)).alias("n_inserts"),
            F.count_if(has_op(UPDATE)).alias("n_updates"),
            F.count_if(has_op(DELETE)).alias("n_deletes"),
            total("net_amount").alias("net_amount"),
        )
    )


def _get_end_of_day_states(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each order's end-of-day status and amount, valid from `day` to `until` (exclusive).

    `until` is null for the current state. Changes are first reduced to one row per order and day,
    so the window scales with days rather than a hot key's event count. A day is ignored if its
    last change has a lower `lsn` than an earlier day's.
    """
    events = changes.select(
        *keys,
        utc_day("commit_time").alias("day"),
        "lsn",
        "op",
        "after_row.status",
        order_amount("after_row").alias("amount"),
    )
    key_window = Window.partitionBy(*keys).orderBy("day")
    return (
        last_per_key(events, [*keys, "day"], ["lsn"])
        .withColumn("newest_lsn", F.max("lsn").over(key_window))
        .filter(F.col("lsn") == F.col("newest_lsn"))
        .withColumn("until", F.lead("day").over(key_window))
        .filter(~has_op(DELETE))
    )


def compute_status_backlog(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the end-of-day order count and amount per status for every day the changes span.

    An order is added on the day it enters a state and subtracted on the day it leaves; running
    totals of these deltas give the backlog. Cost therefore scales with the number of changes,
    not with orders times days.
    """
    daily_deltas = (
        _get_end_of_day_states(changes, keys)
        .selectExpr(
            "status", "stack(2, day, 1, amount, until, -1, -amount) AS (day, n, amount)"
        )
        .filter(F.isnotnull("day"))
        .groupBy("status", "day")
        .agg(F.sum("n").alias("n"), total("amount").alias("amount"))
    )
    status_window = Window.partitionBy("status").orderBy("day")
    running_totals = daily_deltas.select(
        "status",
        "day",
        F.date_sub(F.lead("day").over(status_window), 1).alias("through"),
        F.sum("n").over(status_window).alias("n_orders"),
        F.sum("amount").over(status_window).alias("amount"),
    )
    last_day = changes.agg(utc_day(F.max("commit_time"))).scalar()
    backlog = running_totals.filter(F.col("n_orders") > 0).withColumn(
        "through", F.coalesce("through", last_day)
    )
    report_day = F.explode(F.sequence("day", "through")).alias("report_day")
    return backlog.select(report_day, "status", "n_orders", "amount")
