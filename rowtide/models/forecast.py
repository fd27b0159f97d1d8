"""Top-down forecast of daily new orders per product.

Most products sell too rarely to estimate their own weekly seasonality or trend. Both are fitted
once on shop-wide daily totals, and the forecast is allocated by each product's recent order share.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import utc_day
from rowtide.operators.changes import INSERT, has_op
from rowtide.session import materialize

DAYS_PER_WEEK = 7
TREND_HALF_LIFE_DAYS = 13 * DAYS_PER_WEEK
SHARE_HALF_LIFE_DAYS = 28
# Days more than this many robust standard deviations from the fit, such as flash sales, are clipped.
OUTLIER_STDDEVS = 2.5

_MAD_TO_STDDEV = 1.4826
_FIT_ITERATIONS = 5


def count_daily_new_orders(
    changes: DataFrame, keys: Sequence[str], start_date: date
) -> DataFrame:
    """Return `n_orders` per product and `age` (days before `start_date`), excluding primary key changes."""
    age = F.date_diff(F.lit(start_date), utc_day("commit_time"))
    has_product_name = F.isnotnull("after_row.product_name")
    return (
        changes.filter(
            has_op(INSERT) & F.isnull("prior_id") & has_product_name & (age > 0)
        )
        .select(*keys, "lsn", "after_row.product_name", age.alias("age"))
        .distinct()
        .groupBy("product_name", "age")
        .agg(F.count("*").alias("n_orders"))
    )


def forecast_daily_totals(
    orders_by_age: Mapping[int, int], horizon: int
) -> list[float]:
    """Forecast daily totals using a linear trend with multiplicative day-of-week seasonality.

    The full history is used, with exponentially decaying weights. A short history cannot separate
    trend from seasonality, so the forecast is shrunk towards the weighted mean: by about half with
    one week of data, and negligibly with ten.
    """
    past_days = np.arange(-max(orders_by_age, default=1), 0)
    observed = np.array([orders_by_age.get(-day, 0) for day in past_days], dtype=float)
    weights = 0.5 ** (-past_days / TREND_HALF_LIFE_DAYS)
    weekday = past_days % DAYS_PER_WEEK

    def median(values: np.ndarray, weight_scale: np.ndarray | float = 1.0) -> float:
        return np.quantile(
            values, 0.5, weights=weights * weight_scale, method="inverted_cdf"
        )

    def sum_by_weekday(values: np.ndarray) -> np.ndarray:
        return np.bincount(weekday, weights * values, DAYS_PER_WEEK) + 1

    # An epsilon weight on the other days makes an unseen weekday fall back to the overall median.
    fitted = np.array(
        [median(observed, (weekday == day) + 1e-9) for day in range(DAYS_PER_WEEK)]
    )[weekday]
    trend = np.full(len(past_days), np.average(fitted, weights=weights))
    for _ in range(_FIT_ITERATIONS):
        poisson_stddev = np.sqrt(fitted + 1)
        dispersion = max(
            1.0, _MAD_TO_STDDEV * median(np.abs(observed - fitted) / poisson_stddev)
        )
        margin = OUTLIER_STDDEVS * dispersion * poisson_stddev
        clipped = observed.clip(fitted - margin, fitted + margin)
        seasonality = sum_by_weekday(clipped) / sum_by_weekday(trend)
        trend_coeffs = _fit_line(
            past_days, clipped / seasonality[weekday], weights * seasonality[weekday]
        )
        trend = np.polyval(trend_coeffs, past_days).clip(min=0)
        fitted = trend * seasonality[weekday]

    future_days = np.arange(horizon)
    forecast = (
        np.polyval(trend_coeffs, future_days).clip(min=0)
        * seasonality[future_days % DAYS_PER_WEEK]
    )
    model_weight = weights.sum() ** 2 / (weights.sum() ** 2 + DAYS_PER_WEEK**2)
    return (
        model_weight * forecast
        + (1 - model_weight) * np.average(clipped, weights=weights)
    ).tolist()


def _fit_line(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by weighted least squares, with a small ridge penalty on the slope."""
    x_mean = np.average(x, weights=weights)
    y_mean = np.average(y, weights=weights)
    slope = (
        weights
        @ ((x - x_mean) * (y - y_mean))
        / (weights @ (x - x_mean) ** 2 + DAYS_PER_WEEK)
    )
    return slope, y_mean - slope * x_mean


def product_forecast(
    changes: DataFrame, keys: Sequence[str], start_date: date, horizon: int
) -> DataFrame:
    """Forecast `expected_orders` per product for `horizon` days from `start_date`, using earlier events."""
    daily_orders = materialize(
        count_daily_new_orders(changes, keys, start_date), "daily-orders"
    )
    shop_totals = forecast_daily_totals(
        dict(daily_orders.groupBy("age").sum("n_orders").collect()), horizon
    )

    weight = F.sum(
        F.col("n_orders") * F.pow(F.lit(0.5), F.col("age") / SHARE_HALF_LIFE_DAYS)
    )
    products = daily_orders.groupBy("product_name").agg(
        F.sum("n_orders").alias("past_orders"), weight.alias("weight")
    )
    share = F.zeroifnull(F.try_divide("weight", daily_orders.agg(weight).scalar()))
    forecast_days = F.posexplode(F.lit(shop_totals)).alias("ahead", "shop_total")
    return products.select("*", forecast_days).select(
        "product_name",
        F.date_add(F.lit(start_date), "ahead").alias("forecast_day"),
        "past_orders",
        (share * F.col("shop_total")).alias("expected_orders"),
    )
