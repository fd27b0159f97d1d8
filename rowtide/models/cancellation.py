"""Predict the probability that a new order will be cancelled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import utc_hour_of_day
from rowtide.operators.changes import INSERT, has_op
from rowtide.session import materialize
from rowtide.shop import CANCELLED, PENDING, order_amount

# Orders newer than this at the cutoff may still be cancelled, so they would bias predictions low.
LABEL_MATURITY_PERIOD = timedelta(days=2)
N_HASH_FEATURES = 2**15
# Prior variance of each coefficient (L2 regularization); shrinks rare products towards the average.
PRIOR_VARIANCE = 0.5
# Reference value used to normalize order amounts.
TYPICAL_AMOUNT = 50


def order_outcomes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each order's initial row (`opening`), `opened_at` and earliest `cancelled_at`.

    An insert caused by a primary key change does not count as a new order.
    """
    is_new_order = has_op(INSERT) & F.isnull("prior_id")
    opening = F.struct(
        F.col("commit_time").alias("opened_at"), F.col("after_row").alias("opening")
    )
    cancellation_time = F.when(
        F.col("after_row.status") == CANCELLED, F.col("commit_time")
    )
    orders = (
        changes.filter(is_new_order | cancellation_time.isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by(opening, F.when(is_new_order, F.col("lsn"))).alias("first"),
            F.min(cancellation_time).alias("cancelled_at"),
        )
    )
    return orders.filter(F.isnotnull("first")).select(*keys, "first.*", "cancelled_at")


def _features() -> dict[str, Column]:
    """Return the features known at order creation, bucketed so many orders share the same values."""
    amount = order_amount("opening").cast("double")
    log_amount = F.when(amount > 0, F.log10(amount / TYPICAL_AMOUNT))
    return {
        "log_amount": F.round(log_amount, 1),
        "amount_band": F.floor(log_amount).cast("string"),
        "lacks_amount": F.when(amount <= 0, 1.0),
        "time_of_day": F.floor(utc_hour_of_day("opened_at") / 3).cast("string"),
        "status": F.nullif(F.coalesce("opening.status", F.lit("")), F.lit(PENDING)),
        "product": F.lower(F.trim("opening.product_name")),
    }


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on an order's amount, time of day, status and product at creation.

    If the training data lacks either class, `regression` is None and the smoothed `base_rate` is used.
    """

    regression: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        outcomes: DataFrame,
        cutoff: Column,
        maturity_period: timedelta = LABEL_MATURITY_PERIOD,
    ) -> CancellationModel:
        """Train on the output of `order_outcomes` as of `cutoff`."""
        features = _features()
        is_cancelled = F.coalesce(F.col("cancelled_at") < cutoff, F.lit(False))
        mature_orders = outcomes.filter(F.col("opened_at") < cutoff - maturity_period)
        labelled = mature_orders.withColumns(
            {**features, "label": is_cancelled.cast("double")}
        )
        # Collapse identical examples into weighted rows so training cost does not grow with order volume.
        examples = materialize(labelled.groupBy(*features, "label").count(), "examples")
        class_counts = dict(examples.groupBy("label").sum("count").collect())
        n_examples = sum(class_counts.values())
        model = (
            _build_pipeline(list(features), n_examples).fit(examples)
            if len(class_counts) == 2
            else None
        )
        return cls(model, (class_counts.get(1.0, 0) + 1) / (n_examples + 2))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `cancel_probability` to every row, based on the nullable `opening` and `opened_at`."""
        if self.regression is None:
            return orders.withColumn("cancel_probability", F.lit(self.base_rate))
        scored = self.regression.transform(orders.withColumns(_features()))
        probability = vector_to_array(F.col("probability"))[1]
        return scored.select(*orders.columns, probability.alias("cancel_probability"))


def predict_cancellations(
    changes: DataFrame,
    keys: Sequence[str],
    cutoff: datetime,
    maturity_period: timedelta = LABEL_MATURITY_PERIOD,
) -> DataFrame:
    """Train on events before `cutoff` and score each order created at or after it."""
    orders = materialize(order_outcomes(changes, keys), "order-outcomes")
    model = CancellationModel.fit(orders, F.lit(cutoff), maturity_period)
    scored = model.score(orders.filter(F.col("opened_at") >= cutoff))
    return scored.select(*keys, "opened_at", "cancel_probability")


def score_open_orders(
    orders: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Train on all of `changes` and add `cancel_probability` to each row of `orders`.

    Orders are scored on their current state, so they do not need an insert event in `changes`.
    """
    cutoff_micros = changes.agg(F.unix_micros(F.max("commit_time"))).first()[0] or 0
    model = CancellationModel.fit(
        order_outcomes(changes, keys), F.timestamp_micros(F.lit(cutoff_micros))
    )
    current_orders = orders.select(
        F.struct("*").alias("opening"), F.col("order_date").alias("opened_at")
    )
    return model.score(current_orders).select("opening.*", "cancel_probability")


def _build_pipeline(features: list[str], n_examples: int) -> Pipeline:
    """Build a feature hashing and logistic regression pipeline.

    Feature hashing needs no vocabulary, so unseen products require no join and raise no error.
    """
    hasher = FeatureHasher(
        numFeatures=N_HASH_FEATURES, inputCols=features, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (PRIOR_VARIANCE * n_examples),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression])
