"""Detect anomalies in each topic's hourly volume against a seasonal baseline.

The log is aggregated to hourly counts in one pass. Every subsequent window has one row per hour
for a single topic, so its size scales with the time range rather than with traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import MICROS_PER_HOUR, epoch_periods
from rowtide.operators.changes import DELETE, INSERT, has_op
from rowtide.operators.envelope import commit_time, decode, is_valid_change
from rowtide.session import materialize
from rowtide.spec import TableSpec

OUTAGE = "capture_outage"
BULK_INSERT = "bulk_insert"
FLASH_SALE = "flash_sale"
MASS_DELETE = "mass_delete"

# An incident must be this many standard deviations from the baseline and differ by these factors.
MIN_SCORE = 6.0
SURGE_FACTOR = 2.0
SILENCE_FACTOR = 0.1
# Weeks of history at which the hour-of-week and hour-of-day baselines get equal weight.
BALANCE_WEEKS = 3

_DAY, _WEEK = 24, 7 * 24
_MAD_TO_STDDEV = 1.4826
_SERIES_KEYS = ("topic", "kind")


def hourly_counts(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the `observed` count per topic, incident kind and hour on the topic's active days.

    The outage series counts all records by log time. Inserts and deletes are counted by commit
    time, so the backlog after an outage is not mistaken for a sale. For those series, a day is
    active if it has activity by either log time or commit time.
    """

    def to_bucket(kind: Column, timestamp: Column) -> Column:
        return F.struct(
            kind.alias("kind"), epoch_periods(timestamp, MICROS_PER_HOUR).alias("hour")
        )

    business_kind = F.when(has_op(INSERT), BULK_INSERT).when(
        has_op(DELETE), MASS_DELETE
    )
    buckets = F.array(
        to_bucket(F.lit(OUTAGE), F.col("log_time")),
        to_bucket(F.when(is_valid_change(), business_kind), commit_time()),
    )
    events = decode(records, spec).select("topic", F.inline(buckets)).dropna()
    counts = events.groupBy(*_SERIES_KEYS, "hour").agg(F.count("*").alias("observed"))
    counts = materialize(counts, "hourly-counts")
    business_kinds = [BULK_INSERT, MASS_DELETE]
    log_time_kinds = F.when(F.col("kind") == OUTAGE, F.lit([OUTAGE, *business_kinds]))
    kind = F.explode(log_time_kinds.otherwise(F.lit(business_kinds)))
    day_start = F.col("hour") - F.pmod("hour", F.lit(_DAY))
    active_days = counts.select(
        "topic", kind.alias("kind"), day_start.alias("hour")
    ).distinct()
    hour_spine = active_days.withColumn(
        "hour", F.explode(F.sequence("hour", F.col("hour") + _DAY - 1))
    )
    return hour_spine.join(counts, [*_SERIES_KEYS, "hour"], "left").fillna(
        0, "observed"
    )


def _anscombe_residual(expected: Column | None = None) -> Column:
    """Return observed minus expected after the Anscombe transform, which gives counts unit variance."""
    expected = F.col("expected") if expected is None else expected
    return 2 * (F.sqrt(F.col("observed") + 3 / 8) - F.sqrt(expected + 3 / 8))


def with_seasonal_baseline(counts: DataFrame) -> DataFrame:
    """Add each hour's `expected` count and `spread`, its series' dispersion relative to Poisson noise.

    Medians are used throughout so that incidents do not skew the baseline. The shorter the
    history, the more the hour-of-week baseline is shrunk towards the hour-of-day baseline.
    """
    daily = Window.partitionBy(*_SERIES_KEYS, F.pmod("hour", F.lit(_DAY)))
    weekly = Window.partitionBy(*_SERIES_KEYS, F.pmod("hour", F.lit(_WEEK)))
    # Use the lower median so that one spike in a two-week history does not inflate the baseline.
    median = F.percentile_approx("observed", 0.5)
    n_weeks_squared = F.count("*").over(weekly) ** 2
    weekly_weight = n_weeks_squared / (n_weeks_squared + BALANCE_WEEKS**2)
    expected = weekly_weight * median.over(weekly) + (1 - weekly_weight) * median.over(
        daily
    )
    mad = F.percentile(F.abs(_anscombe_residual()), 0.5).over(
        Window.partitionBy(*_SERIES_KEYS)
    )
    return counts.withColumn("expected", expected).withColumn(
        "spread", F.greatest(mad * _MAD_TO_STDDEV, F.lit(1.0))
    )


def _fill_missing_days(counts: DataFrame) -> DataFrame:
    """Return intervals from `hour` to `end`: one per input hour, plus one per gap in an outage series."""
    series_window = Window.partitionBy(*_SERIES_KEYS)
    next_hour = F.lead("hour").over(series_window.orderBy("hour"))
    gaps = counts.filter(F.col("kind") == OUTAGE).select(
        *_SERIES_KEYS,
        (F.col("hour") + 1).alias("hour"),
        next_hour.alias("end"),
        F.lit(0).alias("observed"),
        (F.avg("expected").over(series_window) * (next_hour - F.col("hour") - 1)).alias(
            "expected"
        ),
        "spread",
    )
    return counts.withColumn("end", F.col("hour") + 1).unionByName(
        gaps.filter("end > hour")
    )


def detect_incidents(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per statistically significant run of consecutive anomalous hours.

    Scoring whole runs detects outages in low-traffic periods, where no single hour is significant.
    Gaps of any length are scored, but the missing record count is capped at the lesser of the
    topic's volume before and after the gap. This keeps the years between an outlier timestamp and
    the rest of the log from being reported as an outage.
    `spec` is the orders table: an insert spike is a flash sale there and a bulk insert elsewhere.
    """
    observed = F.col("observed")
    expected = F.col("expected")
    is_outage = F.col("kind") == OUTAGE
    is_anomalous = F.when(is_outage, observed <= SILENCE_FACTOR * expected).otherwise(
        (observed >= SURGE_FACTOR * expected)
        & (_anscombe_residual() / F.col("spread") >= MIN_SCORE / 2)
    )
    by_hour = Window.partitionBy(*_SERIES_KEYS).orderBy("hour")
    running_total, total = (
        F.sum(observed).over(w) for w in (by_hour, Window.partitionBy(*_SERIES_KEYS))
    )
    run_columns = {
        "run": F.count_if(~is_anomalous).over(by_hour),
        "witnessed": F.least(running_total - observed, total - running_total),
    }
    runs = (
        _fill_missing_days(with_seasonal_baseline(hourly_counts(records, spec)))
        .withColumns(run_columns)
        .filter(is_anomalous)
        .groupBy(*_SERIES_KEYS, "run", "spread")
        .agg(
            F.timestamp_micros(F.min("hour") * MICROS_PER_HOUR).alias("window_start"),
            F.timestamp_micros(F.max("end") * MICROS_PER_HOUR).alias("window_end"),
            F.sum("observed").alias("observed"),
            F.sum("expected").alias("expected"),
            F.min("witnessed").alias("witnessed"),
        )
    )
    capped_expected = F.least(
        expected, F.when(is_outage, observed + F.col("witnessed"))
    )
    scored = runs.withColumn(
        "score", F.abs(_anscombe_residual(capped_expected)) / F.col("spread")
    )
    is_sale = (F.col("kind") == BULK_INSERT) & (F.col("topic") == spec.topic)
    classified = scored.withColumn(
        "kind", F.when(is_sale, FLASH_SALE).otherwise(F.col("kind"))
    )
    return classified.filter(F.col("score") >= MIN_SCORE).drop(
        "run", "spread", "witnessed"
    )
