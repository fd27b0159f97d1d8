"""Test approximate aggregates against exact results, and backtest models against later outcomes."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.models.anomalies import detect_incidents
from rowtide.models.cancellation import predict_cancellations
from rowtide.models.forecast import product_forecast, forecast_daily_totals
from rowtide.operators.history import sample_histories
from rowtide.operators.state import get_current_state
from rowtide.plans import estimates, estimates_sql, live_tables_sql, replicas
from rowtide.plans.estimates import FORECAST_DAYS, FORECAST_STARTS, SCORING_STARTS
from rowtide.shop import ORDER_KEY, ORDERS
from rowtide.sources.tables import SCHEMAS, read_table
from tests.builders import (
    START_TIME,
    change,
    make_changes_df,
    make_envelope,
    frame,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        r[:2]: r[2:]
        for r in fetch_sql_rows(data_dir, estimates_sql.DISTINCT_CUSTOMERS_AND_ORDERS)
    }
    approx = {
        r[:2]: r[2:]
        for r in collect_sorted_rows(
            estimates.approx_distinct_customers(spark, data_dir)
        )
    }
    assert approx.keys() == exact.keys()
    for period, (n_rows, *counts) in exact.items():
        assert approx[period] == (
            n_rows,
            *(pytest.approx(n, rel=0.05, abs=2) for n in counts),
        )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, estimates_sql.CAPTURE_DELAYS)
    }
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_capture_latency(spark, data_dir)
        )
    }
    assert approx.keys() == exact.keys()
    for group, (n, *percentiles, max_latency) in approx.items():
        latencies = exact[group]
        assert (n, max_latency) == (len(latencies), latencies[-1])
        for quantile, latency in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = bisect_left(latencies, latency) + 1
            max_rank = bisect_right(latencies, latency)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.005 * n + 1) <= quantile * n <= max_rank + (0.005 * n + 1)
            )


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, estimates_sql.LAKE_VALUE_COUNTS)
    }
    n_rows = sum(exact.values()) / 3
    approx = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_hot_keys(spark, data_dir))
    }
    hot_keys = {
        key for key, n in exact.items() if key[1] is not None and n >= 0.005 * n_rows
    }
    assert hot_keys and hot_keys <= approx.keys()
    for key, estimate in approx.items():
        assert exact[key] >= 0.004 * n_rows
        assert abs(estimate - exact[key]) <= 0.001 * n_rows


def test_sample_deterministically_keeps_full_histories_for_ten_percent_of_orders(
    spark, data_dir
):
    changes = read_table(spark, data_dir, "order_changes")
    sample_df = replicas.sample_order_histories(spark, data_dir)
    sampled_ids = {
        order_id for (order_id,) in collect_sorted_rows(sample_df, "order_id")
    }
    n_orders = changes.select("order_id").distinct().count()
    assert abs(len(sampled_ids) - n_orders / 10) <= 1.5 * math.sqrt(n_orders) + 1
    histories_sql = f"{live_tables_sql.STREAM_DEDUPE_CHANGES} WHERE order_id IN {sorted(sampled_ids)}"
    assert_matches_sql(sample_df, data_dir, histories_sql)

    subset_df = sample_histories(
        changes.filter("order_id < 5000").repartition(3), ORDER_KEY, 0.1
    )
    assert {key for (key,) in collect_sorted_rows(subset_df, "order_id")} == {
        key for key in sampled_ids if key < 5000
    }


def test_every_order_in_scoring_period_gets_a_probability(spark, awkward_dir):
    scores = estimates.predict_order_cancellation(spark, awkward_dir)
    scored_orders_sql = (
        f"SELECT order_id, opened_at FROM ({estimates_sql.OUTCOMES_OF_SCORED_ORDERS})"
    )
    assert_matches_sql(
        scores.drop("cancel_probability"), awkward_dir, scored_orders_sql
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(scores, "cancel_probability")
    )


def test_cancellation_model_meets_auc_threshold_without_label_leakage(spark, large_dir):
    columns = ("order_id", "cancel_probability")
    scores = dict(
        collect_sorted_rows(
            estimates.predict_order_cancellation(spark, large_dir), *columns
        )
    )
    outcomes = fetch_sql_rows(large_dir, estimates_sql.OUTCOMES_OF_SCORED_ORDERS)
    negatives = sorted(
        scores[order_id] for order_id, _, cancelled in outcomes if not cancelled
    )
    positives = [scores[order_id] for order_id, _, cancelled in outcomes if cancelled]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    assert u_statistic / (len(negatives) * len(positives)) > 0.75
    assert sum(scores.values()) == pytest.approx(len(positives), rel=0.15)

    changes = read_table(spark, large_dir, "order_changes")
    censored_df = changes.filter(
        (F.col("commit_time") < SCORING_STARTS) | (F.col("op") == "c")
    )
    censored_scores = dict(
        collect_sorted_rows(
            predict_cancellations(censored_df, ORDER_KEY, SCORING_STARTS), *columns
        )
    )
    assert censored_scores == pytest.approx(scores, abs=1e-6)


def test_expected_commission_is_below_full_commission(spark, large_dir):
    commission_df = estimates.expected_pending_commission(spark, large_dir)
    exact_df = commission_df.drop("expected_commission")
    assert_matches_sql(
        exact_df, large_dir, estimates_sql.FULL_COMMISSION_ON_PENDING_ORDERS
    )
    orders = get_current_state(read_table(spark, large_dir, "order_changes"), ORDER_KEY)
    pending_orders = orders.filter("status = 'PENDING'")
    assert (
        sum(n for (n,) in collect_sorted_rows(commission_df, "n_pending"))
        == pending_orders.count()
    )
    pairs = collect_sorted_rows(commission_df, "full_commission", "expected_commission")
    assert 0 < sum(expected for _, expected in pairs) < sum(full for full, _ in pairs)


def test_forecast_beats_trailing_mean_baseline_without_data_leakage(spark, large_dir):
    daily_counts = fetch_sql_rows(
        large_dir, estimates_sql.NEW_ORDERS_PER_PRODUCT_AND_DAY
    )
    actual = {row[:2]: row[2] for row in daily_counts}
    past_orders = Counter()
    recent_orders = Counter()
    for product, day, n_orders in daily_counts:
        if day < FORECAST_STARTS:
            past_orders[product] += n_orders
            recent_orders[product] += (
                n_orders if (FORECAST_STARTS - day).days <= 28 else 0
            )

    forecast = collect_sorted_rows(estimates.forecast_product_orders(spark, large_dir))
    days = [
        FORECAST_STARTS + timedelta(day_offset) for day_offset in range(FORECAST_DAYS)
    ]
    assert [row[:3] for row in forecast] == sorted(
        (p, d, past_orders[p]) for p in past_orders for d in days
    )
    forecast_sse = sum(
        (predicted - actual.get((p, d), 0)) ** 2 for p, d, _, predicted in forecast
    )
    baseline_sse = sum(
        (recent_orders[p] / 28 - actual.get((p, d), 0)) ** 2 for p, d, _, _ in forecast
    )
    assert forecast_sse < 0.8 * baseline_sse

    changes = read_table(spark, large_dir, "order_changes")
    censored_df = changes.filter("commit_time < TIMESTAMP '2024-03-18 00:00:00Z'")
    censored_forecast = collect_sorted_rows(
        product_forecast(censored_df, ORDER_KEY, FORECAST_STARTS, FORECAST_DAYS)
    )
    assert [row[3] for row in censored_forecast] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_forecast_fits_trend_and_weekly_seasonality_and_ignores_outliers():
    def compute_baseline(day):
        return (1_000 + 5 * day) * (2 if day % 7 == 5 else 1)

    history = {age: compute_baseline(-age) for age in range(1, 71)} | {3: 20_000}
    assert forecast_daily_totals(history, 7) == pytest.approx(
        [compute_baseline(day) for day in range(7)], rel=0.02
    )
    assert forecast_daily_totals({2: 6}, 2) == pytest.approx([3.0, 3.0], rel=0.1)
    assert forecast_daily_totals({}, 2) == [0, 0]
    assert min(forecast_daily_totals({age: age * age for age in range(1, 60)}, 14)) >= 0


def test_forecast_includes_old_history(spark):
    recent_history = dict.fromkeys(range(1, 183), 100)
    older_history = dict.fromkeys(range(183, 300), 80)
    assert forecast_daily_totals(
        recent_history | older_history, 1
    ) > forecast_daily_totals(recent_history, 1)
    old_changes = make_changes_df(
        spark, [change(n, n, "c", 60 * n, product_name="lamp") for n in range(228)]
    )
    forecast_start = (START_TIME + timedelta(days=365)).date()
    ((_, _, past_orders, predicted),) = collect_sorted_rows(
        product_forecast(old_changes, ORDER_KEY, forecast_start, 1)
    )
    assert past_orders == 228 and predicted > 0


def make_inserts(hours, committed_hour=None):
    """Yield an insert logged at each of `hours`. Commit time is `committed_hour` if set, else the log time."""
    for offset, hour in enumerate(hours):
        commit_time = START_TIME + timedelta(
            hours=hour if committed_hour is None else committed_hour
        )
        message = make_envelope().replace(
            b"1704067200000", b"%d" % (commit_time.timestamp() * 1000)
        )
        yield ORDERS.topic, 0, offset, START_TIME + timedelta(hours=hour), None, message


def test_sixty_day_outage_is_reported_as_one_incident(spark):
    outage_start = 10 * 24 + 5
    outage_end = 70 * 24 + 9
    hours = [*range(outage_start), *range(outage_end, 80 * 24)] * 10
    incidents = detect_incidents(
        frame(spark, SCHEMAS["change_log"], make_inserts(hours)), ORDERS
    )
    window = START_TIME + timedelta(hours=outage_start), START_TIME + timedelta(
        hours=outage_end
    )
    assert collect_sorted_rows(
        incidents, "kind", "window_start", "window_end", "expected"
    ) == [
        (
            "capture_outage",
            *window,
            pytest.approx(10 * (outage_end - outage_start), rel=0.01),
        )
    ]


def test_detects_flash_sale_committed_before_log_start(spark):
    records = [
        *make_inserts([*range(14 * 24)] * 5),
        *make_inserts([0] * 300, committed_hour=-100),
    ]
    incidents = detect_incidents(frame(spark, SCHEMAS["change_log"], records), ORDERS)
    assert collect_sorted_rows(incidents, "kind", "window_start") == [
        ("flash_sale", START_TIME - timedelta(hours=100))
    ]


def test_detects_injected_incidents_and_ignores_daily_seasonality(spark):
    rng = Random(6)
    outage_hours = range(300, 304)
    sale_hour = 500
    purge_hour = 650
    records = [(ORDERS.topic, 0, 0, START_TIME.replace(year=1970), None, None)]
    for hour in range(35 * 24):
        n_inserts = rng.randint(16, 24) if 8 <= hour % 24 < 20 else rng.randint(1, 3)
        n_deletes = 15 if hour % 24 == 2 else 0
        commit_ms = int((START_TIME + timedelta(hours=hour)).timestamp() * 1000)
        log_time = START_TIME + timedelta(
            hours=outage_hours.stop if hour in outage_hours else hour
        )
        injected_ops = {sale_hour: "c" * 150, purge_hour: "d" * 99}.get(hour, "")
        for op in "c" * n_inserts + "d" * n_deletes + injected_ops:
            message = make_envelope(op).replace(
                b"1704067200000", str(commit_ms).encode()
            )
            records.append((ORDERS.topic, 0, len(records), log_time, None, message))

    incidents = detect_incidents(frame(spark, SCHEMAS["change_log"], records), ORDERS)
    assert collect_sorted_rows(incidents, "kind", "window_start", "window_end") == [
        (
            kind,
            START_TIME + timedelta(hours=start_hour),
            START_TIME + timedelta(hours=end_hour),
        )
        for kind, start_hour, end_hour in [
            ("capture_outage", outage_hours.start, outage_hours.stop),
            ("flash_sale", sale_hour, sale_hour + 1),
            ("mass_delete", purge_hour, purge_hour + 1),
        ]
    ]
