"""Streaming tests covering restarts, crashes, late events and concurrent maintenance."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.functions.identifiers import UUID7_PATTERN
from rowtide.functions.text import Template
from rowtide.operators.commission import build_rate_lookup
from rowtide.operators.compaction import compact
from rowtide.operators.envelope import decode, message_keys
from rowtide.operators.ordered import MIN_SLICE_ROWS
from rowtide.session import setting, work_folder
from rowtide.shop import NEW_ORDER_MESSAGE, ORDER_KEY, ORDERS
from rowtide.sinks.lake import Lake
from rowtide.sinks.texts import TextOutbox
from rowtide.sinks.topics import StoredTopic
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.file_stream import Replay, stream_parquet
from rowtide.sources.tables import SCHEMAS
from rowtide.streaming import dedupe, memory, progress
from rowtide.streaming.alerts import UnpaidOrderMonitor
from rowtide.streaming.consumer import Consumer, build_table_writer
from rowtide.streaming.digests import build_live_digests
from rowtide.streaming.fan_out import FanOut
from rowtide.streaming.ingest import READ_METRICS, WRITE_METRICS, build_lake_writer
from rowtide.streaming.memory import RangePartitionedTable
from rowtide.streaming.notifier import Notifier
from rowtide.streaming.publisher import build_publisher_writer
from rowtide.streaming.replica import build_live_history, build_live_replica
from rowtide.streaming.totals import build_live_commission, build_live_net_sales
from tests.builders import (
    START_TIME,
    change,
    make_changes_df,
    make_envelope,
    frame,
    make_log_df,
    collect_sorted_rows,
)

MINUTES_PER_DAY = 24 * 60


class StreamHarness:
    """Test harness with an input directory, a file stream over it and a consumer."""

    def __init__(self, spark, base_dir, table):
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()
        self.stream = stream_parquet(spark, str(self.inbox), SCHEMAS[table])
        self.consumer = Consumer(str(base_dir / "checkpoint"))

    def send(self, df):
        df.coalesce(1).write.mode("append").parquet(str(self.inbox))

    def run(self, writer, df):
        self.send(df)
        self.consumer.drain(writer)

    def crash_after(self, writer, df, table):
        """Fail a batch right after it commits to `table`, then return the retry's progress."""
        original_publish = table.publish

        def publish_and_fail(*args):
            original_publish(*args)
            raise OSError("made-up failure")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(table, "publish", publish_and_fail)
            self.run(writer, df)
        retry_query = self.consumer.start(writer, interval=None)
        retry_query.awaitTermination()
        return retry_query.recentProgress[0]


@pytest.fixture
def log(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "change_log")


@pytest.fixture
def changes(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "order_changes")


def test_compaction_during_ingest_does_not_lose_or_duplicate_rows(spark, log):
    lake = Lake(spark, log.output)
    writer = build_lake_writer(log.stream, ORDERS, lake)

    def produce(consumers):
        for start in range(0, 40, 5):
            log.send(
                make_log_df(
                    spark,
                    [make_envelope(key=n) for n in range(start, start + 5)],
                    start,
                )
            )
            consumers.catch_up()

    compacted_count = 0
    consumers = FanOut({"lake": writer}, log.consumer.checkpoint)
    with consumers, ThreadPoolExecutor() as pool:
        producer_future = pool.submit(produce, consumers)
        while not producer_future.done():
            compacted_count += compact(lake)
        producer_future.result()
    assert compacted_count
    assert collect_sorted_rows(lake.read(), "id") == [(n,) for n in range(40)]


def test_uncommitted_ingest_files_are_not_visible(spark, log):
    lake = Lake(spark, log.output)
    writer = build_lake_writer(log.stream, ORDERS, lake)
    for key in (1, 2):
        log.run(writer, make_log_df(spark, [make_envelope(key=key)]))
    lake.write_files(lake.read())
    assert compact(lake) == 2
    assert collect_sorted_rows(lake.read(), "id") == [(1,), (2,)]


def test_retry_of_committed_ingest_batch_is_idempotent(spark, log):
    lake = Lake(spark, log.output)
    writer = build_lake_writer(log.stream, ORDERS, lake)
    for key in (1, 2):
        log.crash_after(
            writer, make_log_df(spark, [make_envelope(key=key)]), lake._landings
        )
        compact(lake)
    assert collect_sorted_rows(lake.read(), "id") == [(1,), (2,)]


def test_progress_journal_raises_on_flush_timeout(spark, log, monkeypatch):
    monkeypatch.setattr(progress, "FLUSH_SECONDS", 0.1)
    monkeypatch.setattr(
        progress._ProgressRecorder, "onQueryTerminated", lambda *_event: None
    )
    writer = build_lake_writer(log.stream, ORDERS, Lake(spark, log.output))
    with pytest.raises(TimeoutError), progress.recording_progress(
        spark, f"{log.output}/journal"
    ):
        log.run(writer, make_log_df(spark, [make_envelope()]))


def test_replay_delivers_files_in_order(spark, tmp_path):
    spark.range(0, 90, 1, 7).write.parquet(str(tmp_path / "table"))
    replay = Replay.as_stored(spark.read.parquet(str(tmp_path / "table")), parts=3)
    batches = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda df, _: batches.append(collect_sorted_rows(df))
    )
    for _ in replay.deliveries():
        Consumer(str(tmp_path / "checkpoint")).drain(writer)
    assert batches == [
        [(n,) for n in range(start, start + 30)] for start in (0, 30, 60)
    ]


def test_texts_are_delivered_once_and_read_back_unchanged(spark, log):
    text_outbox = TextOutbox(spark, f"{log.output}/texts")
    notifier = Notifier(
        log.stream, ORDERS, Template("{customer_name}", "?"), log.output, text_outbox
    )
    names = ["", "Bảo\r\nLê", "\\n", "\\\n\\\\r\\", "twice", "twice"]
    log_df = make_log_df(
        spark, [*(make_envelope(customer_name=name) for name in names), None, b"{cut"]
    )
    log.crash_after(notifier.writer(), log_df, notifier.quarantine)
    assert collect_sorted_rows(text_outbox.read()) == [
        (name,) for name in sorted(names)
    ]
    (file,) = Path(urlparse(text_outbox.delivered_path).path).glob("*/[!._]*")
    assert re.fullmatch(rf"{UUID7_PATTERN}\.txt", file.name)
    assert "Bảo\\r\\nLê\n" in file.read_text(encoding="utf-8")


def test_publisher_offsets_stay_contiguous_after_crash_and_duplicates(spark, changes):
    topic = StoredTopic(spark, changes.output)
    writer = build_publisher_writer(
        changes.stream.withColumnRenamed("order_id", "id"), ORDERS, topic
    )
    first_batch = [change(1, 9, "d"), change(1, 5, "c")]
    changes.crash_after(writer, make_changes_df(spark, first_batch), topic.journal)
    changes.run(writer, make_changes_df(spark, first_batch))
    changes.run(writer, make_changes_df(spark, [*first_batch, change(2, 7, "c")]))
    published_df = topic.read().selectExpr(
        "log_offset", "string(msg_key)", "msg_value IS NULL"
    )
    key_1 = '{"payload":{"id":1}}'
    key_2 = '{"payload":{"id":2}}'
    assert collect_sorted_rows(published_df) == [
        (0, key_1, False),
        (1, key_1, False),
        (2, key_1, True),
        (3, key_2, False),
    ]


def test_publisher_computes_batch_stats_in_one_pass(spark, changes, monkeypatch):
    # With caching disabled, every pass over the events adds to the source's input row count.
    monkeypatch.setattr(type(changes.stream), "persist", lambda df: df)
    topic = StoredTopic(spark, changes.output)
    writer = build_publisher_writer(
        changes.stream.withColumnRenamed("order_id", "id"), ORDERS, topic
    )
    changes.send(make_changes_df(spark, [change(n, n, "c") for n in range(10)]))
    query = changes.consumer.start(writer, interval=None)
    query.awaitTermination()
    # The other two passes write the records and the deduplication keys.
    assert query.recentProgress[0].numInputRows == 3 * 10


def test_publisher_assigns_offsets_only_to_new_events(spark, changes):
    topic = StoredTopic(spark, changes.output)
    writer = build_publisher_writer(
        changes.stream.withColumnRenamed("order_id", "id"), ORDERS, topic
    )
    bulk_events = [
        change(n, n, "c" if n % 3 else "d") for n in range(10, 3 * MIN_SLICE_ROWS)
    ]
    late_events = [
        change(None, 1, "c"),
        change(2, 2, "u", customer_name=None),
        change(2, 3, "d"),
    ]
    final_events = [{**change(2, 9999, "u"), "after_row": None}]
    for events in (
        [],
        bulk_events * 2,
        bulk_events[:5],
        [*bulk_events[:5], *late_events, *late_events],
        final_events,
    ):
        changes.run(writer, make_changes_df(spark, events))

    expected = []
    for event in (*bulk_events, *late_events, *final_events):
        expected.append((len(expected), event["order_id"], event["lsn"]))
        if event["op"] == "d":
            expected.append((len(expected), event["order_id"], None))
    published_df = decode(topic.read(), ORDERS).select(
        "log_offset", *message_keys(ORDERS), "lsn"
    )
    assert collect_sorted_rows(published_df) == expected
    seen_keys = RangePartitionedTable(spark, f"{changes.output}/seen", "lsn")
    assert seen_keys.highest() == 9999
    assert (
        seen_keys.version().notes["open_rows"]
        == seen_keys.read().count()
        == len(bulk_events + late_events + final_events)
    )


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_batch_handler_receives_aggregates_of_deduplicated_events(
    spark, changes, horizon
):
    def append_batch(events_df, batch, n_events):
        counts.append(n_events)
        table.append(events_df, batch.receipt)

    table = VersionedTable(spark, changes.output)
    counts = []
    aggregates = [F.count("*")]
    writer = dedupe.build_deduplicating_writer(
        changes.stream, ORDER_KEY, table, append_batch, horizon, aggregates
    )
    for order_ids in ((1, 1, 2), (2, 3)):
        changes.run(
            writer, make_changes_df(spark, [change(n, n, "c") for n in order_ids])
        )
    assert [n for n in counts if n] == [2, 1]
    assert collect_sorted_rows(table.read(), "order_id") == [(1,), (2,), (3,)]


def count_rows_on_disk(spark, path):
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return reader.schema("lsn long").parquet(path).count()


def compact_into_64_files(spark, table):
    with (
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        table.main.overwrite(table.read())
    table.recent.overwrite(table.recent.read().limit(0))
    assert len(table.main.read().inputFiles()) == 64


def test_scattered_replica_updates_write_only_changed_rows(spark, log):
    table, writer = build_live_replica(log.stream, ORDERS, log.output)
    log.run(
        writer,
        make_log_df(spark, [make_envelope(key=n, status="NEW") for n in range(6400)]),
    )
    compact_into_64_files(spark, table)
    initial_count = count_rows_on_disk(spark, log.output)
    updates = [
        make_envelope("u", key=n, lsn=20, status="PAID") for n in range(0, 6400, 32)
    ]
    log.run(writer, make_log_df(spark, updates, 6400))
    assert count_rows_on_disk(spark, log.output) - initial_count == 200
    assert collect_sorted_rows(table.read().groupBy("status").count()) == [
        ("NEW", 6200),
        ("PAID", 200),
    ]


def test_scattered_history_events_write_only_new_rows_and_survive_failed_compaction(
    spark, changes
):
    table, writer = build_live_history(changes.stream, ORDER_KEY, changes.output)
    changes.run(
        writer, make_changes_df(spark, [change(n, n, "c") for n in range(6400)])
    )
    compact_into_64_files(spark, table)
    initial_count = count_rows_on_disk(spark, changes.output)
    changes.run(
        writer,
        make_changes_df(spark, [change(n, 9999, "u") for n in range(0, 6400, 32)]),
    )
    assert count_rows_on_disk(spark, changes.output) - initial_count == 200

    merged_rows = collect_sorted_rows(table.read())
    assert sum(next_lsn == 9999 for _, _, next_lsn, *_ in merged_rows) == 200
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.recent, "publish", lambda _draft: 1 / 0)
        table.fold()
    assert collect_sorted_rows(table.read()) == merged_rows
    table.fold()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.main.read())
        == merged_rows
    )


@pytest.fixture
def files_looked_up(monkeypatch):
    files = []
    original_around = RangePartitionedTable.around

    def record_input_files(table, lookup_values):
        result_df = original_around(table, lookup_values)
        files[:] = result_df.inputFiles()
        return result_df

    monkeypatch.setattr(RangePartitionedTable, "around", record_input_files)
    monkeypatch.setattr(memory, "ROWS_PER_BUCKET", 2)
    return files


def test_old_duplicate_reads_only_matching_bucket(spark, changes, files_looked_up):
    table, writer = dedupe.build_live_events(changes.stream, ORDER_KEY, changes.output)
    events = [change(n, n * 10**15, "c") for n in range(9)]
    for start in range(0, 8, 2):
        changes.run(writer, make_changes_df(spark, events[start : start + 2]))
    changes.run(writer, make_changes_df(spark, [events[0], events[8]]))
    assert len(files_looked_up) == 1 and "bucket=1/" in files_looked_up[0]
    assert (
        table.read().count() == count_rows_on_disk(spark, f"{changes.output}/seen") == 9
    )


def test_late_insert_reads_only_settlements_in_its_time_range(
    spark, changes, files_looked_up
):
    monitor = UnpaidOrderMonitor(changes.stream, ORDER_KEY, changes.output)
    for order_ids in ((0, 5), (10, 15), (20, 25)):
        payments = [
            change(n, 9, "u", minute=n * MINUTES_PER_DAY, status="PAID")
            for n in order_ids
        ]
        changes.run(monitor.writer, make_changes_df(spark, payments))
    changes.run(
        monitor.writer, make_changes_df(spark, [change(0, 1, "c"), change(1, 2, "c")])
    )
    assert len(files_looked_up) == 1
    assert collect_sorted_rows(monitor.alerts(), "order_id") == [(1,)]


def test_crash_between_quarantine_and_outbox_commits_adds_no_duplicates(spark, log):
    notifier = Notifier(log.stream, ORDERS, NEW_ORDER_MESSAGE, log.output)
    order = make_envelope(customer_name="Bảo", price="12,50", order_date=0)
    log_df = make_log_df(
        spark, [order, b"{cut", None, make_envelope("r"), make_envelope("u"), order]
    )
    log.crash_after(notifier.writer(), log_df, notifier.quarantine)

    assert collect_sorted_rows(notifier.quarantine.read(), "reason", "msg_value") == [
        ("bad_json", b"{cut")
    ]
    first, second = collect_sorted_rows(
        notifier.outbox.read(), "body", "notification_id"
    )
    assert first == second
    body, _ = first
    assert (
        body
        == "Khách hàng Bảo đã mua sản phẩm None với giá 12,50 vào lúc 1970-01-01 00:00:00"
    )


def test_notifier_does_not_reread_committed_batch(spark, log):
    text_outbox = TextOutbox(spark, f"{log.output}/texts")
    notifier = Notifier(
        log.stream, ORDERS, Template("{customer_name}", "?"), log.output, text_outbox
    )
    orders = [
        make_envelope(customer_name=name) for name in (None, "", "twice", "twice")
    ]
    # The malformed messages are synthetic test data.
    log_df = make_log_df(spark, [*orders, make_envelope(key=None), None, b"", b"\xff"])
    retry_progress = log.crash_after(notifier.writer(), log_df, notifier.outbox)
    log.run(notifier.writer(), make_log_df(spark, []))
    log.run(
        notifier.writer(), make_log_df(spark, [make_envelope(customer_name="later")], 8)
    )

    expected_bodies = [("",), ("?",), ("later",), ("twice",), ("twice",)]
    assert (
        collect_sorted_rows(text_outbox.read())
        == collect_sorted_rows(notifier.outbox.read(), "body")
        == expected_bodies
    )
    expected_reasons = [("bad_json",), ("bad_utf8",), ("no_key",)]
    assert collect_sorted_rows(notifier.quarantine.read(), "reason") == expected_reasons
    assert (retry_progress.batchId, retry_progress.numInputRows) == (0, 0)


def test_retry_of_committed_batch_updates_state_upstream_of_notifier(spark, log):
    deduplicated_stream = log.stream.dropDuplicates(["log_offset"])
    notifier = Notifier(deduplicated_stream, ORDERS, NEW_ORDER_MESSAGE, log.output)
    log.crash_after(
        notifier.writer(), make_log_df(spark, [make_envelope()]), notifier.outbox
    )
    log.run(
        notifier.writer(), make_log_df(spark, [make_envelope(), make_envelope(key=2)])
    )
    assert collect_sorted_rows(notifier.outbox.read(), "id") == [(1,), (2,)]


def test_retry_of_committed_ingest_batch_reports_metrics(spark, log):
    lake = Lake(spark, log.output)
    writer = build_lake_writer(log.stream, ORDERS, lake)
    retry_progress = log.crash_after(
        writer, make_log_df(spark, [make_envelope(), None]), lake._landings
    )
    assert retry_progress.observedMetrics[READ_METRICS].records_read == 2
    assert retry_progress.observedMetrics[WRITE_METRICS].rows_written == 1


def test_new_checkpoint_is_not_treated_as_retry(spark, log, tmp_path):
    table = VersionedTable(spark, log.output)
    writer = build_table_writer(
        log.stream,
        [table],
        lambda df, batch: batch.append_once(table, df),
        batches_per_compaction=2,
    )
    for offset in (0, 1):
        log.run(writer, make_log_df(spark, [None], offset))
    assert len(table.read().inputFiles()) == 1
    Consumer(str(tmp_path / "afresh")).drain(writer)
    assert collect_sorted_rows(table.read(), "log_offset") == [(0,), (0,), (1,), (1,)]


def test_late_changes_do_not_override_newer_updates_or_deletes(spark, log):
    table, writer = build_live_replica(log.stream, ORDERS, log.output)
    newer_events = [
        make_envelope("u", key=1, lsn=20, status="PAID"),
        make_envelope("d", key=2, lsn=21),
    ]
    log.crash_after(writer, make_log_df(spark, newer_events), table.recent)
    log.run(
        writer,
        make_log_df(
            spark, [make_envelope(key=key, lsn=5, status="NEW") for key in (1, 2, 3)], 2
        ),
    )
    assert collect_sorted_rows(table.read(), "id", "status", "deleted") == [
        (1, "PAID", False),
        (2, None, True),
        (3, "NEW", False),
    ]


def test_late_event_splits_existing_history_version(spark, changes):
    table, writer = build_live_history(changes.stream, ORDER_KEY, changes.output)
    changes.run(writer, make_changes_df(spark, [change(1, 9, "d", minute=9)]))
    changes.crash_after(
        writer, make_changes_df(spark, [change(1, 1, "c", minute=1)]), table.recent
    )
    assert collect_sorted_rows(table.read(), "lsn", "next_lsn") == [(1, 9), (9, None)]
    changes.run(
        writer, make_changes_df(spark, [change(1, 5, "u", 5), change(1, 1, "c", 1)])
    )
    assert collect_sorted_rows(table.read(), "lsn", "next_lsn") == [
        (1, 5),
        (5, 9),
        (9, None),
    ]


def test_totals_count_events_exactly_once_after_crash_and_redelivery(spark, changes):
    rates_df = frame(
        spark, SCHEMAS["commission_rates"], [(1, "lamp", START_TIME, Decimal("0.5"))]
    )
    table, writer = build_live_commission(
        changes.stream, build_rate_lookup(rates_df), ORDER_KEY, changes.output
    )
    paid_order_fields = {
        "status": "PAID",
        "product_name": "lamp",
        "order_date": START_TIME,
    }
    sales = [change(n, n, "c", **paid_order_fields) for n in (1, 2)]
    changes.crash_after(writer, make_changes_df(spark, sales[:1]), table)
    changes.run(writer, make_changes_df(spark, sales))
    assert collect_sorted_rows(table.read()) == [("lamp", 2, Decimal(4), Decimal(2))]


@pytest.mark.parametrize("broadcast_keys", [0, dedupe.BROADCAST_KEYS])
def test_drops_duplicates_and_keeps_unseen_late_events(
    spark, changes, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(dedupe, "BROADCAST_KEYS", broadcast_keys)
    table, writer = dedupe.build_live_events(changes.stream, ORDER_KEY, changes.output)
    changes.run(
        writer, make_changes_df(spark, [change(1, 5, "r")] * 500 + [change(1, 9, "u")])
    )
    changes.run(writer, make_changes_df(spark, []))
    changes.crash_after(
        writer, make_changes_df(spark, [change(2, 5, "r"), change(1, 5, "r")]), table
    )
    changes.run(writer, make_changes_df(spark, [change(1, 9, "u"), change(2, 5, "r")]))
    assert collect_sorted_rows(table.read(), "order_id", "lsn") == [
        (1, 5),
        (1, 9),
        (2, 5),
    ]


def test_retried_batch_updates_state_store(spark, changes):
    table, writer = dedupe.build_live_events(
        changes.stream, ORDER_KEY, changes.output, horizon="1 day"
    )
    changes.crash_after(writer, make_changes_df(spark, [change(1, 1, "c")]), table)
    changes.run(writer, make_changes_df(spark, [change(1, 1, "c")]))
    assert table.read().count() == 1


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_losing_cached_blocks_does_not_change_totals(
    spark, changes, monkeypatch, horizon
):
    monkeypatch.setattr(type(changes.stream), "persist", lambda df: df)
    table, writer = build_live_net_sales(
        changes.stream, ORDER_KEY, changes.output, horizon=horizon
    )
    for order_ids in ((1, 1, 2), (2, 3)):
        changes.run(
            writer, make_changes_df(spark, [change(n, n, "c") for n in order_ids])
        )
    assert collect_sorted_rows(table.read()) == [(START_TIME, 3, 3, Decimal(6))]


def test_lake_writer_and_notifier_handle_extreme_numeric_values(spark, log):
    lake = Lake(spark, f"{log.output}/lake")
    notifier = Notifier(log.stream, ORDERS, NEW_ORDER_MESSAGE, log.output)
    boundary_messages = [
        make_envelope(key=n, lsn=n, order_date=n, price="9" * 500).replace(
            b"1704067200000", b"%d" % n
        )
        for n in (2**63 - 1, -(2**63))
    ]
    log.send(make_log_df(spark, boundary_messages))
    writers = {
        "lake": build_lake_writer(log.stream, ORDERS, lake),
        "notifier": notifier.writer(),
    }
    with FanOut(writers, log.consumer.checkpoint, interval=None) as consumers:
        consumers.wait()
    assert lake.read().filter("unix_micros(order_date) = id").count() == 2
    assert notifier.outbox.read().dropna().count() == 2


@pytest.mark.parametrize(("horizon", "first_hour"), [(None, 2), ("1 day", 1)])
def test_late_events_are_dropped_only_with_watermark(
    spark, changes, horizon, first_hour
):
    table, writer = build_live_net_sales(
        changes.stream, ORDER_KEY, changes.output, horizon=horizon
    )
    changes.run(
        writer,
        make_changes_df(
            spark, [change(1, 1, "c"), change(3, 3, "c", minute=9 * MINUTES_PER_DAY)]
        ),
    )
    changes.run(writer, make_changes_df(spark, [change(2, 2, "c", minute=1)]))
    assert collect_sorted_rows(table.read(), "window_start", "n_events") == [
        (START_TIME, first_hour),
        (START_TIME + timedelta(days=9), 1),
    ]


def test_late_order_merges_two_digests(spark, changes):
    table, writer = build_live_digests(changes.stream, ORDER_KEY, changes.output)
    spaced_orders_df = make_changes_df(
        spark, [change(n, n, "c", minute=n) for n in (0, 60, 91)]
    )
    changes.crash_after(writer, spaced_orders_df, table)
    assert table.read().count() == 3
    changes.run(
        writer, make_changes_df(spark, [change(n, n, "c", n) for n in (30, 60)])
    )
    assert collect_sorted_rows(table.read(), "first_time", "n_orders") == [
        (START_TIME, 3),
        (START_TIME + timedelta(minutes=91), 1),
    ]


def test_alerts_fire_on_event_time_and_are_retracted_by_late_settlement(spark, changes):
    monitor = UnpaidOrderMonitor(changes.stream, ORDER_KEY, changes.output)

    def run_and_get_alerts(*events):
        changes.run(monitor.writer, make_changes_df(spark, events))
        return [
            order_id
            for (order_id,) in collect_sorted_rows(monitor.alerts(), "order_id")
        ]

    out_of_order_payment = change(3, 13, "u", minute=5, status="PAID")
    initial_events = [change(1, 1, "c"), change(2, 2, "c"), out_of_order_payment]
    changes.crash_after(
        monitor.writer, make_changes_df(spark, initial_events), monitor.settlements
    )
    assert monitor.alerts().isEmpty()
    assert run_and_get_alerts(
        change(3, 3, "c"), change(9, 30, "c", minute=MINUTES_PER_DAY + 1)
    ) == [1, 2]
    on_time_delete = change(1, 20, "d", minute=MINUTES_PER_DAY)
    overdue_delete = change(2, 31, "d", minute=MINUTES_PER_DAY + 1)
    assert run_and_get_alerts(on_time_delete, overdue_delete) == [2]
    assert run_and_get_alerts(change(1, 1, "c"), change(2, 2, "c")) == [2]


def test_replay_batch_staged_by_one_task_is_read_by_multiple_tasks(spark):
    def count_per_task(batch_df, _batch_id):
        task_row_counts.extend(
            n for (n,) in collect_sorted_rows(batch_df.groupBy("task").count(), "count")
        )

    log_df = spark.range(0, 3_000_000, 1, 1).selectExpr("id", "xxhash64(id) AS lsn")
    replay = Replay(log_df, F.col("id"), [2_900_000])
    task_row_counts = []
    replay.deliver()
    task_ids_df = replay.stream.select(F.spark_partition_id().alias("task"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        consumer = Consumer(work_folder(spark, "checkpoint"))
        consumer.drain(task_ids_df.writeStream.foreachBatch(count_per_task))
    assert sum(task_row_counts) == 2_900_000 and max(task_row_counts) < 1_000_000
