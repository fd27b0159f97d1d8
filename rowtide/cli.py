"""The command line: run the consumers, maintain the lake, or run one of the shop's jobs."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from rowtide.operators.capture import build_ordered_records, build_snapshot_events
from rowtide.operators.compaction import TARGET_BYTES
from rowtide.operators.ledger import read_ledger
from rowtide.operators.migrations import migrate, load_migration_steps
from rowtide.plans.index import all_jobs
from rowtide.session import build_session, materialize
from rowtide.shop import NEW_ORDER_MESSAGE, ORDERS
from rowtide.sinks.folders import write_folder
from rowtide.sinks.lake import LAKE_FORMATS
from rowtide.sinks.serving import ServingTable
from rowtide.sinks.texts import TextOutbox
from rowtide.sinks.versioned import VersionedTable
from rowtide.sources.change_log import ArchivedLog, KafkaLog
from rowtide.sources.database import SourceDatabase
from rowtide.streaming.consumer import IMMEDIATE_TRIGGER_INTERVAL
from rowtide.streaming.fan_out import FanOut
from rowtide.streaming.ingest import build_lake_writer
from rowtide.streaming.notifier import Notifier
from rowtide.streaming.progress import recording_progress
from rowtide.streaming.replica import build_live_replica

# Read JDBC credentials from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "ROWTIDE_JDBC_USER",
    "password": "ROWTIDE_JDBC_PASSWORD",
}


def list_jobs(_args: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in all_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def run_job(args: argparse.Namespace) -> None:
    """Run a job over a folder of the shop's tables."""
    result_df = all_jobs()[args.job](build_session(args.job), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def snapshot(args: argparse.Namespace) -> None:
    """Bootstrap an archived order change log from a snapshot of the source table."""
    spark = build_session("rowtide-snapshot")
    spec = ORDERS.on_topic(args.topic)
    properties = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    snapshot_time = datetime.now(UTC)
    source_df = SourceDatabase(args.url, args.connections, properties=properties).read(
        spark, spec
    )
    events_df = build_snapshot_events(
        materialize(source_df, "dump"), spec, snapshot_time, args.lsn
    )
    write_folder(build_ordered_records(events_df, spec), args.archive)


def consume(args: argparse.Namespace) -> None:
    """Stream the order change log into the lake and the notification outbox."""
    spark = build_session("rowtide-consume")
    spec = ORDERS.on_topic(args.topic)
    if args.kafka:
        change_log = KafkaLog(
            args.kafka, [spec.topic], records_per_batch=args.batch_limit
        )
    else:
        change_log = ArchivedLog(args.archive, files_per_batch=args.batch_limit)
    records_df = change_log.stream(spark)
    lake = LAKE_FORMATS[args.table_format](spark, f"{args.output}/lake")
    outbox = TextOutbox(spark, f"{args.output}/texts") if args.texts else None
    writers = {
        "lake": build_lake_writer(records_df, spec, lake),
        "notifier": Notifier(
            records_df, spec, NEW_ORDER_MESSAGE, args.output, outbox
        ).writer(),
    }
    if args.replica:
        writers["replica"] = build_live_replica(
            records_df, spec, f"{args.output}/replica"
        ).writer
    interval = None if args.once else args.interval
    with (
        recording_progress(spark, f"{args.output}/progress"),
        FanOut(writers, f"{args.output}/checkpoints", interval) as consumers,
    ):
        consumers.wait()


def compact_lake(args: argparse.Namespace) -> None:
    """Compact a lake's small files. Safe to run concurrently with `consume`."""
    lake = LAKE_FORMATS[args.table_format](build_session("rowtide-compact"), args.lake)
    print(f"merged {lake.compact(args.target_bytes)} files")


def query_lake(args: argparse.Namespace) -> None:
    """Register a lake as the table `orders` of a database, and run SQL."""
    lake = LAKE_FORMATS[args.table_format](build_session("rowtide-sql"), args.lake)
    ServingTable(lake, args.database, "orders").sql(args.query).show(
        args.rows, truncate=False
    )


def migrate_table(args: argparse.Namespace) -> None:
    """Apply a directory's pending SQL migrations to a table and show its migration history."""
    table = VersionedTable(build_session("rowtide-migrate"), args.table)
    migrate(table, load_migration_steps(args.steps))
    read_ledger(table).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: object) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("jobs", list_jobs)

    run_cmd = add_command("run", run_job)
    run_cmd.add_argument("job", choices=all_jobs(), metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--output", help="new Parquet folder for the result; by default it is shown"
    )

    snapshot_cmd = add_command("snapshot", snapshot)
    snapshot_cmd.add_argument(
        "url", help=f"JDBC address; set {' and '.join(_CREDENTIAL_ENV_VARS.values())}"
    )
    snapshot_cmd.add_argument("archive", help="new folder for the log's Parquet files")
    snapshot_cmd.add_argument(
        "--lsn", type=int, default=0, help="the database's position before the dump"
    )
    snapshot_cmd.add_argument(
        "--topic", default=ORDERS.topic, help="as prefix.schema.table"
    )
    snapshot_cmd.add_argument("--connections", type=int, default=8)

    consume_cmd = add_command("consume", consume)
    source_group = consume_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    source_group.add_argument(
        "--archive", metavar="FOLDER", help="Parquet files of log records"
    )
    consume_cmd.add_argument(
        "output", help="folder for the lake, the outbox and the read positions"
    )
    consume_cmd.add_argument(
        "--topic", default=ORDERS.topic, help="as prefix.schema.table"
    )
    consume_cmd.add_argument(
        "--interval", default=IMMEDIATE_TRIGGER_INTERVAL, help='such as "30 seconds"'
    )
    consume_cmd.add_argument(
        "--once", action="store_true", help="end after what has arrived"
    )
    consume_cmd.add_argument(
        "--batch-limit", type=int, help="Kafka records or files per batch"
    )
    consume_cmd.add_argument(
        "--texts", action="store_true", help="also write notifications as text"
    )
    consume_cmd.add_argument(
        "--replica", action="store_true", help="also keep the current orders"
    )

    compact_cmd = add_command("compact", compact_lake)
    compact_cmd.add_argument("lake")
    compact_cmd.add_argument(
        "--target-bytes", type=int, help=f"by default {TARGET_BYTES}"
    )

    sql_cmd = add_command("sql", query_lake)
    sql_cmd.add_argument("lake")
    sql_cmd.add_argument("query")
    sql_cmd.add_argument("--database", default="sales")
    sql_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")

    for lake_cmd in (consume_cmd, compact_cmd, sql_cmd):
        format_kwargs = {"dest": "table_format", "const": "delta", "default": "parquet"}
        lake_cmd.add_argument(
            "--delta", action="store_const", help="a Delta lake", **format_kwargs
        )

    migrate_cmd = add_command("migrate", migrate_table)
    migrate_cmd.add_argument("table")
    migrate_cmd.add_argument(
        "steps", help="folder of files named like V1.2__add_region.sql"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On failure, the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    args.action(args)
