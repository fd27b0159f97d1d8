"""Streaming ingestion of a change log into the data lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators.envelope import extract_row_versions
from rowtide.sinks.delta import DeltaLake
from rowtide.sinks.lake import Lake
from rowtide.sources.change_log import filter_by_topic
from rowtide.spec import TableSpec

READ_METRICS = "lake_ingest_read"
WRITE_METRICS = "lake_ingest_written"


def build_lake_writer(
    records: DataFrame,
    spec: TableSpec,
    lake: Lake | DeltaLake,
    lineage_columns: Sequence[Column | str] = (),
) -> DataStreamWriter:
    """Build a writer that appends a table's row versions to the lake, exactly once per record.

    The stream is stateless, requires no shuffle, and does not fail on malformed messages. It can be
    restarted after adding columns to `spec`. Each batch reports its counts in the query's progress.
    """
    topic_records = filter_by_topic(records, spec.topic).observe(
        READ_METRICS,
        F.count("*").alias("records_read"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    row_versions = extract_row_versions(topic_records, spec, lineage_columns)
    return lake.stream_writer(
        row_versions.observe(WRITE_METRICS, F.count("*").alias("rows_written"))
    )
