"""Change log sources. Every backend returns records with the same six-column schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sources.file_stream import stream_parquet

RECORD_SCHEMA = (
    "topic string, log_partition int, log_offset bigint, log_time timestamp, "
    "msg_key binary, msg_value binary"
)
RECORD_COLUMNS = (
    "topic",
    "log_partition",
    "log_offset",
    "log_time",
    "msg_key",
    "msg_value",
)

# Columns that identify a log partition, and columns that identify a record within its topic.
PARTITION = ("topic", "log_partition")
POSITION_COLUMNS = ("log_partition", "log_offset")


@dataclass(frozen=True)
class ArchivedLog:
    """A change log stored as Parquet files. `files_per_batch` limits the micro-batch size."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records."""
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest."""
        return stream_parquet(spark, self.path, RECORD_SCHEMA, self.files_per_batch)


@dataclass(frozen=True)
class KafkaLog:
    """A change log stored in Kafka topics. Requires Spark's Kafka connector on the classpath.

    A table's topic often has a single partition to preserve ordering. `min_tasks` lets several
    tasks read it, which is safe here because consumers order changes by log sequence number.
    """

    servers: str
    topics: Sequence[str]
    records_per_batch: int | None = None
    min_tasks: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self, default_tasks: int) -> dict[str, str]:
        """Return connector options that start at the earliest offset and skip expired offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(self.min_tasks or default_tasks),
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return {**options, **self.extra_options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records still retained by the brokers."""
        options = self.options(spark.sparkContext.defaultParallelism)
        return from_kafka_columns(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest."""
        options = self.options(spark.sparkContext.defaultParallelism)
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the library's record schema."""
    connector_columns = ("topic", "partition", "offset", "timestamp", "key", "value")
    return kafka_df.select(*connector_columns).toDF(*RECORD_COLUMNS)


def filter_by_topic(records_df: DataFrame, topic: str) -> DataFrame:
    """Filter records to one topic. Apply this before parsing to allow predicate pushdown."""
    return records_df.filter(F.col("topic") == topic)
