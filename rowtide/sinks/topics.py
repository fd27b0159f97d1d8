"""Publisher sinks: a table-backed log or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.sinks.versioned import CommitMetadata, VersionedTable
from rowtide.sources.change_log import PARTITION, RECORD_SCHEMA, KafkaLog


class StoredTopic:
    """A table-backed log. Records and the publisher's checkpoint are committed atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = VersionedTable(spark, path)
        self.journal.create(StructType.fromDDL(RECORD_SCHEMA))

    def append(self, records_df: DataFrame, metadata: CommitMetadata) -> None:
        """Append records with exactly-once semantics."""
        self.journal.append(records_df, metadata)

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return self.journal.read()


class BrokerTopic:
    """A Kafka topic, with the publisher's checkpoint stored in a table at `path`.

    Spark cannot commit both atomically, so a crash in between resends one batch. The
    library's consumers deduplicate by key and `lsn`.
    """

    def __init__(self, spark: SparkSession, path: str, log: KafkaLog) -> None:
        self.journal = VersionedTable(spark, path)
        self._log = log

    def options(self) -> dict[str, str]:
        """Return producer options that stop client retries from duplicating or reordering records."""
        defaults = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return {
            "kafka.bootstrap.servers": self._log.servers,
            **defaults,
            **self._log.extra_options,
        }

    def append(self, records_df: DataFrame, metadata: CommitMetadata) -> None:
        """Send records with at-least-once semantics. The broker assigns the offsets."""
        to_kafka_columns(records_df).write.format("kafka").options(
            **self.options()
        ).save()
        self.journal.publish(self.journal.version(), metadata)

    def read(self) -> DataFrame:
        """Read all records still retained by the brokers."""
        return self._log.read(self.journal.spark)


def to_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Map records to the Kafka sink schema, with one producer per partition to preserve order."""
    sorted_df = records_df.repartition(*PARTITION).sortWithinPartitions(
        *PARTITION, "log_offset"
    )
    return sorted_df.selectExpr(
        "topic", "log_partition AS partition", "msg_key AS key", "msg_value AS value"
    )
