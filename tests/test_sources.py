"""Test connector options and session helpers without connecting to a broker or database."""

from types import SimpleNamespace

import pytest

from rowtide.session import apply_default_settings, get_shared_folder, work_folder
from rowtide.shop import ORDERS
from rowtide.sinks.topics import BrokerTopic, to_kafka_columns
from rowtide.sources.change_log import ArchivedLog, KafkaLog, from_kafka_columns
from rowtide.sources.database import SourceDatabase
from rowtide.sources.tables import read_table
from tests.builders import START_TIME, frame, make_log_df, collect_sorted_rows


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss():
    log = KafkaLog("broker.invalid:9092", ["a", "b"], records_per_batch=500)
    assert log.options(default_tasks=16) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "16",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_rows_are_converted_to_log_records(spark):
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records_df = from_kafka_columns(
        frame(
            spark, connector_schema, [(None, b"{}", ORDERS.topic, 0, 4, START_TIME, 0)]
        )
    )
    expected_df = make_log_df(spark, [b"{}"], first_offset=4)
    assert (records_df.dtypes, collect_sorted_rows(records_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_kafka_sink_preserves_offset_order(spark, tmp_path):
    values = [b"%d" % n for n in range(50)] + [None]
    messages_df = to_kafka_columns(make_log_df(spark, values).repartition(5))
    assert messages_df.columns == ["topic", "partition", "key", "value"]
    assert messages_df.toArrow()["value"].to_pylist() == values
    topic = BrokerTopic(
        spark, str(tmp_path), KafkaLog("broker.invalid:9092", [ORDERS.topic])
    )
    assert topic.options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def test_archived_log_supports_batch_reads(spark, sample_dir):
    archive = ArchivedLog(f"{sample_dir}/change_log.parquet")
    assert collect_sorted_rows(archive.read(spark)) == collect_sorted_rows(
        read_table(spark, sample_dir, "change_log")
    )


def test_jdbc_read_is_partitioned_by_key_range_unless_table_is_empty():
    # The URL and password are dummy test values.
    url = "jdbc:postgresql://db.invalid/shop"
    database = SourceDatabase(url, connections=4, properties={"password": "xyz"})
    options = database.scan_options(ORDERS, lowest=1, highest=900)
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "1",
        "upperBound": "900",
        "numPartitions": "4",
    }
    assert options == {**database.scan_options(ORDERS, None, None), **partition_options}
    assert options["dbtable"] == "public.orders"
    assert "min(id)" in database.bounds_options(ORDERS)["query"]
    assert "xyz" not in repr(database)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark, "job")
    second = work_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_do_not_override_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "123")
    apply_default_settings(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "123"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_large_log_is_split_into_small_partitions_even_on_one_core(spark, tmp_path):
    # Generate 40 MB of distinct synthetic values.
    synthetic_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "binary(lpad(id, 1000, '0')) AS msg_value"
    )
    synthetic_df.write.parquet(str(tmp_path / "change_log.parquet"), compression="none")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert read_table(session, str(tmp_path), "change_log").rdd.getNumPartitions() == 3
