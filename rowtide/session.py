"""Spark session configuration and working folders accessible to all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Unlike Spark's default encoding, this one has statistics, so time filters skip row groups.
TIMESTAMP_ENCODING = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster settings come from `spark-submit`."""
    builder = SparkSession.builder.appName(name).config(*TIMESTAMP_ENCODING)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_default_settings(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def apply_default_settings(spark: SparkSession) -> None:
    """Apply defaults tuned for CDC workloads without overriding cluster or caller settings.

    These settings affect performance only, not results.
    """
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    defaults = {
        # CDC messages compress 10x and are expensive to parse, so 1 MB of input justifies a task.
        "spark.sql.files.openCostInBytes": 512 * 1024,
        # For the same reason, keep input partitions small enough for a task to sort in memory.
        "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
        # Partition discovery would otherwise launch one task per file or folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        ),
        # Concurrent writers avoid a sort when a task splits a log into a few output partitions.
        "spark.sql.maxConcurrentOutputFileWriters": 4,
        # Keep streaming state on disk instead of the heap, and upload only each batch's changes.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for intermediate data.

    Falls back to a temporary folder only in local mode.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rowtide-')}"


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/rowtide/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared folder, where it survives executor loss."""
    spark = rows.sparkSession
    path = work_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep `rows` for several actions. Lineage stays, so lost blocks are computed again."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
