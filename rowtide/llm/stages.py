"""Checkpoint pipeline stages so that a rerun resumes after the last completed stage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.sinks.files import Folder

_ORIGIN_FILE = "origin.txt"


class StageCheckpoints:
    """A checkpoint directory for a single input, with one Parquet table per completed stage.

    Each attempt writes to its own table, and a `STAGE.done` marker file records which attempt
    succeeded. Partial output from an interrupted attempt is therefore never read.
    """

    def __init__(self, spark: SparkSession, path: str, input_path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        input_uri = Folder(spark, input_path).uri
        if not self._folder.has(_ORIGIN_FILE):
            self._folder.publish_text(_ORIGIN_FILE, input_uri)
        if (recorded_uri := self._folder.read_text(_ORIGIN_FILE)) != input_uri:
            raise ValueError(
                f"{path} holds the results for {recorded_uri}, not for {input_uri}"
            )

    def obtain(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's checkpoint, computing and writing it first if no run has completed it."""
        marker = f"{stage}.done"
        if not self._folder.has(marker):
            attempt_dir = f"{stage}-{uuid.uuid4().hex}"
            compute().write.parquet(f"{self._folder.uri}/{attempt_dir}")
            self._folder.publish_text(marker, attempt_dir)
        return self._spark.read.parquet(
            f"{self._folder.uri}/{self._folder.read_text(marker)}"
        )
