"""Delta Lake sink for clusters that have the Delta connector and its SQL extension."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class DeltaLake:
    """Alternative to `Lake` that uses the Delta log for appends, compaction and SQL visibility."""

    spark: SparkSession
    path: str

    provider: ClassVar[str] = "delta"

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch with schema evolution enabled."""
        return df.writeStream.format(self.provider).options(
            path=self.path, mergeSchema=True
        )

    def write_files(self, df: DataFrame) -> None:
        """Write uncommitted data files under the table path to simulate an interrupted write."""
        df.write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.spark.read.format(self.provider).load(self.path)

    def compact(self, target_bytes: int | None = None) -> int:
        """Compact small files and return the number of files replaced."""
        if target_bytes is not None:
            raise ValueError(
                "a Delta lake takes its file size from the connector's settings"
            )
        result = self.spark.sql("OPTIMIZE delta.`" + self.path.replace("`", "``") + "`")
        return result.first().metrics.numFilesRemoved
