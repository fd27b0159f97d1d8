"""Stream Parquet files and replay stored tables as file streams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.session import setting, get_shuffle_partitions, work_folder
from rowtide.sinks.files import Folder
from rowtide.sinks.folders import save

BATCH_BYTES_PER_TASK = 256 * 1024 * 1024

_DELIVERY_COL = "delivery"

# Each open writer buffers a row group. At this limit, a task falls back to sorting remaining rows.
_MAX_CONCURRENT_WRITERS = ("spark.sql.maxConcurrentOutputFileWriters", "16")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory.

    Unless `files_per_batch` is set, micro-batches are limited by size, so a large backlog is
    processed and checkpointed incrementally.
    """
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, sep, name = path.rpartition("/")
        path = f"{parent}{sep}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


class Replay:
    """Replay stored rows into `stream` in chunks to simulate live ingestion.

    Rows are split on `position` at the ascending `bounds` and staged in one pass under the
    shared work directory. Every row belongs to exactly one chunk.
    """

    def __init__(
        self, rows: DataFrame, position: Column, bounds: Sequence[object]
    ) -> None:
        spark = rows.sparkSession
        path = work_folder(spark, "replay")
        chunk_id = sum(
            (F.when(position >= bound, 1).otherwise(0) for bound in bounds), F.lit(1)
        )
        with setting(spark, *_MAX_CONCURRENT_WRITERS):
            save(
                rows.withColumn(_DELIVERY_COL, chunk_id),
                f"{path}/staged",
                _DELIVERY_COL,
            )
        Folder(spark, f"{path}/inbox").create()
        self._folder = Folder(spark, path)
        self.parts = len(bounds) + 1
        self.delivered = 0
        self._inbox = f"{path}/inbox/*"
        self.stream = stream_parquet(spark, self._inbox, rows.schema)

    @classmethod
    def as_stored(cls, df: DataFrame, parts: int) -> Replay:
        """Replay a Parquet table in equal-sized chunks, ordered by file path and row index.

        This preserves arrival order, so late and duplicate rows fall into later chunks.
        """
        file_col = F.col("_metadata.file_path").alias("file")
        counts_df = df.groupBy(file_col).count()
        # These unpartitioned windows hold only one row per file.
        file_offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
        total_rows = F.sum("count").over(Window.partitionBy())
        split_indices = F.array(
            *(F.floor(total_rows * i / parts) - file_offset for i in range(1, parts))
        )
        candidates_df = counts_df.withColumn("rows", split_indices).withColumn(
            "row", F.explode("rows")
        )
        splits = sorted(
            candidates_df.filter("row >= 0 AND row < count")
            .select("file", "row")
            .collect()
        )
        bounds = [
            F.struct(
                F.lit(file_path).alias("file"),
                F.lit(row_index).cast("bigint").alias("row"),
            )
            for file_path, row_index in splits or [("", 0)] * (parts - 1)
        ]
        return cls(
            df, F.struct(file_col, F.col("_metadata.row_index").alias("row")), bounds
        )

    def whole_deliveries(self) -> DataFrame:
        """Like `stream`, but read all available data in one micro-batch, with no size limit."""
        return self.stream.sparkSession.readStream.schema(self.stream.schema).parquet(
            self._inbox
        )

    def deliver(self) -> None:
        """Move the next chunk, which may be empty, into the stream's input directory."""
        self.delivered += 1
        staging_dir = f"staged/{_DELIVERY_COL}={self.delivered}"
        if self._folder.has(staging_dir):
            self._folder.move(staging_dir, f"inbox/{self.delivered}")

    def deliveries(self) -> Iterator[int]:
        """Deliver the remaining chunks one at a time, yielding each chunk's 1-based number."""
        while self.delivered < self.parts:
            self.deliver()
            yield self.delivered
