"""Write messages as UTF-8 text files for downstream senders to pick up."""

from __future__ import annotations

import secrets
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sinks.files import Folder

_LINE_BREAK_ESCAPES = {"\n": r"\n", "\r": r"\r"}


class TextOutbox:
    r"""An outbox with one directory of `<UUIDv7>.txt` files per batch, under `delivered`.

    Each task writes one file, with one message per line; line breaks and backslashes inside a
    message are escaped as `\n`, `\r` and `\\`. Each batch is staged and then renamed into place,
    so it appears atomically and exactly once on file systems with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.delivered_path = f"{self._folder.uri}/delivered"
        Folder(spark, self.delivered_path).create()

    def deliver(self, df: DataFrame, batch_name: str) -> None:
        """Write the `body` column, unless a batch with this name was already delivered."""
        if self._folder.has(f"delivered/{batch_name}"):
            return
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        df.select(_escape_line(F.col("body"))).write.text(
            f"{self._folder.uri}/{staging_dir}", "none"
        )
        for part_file in self._folder.matches(f"{staging_dir}/part-*"):
            self._folder.move(part_file, f"{staging_dir}/{_new_uuid7()}.txt")
        self._folder.move(staging_dir, f"delivered/{batch_name}")

    def read(self) -> DataFrame:
        """Read the `body` of every delivered message."""
        lines_df = self._spark.read.text(
            self.delivered_path, lineSep="\n", recursiveFileLookup=True
        )
        return lines_df.select(_unescape_line(F.col("value")).alias("body"))


def _new_uuid7() -> uuid.UUID:
    timestamp_ms = time.time_ns() // 10**6
    version = 7
    variant = 2
    fixed_bits = timestamp_ms << 80 | version << 76 | variant << 62
    return uuid.UUID(int=fixed_bits | secrets.randbits(12) << 64 | secrets.randbits(62))


def _escape_line(body: Column) -> Column:
    for character, escaped in {"\\": "\\\\", **_LINE_BREAK_ESCAPES}.items():
        body = F.replace(body, F.lit(character), F.lit(escaped))
    return body


def _unescape_line(line: Column) -> Column:
    def unescape_line_breaks(segment: Column) -> Column:
        for character, escaped in _LINE_BREAK_ESCAPES.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(character))
        return segment

    return F.array_join(F.transform(F.split(line, r"\\\\"), unescape_line_breaks), "\\")
