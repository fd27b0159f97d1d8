"""Direct file I/O from Spark tasks, in a directory shared by all executors.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of
only one attempt per task to the manifest, so files from failed or duplicate attempts are not read.
"""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sinks.files import Folder


def unique_file_name() -> str:
    """Return a file name that is unique across task attempts."""
    return f"shard-{uuid.uuid4().hex}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, fs_path = _locate(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=1024 * 1024
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, using mmap for local paths and range reads otherwise."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


def write_manifest(files: DataFrame, folder: str) -> None:
    """Run the tasks that write `files` and commit the manifest. Each row has a file `name`."""
    files.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of committed files, adding each file's full `path`."""
    path = F.concat(F.lit(f"{Folder(spark, folder).uri}/"), "name")
    return spark.read.parquet(f"{folder}/manifest").withColumn("path", path)


def repartition_by_path(files: DataFrame) -> DataFrame:
    """Range-partition a file listing by `path` to distribute the files evenly across tasks."""
    return files.repartitionByRange(max(1, files.count()), "path")


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
