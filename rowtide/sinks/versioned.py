"""Versioned Parquet tables with atomic commits.

Plain Parquet directories cannot swap files atomically, so each change is written to a new directory
and committed through a small, numbered JSON manifest of live paths. A failure before the commit
leaves the table unchanged. Files are never deleted or overwritten, so in-flight reads stay valid.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.sinks.files import Folder
from rowtide.sinks.folders import rebalance_for_write, save

FILE_COL = "_file"
WRITE_ID_COL = "_write"

CommitMetadata = Mapping[str, Any]

# Metadata key for the number of appends a version includes. Its presence marks the table as a lake.
INCLUDED_APPENDS_KEY = "landings_held"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed and is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    `paths` lists its live directories and files. `notes` holds commit metadata, such as a job's
    ledger or the last micro-batch, which is updated atomically with the data.
    """

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    paths: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)


class VersionedTable:
    """A table with one writer at a time and any number of readers.

    `partition_by` writes each value of a column to its own directories. `cluster_by` co-locates
    rows with similar values in the same files, so later merges rewrite fewer files; the combined
    clustering key must be nearly unique.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = Folder(spark, path).uri
        self.data_path = f"{self.path}/data"
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self.layout = (partition_by, *cluster_by) if partition_by else self.cluster_by
        self._versions = Folder(spark, f"{self.path}/versions")
        self._data = Folder(spark, self.data_path)
        self._name_depth = 3 if partition_by else 2
        self._last_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Return a version (default: latest). A table with no commits is at version 0."""
        version = self._stored(self._latest_number() if number is None else number)
        if INCLUDED_APPENDS_KEY in version.notes:
            raise TypeError(
                f"{self.path} is a lake; as a plain table it would lack its new rows"
            )
        return version

    def schema(self, version: Version) -> StructType:
        """Return the table schema at the given version."""
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return StructType.fromJson(version.schema)

    def names_of(self, uris: Iterable[str]) -> list[str]:
        """Convert file URIs to paths relative to the data directory."""
        return [unquote("/".join(uri.split("/")[-self._name_depth :])) for uri in uris]

    def read(
        self, version: Version | None = None, files: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (default: latest), optionally restricted to the given files."""
        return self.locate(version or self.version(), files).drop(FILE_COL)

    def read_partitions(self, values: Collection[str | None]) -> DataFrame:
        """Read the given partitions at the latest version. Pass partition values as strings."""
        version = self.version()
        return self.read(
            version, [p for p in version.paths if _parse_partition_value(p) in values]
        )

    def locate(
        self, version: Version, files: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include each row's source file in `FILE_COL`."""
        schema = self.schema(version)
        paths = version.paths if files is None else files
        df = self._load(self.spark.read.format("parquet").schema(schema), paths)
        return df.select(*schema.names, self._file_name())

    def files(self, version: Version) -> DataFrame:
        """List a version's data files and their size in `bytes`, without opening them."""
        files_df = self._load(self.spark.read.format("binaryFile"), version.paths)
        return files_df.select(self._file_name(), F.col("length").alias("bytes"))

    def stored_files(self) -> DataFrame:
        """List all data files, including unreferenced ones, with `path`, `bytes` and `modified`."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.load(
            [self.data_path] if self._data.has(".") else [], "binaryFile"
        ).select(
            self._file_name(),
            "path",
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified"),
        )

    def publications(self) -> DataFrame:
        """List each version's `number` and commit time (`published`), using storage timestamps."""
        manifests_df = self.spark.read.load(
            f"{self.path}/versions", "binaryFile", pathGlobFilter="*.json"
        )
        number = F.substring_index("_metadata.file_name", ".", 1).cast("bigint")
        return manifests_df.select(
            number.alias("number"), F.col("modificationTime").alias("published")
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        base = self.version()
        if base.schema is None:
            self.publish(replace(base, schema=schema.jsonValue()))

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> Version:
        """Append rows to the table."""
        return self.publish(
            self.stage_files(self.version(), (), self.arrange(df)), metadata
        )

    def overwrite(self, df: DataFrame) -> Version:
        """Replace all rows and the schema."""
        return self.publish(self.stage_all(self.version(), df))

    def overwrite_partitions(self, df: DataFrame) -> Version:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        return self.publish(self.stage_partitions(self.version(), df))

    def stage_all(self, base: Version, df: DataFrame) -> Version:
        """Write `df` and return a staged version that replaces all data in `base`."""
        paths = self.write_files(self.arrange(df))
        return replace(base, schema=df.schema.jsonValue(), paths=paths)

    def stage_files(
        self, base: Version, files: Collection[str], df: DataFrame
    ) -> Version:
        """Write `df` without repartitioning and return a staged version that replaces `files`."""
        base = self._accept(base, df)
        retained_paths = self._without(base.paths, set(files))
        return replace(base, paths=[*retained_paths, *self.write_files(df)])

    def stage_partitions(
        self, base: Version, df: DataFrame, also_drop: Collection[str | None] = ()
    ) -> Version:
        """Write `df` and return a staged version that replaces the partitions present in it.

        Existing rows are also dropped from partitions whose string values are in `also_drop`.
        """
        if self.partition_by is None:
            raise ValueError(f"the table at {self.path} has no partitions")
        base = self._accept(base, df)
        new_paths = self.write_files(self.arrange(df))
        replaced_partitions = {*also_drop, *map(_parse_partition_value, new_paths)}
        retained_paths = [
            p
            for p in base.paths
            if _parse_partition_value(p) not in replaced_partitions
        ]
        return replace(base, paths=[*retained_paths, *new_paths])

    def write_files(self, df: DataFrame) -> list[str]:
        """Write `df` to a new, uncommitted directory. Directory names sort by creation time."""
        write_dir = f"{WRITE_ID_COL}={time.time_ns():x}-{uuid.uuid4().hex[:12]}"
        save(df, f"{self.data_path}/{write_dir}", self.partition_by)
        return (
            self._data.matches(f"{write_dir}/*=*") if self.partition_by else [write_dir]
        )

    def publish(
        self, staged: Version, metadata: CommitMetadata | None = None
    ) -> Version:
        """Commit changes staged on the latest version as the next one, merging in `metadata`."""
        version = replace(
            staged, number=staged.number + 1, notes={**staged.notes, **(metadata or {})}
        )
        try:
            self._versions.publish_text(
                _version_file_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} changed after version {staged.number}"
            ) from exc
        return version

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so output files follow the table's partitioning and clustering."""
        if self.cluster_by:
            return df.repartitionByRange(*self.layout).sortWithinPartitions(
                *self.layout
            )
        return rebalance_for_write(df, self.partition_by) if self.partition_by else df

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Relies on contiguous version numbers."""
        number, step = self._last_seen, 1
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._last_seen = number
        return number

    def _stored(self, number: int) -> Version:
        if number == 0:
            return Version(partition_by=self.partition_by)
        version = Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )
        if version.partition_by != self.partition_by:
            raise ValueError(f"{self.path} needs partition_by={version.partition_by!r}")
        return version

    def _file_name(self) -> Column:
        """Return the file path relative to the data directory, so tables can be moved or copied."""
        return F.substring_index("_metadata.file_path", "/", -self._name_depth).alias(
            FILE_COL
        )

    def _load(self, reader: DataFrameReader, paths: Collection[str]) -> DataFrame:
        if self.partition_by and paths:
            reader = reader.option("basePath", self.data_path)
        return reader.load([f"{self.data_path}/{path}" for path in paths])

    def _column_types(self, version: Version) -> dict[str, str]:
        return {
            column.name: column.dataType.simpleString()
            for column in self.schema(version)
        }

    def _accept(self, base: Version, df: DataFrame) -> Version:
        """Validate `df` against the table schema, or set the schema on the first write."""
        if base.schema is None:
            return replace(base, schema=df.schema.jsonValue())
        table_types = self._column_types(base)
        if table_types != dict(df.dtypes):
            raise ValueError(
                f"{self.path} has the columns {table_types}, not {dict(df.dtypes)}"
            )
        return base

    def _without(self, paths: Sequence[str], excluded_files: set[str]) -> list[str]:
        """Return `paths` without the excluded files, expanding affected directories into files."""
        affected_dirs = {name.rpartition("/")[0] for name in excluded_files}
        retained_paths = []
        for path in paths:
            entries = (
                self._data.matches(f"{path}/*.parquet")
                if path in affected_dirs
                else [path]
            )
            retained_paths.extend(
                entry for entry in entries if entry not in excluded_files
            )
        return retained_paths


def aggregate_by_file(df: DataFrame, **aggregates: Column) -> dict[str, Row]:
    """Collect aggregates by `FILE_COL`. The result is bounded by the files Spark already listed."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return {
        unquote(row[FILE_COL]): row
        for row in df.groupBy(FILE_COL).agg(*agg_exprs).collect()
    }


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def collect_file_names(df: DataFrame) -> list[str]:
    """Return the distinct source files in the DataFrame's `FILE_COL` column."""
    return list(aggregate_by_file(df, n_rows=F.count("*")))


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _parse_partition_value(path: str) -> str | None:
    value = unquote(path.split("/")[1].partition("=")[2])
    return None if value == _NULL_PARTITION else value
