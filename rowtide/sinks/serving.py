"""Expose the lake as a named SQL table without copying its data."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowtide.sinks.delta import DeltaLake
from rowtide.sinks.files import Folder
from rowtide.sinks.lake import Lake
from rowtide.sinks.versioned import INCLUDED_APPENDS_KEY, WRITE_ID_COL, Version

# View properties: the underlying lake's path, and its state when the view was last defined.
_LAKE_KEY = "rowtide.lake"
_STATE_KEY = "rowtide.state"

# Ingestion and compaction in the same application may try to update a view concurrently.
_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class ServingTable:
    """`database.name` in Spark's catalog: a view over an external table on the lake's files.

    With `serving_types`, timestamps are truncated to seconds and nulls are filled, as dashboards
    expect: the epoch for timestamps, an empty string for text and 0 for numbers.
    """

    lake: Lake | DeltaLake
    database: str
    name: str
    serving_types: bool = True
    database_path: str | None = None

    @classmethod
    def in_new_database(
        cls, lake: Lake | DeltaLake, name: str, serving_types: bool = True
    ) -> ServingTable:
        """Return a serving table in a uniquely named database, isolated from other runs."""
        return cls(
            lake,
            f"rowtide_{uuid.uuid4().hex}",
            name,
            serving_types,
            f"{lake.path}/_sql",
        )

    @property
    def sql_name(self) -> str:
        """The quoted, database-qualified view name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"

    def register(self) -> None:
        """Create any missing catalog objects and refresh the view.

        The view then refreshes after every append, compaction and purge in this session, so
        plain SQL returns exactly the committed rows. Delta tables handle this natively.
        """
        with _CATALOG_LOCK:
            if isinstance(self.lake, DeltaLake):
                self._register_delta(self._registered_state())
            else:
                self._register_live_files(self._registered_state())
                self.lake.follow(self.sql_name, self._follow)

    def sql(self, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL after picking up other applications' commits. `args` binds `:name` parameters."""
        self.register()
        return self.lake.spark.sql(query, args=dict(args or {}))

    @property
    def _table(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(f'{self.name}_files')}"

    def _follow(self) -> None:
        if self.lake.spark.catalog.tableExists(self.sql_name):
            self.register()

    def _run(self, statement: str) -> DataFrame:
        return self.lake.spark.sql(statement)

    def _registered_state(self) -> str | None:
        if not self.lake.spark.catalog.tableExists(self.sql_name):
            location = (
                f"LOCATION {_quote_literal(self.database_path)}"
                if self.database_path
                else ""
            )
            self._run(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} {location}"
            )
            return None
        properties = dict(self._run(f"SHOW TBLPROPERTIES {self.sql_name}").collect())
        if properties.get(_LAKE_KEY) != self.lake.path:
            raise ValueError(
                f"{self.sql_name} exists and does not show {self.lake.path}"
            )
        return properties[_STATE_KEY]

    def _define_view(
        self, schema: StructType, predicate: str, state: str, exists: bool
    ) -> None:
        to_expr = (
            _serving_column
            if self.serving_types
            else lambda column: _quote_identifier(column.name)
        )
        query = f"SELECT {', '.join(map(to_expr, schema))} FROM {self._table} WHERE {predicate}"
        properties = f"('{_LAKE_KEY}' = {_quote_literal(self.lake.path)}, '{_STATE_KEY}' = {_quote_literal(state)})"
        if exists:
            self._run(f"ALTER VIEW {self.sql_name} AS {query}")
            self._run(f"ALTER VIEW {self.sql_name} SET TBLPROPERTIES {properties}")
        else:
            self._run(
                f"CREATE VIEW {self.sql_name} TBLPROPERTIES {properties} AS {query}"
            )

    def _register_delta(self, view_state: str | None) -> None:
        schema = self.lake.read().schema
        state = f"{schema.simpleString()} {self.serving_types}"
        if state != view_state:
            uri = Folder(self.lake.spark, self.lake.path).uri
            source = f"USING {self.lake.provider} LOCATION {_quote_literal(uri)}"
            self._run(f"CREATE TABLE IF NOT EXISTS {self._table} {source}")
            self._define_view(schema, "true", state, exists=bool(view_state))

    def _register_live_files(self, view_state: str | None) -> None:
        """Register each write directory as a table partition and filter the view to live files.

        Queries therefore never list replaced directories and always see a consistent snapshot.
        """
        version = self.lake.version()
        state = f"{version.number} {version.notes[INCLUDED_APPENDS_KEY]} {self.serving_types}"
        if state == view_state:
            return
        schema = self.lake.schema(version)
        self._run(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({_format_column_definitions(schema)}, {WRITE_ID_COL} string) "
            f"USING parquet PARTITIONED BY ({WRITE_ID_COL}) LOCATION {_quote_literal(self.lake.data_path)}"
        )
        existing_columns = self.lake.spark.table(self._table).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self._run(
                f"ALTER TABLE {self._table} ADD COLUMNS ({_format_column_definitions(new_fields)})"
            )
        registered_ids = _extract_write_ids(
            name for (name,) in self._run(f"SHOW PARTITIONS {self._table}").collect()
        )
        if new_partitions := _build_partition_specs(
            _extract_write_ids(version.paths) - registered_ids
        ):
            self._run(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(new_partitions)}"
            )
        self._define_view(
            schema, _build_live_files_predicate(version), state, exists=bool(view_state)
        )

        if view_state and (prev_number := int(view_state.split()[0])) < version.number:
            # Retain previously live partitions for one more version, for in-flight queries.
            retained_ids = _extract_write_ids(
                [*version.paths, *self.lake.version(prev_number).paths]
            )
            if stale_partitions := _build_partition_specs(
                registered_ids - retained_ids
            ):
                self._run(
                    f"ALTER TABLE {self._table} DROP IF EXISTS {', '.join(stale_partitions)}"
                )


def _extract_write_ids(paths: Iterable[str]) -> set[str]:
    return {path.partition("/")[0].partition("=")[2] for path in paths}


def _build_partition_specs(write_ids: Iterable[str]) -> list[str]:
    return [
        f"PARTITION ({WRITE_ID_COL} = {_quote_literal(write_id)})"
        for write_id in sorted(write_ids)
    ]


def _build_live_files_predicate(version: Version) -> str:
    """Build a predicate on write IDs, and on file names for partially replaced directories."""

    def build_in_clause(column: str, values: set[str]) -> str:
        return (
            f"{column} IN ({', '.join(map(_quote_literal, sorted(values)))})"
            if values
            else "false"
        )

    in_live_dir = build_in_clause(WRITE_ID_COL, _extract_write_ids(version.paths))
    file_names = {path.partition("/")[2] for path in version.paths if "/" in path}
    if not file_names:
        return in_live_dir
    in_fully_live_dir = build_in_clause(
        WRITE_ID_COL,
        _extract_write_ids(path for path in version.paths if "/" not in path),
    )
    return f"{in_live_dir} AND ({in_fully_live_dir} OR {build_in_clause('_metadata.file_name', file_names)})"


def _serving_column(column: StructField) -> str:
    name = _quote_identifier(column.name)
    match column.dataType:
        case TimestampType():
            return f"coalesce(date_trunc('second', {name}), timestamp_seconds(0)) AS {name}"
        case StringType():
            return f"coalesce({name}, '') AS {name}"
        case NumericType():
            return f"coalesce({name}, CAST(0 AS {column.dataType.simpleString()})) AS {name}"
    return name


def _format_column_definitions(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in fields
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
