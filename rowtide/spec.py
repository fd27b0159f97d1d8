"""CDC source table specifications, used to derive message, lake and SQL schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import DataType


class Default(Enum):
    """Column defaults that are not constants."""

    NOW = "now"


@dataclass(frozen=True)
class Field:
    """A source table column, with the maximum length and default defined in the source database."""

    name: str
    data_type: DataType
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A CDC source table's qualified name, columns and primary key."""

    database: str
    schema: str
    name: str
    keys: tuple[str, ...]
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if len(set(self.names)) != len(self.names):
            raise ValueError(f"{self.name} names a column twice: {self.names}")
        if not self.keys or not set(self.keys) <= set(self.names):
            raise ValueError(f"the key {self.keys} must name columns of {self.name}")

    @property
    def topic(self) -> str:
        """The topic for this table's change events."""
        return f"{self.database}.{self.schema}.{self.name}"

    @property
    def names(self) -> list[str]:
        """All column names, in table order."""
        return [field.name for field in self.fields]

    @property
    def key_fields(self) -> list[Field]:
        """The primary key columns."""
        return [field for field in self.fields if field.name in self.keys]

    @property
    def value_fields(self) -> list[Field]:
        """The non-key columns."""
        return [field for field in self.fields if field.name not in self.keys]

    def on_topic(self, topic: str) -> TableSpec:
        """Return a copy of this spec for another `database.schema.table` topic."""
        database, schema, name = topic.rsplit(".", 2)
        return replace(self, database=database, schema=schema, name=name)

    def with_field(self, field: Field) -> TableSpec:
        """Return a copy of this spec with a new source column appended."""
        return replace(self, fields=(*self.fields, field))
