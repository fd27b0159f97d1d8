"""Versioned schema and data migrations for stored tables."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, NumericType, StringType

from rowtide.operators import ledger
from rowtide.sinks.versioned import Version, VersionedTable

_SCRIPT_NAME_PATTERN = re.compile(r"V(?P<version>\d+(\.\d+)*)__(?P<title>.+)")

# Type widenings that the Parquet reader applies on read, so no files need to be rewritten.
_WIDENING_CASTS = {
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("float", "double"),
}


class MigrationError(RuntimeError):
    """A migration did not bring the table up to date."""


class StepFailedError(MigrationError):
    """A step failed and had no effect. It is recorded in the ledger and retried on the next run."""


class ChecksumMismatchError(MigrationError):
    """A step was modified after it was applied. No steps were run."""


class MigrationOperation(ABC):
    """The operation a step performs. Subclasses are dataclasses whose fields feed its checksum."""

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Return the table's rows with the operation applied."""

    def keeps_files(self, df: DataFrame) -> bool:
        """Return whether this is a metadata-only schema change that needs no file rewrite."""
        return False


@dataclass(frozen=True)
class AddColumn(MigrationOperation):
    """Add a column, populated from a SQL expression or left null."""

    name: str
    data_type: str
    value: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.name.lower() in map(str.lower, df.columns):
            raise ValueError(f"the column {self.name} exists already")
        return df.withColumn(
            self.name, F.expr(self.value or "NULL").cast(self.data_type)
        )

    def keeps_files(self, df: DataFrame) -> bool:
        return self.value is None


@dataclass(frozen=True)
class RenameColumn(MigrationOperation):
    """Rename a column, preserving its position."""

    name: str
    new_name: str

    def apply(self, df: DataFrame) -> DataFrame:
        if self.name not in df.columns:
            raise ValueError(f"there is no column {self.name}")
        return df.withColumnRenamed(self.name, self.new_name)


@dataclass(frozen=True)
class ChangeType(MigrationOperation):
    """Cast a column. The step fails if any value cannot be cast losslessly."""

    name: str
    data_type: str

    def apply(self, df: DataFrame) -> DataFrame:
        old_col = F.col(self.name)
        old_type = df.select(old_col).schema[0].dataType
        new_type = DataType.fromDDL(self.data_type)
        new_col = old_col.try_cast(new_type)
        is_lossless = new_col.try_cast(old_type).eqNullSafe(old_col)
        if isinstance(old_type, StringType):
            # Strings need not round-trip exactly, as long as the parsed value is preserved.
            is_lossless = old_col.isNull() | new_col.isNotNull()
            if isinstance(new_type, NumericType):
                common_type = new_type if isinstance(new_type, FloatType) else "double"
                is_lossless &= new_col.cast(common_type).eqNullSafe(
                    old_col.try_cast(common_type)
                )
        cast_error = F.raise_error(
            F.lit(f"a value of {self.name} does not fit {self.data_type}")
        )
        return df.withColumn(
            self.name, F.when(is_lossless, new_col).otherwise(cast_error)
        )

    def keeps_files(self, df: DataFrame) -> bool:
        return (
            dict(df.dtypes).get(self.name),
            self.data_type.lower(),
        ) in _WIDENING_CASTS


@dataclass(frozen=True)
class FillNulls(MigrationOperation):
    """Replace a column's nulls with the result of a SQL expression."""

    name: str
    value: str

    def apply(self, df: DataFrame) -> DataFrame:
        if self.name not in df.columns:
            raise ValueError(f"there is no column {self.name}")
        fill_value = F.expr(self.value).cast(df.schema[self.name].dataType)
        return df.withColumn(self.name, F.coalesce(self.name, fill_value))


@dataclass(frozen=True)
class Rewrite(MigrationOperation):
    """Overwrite the table with a SQL query's result. `{table}` refers to the current rows."""

    query: str

    def apply(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self.query, table=df)


@dataclass(frozen=True)
class MigrationStep:
    """A migration operation with a dot-separated numeric version, such as `1.10`."""

    version: str
    description: str
    change: MigrationOperation

    @property
    def rank(self) -> tuple[int, ...]:
        """The numeric sort key of the version, so that 1.2 precedes 1.10."""
        return _parse_version(self.version)

    @property
    def checksum(self) -> str:
        """The checksum of the step's operation. Editing the description does not change it."""
        return ledger.compute_checksum(
            json.dumps([type(self.change).__name__, *astuple(self.change)])
        )


def _parse_version(version: str) -> tuple[int, ...]:
    return tuple(int(part) for part in version.split("."))


def load_migration_steps(directory: str | Path) -> list[MigrationStep]:
    """Load a `Rewrite` step from each file named like `V1.2__add_region.sql` in a local directory."""
    steps = []
    for script in sorted(
        path for path in Path(directory).iterdir() if path.suffix == ".sql"
    ):
        match = _SCRIPT_NAME_PATTERN.fullmatch(script.stem)
        if match is None:
            raise MigrationError(
                f"{script.name} is not named like V1.2__description.sql"
            )
        query = script.read_text(encoding="utf-8")
        steps.append(
            MigrationStep(
                match["version"], match["title"].replace("_", " "), Rewrite(query)
            )
        )
    return steps


def get_pending_steps(
    version: Version, steps: Iterable[MigrationStep]
) -> list[MigrationStep]:
    """Return the steps not yet applied, in version order. Raise if an applied step was modified."""
    sorted_steps = sorted(steps, key=lambda step: step.rank)
    if len({step.rank for step in sorted_steps}) < len(sorted_steps):
        raise MigrationError(
            f"two steps share a version: {[step.version for step in sorted_steps]}"
        )
    successful_entries = [
        entry for entry in ledger.entries(version) if entry.success and entry.version
    ]
    applied_checksums = {
        _parse_version(entry.version): entry.checksum for entry in successful_entries
    }
    if modified := [
        s.version
        for s in sorted_steps
        if applied_checksums.get(s.rank, s.checksum) != s.checksum
    ]:
        raise ChecksumMismatchError(
            f"steps {modified} changed after they were applied; add new ones instead"
        )
    return [step for step in sorted_steps if step.rank not in applied_checksums]


def _stage_migration(
    table: VersionedTable, base: Version, change: MigrationOperation
) -> Version:
    df = table.read(base)
    migrated_df = change.apply(df)
    if change.keeps_files(df):
        return replace(base, schema=migrated_df.schema.jsonValue())
    return table.stage_all(base, migrated_df)


def migrate(
    table: VersionedTable, steps: Iterable[MigrationStep], run_no: int | None = None
) -> list[str]:
    """Apply each pending step atomically and return the applied versions.

    A pending step runs even if a higher version was already applied. The first failure aborts
    the run.
    """
    base = table.version()
    run_no = run_no or ledger.next_run_no(base)
    pending_steps = get_pending_steps(base, steps)
    for step in pending_steps:
        try:
            base = ledger.attempt(
                table,
                base,
                partial(_stage_migration, table, base, step.change),
                version=step.version,
                description=step.description,
                checksum=step.checksum,
                run_no=run_no,
            )
        except Exception as error:
            raise StepFailedError(
                f"step {step.version} ({step.description}) failed"
            ) from error
    return [step.version for step in pending_steps]
