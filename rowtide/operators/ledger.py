"""A table's ledger of migrations and rebuilds.

The ledger is stored in the commit metadata (`notes`) of each table version. An entry is therefore
committed atomically with the data it describes, and the two stay consistent after a crash.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.sinks.versioned import Version, VersionedTable

_LEDGER = "ledger"
_LEDGER_SCHEMA = (
    "installed_rank int, run_no int, version string, description string, checksum string, "
    "installed_on timestamp, duration_ms bigint, success boolean, table_version bigint"
)


@dataclass(frozen=True)
class LedgerEntry:
    """A migration or rebuild attempt. `table_version` is the resulting table version number."""

    installed_rank: int
    run_no: int
    version: str | None
    description: str
    checksum: str
    installed_on: str
    duration_ms: int
    success: bool
    table_version: int


def compute_checksum(definition: str) -> str:
    """Return the MD5 checksum that identifies a definition in the ledger."""
    return hashlib.md5(definition.encode(), usedforsecurity=False).hexdigest()


def entries(version: Version) -> list[LedgerEntry]:
    """Return all ledger entries as of a table version, oldest first."""
    return [LedgerEntry(**entry) for entry in version.notes.get(_LEDGER, ())]


def read_ledger(table: VersionedTable) -> DataFrame:
    """Return the table's ledger as a DataFrame with one row per attempt."""
    ledger_json = F.lit(json.dumps(table.version().notes.get(_LEDGER, [])))
    return table.spark.range(1).select(
        F.inline(F.from_json(ledger_json, f"array<struct<{_LEDGER_SCHEMA}>>"))
    )


def attempt(
    table: VersionedTable,
    base: Version,
    stage_fn: Callable[[], Version],
    *,
    description: str,
    checksum: str,
    version: str | None = None,
    run_no: int,
) -> Version:
    """Commit the version that `stage_fn` stages on top of `base`, along with its ledger entry.

    If staging fails, commit only a failure entry and re-raise the exception.
    """
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    previous_entries = base.notes.get(_LEDGER, [])

    def publish_with_entry(staged_version: Version, success: bool) -> Version:
        entry = LedgerEntry(
            installed_rank=len(previous_entries) + 1,
            run_no=run_no,
            version=version,
            description=description,
            checksum=checksum,
            installed_on=started_at.isoformat(),
            duration_ms=int((time.monotonic() - timer_start) * 1000),
            success=success,
            table_version=base.number + 1,
        )
        return table.publish(
            staged_version, {_LEDGER: [*previous_entries, asdict(entry)]}
        )

    try:
        staged_version = stage_fn()
    except Exception:
        publish_with_entry(base, success=False)
        raise
    return publish_with_entry(staged_version, success=True)


def next_run_no(version: Version) -> int:
    """Return the highest run number in the ledger plus one, or 1 if the ledger is empty."""
    return max((entry.run_no for entry in entries(version)), default=0) + 1
