"""Detection of expired and orphaned data files.

The library never deletes stored data. Space is reclaimed, and purged rows are physically removed,
only when the storage owner deletes the files listed here.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.sinks.versioned import FILE_COL, VersionedTable


def find_reclaimable_files(
    table: VersionedTable, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the `path` and `bytes` of data files that no version has used within `retention`.

    These are replaced files and orphans from failed writes. `retention` must exceed the duration
    of the longest job that reads or writes the table.
    """
    old_versions = table.publications().filter(
        F.col("published") <= datetime.now(UTC) - retention
    )
    cutoff_version, cutoff_micros = old_versions.agg(
        F.max("number"), F.unix_micros(F.max("published"))
    ).first()
    # Files added by later versions were written after the cutoff, so those versions need not be read.
    candidates = table.stored_files().filter(
        F.unix_micros("modified") < F.lit(cutoff_micros)
    )
    referenced = table.files(table.version(cutoff_version)).union(
        table.files(table.version())
    )
    return candidates.join(referenced, FILE_COL, "left_anti").select("path", "bytes")
