"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import (
    capturing,
    estimates,
    ingestion,
    lake_care,
    live_tables,
    log_care,
    notifying,
    replicas,
    reports,
    table_care,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    notifying,
    capturing,
    log_care,
    lake_care,
    table_care,
    replicas,
    reports,
    live_tables,
    estimates,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, by name and in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
