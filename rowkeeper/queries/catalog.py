"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.queries import (
    auditing,
    enrichment,
    estimates,
    feeds,
    ingestion,
    loading,
    merging,
    migration,
    reconciliation,
    run_logs,
    streams,
    upkeep,
    versions,
)

MODULES = (
    loading,
    ingestion,
    enrichment,
    merging,
    versions,
    upkeep,
    run_logs,
    auditing,
    migration,
    reconciliation,
    feeds,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
