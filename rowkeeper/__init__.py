"""Incremental loading, version history and verified table migration on Apache Spark."""

from rowkeeper.schema import Dataset, Field, Table, UniqueRule
from rowkeeper.sources.folder import TableFolder
from rowkeeper.sources.warehouse import Warehouse, open_tables

__all__ = [
    "Dataset",
    "Field",
    "Table",
    "TableFolder",
    "UniqueRule",
    "Warehouse",
    "open_tables",
]
