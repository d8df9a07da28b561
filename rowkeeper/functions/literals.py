"""Helpers that convert small Python values to Spark literals without using Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(map(quoted, values))


def literal_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array of any length from a single literal. Dictionaries become structs."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Missing columns are filled with null."""
    df = spark.range(0, 1, 1, 1).select(inline(literal_array(rows, f"struct<{ddl}>")))
    return df if rows else df.limit(0)
