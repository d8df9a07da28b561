"""Schema evolution: upgrade rows written with an older schema to the declared schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rowkeeper.schema import Table


def evolve_schema(
    df: DataFrame,
    table: Table,
    renames: Mapping[str, str],
    schemas: Mapping[int, Collection[str]],
    version_col: str,
) -> DataFrame:
    """Conform `df` to the table schema, flagging rows whose schema lacked a column as `upgraded`.

    `schemas` maps each value of `version_col` to its stored columns, and `renames` maps old names
    to current ones. An old name is used only if the schema version lacks the current one, so stored
    nulls are preserved. A column that is missing under every name is filled with null.
    """
    version, columns = col(version_col), []
    for field in table.fields:
        candidate_names = [
            field.name,
            *(old for old, new in renames.items() if new == field.name),
        ]
        value = lit(None).cast(field.type)
        for name in reversed(candidate_names):
            if versions := [
                v for v, stored_cols in schemas.items() if name in stored_cols
            ]:
                value = when(
                    version.isin(versions), df[name].cast(field.type)
                ).otherwise(value)
        columns.append(value.alias(field.name))
    outdated_versions = [
        v for v, cols in schemas.items() if not set(table.columns) <= set(cols)
    ]
    return df.select(*columns, version.isin(outdated_versions).alias("upgraded"))
