"""Query and repair an SCD Type 2 history whose rows store a start time but no end time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowkeeper.functions.hashing import cell_digest, row_digest
from rowkeeper.functions.literals import quoted
from rowkeeper.operators.keyed import last_per_key
from rowkeeper.operators.ordering import KeyOrder

VERSION_ORDER = ("valid_from_epoch_ms", "id")


def with_validity_intervals(history: DataFrame, key: str) -> DataFrame:
    """Compute each version's number, exclusive end time and whether `is_current` is correct."""
    versions = history.select("id", key, "valid_from_epoch_ms", "is_current")
    numbered = KeyOrder.of(versions, [key], VERSION_ORDER).scan(
        versions,
        number="version_no",
        following={"valid_to_epoch_ms": "valid_from_epoch_ms"},
    )
    return numbered.selectExpr(
        "id",
        key,
        "CAST(version_no AS int) AS version_no",
        "valid_from_epoch_ms",
        "valid_to_epoch_ms",
        "is_current",
        "is_current = (valid_to_epoch_ms IS NULL) AS flag_agrees",
    )


def column_changes(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and changed column, with the old and new values as strings."""
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    with_previous = KeyOrder.of(history, [key], VERSION_ORDER).scan(
        history, previous={"earlier": f"struct({columns_sql})"}
    )
    changes_sql = ", ".join(
        f"struct({quoted(name)} AS column_name, CAST(earlier.`{name}` AS string) AS old_value, "
        f"CAST(`{name}` AS string) AS new_value)"
        for name in columns
    )
    return (
        with_previous.filter("earlier IS NOT NULL")
        .selectExpr("id", key, "valid_from_run_id", f"inline(array({changes_sql}))")
        .filter("old_value IS DISTINCT FROM new_value")
        .select("id", "column_name", key, "valid_from_run_id", "old_value", "new_value")
    )


def as_of(history: DataFrame, key: str, epoch_ms: int) -> DataFrame:
    """Return the version of each key that was valid at `epoch_ms`."""
    candidates = history.filter(col("valid_from_epoch_ms") <= epoch_ms).drop(
        "is_current"
    )
    return last_per_key(candidates, [key], VERSION_ORDER)


def as_snapshot_rows(versions: DataFrame) -> DataFrame:
    """Convert history rows to the snapshot schema."""
    renames = {
        "valid_from_run_id": "loaded_run_id",
        "valid_from_epoch_ms": "loaded_at_epoch_ms",
    }
    return versions.drop("id", "is_current").withColumnsRenamed(renames)


def rebuild_snapshot(history: DataFrame, key: str) -> DataFrame:
    """Rebuild the snapshot from each key's latest version, preferring those marked as current."""
    return as_snapshot_rows(
        last_per_key(history, [key], ["is_current", *VERSION_ORDER])
    )


def plan_run_rollback(history: DataFrame, key: str, run_id: str) -> DataFrame:
    """Return the keys for which rolling back a run takes more than deleting its history rows.

    `reopened_id` is the version that becomes current again, or null if the key has none left.
    """
    flagged = history.withColumn("undone", col("valid_from_run_id") == run_id)
    per_key = flagged.groupBy(key).agg(
        expr("bool_or(undone AND is_current) AS lost_current"),
        expr("bool_or(NOT undone AND is_current) AS has_current"),
        expr(
            f"max(if(undone, NULL, struct({', '.join(VERSION_ORDER)}))).id AS reopened_id"
        ),
    )
    affected = per_key.filter(
        "reopened_id IS NULL OR (lost_current AND NOT has_current)"
    )
    return affected.select(key, "reopened_id")


def plan_history_repair(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the ids of rows to repair: delete if `is_repeat`, otherwise flip `is_current`.

    `is_repeat` marks a duplicate of the previous version across all `columns`, compared by SHA-256
    to avoid shuffling text. Of the remaining rows, exactly the latest per key must be current.
    """
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    hash_sql = f"unhex(sha2(to_json(struct({columns_sql})), 256)) AS state"
    versions = history.selectExpr(key, *VERSION_ORDER, "is_current", hash_sql)
    key_order = KeyOrder.of(versions, [key], VERSION_ORDER)
    flagged = key_order.scan(versions, previous={"earlier": "state"}).selectExpr(
        key, *VERSION_ORDER, "is_current", "state <=> earlier AS is_repeat"
    )
    with_next = key_order.scan(
        flagged, following={"successor": "if(is_repeat, NULL, id)"}
    )
    return with_next.filter("is_repeat OR is_current != (successor IS NULL)").select(
        "id", "is_repeat"
    )


def current_version_violations(history: DataFrame, key: str) -> DataFrame:
    """Return the keys that do not have exactly one current version."""
    counts = history.groupBy(key).agg(
        expr("count_if(is_current) AS current_versions"),
        expr("count(*) AS total_versions"),
    )
    return counts.filter("current_versions != 1")


def find_snapshot_mismatches(
    snapshot: DataFrame, history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return keys where the snapshot and current history differ, with the first failed check."""
    values_digest_sql = row_digest(columns)
    hash_digest_sql = cell_digest("row_hash")
    history_digests = (
        history.filter("is_current")
        .groupBy(key)
        .agg(
            expr("count(*) AS versions"),
            expr(f"max({values_digest_sql}) AS history_values"),
            expr(f"max({hash_digest_sql}) AS history_hash"),
        )
    )
    snapshot_digests = snapshot.selectExpr(
        key,
        f"{values_digest_sql} AS snapshot_values",
        f"{hash_digest_sql} AS snapshot_hash",
    )
    problem_sql = """CASE
        WHEN snapshot_values IS NULL THEN 'not_in_snapshot'
        WHEN versions IS NULL THEN 'no_current_version'
        WHEN versions > 1 THEN 'several_current_versions'
        WHEN snapshot_values != history_values THEN 'values_differ'
        WHEN snapshot_hash IS NULL OR snapshot_hash != history_hash THEN 'hash_differs' END"""
    return (
        snapshot_digests.join(history_digests, key, "full")
        .selectExpr(
            key,
            f"{problem_sql} AS problem",
            "coalesce(versions, 0) AS current_versions",
        )
        .filter("problem IS NOT NULL")
    )
