"""Merge a staged batch into a snapshot (one row per key) and a history (one row per version).

A merge has two phases. First, the *actions* for each staged key are computed from keys and stored
hashes only, so unchanged rows are never shuffled. The *patches* then fetch the changed rows.

A batch has `row_hash`, `load_run_id` and `load_at_epoch_ms`. Rows sharing a key must be identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from rowkeeper.functions.hashing import row_digest
from rowkeeper.operators.keyed import Patch, union_all
from rowkeeper.operators.ordering import MIN_SLICE_ROWS, row_numbers
from rowkeeper.operators.skew import find_hot_key_salts, lookup_join

CHANGES_SNAPSHOT = "snapshot_action != 'keep'"
CHANGES_HISTORY = "(version_added OR versions_closed > 0)"

# Merge metrics, defined as aggregates over the merge actions.
SNAPSHOT_METRICS = {
    "snapshot_inserts": "count_if(snapshot_action = 'insert')",
    "snapshot_updates": "count_if(snapshot_action = 'update')",
    "snapshot_rows": f"count_if({CHANGES_SNAPSHOT})",
}
HISTORY_METRICS = {
    "closed_rows": "coalesce(sum(versions_closed), 0)",
    "history_rows": "count_if(version_added)",
}

# Aggregates over the actions that let later steps skip unneeded deduplication and skew handling.
MERGE_CHECKS = {
    "has_copies": "count_if(copies > 1) > 0",
    "has_hot_keys": f"count_if(current_versions > {MIN_SLICE_ROWS}) > 0",
}


def merge_actions(
    batch: DataFrame,
    key: str,
    snapshot: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Determine the merge actions for each staged key from the current state of the tables.

    - `snapshot_action` is 'insert', 'keep', or 'update' if the stored hash differs or is null.
    - `versions_closed` counts the current history rows with a different hash.
    - `version_added` is true unless a current row has the staged hash.
    - `copies` counts the key's staged rows, and `current_versions` its current history rows.

    An omitted table is treated as empty. Two aggregations are used instead of joins, so a hot key
    with many current rows is partially aggregated before the shuffle.
    """
    inputs = {"batch": batch, "snapshot": snapshot}
    if history is not None:
        inputs["history"] = history.filter("is_current")
    hashes = union_all(
        df.selectExpr(key, "row_hash", f"'{name}' AS part")
        for name, df in inputs.items()
        if df is not None
    )
    per_hash = hashes.groupBy(key, "row_hash").agg(
        expr("count_if(part = 'batch') AS staged"),
        expr("count_if(part = 'snapshot') AS stored"),
        expr("count_if(part = 'history') AS current_rows"),
    )
    snapshot_action_sql = """CASE WHEN sum(stored) = 0 THEN 'insert'
        WHEN bool_or(staged > 0 AND stored > 0) THEN 'keep' ELSE 'update' END"""
    per_key = per_hash.groupBy(key).agg(
        expr("max(if(staged > 0, row_hash, NULL)) AS row_hash"),
        expr(f"{snapshot_action_sql} AS snapshot_action"),
        expr("sum(if(staged > 0, 0, current_rows)) AS versions_closed"),
        expr("bool_or(staged > 0 AND current_rows = 0) AS version_added"),
        expr("sum(staged) AS copies"),
        expr("sum(current_rows) AS current_versions"),
    )
    return per_key.filter("copies > 0")


def find_conflicting_duplicates(batch: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys in a batch whose rows differ, which a merge cannot resolve."""
    digests = batch.selectExpr(key, f"{row_digest(batch.columns)} AS digest")
    has_conflict = expr("min(digest) != max(digest) AS differ")
    return digests.groupBy(key).agg(has_conflict).filter("differ").select(key)


def _staged_rows(
    batch: DataFrame, keys_df: DataFrame, key: str, has_duplicates: bool
) -> DataFrame:
    """Return one staged row per key in `keys_df`. Deduplication reuses the join's partitioning."""
    rows = batch.join(keys_df, key)
    return rows.dropDuplicates([key]) if has_duplicates else rows


def snapshot_patch(
    batch: DataFrame, actions: DataFrame, key: str, has_duplicates: bool = True
) -> Patch:
    """Build a patch that upserts new and changed keys. Other rows keep their values and lineage."""
    changed_keys = actions.filter(CHANGES_SNAPSHOT).select(key)
    renames = {"load_run_id": "loaded_run_id", "load_at_epoch_ms": "loaded_at_epoch_ms"}
    rows = _staged_rows(batch, changed_keys, key, has_duplicates).withColumnsRenamed(
        renames
    )
    return Patch(drop=changed_keys, add=rows)


def close_versions(
    history: DataFrame, actions: DataFrame, key: str, has_hot_keys: bool = True
) -> DataFrame:
    """Return current versions whose hash differs from the staged hash, marked as not current."""
    current = history.filter("is_current")
    staged = actions.filter("versions_closed > 0").selectExpr(
        key, "row_hash AS staged_hash"
    )
    hot_key_salts = find_hot_key_salts(current, key) if has_hot_keys else {}
    return (
        lookup_join(current, staged, key, hot=hot_key_salts, fact_id="id")
        .filter("row_hash != staged_hash")
        .withColumn("is_current", lit(False))
        .select(*history.columns)
    )


def history_patch(
    closed: DataFrame,
    batch: DataFrame,
    actions: DataFrame,
    key: str,
    id_col: Column,
    has_duplicates: bool = True,
) -> Patch:
    """Build a patch that writes the `close_versions` rows and new versions with `version_ids`."""
    renames = {
        "load_run_id": "valid_from_run_id",
        "load_at_epoch_ms": "valid_from_epoch_ms",
    }
    keys_with_ids = actions.filter("version_added").select(key, id_col.alias("id"))
    new_versions = (
        _staged_rows(batch, keys_with_ids, key, has_duplicates)
        .withColumnsRenamed(renames)
        .withColumn("is_current", lit(True))
    )
    return Patch(
        closed.select("id"), closed.unionByName(new_versions), among="is_current"
    )


def version_ids(
    actions: DataFrame, key: str, first_id: int, count: int | None = None
) -> Column:
    """Generate consecutive ids for the `count` new versions, starting at `first_id` in key order."""
    return row_numbers(actions.filter("version_added"), [key], first_id, count)


def revert_conflicts(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return staged keys whose hash matches only closed versions, with the latest such version."""
    versions = history.groupBy(key, "row_hash").agg(
        expr("count(*) AS earlier_versions"),
        expr("bool_or(is_current) AS is_current"),
        expr("max(struct(valid_from_epoch_ms, id)) AS latest"),
    )
    staged_hashes = batch.select(key, "row_hash").distinct()
    return staged_hashes.join(
        versions.filter("NOT is_current"), [key, "row_hash"]
    ).selectExpr(
        key,
        "row_hash",
        "earlier_versions",
        "latest.id AS last_version_id",
        "latest.valid_from_epoch_ms AS last_valid_from_epoch_ms",
    )
