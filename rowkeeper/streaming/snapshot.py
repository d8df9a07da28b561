"""Maintain a snapshot from a stream of staged rows, ordered by load time rather than arrival time.

The snapshot holds each post's latest staged row whose hash differs from the previous version's.
Late-arriving data can change which row that is, so the job retains the staged rows and the original
snapshot. Rows staged at or before the load time of a post's original row are discarded.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.operators.keyed import Patch, last_per_key
from rowkeeper.operators.ordering import KeyOrder
from rowkeeper.runtime import ScratchSpace
from rowkeeper.sources.warehouse import Transaction, Warehouse
from rowkeeper.streaming.sink import build_warehouse_writer
from rowkeeper.tables import SNAPSHOT

ORIGINAL_SNAPSHOT = replace(SNAPSHOT, name="snapshot_before_stream")
CANDIDATES = replace(
    SNAPSHOT, name="snapshot_candidates", key=None, bucket_by=SNAPSHOT.key
)

_KEY = SNAPSHOT.key
_LOAD_ORDER = ["loaded_at_epoch_ms", "loaded_run_id"]
_VERSION_COLUMNS = [_KEY, *_LOAD_ORDER]


def _join_originals(batch: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each post key in the batch with the lineage and hash of its original row, if any."""
    posts = batch.select(_KEY).distinct()
    matched = originals.select(*_VERSION_COLUMNS, "row_hash").join(
        posts, _KEY, "left_semi"
    )
    return posts.join(matched, _KEY, "left")


def _filter_newer_than_original(staged: DataFrame, posts: DataFrame) -> DataFrame:
    joined = staged.join(
        posts.selectExpr(_KEY, "loaded_at_epoch_ms AS original_ms"), _KEY
    )
    return joined.filter("original_ms IS NULL OR loaded_at_epoch_ms > original_ms")


def _get_last_changed_versions(candidates: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the lineage and `is_original` flag of the last row that changed each post's hash."""
    newer_versions = candidates.join(posts, _KEY, "left_semi").selectExpr(
        *_VERSION_COLUMNS, "row_hash", "false AS is_original"
    )
    originals = posts.filter("loaded_run_id IS NOT NULL").selectExpr(
        "*", "true AS is_original"
    )
    versions = originals.unionByName(newer_versions)
    order = KeyOrder.of(versions, [_KEY], _LOAD_ORDER)
    with_prev_hash = order.scan(versions, previous={"earlier": "row_hash"})
    hash_changes = with_prev_hash.filter("earlier IS NULL OR earlier != row_hash")
    return last_per_key(
        hash_changes.select(*_VERSION_COLUMNS, "is_original"), [_KEY], _LOAD_ORDER
    )


def _process_batch(
    draft: Transaction, scratch: ScratchSpace, staged: DataFrame
) -> None:
    renames = {"load_run_id": "loaded_run_id", "load_at_epoch_ms": "loaded_at_epoch_ms"}
    dedup_keys = [_KEY, "loaded_run_id"]
    batch = scratch.save(
        staged.withColumnsRenamed(renames).dropDuplicates(dedup_keys)
    ).rows
    originals = draft.read_around(ORIGINAL_SNAPSHOT, batch)
    posts = scratch.save(_join_originals(batch, originals)).rows
    new_rows = batch.join(draft.read_around(CANDIDATES, posts), dedup_keys, "left_anti")
    draft.patch(CANDIDATES, Patch(add=_filter_newer_than_original(new_rows, posts)))
    # Change detection needs only keys and hashes. Fetch full rows only for the changed posts.
    candidates, snapshot = (
        draft.read_around(table, posts) for table in (CANDIDATES, SNAPSHOT)
    )
    target_versions = _get_last_changed_versions(candidates, posts)
    changed = scratch.save(
        target_versions.join(snapshot, _VERSION_COLUMNS, "left_anti")
    ).rows
    all_versions = originals.selectExpr("*", "true AS is_original").unionByName(
        candidates.selectExpr("*", "false AS is_original")
    )
    upserts = all_versions.join(changed, changed.columns, "left_semi")
    draft.patch(SNAPSHOT, Patch(changed.select(_KEY), upserts))


def maintain_snapshot(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge a stream of staged rows into the snapshot. Older batches never overwrite newer data."""
    with warehouse.commit() as txn:
        if not txn.has(ORIGINAL_SNAPSHOT):
            txn.freeze(SNAPSHOT, ORIGINAL_SNAPSHOT)
            txn.create(CANDIDATES)
    return build_warehouse_writer(staged, warehouse, _process_batch)
