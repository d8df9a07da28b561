"""SCD Type 2 history of the user fields used for enrichment, maintained from a change feed.

A late-arriving change can split or merge versions anywhere in a user's history. The job therefore
retains all user changes, and each batch recomputes the affected users' versions from them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowkeeper.operators.changes import (
    filter_changes_for_tables,
    build_versions_from_changes,
)
from rowkeeper.operators.keyed import Patch, union_all
from rowkeeper.operators.skew import lookup_join
from rowkeeper.plans.hot_keys import get_cached_hot_keys
from rowkeeper.runtime import ScratchSpace, run_concurrently
from rowkeeper.schema import Field, Table, build_export_table
from rowkeeper.sources.warehouse import Transaction, Warehouse
from rowkeeper.streaming.sink import build_warehouse_writer
from rowkeeper.tables import USERS

TRACKED_USERS = USERS.narrowed("id", "name", "email")
ORIGINAL_USERS = replace(TRACKED_USERS, name="users_before_stream")

USER_CHANGES = Table(
    "user_changes",
    (
        Field("seq", "bigint"),
        Field("op"),
        *build_export_table("", [TRACKED_USERS]).fields,
    ),
    bucket_by="row_key",
)
USER_HISTORY = Table(
    "user_history",
    (
        Field("user_id", "bigint"),
        Field("name"),
        Field("email"),
        Field("from_seq", "bigint"),
        Field("to_seq", "bigint"),
        Field("is_current", "boolean"),
    ),
    bucket_by="user_id",
)


def _build_user_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    return build_versions_from_changes(users, changes, TRACKED_USERS).withColumnRenamed(
        "id", "user_id"
    )


def _process_batch(draft: Transaction, scratch: ScratchSpace, feed: DataFrame) -> None:
    batch = scratch.save(
        filter_changes_for_tables(feed, [USERS])
        .select(*USER_CHANGES.columns)
        .distinct(),
        {"changes": "count(*)", "truncates": "count_if(op = 'T')"},
    )
    if not batch.metrics["changes"]:
        return
    # Include the null key: truncates are stored under it and affect every user.
    lookup_keys = batch.rows.selectExpr("explode(array(row_key, NULL)) AS row_key")
    stored = draft.read_around(USER_CHANGES, lookup_keys)
    hot_keys = get_cached_hot_keys(draft, USER_CHANGES, "row_key")
    new_changes = batch.rows.join(stored, "seq", "left_anti")

    def write_history() -> None:
        if batch.metrics["truncates"]:
            draft.replace(
                USER_HISTORY,
                _build_user_versions(
                    draft.read(ORIGINAL_USERS), stored.union(new_changes)
                ),
            )
            return
        keys = scratch.save(batch.rows.select("row_key").distinct()).rows
        prior_changes = lookup_join(
            stored, keys, "row_key", "semi", hot=hot_keys, fact_id="seq"
        )
        changes = scratch.save(
            union_all([new_changes, prior_changes, stored.filter("op = 'T'")])
        ).rows
        ids = keys.toDF("id")
        users = draft.read_around(ORIGINAL_USERS, ids).join(ids, "id", "left_semi")
        draft.patch(
            USER_HISTORY,
            Patch(
                keys.toDF("user_id"), _build_user_versions(users, changes), hot=hot_keys
            ),
        )

    run_concurrently(
        draft.spark,
        write_history,
        lambda: draft.patch(USER_CHANGES, Patch(add=new_changes)),
    )


def maintain_user_history(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `USER_HISTORY` from a change feed, seeding it from `USERS` on the first run."""
    with warehouse.commit() as txn:
        if not txn.has(USER_HISTORY):
            txn.freeze(USERS, ORIGINAL_USERS)
            txn.create(USER_CHANGES)
            initial_version_exprs = (
                "NULL AS from_seq",
                "NULL AS to_seq",
                "true AS is_current",
            )
            users = txn.read(TRACKED_USERS).withColumnRenamed("id", "user_id")
            txn.replace(USER_HISTORY, users.selectExpr("*", *initial_version_exprs))
    return build_warehouse_writer(feed, warehouse, _process_batch)
