"""CDC feeds of inserts (I), updates (U), deletes (D) and truncates (T) in the stacked layout.

Changes are ordered by `seq` alone, and rows with the same `seq` are duplicates. I and U are both
applied as full-row upserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, get, when

from rowkeeper.functions.literals import literal_array
from rowkeeper.operators.keyed import Patch, last_per_key
from rowkeeper.operators.ordering import KeyOrder, count_at_or_below
from rowkeeper.operators.stacked import KEY, filter_by_tables, stack_rows, unstack
from rowkeeper.schema import Table, build_change_feed_table, union_non_key_fields

MAX_INLINED_TRUNCATES = 10_000

# Sentinel sequence number that sorts stored rows before every change.
_STORED_SEQ = -(2**63)


def filter_changes_for_tables(feed: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Select the feed's rows and columns for `tables`, setting `row_key` to null for truncates."""
    return (
        filter_by_tables(feed, tables)
        .filter("op = 'T' OR (op IN ('I', 'U', 'D') AND row_key IS NOT NULL)")
        .select(*build_change_feed_table("changes", tables).columns)
        .withColumn("row_key", expr("if(op = 'T', NULL, row_key)"))
    )


def get_latest_truncates(changes: DataFrame) -> DataFrame:
    """Return each truncated table's latest `truncate_seq`. One row per table is safe to broadcast."""
    truncates = changes.filter("op = 'T'").groupBy("table_name")
    return broadcast(truncates.agg(expr("max(seq) AS truncate_seq")))


def get_net_changes(changes: DataFrame) -> DataFrame:
    """Return each table's latest truncate, if any, and the latest subsequent change per key."""
    effective_changes = (
        changes.join(get_latest_truncates(changes), "table_name", "left")
        .filter("truncate_seq IS NULL OR seq >= truncate_seq")
        .select(*changes.columns)
    )
    return last_per_key(effective_changes, KEY, ["seq"])


def compact_changes(changes: DataFrame) -> DataFrame:
    """Return the net changes, with `superseded` counting the earlier changes each one replaces."""
    # All changes up to a table's latest truncate are grouped with that truncate under a null key.
    superseded_counts = (
        changes.select("seq", *KEY)
        .distinct()
        .join(get_latest_truncates(changes), "table_name", "left")
        .groupBy("table_name", expr("if(seq <= truncate_seq, NULL, row_key)"))
        .agg(expr("max(seq) AS seq"), expr("count(*) - 1 AS superseded"))
    )
    return get_net_changes(changes).join(
        superseded_counts.select("seq", "superseded"), "seq"
    )


def build_table_patch(
    net_changes: DataFrame, table: Table, *extra_columns: str
) -> Patch:
    """Build a patch from one table's net inserts, updates and deletes, excluding its truncate."""
    row_changes = filter_by_tables(net_changes, [table]).filter("op != 'T'")
    return Patch(
        drop=row_changes.selectExpr(f"row_key AS `{table.key}`"),
        add=unstack(row_changes.filter("op != 'D'"), table, *extra_columns),
    )


def apply_changes(stacked: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to stacked tables. `last_seq` is the `seq` of a row's latest upsert, if any."""
    # Outer joins are used because Spark would repeat an anti join for every stacked table.
    unchanged_rows = (
        stacked.join(
            changes.selectExpr(*KEY, "true AS is_changed").distinct(), KEY, "left"
        )
        .join(get_latest_truncates(changes), "table_name", "left")
        .filter("is_changed IS NULL AND truncate_seq IS NULL")
        .select(*stacked.columns)
    )
    upserts = get_net_changes(changes).filter("op IN ('I', 'U')")
    return upserts.select(*stacked.columns, col("seq").alias("last_seq")).unionByName(
        unchanged_rows, allowMissingColumns=True
    )


def with_truncate_bounds(
    df: DataFrame, changes: DataFrame, max_inlined: int = MAX_INLINED_TRUNCATES
) -> DataFrame:
    """Add `truncate_before` and `truncate_after`: the table's previous and next truncate `seq`.

    Truncates are rare, so they are normally looked up in a literal array to avoid a shuffle.
    If there are more than `max_inlined`, they are unioned with the rows and scanned in order.
    """
    sort_keys = ["table_name", "seq"]
    truncates = changes.filter("op = 'T'").select(*sort_keys).distinct()
    collected_truncates = sorted(truncates.take(max_inlined + 1))
    if len(collected_truncates) > max_inlined:
        truncate_markers = truncates.selectExpr(
            "*", "0L AS row_key", "seq AS _truncate"
        )
        combined = df.unionByName(truncate_markers, allowMissingColumns=True)
        with_bounds = KeyOrder.of(combined, ["table_name"], ["seq", "row_key"]).scan(
            combined,
            previous={"truncate_before": "_truncate"},
            following={"truncate_after": "_truncate"},
        )
        return with_bounds.filter("_truncate IS NULL").drop("_truncate")

    truncate_array = literal_array(
        [row.asDict() for row in collected_truncates],
        "struct<table_name string, seq bigint>",
    )
    next_index = count_at_or_below(truncate_array, len(collected_truncates), sort_keys)
    nearest_truncates = {
        "truncate_before": get(truncate_array, next_index - 1),
        "truncate_after": get(truncate_array, next_index),
    }
    return df.withColumns(
        {
            name: when(truncate["table_name"] == col("table_name"), truncate["seq"])
            for name, truncate in nearest_truncates.items()
        }
    )


def find_conflicts(stored_keys: DataFrame, changes: DataFrame) -> DataFrame:
    """Find inserts of existing keys and updates or deletes of missing keys, as of each change."""
    row_changes = changes.filter("op != 'T'").select("seq", *KEY, "op")
    with_previous = KeyOrder.of(row_changes, KEY, ["seq"]).scan(
        row_changes.distinct(), previous={"earlier": "struct(seq, op)"}
    )
    # Only a key's first change needs to match the stored table. Salt the join key of the others
    # so that they match nothing and a hot key does not skew the join.
    salted_changes = with_truncate_bounds(with_previous, changes).selectExpr(
        "*", "if(earlier IS NULL, 0, xxhash64(seq) | 1) AS spread"
    )
    stored_lookup = stored_keys.selectExpr(*KEY, "0L AS spread", "true AS is_stored")
    key_exists = """CASE
        WHEN earlier IS NULL THEN truncate_before IS NULL AND is_stored IS NOT NULL
        WHEN truncate_before > earlier.seq THEN false
        ELSE earlier.op != 'D' END"""
    conflict_type = """CASE op
        WHEN 'I' THEN 'insert_exists' WHEN 'U' THEN 'update_missing' ELSE 'delete_missing' END"""
    return (
        salted_changes.join(stored_lookup, [*KEY, "spread"], "left")
        .filter(f"(op = 'I') = {key_exists}")
        .selectExpr("seq", "table_name", "row_key", f"{conflict_type} AS problem")
    )


def build_versions_from_changes(
    stored_rows: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Build a table's SCD Type 2 history, with `from_seq`, `to_seq` and `is_current`.

    `changes` must be deduplicated. Versions from `stored_rows` have a null `from_seq`. No-op
    changes do not create a new version.
    """
    initial_rows = stack_rows(stored_rows, table, union_non_key_fields([table]))
    initial_rows = initial_rows.selectExpr("*", f"{_STORED_SEQ}L AS seq", "'I' AS op")
    events = initial_rows.union(
        filter_by_tables(changes, [table])
        .filter("op != 'T'")
        .select(*initial_rows.columns)
    )
    values_expr = f"struct({', '.join(f'`{name}`' for name in table.data_columns)})"
    state_expr = f"struct(op = 'D', truncate_before, {values_expr})"
    key_order = KeyOrder.of(events, ["row_key"], ["seq"])
    with_previous = key_order.scan(
        with_truncate_bounds(events, changes), previous={"earlier": state_expr}
    )
    versions = key_order.scan(
        with_previous.filter(f"NOT earlier <=> {state_expr}"),
        following={"next_seq": "seq"},
    )
    return unstack(
        versions.filter("op != 'D'"),
        table,
        f"nullif(seq, {_STORED_SEQ}L) AS from_seq",
        "least(next_seq, truncate_after) AS to_seq",
        "next_seq IS NULL AND truncate_after IS NULL AS is_current",
    )
