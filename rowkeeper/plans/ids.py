"""Allocate ids in a warehouse and synchronize its sequences after a migration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rowkeeper.errors import VerificationFailed
from rowkeeper.functions.literals import literal_rows
from rowkeeper.operators.keyed import overwrite, union_all
from rowkeeper.operators.sequences import to_sequence_rows, max_ids, compute_safe_states
from rowkeeper.runtime import write_result
from rowkeeper.schema import Table
from rowkeeper.sources.warehouse import Transaction, Version, Warehouse
from rowkeeper.tables import ID_SEQUENCES


def _read_sequence(version: Version, table: Table) -> DataFrame:
    return version.read(ID_SEQUENCES).filter(col("table_name") == table.name)


def next_id(version: Version, table: Table) -> int:
    """Return the next positive id above the table's keys and the ids its sequence has allocated.

    Every write records its maximum key, so only attached files ever need to be scanned.
    """
    folders = version.folders(table)
    used_ids = [0, *(folder.key_ceiling or 0 for folder in folders)]
    id_dfs = []
    if folders_to_scan := [folder for folder in folders if folder.key_ceiling is None]:
        id_dfs.append(
            version.read(table, folders_to_scan).selectExpr(f"`{table.key}` AS id")
        )
    if version.has(ID_SEQUENCES):
        last_allocated_expr = "sequence_last - if(sequence_called, 0, 1) AS id"
        id_dfs.append(_read_sequence(version, table).selectExpr(last_allocated_expr))
    if id_dfs:
        used_ids += union_all(id_dfs).filter("id > 0").orderBy(desc("id")).first() or []
    return max(used_ids) + 1


def record_last_id(txn: Transaction, table: Table, last_id: int) -> None:
    """Mark ids up to `last_id` as allocated, even if their rows are deleted later."""
    txn.create(ID_SEQUENCES)
    state = {
        "table_name": table.name,
        "sequence_last": last_id,
        "sequence_called": True,
    }
    sequence_df = (
        literal_rows(txn.spark, [state], ID_SEQUENCES.ddl)
        .drop("sequence_name")
        .join(
            _read_sequence(txn, table).select("table_name", "sequence_name"),
            "table_name",
            "left",
        )
    )
    txn.patch(ID_SEQUENCES, overwrite(sequence_df, ["table_name"]))


def sync_sequences(
    destination: Warehouse,
    sequences_df: DataFrame,
    source_df: DataFrame,
    target_df: DataFrame,
    tables: Sequence[Table],
) -> DataFrame:
    """Set the destination's sequences past every id in the stacked `source_df` and `target_df`.

    Verifies the write by reading it back, then returns the new states and the max ids they used.
    """
    states_df = compute_safe_states(
        sequences_df, max_ids(source_df, tables), max_ids(target_df, tables)
    )
    states_df = write_result(states_df, "sequence-states")
    with destination.commit() as txn:
        txn.create(ID_SEQUENCES)
        txn.patch(ID_SEQUENCES, overwrite(to_sequence_rows(states_df), ["table_name"]))
    if (
        mismatch := to_sequence_rows(states_df)
        .subtract(destination.read(ID_SEQUENCES))
        .first()
    ):
        raise VerificationFailed(
            f"the sequence of {mismatch.table_name} was not stored as computed"
        )
    return states_df
