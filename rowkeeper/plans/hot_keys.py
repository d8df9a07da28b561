"""Cache a table's hot keys to avoid scanning for them on every load and micro-batch."""

from __future__ import annotations

from rowkeeper.operators.skew import find_hot_key_salts
from rowkeeper.schema import Table
from rowkeeper.sources.warehouse import Transaction

RESCAN_GROWTH = 0.1


def get_cached_hot_keys(txn: Transaction, table: Table, column: str) -> dict[int, int]:
    """Return cached `find_hot_key_salts` output, refreshed if the table size changed by over 10%.

    A stale entry only distributes the work less evenly; it never affects results.
    """
    cache_key = f"hot_keys/{table.name}/{column}"
    size = txn.size(table)
    cached = txn.notes.get(cache_key, {"size": 0, "salts": []})
    if abs(size - cached["size"]) > RESCAN_GROWTH * cached["size"]:
        salts = find_hot_key_salts(txn.read(table), column)
        cached = txn.notes[cache_key] = {
            "size": size,
            "salts": list(map(list, salts.items())),
        }
    return dict(cached["salts"])
