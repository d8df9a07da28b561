"""A word-to-bytes cache with vectorized lookups.

It uses a third of the memory of a dict and allocates no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowkeeper.llm.batches import to_binary_array, get_bytes_and_offsets
from rowkeeper.llm.characters import hash_segments

CAPACITY = 1_000_000
# Average bytes reserved per entry in each of the word and value buffers.
BYTES_PER_ENTRY = 18
MAX_WORD_BYTES = 64


class WordCache:
    """Cache indexed by sorted hashes. Words are compared too, so a collision is only a miss."""

    def __init__(self, capacity: int = CAPACITY):
        self._words = _ByteStringBuffer(capacity)
        self._values = _ByteStringBuffer(capacity)
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return a value for each of the distinct `words`, calling `compute` on cache misses."""
        hashes = _hashes(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        entries = np.zeros(len(words), np.int32)
        is_hit = np.zeros(len(words), bool)
        if len(self._entries):
            entries = self._entries.take(
                np.searchsorted(self._hashes, hashes), mode="clip"
            )
            is_hit = pc.equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        values = [self._values.take(entries[is_hit])]
        if len(misses := words.filter(~is_hit)):
            values.append(compute(misses))
            self._add(hashes[~is_hit], misses, values[-1])
        inverse_order = np.empty_like(order)
        inverse_order[np.concatenate([order[is_hit], order[~is_hit]])] = np.arange(
            len(order)
        )
        return pa.concat_arrays(values).take(inverse_order)

    def _add(self, hashes: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        is_cacheable = pc.binary_length(words).to_numpy() <= MAX_WORD_BYTES
        hashes = hashes[is_cacheable]
        count = len(self._entries)
        writes = zip((self._words, self._values), (words, values))
        if all(
            buffer.write_from(count, items.filter(is_cacheable))
            for buffer, items in writes
        ):
            positions = np.searchsorted(self._hashes, hashes)
            self._hashes = np.insert(self._hashes, positions, hashes)
            self._entries = np.insert(
                self._entries, positions, count + np.arange(len(hashes))
            )
        else:
            # Frequent words tend to be cached first, so evict the newest entries.
            keep_mask = self._entries < count * 3 // 4
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )


class _ByteStringBuffer:
    """Fixed-size buffer of contiguous byte strings, addressed by index."""

    def __init__(self, capacity: int):
        self._data = np.empty(capacity * BYTES_PER_ENTRY, np.uint8)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._count = 0

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._offsets[: self._count + 1]).take(
            indices
        )

    def write_from(self, number: int, items: pa.Array) -> bool:
        """Replace entries from index `number` onward with `items`. Return whether they fit."""
        (data, offsets), start = get_bytes_and_offsets(items), self._offsets[number]
        if number + len(offsets) > len(self._offsets) or start + len(data) > len(
            self._data
        ):
            return False
        self._data[start : start + len(data)] = data
        self._offsets[number : number + len(offsets)] = start + offsets
        self._count = number + len(items)
        return True


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    return hash_segments(data, offsets[:-1])
