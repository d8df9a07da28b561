"""Detect benchmark contamination in training documents, using spaced seeds to allow substitutions.

A *seed* is a hash of the words selected by a fixed mask. Benchmark seeds are indexed in
size-bounded blocks on shared storage. Each task joins the seeds of its documents against every
block, so the corpus is read once and never shuffled. A seed hit gives a candidate alignment between
a document and a benchmark item, which is verified by comparing the surrounding words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from rowkeeper.llm.batches import (
    derive_struct_column,
    slice_by_size,
    expand_ranges,
    map_batches,
    text_or_empty,
    slice_texts_by_bytes,
    with_struct_fields,
)
from rowkeeper.llm.characters import (
    HASH_MULTIPLIER,
    folding_table,
    to_padded_code_points,
    hash_segments,
)
from rowkeeper.llm.storage import load_arrays, save_arrays
from rowkeeper.runtime import new_work_path

WINDOW_WORDS = 16
# For any placement of the allowed substitutions in a window, at least one mask avoids them all.
SEED_MASKS = ("11111", "111101", "1100111", "11101001")
WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
# Chinese and Japanese have no word delimiters, so each ideograph counts as one word.
IDEOGRAPHS = r"\p{Unified_Ideograph}"
INDEX_BLOCK_BYTES = 4 << 20
HITS_PER_BATCH = 1 << 14

FINDINGS_SCHEMA = pa.schema(
    {
        "contaminated": pa.bool_(),
        "n_items": pa.int64(),
        "leaked_words": pa.int64(),
        "leaks": pa.list_(
            pa.struct({"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


class WordBatch(NamedTuple):
    """Flattened word hashes and spans for a batch of texts. `bounds` holds the text boundaries."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def allowed_substitutions(num_words: int | np.ndarray) -> int | np.ndarray:
    """Return the substitution limit: 4 for 16 words, 3 for 13-15, 2 for 10-12, 1 for 7-9, else none."""
    return (num_words - 4) // 3


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = INDEX_BLOCK_BYTES
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, which has `item_id` and `text`.

    A document leaks an item if they share a 16-word window with at most four substitutions. Shorter
    items are compared in full, with fewer substitutions allowed. Positions beyond either end of a
    document count as substitutions, so passages are also detected at document boundaries. Words are
    case-insensitive runs of letters and digits, or single ideographs. Adds or replaces the columns
    `contaminated`, `n_items`, `leaked_words` and `leaks` (the item id and code point span of each
    leaked passage).

    Null and empty texts never match, nor do items under five words, which could occur in any text
    by chance. Items are deduplicated by text, keeping the smallest id. Duplicate documents are all
    reported, and an empty benchmark flags no documents.
    """
    return with_struct_fields(docs, _build_findings_column(benchmark, block_bytes))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, leaving the columns unchanged."""
    return docs.filter(
        ~_build_findings_column(benchmark, INDEX_BLOCK_BYTES)["contaminated"]
    )


def _build_findings_column(benchmark: DataFrame, block_bytes: int) -> Column:
    scan = partial(_find_leaks, _build_index(benchmark, block_bytes))
    # Use large slices, because each slice may have to load every index block.
    return derive_struct_column(
        benchmark, "text", scan, FINDINGS_SCHEMA, slice_bytes=64 << 20
    )


def _build_index(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Index the benchmark on the executors, and return the storage location of each block."""
    items_df = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    deduplicated_df = items_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    write = partial(
        _write_blocks, new_work_path(benchmark.sparkSession, "seeds"), block_bytes
    )
    partitioned_df = deduplicated_df.repartition(math.ceil(total_bytes / block_bytes))
    blocks_df = map_batches(partitioned_df, write, pa.schema({"address": pa.string()}))
    return [row.address for row in blocks_df.collect()]


def _write_blocks(
    folder: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        for chunk in slice_texts_by_bytes(batch["text"], block_bytes):
            words = _words(batch["text"][chunk])
            item_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
            remaining_words = item_end - np.arange(len(item_end))
            positions = [
                np.flatnonzero(remaining_words >= len(mask)) for mask in SEED_MASKS
            ]
            seeds = np.concatenate(
                [_seeds(words.hashes, m)[p] for m, p in zip(SEED_MASKS, positions)]
            )
            order = np.argsort(seeds)
            block = {
                "seeds": seeds[order],
                "places": np.concatenate(positions)[order].astype(np.int32),
                "hashes": words.hashes,
                "bounds": words.bounds,
                "item_ids": batch["item_id"][chunk].fill_null(0).to_numpy(),
                "has_id": batch["item_id"][chunk]
                .is_valid()
                .to_numpy(zero_copy_only=False),
            }
            yield [[save_arrays(folder, block)]]


def _words(texts: pa.Array) -> WordBatch:
    code_points, offsets = to_padded_code_points(texts)
    folded = folding_table(WORD_CHARACTERS).take(code_points)
    is_in_word = folded != 0
    can_join = is_in_word & (folding_table(IDEOGRAPHS).take(code_points) == 0)
    is_boundary = ~(can_join[:-1] & can_join[1:])
    starts, ends = (
        np.flatnonzero(is_boundary & mask) + 1
        for mask in (is_in_word[1:], is_in_word[:-1])
    )
    lengths = ends - starts
    hashes = hash_segments(folded, starts)
    bounds = np.searchsorted(starts, offsets)
    starts = starts - np.repeat(offsets[:-1] + 1, np.diff(bounds))
    return WordBatch(hashes, bounds, starts, starts + lengths)


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the spaced seed hash starting at each word position."""
    count = max(0, len(hashes) - len(mask) + 1)
    seeds = np.full(count, int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds += hashes[offset : offset + count]
            seeds *= HASH_MULTIPLIER
    return seeds


class SeedBlock:
    """One block of the benchmark index: word hashes, sorted seeds and their start positions."""

    def __init__(self, address: str):
        arrays = load_arrays(address)
        self._seeds = arrays["seeds"]
        self._places = arrays["places"]
        self._hashes = arrays["hashes"]
        self._bounds = arrays["bounds"]
        self.item_ids = pa.array(arrays["item_ids"], mask=~arrays["has_id"]).to_pylist()
        # Most corpus seeds match no item, so prefilter on their leading bits to skip the search.
        prefix_bits = len(self._seeds).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._may_occur = np.zeros(1 << prefix_bits, bool)
        self._may_occur[self._seeds >> self._shift] = True

    def leaked_words(self, words: WordBatch) -> np.ndarray:
        """Return sorted (item, word) index pairs for words that match within a verified window."""
        matches = [np.empty(0, np.int64)]
        for mask in SEED_MASKS:
            seeds = _seeds(words.hashes, mask)
            positions = np.flatnonzero(
                self._may_occur.take((seeds >> self._shift).view(np.int64))
            )
            starts = np.searchsorted(self._seeds, seeds[positions])
            counts = np.searchsorted(self._seeds, seeds[positions], "right") - starts
            for chunk in slice_by_size(counts, HITS_PER_BATCH):
                hit_idx, entry_idx = expand_ranges(starts[chunk], counts[chunk])
                matches.append(
                    self._verify(
                        words, positions[chunk][hit_idx], self._places[entry_idx]
                    )
                )
        return np.stack(
            np.divmod(np.unique(np.concatenate(matches)), len(words.hashes)), axis=1
        )

    def _verify(
        self, words: WordBatch, text_hits: np.ndarray, item_hits: np.ndarray
    ) -> np.ndarray:
        """Check all windows around each hit. Return matches as item_idx * num_words + word_idx."""
        text_idx = np.searchsorted(words.bounds, text_hits, "right")[:, None]
        item_idx = np.searchsorted(self._bounds, item_hits, "right")[:, None]
        offsets = np.arange(1 - WINDOW_WORDS, WINDOW_WORDS)
        text_pos = text_hits[:, None] + offsets
        item_pos = item_hits[:, None] + offsets
        is_equal = words.hashes.take(text_pos, mode="clip") == self._hashes.take(
            item_pos, mode="clip"
        )
        is_equal &= (text_pos >= words.bounds[text_idx - 1]) & (
            text_pos < words.bounds[text_idx]
        )
        width = np.minimum(
            self._bounds[item_idx] - self._bounds[item_idx - 1], WINDOW_WORDS
        )
        # A window may extend past the text. Windows that extend past the item can be skipped, as
        # they have no more matches than the nearest window inside it.
        is_window_start = (
            (item_pos >= self._bounds[item_idx - 1])
            & (item_pos + width <= self._bounds[item_idx])
            & (
                _sliding_window_sums(is_equal, width)
                >= width - allowed_substitutions(width)
            )
        )
        is_in_window = (
            _sliding_window_sums(is_window_start[:, ::-1], width)[:, ::-1] > 0
        )
        return np.unique(
            ((item_idx - 1) * len(words.hashes) + text_pos)[is_equal & is_in_window]
        )


_load_block = lru_cache(maxsize=1)(SeedBlock)


def _sliding_window_sums(flags: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Count the set flags in the window starting at each column, using one `width` per row."""
    prefix_sums = np.pad(np.cumsum(flags, axis=1), ((0, 0), (1, 0)))
    ends = np.minimum(np.arange(flags.shape[1]) + width, flags.shape[1])
    return np.take_along_axis(prefix_sums, ends, axis=1) - prefix_sums[:, :-1]


def _group_passages(
    matches: np.ndarray, words: WordBatch
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Group matched words into passages, yielding (text index, item index, word positions)."""
    item_indices, positions = matches.T
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    exceeds_max_gap = np.diff(positions) > allowed_substitutions(WINDOW_WORDS) + 1
    splits = (
        np.flatnonzero(
            (np.diff(item_indices) != 0)
            | (np.diff(text_indices) != 0)
            | exceeds_max_gap
        )
        + 1
    )
    for start, passage in zip([0, *splits], np.split(positions, splits)):
        if len(passage):
            yield text_indices[start], item_indices[start], passage


def _find_leaks(addresses: list[str], texts: pa.Array) -> list:
    leaks, matched_items, leaked_words = (
        [factory() for _ in range(len(texts))] for factory in (list, set, set)
    )
    for address in addresses:
        block = _load_block(address)
        for chunk in slice_texts_by_bytes(texts):
            words = _words(texts[chunk])
            for text_idx, item_idx, passage in _group_passages(
                block.leaked_words(words), words
            ):
                row_idx = chunk.start + text_idx
                span = int(words.starts[passage[0]]), int(words.ends[passage[-1]])
                leaks[row_idx].append((block.item_ids[item_idx], *span))
                matched_items[row_idx].add((address, item_idx))
                leaked_words[row_idx].update(passage.tolist())
    for row_leaks in leaks:
        row_leaks.sort(key=lambda leak: (*leak[1:], leak[0] is None, leak[0]))
    return [
        list(map(bool, leaks)),
        list(map(len, matched_items)),
        list(map(len, leaked_words)),
        leaks,
    ]
