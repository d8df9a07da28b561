"""Helpers for processing text as NumPy arrays of lowercase code points."""

from __future__ import annotations

import sys
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rowkeeper.llm.batches import SLICE_BYTES, slice_by_size

SURROGATES = slice(0xD800, 0xE000)
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def folding_table(kept: str) -> np.ndarray:
    """Build a lookup table that lowercases the character class `kept` and maps the rest to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[SURROGATES] = 0
    characters = code_points.tobytes().decode("utf-32-le")
    lowercase = np.frombuffer(
        pc.utf8_lower(characters).as_py().encode("utf-32-le"), "<u4"
    )
    table = np.zeros_like(code_points)
    for match in regex.finditer(f"{kept}+", characters):
        table[match.start() : match.end()] = lowercase[match.start() : match.end()]
    return table


def to_padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return concatenated code points and offsets."""
    strings = texts.to_pylist()
    joined = f" {'  '.join(strings)} "
    offsets = np.cumsum([0, *(len(string) + 2 for string in strings)])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each segment of `values`, delimited by `starts`.

    The base is `HASH_MULTIPLIER`, and trailing zeros do not affect the hash. Multiplying by the
    inverse power makes the hash independent of the segment's offset.
    """
    hashes = np.empty(len(starts), np.uint64)
    bounds = np.append(starts, len(values))
    for batch in slice_by_size(np.diff(bounds), SLICE_BYTES):
        chunk = values[bounds[batch.start] : bounds[batch.stop]]
        offsets = starts[batch] - starts[batch.start]
        powers, inverses = _multiplier_powers(max(len(chunk), SLICE_BYTES).bit_length())
        hashes[batch] = (
            np.add.reduceat(chunk * powers[: len(chunk)], offsets) * inverses[offsets]
        )
    return (hashes ^ hashes >> np.uint64(29)) * HASH_MULTIPLIER


@lru_cache(maxsize=1)
def _multiplier_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    factors = HASH_MULTIPLIER, np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, factor)) for factor in factors)
