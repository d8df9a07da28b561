"""Helpers for running NumPy code over a DataFrame in size-limited batches of text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from rowkeeper.runtime import add_package_to_worker_path

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64


def text_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds `limit` by at most one item."""
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *split_indices.tolist(), len(sizes)])
        if len(sizes)
    ]


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return slices of roughly `limit` bytes each, without splitting individual texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays holding each element's range index and position."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(sizes) - sizes))[range_ids],
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array as a zero-copy view of `data`, split at the given byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition. It must yield each output batch as a list of columns."""
    add_package_to_worker_path(df.sparkSession)

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def derive_struct_column(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], Iterable],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `text_column` and return its output columns as a struct.

    No shuffle is needed. Only the text is sent from the JVM to Python, with nulls as empty strings.
    """
    add_package_to_worker_path(df.sparkSession)

    def process_batch(texts):
        slices = slice_texts_by_bytes(texts, slice_bytes)
        chunks = [
            _to_record_batch(func(texts[row_slice]), schema).to_struct_array()
            for row_slice in slices
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer cannot inline it in a filter and run it twice.
    struct_udf = arrow_udf(
        process_batch, from_arrow_schema(schema)
    ).asNondeterministic()
    return struct_udf(text_or_empty(text_column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"work_{uuid.uuid4().int}"


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
