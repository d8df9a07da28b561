"""Pack tokenized documents into a small number of bounded-length sequences.

`split_into_pieces` tokenizes and splits documents, `pack` assigns each piece a sequence and offset,
and `assemble_sequences` concatenates the token ids of each sequence. Only the length histogram is
collected to the driver for planning; the n-th piece of a given length is then assigned to the
plan's n-th slot for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rowkeeper.llm.batches import (
    to_binary_array,
    expand_ranges,
    map_batches,
    text_or_empty,
    slice_texts_by_bytes,
)
from rowkeeper.llm.joins import get_shuffle_partitions, materialize
from rowkeeper.llm.packing_plan import PackingPattern, plan_sequences
from rowkeeper.llm.tokens import TOKEN_ID_DTYPE, shared_encoder

TEXT_BYTES_PER_BATCH = 4 << 20
PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs_df: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece`, `start` (token offset in the document),
    `length`, and `ids` as uint32 bytes.

    `end_id` is appended to every document, so null or empty text yields one token. Only documents
    longer than `capacity` are split, and every piece after the first is full. Duplicate rows and
    rows with a null `doc_id` are treated as ordinary documents. Other columns are ignored.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return map_batches(
        texts_df,
        partial(_tokenize_and_split, tokenizer, end_id, capacity),
        PIECES_SCHEMA,
    )


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. The order of equal-length
    pieces depends only on `doc_id` and `piece`. Duplicate rows each get their own slot. Existing
    `sequence_id` and `offset` columns are replaced, and all others are preserved. Empty input
    returns no rows. Raises ValueError if a length is null or outside [1, `capacity`].
    """
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"), "pieces").rows
    # Full-length pieces can make up most of the rows, so salt the ranking window to avoid skew.
    salt = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(pieces_df)))
    salted_df = pieces_df.select(struct("*").alias("row"), "length", salt.alias("salt"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    counts_df = (
        salted_df.groupBy("length", "salt").count().withColumn("before", rank_offset)
    )
    counts_df = materialize(counts_df, "piece-counts").rows
    # The plan has only a few thousand runs regardless of input size, so it is safe to broadcast.
    placements = _places(plan_sequences(_build_length_histogram(counts_df, capacity)))
    rank_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted_df.join(counts_df, ["length", "salt"])
        .withColumn("rank", col("before") + row_number().over(rank_window) - 1)
        .join(broadcast(pieces_df.sparkSession.createDataFrame(placements)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    return (
        packed_df.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _tokenize_and_split(
    tokenizer: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], TEXT_BYTES_PER_BATCH):
            token_ids, token_counts = shared_encoder(tokenizer).encode(
                batch["text"][row_slice], end_id
            )
            num_full_pieces, remainder = np.divmod(token_counts - 1, capacity)
            doc_index, piece_index = expand_ranges(
                np.zeros_like(token_counts), num_full_pieces + 1
            )
            end = remainder[doc_index] + 1 + piece_index * capacity
            start = np.maximum(end - capacity, 0)
            byte_offsets = (
                np.concatenate([[0], np.cumsum(end - start)]) * TOKEN_ID_DTYPE.itemsize
            )
            doc_ids = batch["doc_id"][row_slice].take(doc_index)
            yield [
                doc_ids,
                piece_index,
                start,
                end - start,
                to_binary_array(token_ids, byte_offsets),
            ]


def _build_length_histogram(counts_df: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        counts_df.groupBy(length_or_zero).agg(F.sum("count")).collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _places(plan: list[PackingPattern]) -> pa.Table:
    """Build a table of each pattern run's piece rank range and starting sequence and offset."""
    rows = []
    placed_counts = Counter()
    sequence_id = 0
    for runs, repeats in plan:
        offset = 0
        for length, num_pieces in runs:
            first_rank = placed_counts[length]
            placed_counts[length] += num_pieces * repeats
            rows.append(
                (
                    length,
                    first_rank,
                    placed_counts[length],
                    num_pieces,
                    sequence_id,
                    offset,
                )
            )
            offset += num_pieces * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T),
        names=PLACEMENT_COLUMNS,
    )
