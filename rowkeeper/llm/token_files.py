"""Read and write token ids as compressed binary files, ordered by document id.

A folder contains `.tokens` files and a `manifest` Parquet table. The manifest lists the committed
files and is published only after all of them are written. Each file is a sequence of blocks that
contain whole documents and can be decoded independently. All numbers are little-endian:

    header   "RKT1", then as uint32: document count, distinct id count, tables size in bytes,
             payload size in bytes, CRC-32 of the token ids, and CRC-32 of the preceding header
             fields, the tables and the payload
    tables   zlib-compressed: an int64 id, a uint32 token count and a null-id flag byte per document;
             then the delta-encoded distinct ids and the code word count per lane, both as uint32
    payload  code words from `range_coder`, whose symbols are indices into the sorted distinct ids
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from rowkeeper.errors import VerificationFailed
from rowkeeper.llm import range_coder
from rowkeeper.llm.batches import (
    to_binary_array,
    map_batches,
    text_or_empty,
    slice_texts_by_bytes,
)
from rowkeeper.llm.storage import AtomicTaskFile, open_file
from rowkeeper.llm.tokens import TOKEN_ID_DTYPE, shared_encoder
from rowkeeper.sources.filesystem import FileSystem

MAGIC = b"RKT1"
HEADER = struct.Struct("<4s5I")
CHECKSUM = struct.Struct("<I")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("count", "<u4"), ("lacks_id", "?")])
BLOCK_TEXT_BYTES = 4 << 20

MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class TokenBlock(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each `text`, append `end_id`, and write one file per `doc_id` range partition.

    `tokenizer` is the path to a tokenizer file on the executors. Each block covers about
    `block_bytes` of text, but documents are never split across blocks. Null or empty text encodes
    to just `end_id`. Null ids sort first, ties are broken by a hash of the text, and duplicate rows
    are preserved. Other columns are ignored. Empty input produces an empty manifest. The write
    fails if the folder already has a manifest.
    """
    folder = FileSystem(docs.sparkSession, folder).qualified(folder)
    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(_write_file, folder, tokenizer, end_id, block_bytes)
    map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` holds packed uint32 values. The read fails if a file is corrupt or truncated.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    # An unpartitioned window is safe here because the manifest has only one row per file.
    files = manifest.selectExpr(
        "file", "n_tokens", "sum(n_tokens) OVER (ORDER BY shard) AS end"
    )
    partitioned_files = files.repartition(max(1, manifest.count()))
    return map_batches(
        partitioned_files, partial(_read_files, folder), DOCUMENTS_SCHEMA
    )


def pack_block(block: TokenBlock) -> bytes:
    """Serialize a block, which must contain at least one token id."""
    documents = np.empty(len(block.counts), DOCUMENT_DTYPE)
    documents["doc_id"] = block.doc_ids.fill_null(0).to_numpy()
    documents["count"] = block.counts
    documents["lacks_id"] = block.doc_ids.is_null().to_numpy(zero_copy_only=False)
    dict_encoded = pa.array(block.ids).dictionary_encode()
    alphabet, ranks = np.unique(dict_encoded.dictionary.to_numpy(), return_inverse=True)
    symbols = ranks.astype(np.int32)[dict_encoded.indices.to_numpy()]
    code_words, words_per_lane = range_coder.encode(symbols, len(alphabet))
    coder_metadata = np.concatenate(
        [np.diff(alphabet, prepend=0), words_per_lane]
    ).astype("<u4")
    tables = zlib.compress(documents.tobytes() + coder_metadata.tobytes())
    payload = code_words.tobytes()
    sizes = len(documents), len(alphabet), len(tables), len(payload)
    header = HEADER.pack(MAGIC, *sizes, zlib.crc32(block.ids))
    return (
        header + CHECKSUM.pack(zlib.crc32(header + tables + payload)) + tables + payload
    )


def unpack_blocks(file: BinaryIO) -> Iterator[TokenBlock]:
    """Yield decoded, checksum-verified blocks starting at the current file position."""
    while header := file.read(HEADER.size + CHECKSUM.size):
        if len(header) < HEADER.size + CHECKSUM.size or not header.startswith(MAGIC):
            raise VerificationFailed("a token block has no valid header")
        _, n_documents, n_distinct, table_bytes, payload_bytes, ids_crc = (
            HEADER.unpack_from(header)
        )
        body = file.read(table_bytes + payload_bytes)
        if (
            CHECKSUM.pack(zlib.crc32(header[: HEADER.size] + body))
            != header[HEADER.size :]
        ):
            raise VerificationFailed("a token block does not match its checksum")
        tables = zlib.decompress(body[:table_bytes])
        documents = np.frombuffer(tables, DOCUMENT_DTYPE, n_documents)
        deltas, words_per_lane = np.split(
            np.frombuffer(tables[documents.nbytes :], "<u4"), [n_distinct]
        )
        counts = documents["count"].astype(np.int64)
        code_words = np.frombuffer(body, "<u4", offset=table_bytes)
        symbols = range_coder.decode(
            code_words, words_per_lane, n_distinct, counts.sum()
        )
        ids = np.cumsum(deltas, dtype=TOKEN_ID_DTYPE)[symbols]
        if zlib.crc32(ids) != ids_crc:
            raise VerificationFailed("decoded ids do not match their checksum")
        doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
        )
        yield TokenBlock(doc_ids, ids, counts)


def _write_file(
    folder: str,
    tokenizer: str,
    end_id: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder, n_tokens = shared_encoder(tokenizer), 0
    with AtomicTaskFile(folder, ".tokens") as file:
        for batch in chain([first_batch], batches):
            for chunk in slice_texts_by_bytes(batch["text"], block_bytes):
                block = TokenBlock(
                    batch["doc_id"][chunk],
                    *encoder.encode(batch["text"][chunk], end_id),
                )
                file.write(pack_block(block))
                n_tokens += len(block.ids)
    yield [[TaskContext.get().partitionId()], [file.name], [n_tokens], [file.size]]


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["end"] - entry["n_tokens"]
        with open_file(f"{folder}/{entry['file']}") as file:
            for block in unpack_blocks(file):
                doc_offsets = np.concatenate([[0], np.cumsum(block.counts)])
                ids = to_binary_array(block.ids, doc_offsets * TOKEN_ID_DTYPE.itemsize)
                yield [block.doc_ids, start + doc_offsets[:-1], block.counts, ids]
                start += len(block.ids)
        if start != entry["end"]:
            raise VerificationFailed(
                f"{entry['file']} does not hold {entry['n_tokens']} ids"
            )
