"""Read and write web archives (WARC 1.1) with an index for random access.

A folder contains `.warc.gz` files with one gzip member per record, and an `index` Parquet table
with each record's file, offset, length, URL and digest. The index is published only after all files
are written. Readers filter it like any other table and fetch only the matching byte ranges.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, sha2, struct

from rowkeeper.errors import VerificationFailed
from rowkeeper.llm.batches import slice_by_size, map_batches, text_or_empty
from rowkeeper.llm.joins import (
    COUNTED,
    skew_safe_left_join,
    get_shuffle_partitions,
    materialize,
)
from rowkeeper.llm.storage import AtomicTaskFile, open_file
from rowkeeper.runtime import ScratchSpace
from rowkeeper.sources.filesystem import FileSystem

MIN_REVISIT_BYTES = 100
GZIP_WBITS = 31
COMPRESSION_LEVEL = 3
# Reading through a gap up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20
# Records in the same file split are read by the same task.
FILE_SPLIT_BYTES = 4 * MAX_READ_BYTES
# Characters that may appear unescaped in a URI, per RFC 3986.
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.binary()}
)
RECORDS_PER_FILE = 100_000


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    digest: str
    payload: bytes
    refers_to: int | None


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row, along with the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response,
    and the rest as revisits that reference it and have no payload. Rows that tie for the smallest
    id or have a null id are also responses. A missing URL is written as "about:blank". Other
    columns are ignored. Empty input produces an empty index. The write fails if the folder already
    has an index.
    """
    folder = FileSystem(pages.sparkSession, folder).qualified(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        duplicate_digests = (
            hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
            .filter("first_id < last_id")
        )
        duplicate_digests = scratch.save(duplicate_digests.drop("last_id"), COUNTED)
        records = (
            skew_safe_left_join(
                hashed_pages, duplicate_digests, "digest", spread_by="page_id"
            )
            .withColumn("refers_to", expr("if(page_id > first_id, first_id, NULL)"))
            .select(*Page._fields)
        )
        index = map_batches(records, partial(_write_files, folder, date), INDEX_SCHEMA)
        index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read and parse the WARC record for each row in `index_rows`.

    Revisits have `refers_to` set and a null `payload`; use `read_pages` to resolve them. URLs are
    returned percent-encoded. The read fails if a record is corrupt.
    """
    folder = FileSystem(index_rows.sparkSession, folder).qualified(folder)
    ranges = (
        index_rows.select("file", "offset", "length")
        .repartition(
            get_shuffle_partitions(index_rows),
            "file",
            expr(f"offset DIV {FILE_SPLIT_BYTES}"),
        )
        .sortWithinPartitions("file", "offset")
    )
    return map_batches(ranges, partial(_read_ranges, folder), RECORDS_SCHEMA)


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return the original `page_id`, `url` and `html` for each row in `index_rows`.

    Revisits resolve to the payload of their response, even if it is not in `index_rows`. Only byte
    ranges are shuffled, not payloads, and revisits of the same response are distributed across
    tasks to avoid skew. Null HTML is returned as an empty string, duplicate rows are preserved, and
    other columns are ignored.
    """
    spark = index_rows.sparkSession
    folder = FileSystem(spark, folder).qualified(folder)
    extent = struct("file", "offset", "length")
    requested_pages = index_rows.select(
        "page_id",
        "url",
        extent.alias("own"),
        expr("if(record_type = 'revisit', digest, NULL) AS digest"),
    )
    responses = (
        read_index(spark, folder)
        .filter("record_type = 'response'")
        .groupBy("digest")
        .agg(F.min(extent).alias("response"))
        .join(requested_pages.select("digest").distinct(), "digest", "left_semi")
    )
    partition_key = expr(f"if(digest IS NULL, offset DIV {FILE_SPLIT_BYTES}, page_id)")
    ranges = (
        skew_safe_left_join(
            requested_pages,
            materialize(responses, "responses"),
            "digest",
            spread_by="own",
        )
        .withColumn("extent", coalesce("response", "own"))
        .select("extent.*", "page_id", "url", "digest")
        .repartition(get_shuffle_partitions(index_rows), "file", partition_key)
        .drop("digest")
        .sortWithinPartitions("file", "offset")
    )
    pages = map_batches(ranges, partial(_read_pages, folder), PAGES_SCHEMA)
    return pages.withColumn("html", col("html").cast("string"))


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that each group can be fetched in a single read."""
    group = []
    for offset, length in ranges:
        end = offset + length
        if group and (
            offset - sum(group[-1]) > max_gap or end - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id so that revisits can reference responses in other files."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _format_record(page: Page, record_type: str, date: str) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page.payload)
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(page.page_id, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or "about:blank", URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
    }
    if record_type == "revisit":
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(page.refers_to, page.digest),
            "Refers-To-Page-ID": page.refers_to,
        }
    else:
        block += page.payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)


def _parse_record(member: bytes) -> tuple:
    try:
        header, _, block = zlib.decompress(member, GZIP_WBITS).partition(b"\r\n\r\n")
    except zlib.error as error:
        raise VerificationFailed(f"a record is damaged: {error}") from error
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    if block[int(fields["Content-Length"]) :] != b"\r\n\r\n":
        raise VerificationFailed(
            f"{fields['WARC-Record-ID']} is not as long as it says"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    record_type = fields["WARC-Type"]
    payload = (
        block[block.index(b"\r\n\r\n") + 4 : -4] if record_type == "response" else None
    )
    return page_id, fields["WARC-Target-URI"], digest, record_type, refers_to, payload


def _write_files(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    numbered_pages = enumerate(map(Page._make, _iter_rows(batches)))
    for _, pages in groupby(numbered_pages, lambda entry: entry[0] // RECORDS_PER_FILE):
        index_entries = []
        with AtomicTaskFile(folder, ".warc.gz") as file:
            for _, page in pages:
                record_type = "response" if page.refers_to is None else "revisit"
                record = _format_record(page, record_type, date)
                member = zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS)
                index_entries.append((*page[:3], record_type, file.size, len(member)))
                file.write(member)
        *metadata_columns, offsets, lengths = zip(*index_entries)
        yield [*metadata_columns, [file.name] * len(index_entries), offsets, lengths]


def _read_ranges(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
    for file_name, rows in groupby(_iter_rows(batches), lambda row: row[0]):
        with open_file(f"{folder}/{file_name}") as file:
            for group in coalesce_ranges(row[1:] for row in rows):
                start = group[0][0]
                data = file.read_at(sum(group[-1]) - start, start)
                members = (
                    data[offset - start : offset - start + length]
                    for offset, length in group
                )
                yield zip(*map(_parse_record, members))


def _read_pages(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Read each distinct record once per batch and yield its pages in chunks of a few megabytes."""
    for batch in batches:
        extents = batch.select(["file", "offset", "length"])
        run_lengths = np.array(
            [len(list(run)) for _, run in groupby(_iter_rows([extents]))]
        )
        distinct_extents = extents.take(np.cumsum(run_lengths) - run_lengths)
        row_offset = 0
        for *_, payloads in _read_ranges(folder, [distinct_extents]):
            payloads = pa.array(payloads, pa.binary())
            counts, run_lengths = np.split(run_lengths, [len(payloads)])
            payload_indices = np.repeat(np.arange(len(payloads)), counts)
            for chunk in slice_by_size(
                pc.binary_length(payloads).to_numpy()[payload_indices], MAX_READ_BYTES
            ):
                pages = batch[row_offset + chunk.start : row_offset + chunk.stop]
                yield [
                    pages["page_id"],
                    pages["url"],
                    payloads.take(payload_indices[chunk]),
                ]
            row_offset += len(payload_indices)
