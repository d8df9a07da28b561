"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance are within a smaller distance in at least one
segment (Norouzi, Punjani and Fleet, 2012). Each segment is therefore indexed in its own table,
every fingerprint probes a small Hamming ball in each table, and candidates are verified on all 64
bits. Fingerprints are deduplicated first, so a group of exact duplicates costs the same as one
document.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, inline, when
from xxhash import xxh64_intdigest

from rowkeeper.functions.literals import literal_array
from rowkeeper.llm.batches import (
    derive_struct_column,
    temp_column_name,
    with_struct_fields,
)
from rowkeeper.llm.components import connected_components
from rowkeeper.llm.joins import (
    COUNTED,
    is_broadcastable,
    skew_safe_left_join,
    materialize,
)
from rowkeeper.runtime import ScratchSpace, WriteResult

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = (1 << 16) - 1
# Larger buckets are split on additional bits to avoid comparing all pairs of entries.
MAX_BUCKET_SIZE = 256
SPLIT_BLOCKS = 8


def with_fingerprint(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint` column computed from `text`.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, and only A-Z are lowercased. Text with fewer than `shingle_words` words
    forms a single shingle; null or blank text has fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_struct_fields(
        docs_df,
        derive_struct_column(
            docs_df, "text", fingerprint_fn, pa.schema({"fingerprint": pa.int64()})
        ),
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and each connected component
    is labeled with its smallest `doc_id`. Null and blank texts are matched like any others.
    Duplicate rows are preserved, `component_id` is null only if every id in the component is null,
    and other columns are ignored. Empty input returns no rows.
    """
    clustered_df = _with_canonical_document(docs_df, shingle_words, max_distance)
    return clustered_df.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text hash. If both are
    equal, an arbitrary one of the tied rows is kept.
    """
    key_col = temp_column_name()
    keep_col = temp_column_name()
    count_col = temp_column_name()
    duplicates = (
        _with_canonical_document(docs_df, shingle_words, max_distance)
        .groupBy(col("document").alias(key_col))
        .agg(
            expr("bool_or(document = first)").alias(keep_col),
            count("*").alias(count_col),
        )
        .filter(~col(keep_col) | (col(count_col) > 1))
    )
    duplicates = materialize(duplicates, "duplicates")
    has_duplicate_keys = not duplicates.rows.filter(col(count_col) > 1).isEmpty()
    # Cast the join key to its stored type up front; a cast in the join would add a shuffle.
    keyed_df = docs_df.withColumn(
        key_col, _document_sort_key().cast(duplicates.rows.schema[key_col].dataType)
    )
    if has_duplicate_keys and not is_broadcastable(duplicates):
        # Salting cannot separate identical rows, so deduplicate them before the join's shuffle.
        keyed_df = keyed_df.dropDuplicates([key_col])
        has_duplicate_keys = False
    flagged_df = skew_safe_left_join(keyed_df, duplicates, key_col, spread_by=None)
    if has_duplicate_keys:
        deduped_df = flagged_df.filter(col(keep_col).isNull()).union(
            flagged_df.filter(keep_col).dropDuplicates([key_col])
        )
    else:
        deduped_df = flagged_df.filter(f"{keep_col} IS NOT FALSE")
    return deduped_df.drop(key_col, keep_col, count_col)


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    scratch: ScratchSpace,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each pair of distinct `fingerprint` values within `max_distance` bits at least once.

    Buckets larger than `max_bucket_size` are split without losing matches. The bits outside the
    bucket's segment are divided into blocks. A matching pair differs in at most `max_distance`
    blocks, so entries are compared once per combination of that many ignored blocks. At distance 2
    this leaves only eight free bits, which caps every bucket at 256 entries regardless of the data.
    """
    if not 0 <= max_distance < SPLIT_BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {SPLIT_BLOCKS - 1}")
    # Longer segments give smaller buckets, so use the fewest that keep the probe radius at most 1.
    num_segments = max(2, max_distance // 2 + 1)
    segments = [
        bits.tolist() for bits in np.array_split(range(FINGERPRINT_BITS), num_segments)
    ]
    probe_specs = [
        {
            "segment": segment_index,
            "bits": _to_bitmask(bits),
            "flip": _to_bitmask(flipped_bits),
        }
        for segment_index, bits in enumerate(segments)
        for num_flips in range((max_distance - segment_index) // len(segments) + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]
    entries_df = _assign_probe_buckets(
        fingerprints_df, [spec for spec in probe_specs if not spec["flip"]]
    )
    bucket_sizes_df = entries_df.groupBy("bucket").agg(count("*").alias("size"))
    skewed_buckets = scratch.save(
        bucket_sizes_df.filter(col("size") > max_bucket_size), COUNTED
    )
    masks = [_build_split_masks(bits, max_distance) for bits in segments]
    probes_df = _split_skewed_buckets(
        _assign_probe_buckets(fingerprints_df, probe_specs), skewed_buckets, masks
    )
    index_df = _split_skewed_buckets(entries_df, skewed_buckets, masks).selectExpr(
        "bucket", "cell", "fingerprint AS other"
    )
    return (
        probes_df.join(index_df, ["bucket", "cell"])
        .filter("flip != 0 OR fingerprint > other")
        .filter(expr("bit_count(fingerprint ^ other)") <= max_distance)
        .select("fingerprint", "other")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row_index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        majority_bits[row_index] = 2 * bit_counts > len(words) - shingle_size + 1
    return [np.packbits(majority_bits).view("<i8")]


def _document_sort_key() -> Column:
    """Build a key that sorts documents by id, nulls last, with the text hash as a tiebreaker."""
    return expr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text) AS text_hash)"
    )


def _with_canonical_document(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint`, and component's smallest key (`first`)."""
    keyed_df = docs_df.select(_document_sort_key().alias("document"), "text")
    fingerprints_df = materialize(
        with_fingerprint(keyed_df, shingle_words).drop("text"), "fingerprints"
    ).rows
    with ScratchSpace(docs_df.sparkSession) as scratch:
        agg_exprs = F.min("document").alias("first"), count("*").alias("copies")
        distinct_df = scratch.save(
            fingerprints_df.groupBy("fingerprint").agg(*agg_exprs)
        ).rows
        edges_df = find_hamming_pairs(distinct_df, scratch, max_distance)
        roots_df = connected_components(edges_df, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        duplicates_df = scratch.save(
            distinct_df.join(roots_df, "fingerprint", "left")
            .filter("copies > 1 OR root IS NOT NULL")
            .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
        ).rows
        canonical_keys = scratch.save(
            duplicates_df.groupBy("root").agg(F.min("first").alias("first")), COUNTED
        )
        groups = skew_safe_left_join(
            duplicates_df.drop("first"), canonical_keys, "root", spread_by="fingerprint"
        )
        groups = materialize(groups.drop("root"), "fingerprint-groups")
    clustered_df = skew_safe_left_join(
        fingerprints_df, groups, "fingerprint", spread_by="document"
    )
    return clustered_df.withColumn("first", coalesce("first", "document"))


def _to_bitmask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _assign_probe_buckets(
    fingerprints_df: DataFrame, probe_specs: list[dict]
) -> DataFrame:
    """Add the target `bucket` of each probe. In a bucket pair, only the higher probes the lower."""
    specs_array = literal_array(
        probe_specs, "struct<segment:int,bits:bigint,flip:bigint>"
    )
    return (
        fingerprints_df.select("fingerprint", inline(specs_array))
        .filter("(fingerprint ^ flip) <= fingerprint")
        .withColumn("bucket", expr("xxhash64(segment, (fingerprint ^ flip) & bits)"))
    )


def _build_split_masks(segment_bits: list[int], max_distance: int) -> list[int]:
    remaining_bits = [bit for bit in range(FINGERPRINT_BITS) if bit not in segment_bits]
    block_masks = [
        _to_bitmask(remaining_bits[offset::SPLIT_BLOCKS])
        for offset in range(SPLIT_BLOCKS)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, SPLIT_BLOCKS - max_distance)
    ]


def _split_skewed_buckets(
    df: DataFrame, skewed_buckets: WriteResult, masks: list[list[int]]
) -> DataFrame:
    """Add the sub-bucket key `cell`, exploding rows in skewed buckets into one row per mask."""
    segment_masks = literal_array(masks, "array<bigint>")[col("segment")]
    row_masks = when(col("size").isNotNull(), segment_masks).otherwise(
        literal_array([0], "bigint")
    )
    return (
        skew_safe_left_join(df, skewed_buckets, "bucket", spread_by="fingerprint")
        .withColumn("mask", explode(row_masks))
        .selectExpr(
            "bucket",
            "xxhash64(mask, fingerprint & mask) AS cell",
            "fingerprint",
            "flip",
        )
    )
