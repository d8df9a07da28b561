"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so ANDing an n-gram's slots gives
the bitmask of all languages that contain it in one step. A text's hits are counted per language and
corrected for each filter's false positive rate, and the highest-scoring language is predicted.

Hit rates are much lower for languages with large alphabets, where most n-grams are rare. Whether a
text matches a language at all is therefore measured against a baseline from that language's own
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    get,
    percentile,
    pmod,
    xxhash64,
)

from rowkeeper.functions.literals import literal_array
from rowkeeper.llm.batches import (
    derive_struct_column,
    map_batches,
    text_or_empty,
    slice_texts_by_bytes,
    with_struct_fields,
)
from rowkeeper.llm.characters import (
    HASH_MULTIPLIER,
    folding_table,
    to_padded_code_points,
)
from rowkeeper.runtime import ScratchSpace

UNDETERMINED = "und"
ORDERS = (1, 3, 5)
LETTERS = r"[\p{L}\p{M}]"
MAX_LANGUAGES = 512
TRAINING_DOCUMENTS = 3000
# Minimum relative frequency of an n-gram in a language. Caps each filter at 250,000 n-grams.
MIN_SHARE = 4e-6
# Exclude n-grams over this many times as frequent in another language (quotes, mislabelled rows).
MAX_RATIO = 8
# A text matches a language if it reaches this fraction of the language's baseline score.
MIN_SCORE = 0.5
# The baseline is the lower quartile, which is robust to near-duplicates and a few wrong labels.
USUAL_QUANTILE = 0.25
GRAMS_AT_ONCE = 1 << 19
SLOT_BITS = 19
# Odd multipliers, one per Bloom filter hash function.
PROBES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)

GRAM_COUNTS = pa.schema(
    {"language": pa.int32(), "gram": pa.int64(), "count": pa.int64()}
)
PREDICTIONS = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
OWN_SCORES = pa.schema(
    {"language": pa.int32(), "digest": pa.int64(), "score": pa.float64()}
)
VERDICTS = pa.schema({"is_identified": pa.bool_()})


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    `slices[n // 8, slot]` holds the bit for the n-th language, most significant bit first.
    `usual_scores` holds each language's baseline: the score most of its unseen documents reach.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    usual_scores: np.ndarray | float = 1.0

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        set_bits = [
            np.bincount(plane, minlength=256) @ BITS_OF_BYTE for plane in self.slices
        ]
        return (
            np.concatenate(set_bits)[: len(self.languages)] / (1 << SLOT_BITS)
        ) ** len(PROBES)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its corrected hit rate in that language."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = _has_letter(texts)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            scores.max(axis=1).clip(0, 1) * has_letter,
        )

    def identifies(self, texts: pa.Array, min_score: float) -> np.ndarray:
        """Return whether each text reaches `min_score` times the baseline score in any language."""
        meets_threshold = self.shares(texts).clip(0, 1) >= min_score * self.usual_scores
        return meets_threshold.any(axis=1) & _has_letter(texts)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        mask_counts = np.zeros((len(self.slices), len(texts) + 1, 256))
        for text_indices, hashes in _hash_ngrams(texts):
            first_slots, second_slots = _slots(hashes)
            for plane, counts in zip(self.slices, mask_counts):
                flat_indices = text_indices * 256 + (
                    plane.take(first_slots) & plane.take(second_slots)
                )
                counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                    counts.shape
                )
        hits = np.hstack(mask_counts[:, :-1] @ BITS_OF_BYTE)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0, :-1].sum(axis=1, keepdims=True), 1)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def train_filters(
    labelled_df: DataFrame, docs_per_language: int = TRAINING_DOCUMENTS
) -> LanguageFilters:
    """Train filters on `text` and `lang`, sampling up to about `docs_per_language` rows for each.

    Sampling uses a hash of `doc_id`, so it is deterministic. Rows with a null `lang` are ignored,
    duplicate rows are counted each time, and languages whose sample has no letters are skipped.
    """
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    doc_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    labels = [label for label, _ in doc_counts]
    language_id = (
        array_position(literal_array(labels, "string"), col("lang")) - 1
    ).cast("int")
    doc_count = get(
        literal_array([count for _, count in doc_counts], "bigint"), language_id
    )
    sample = labelled_df.filter(pmod(xxhash64("doc_id"), doc_count) < docs_per_language)
    sample = sample.select(
        language_id.alias("language"), text_or_empty("text").alias("text")
    )
    with ScratchSpace(labelled_df.sparkSession) as scratch:
        ngram_counts = map_batches(sample, _count_ngrams, GRAM_COUNTS).groupBy(
            "language", "gram"
        )
        totals = {
            str(i): f"sum(if(language = {i}, count, 0))" for i in range(len(labels))
        }
        ngram_counts = scratch.save(
            ngram_counts.agg(F.sum("count").alias("count")), totals
        )
        totals = [ngram_counts.metrics[name] or 0 for name in totals]
        language_total = literal_array(totals, "bigint")[col("language")]
        frequency = col("count") / language_total
        vocabulary_df = (
            ngram_counts.rows.filter(frequency >= MIN_SHARE)
            .withColumn("greatest", F.max(frequency).over(Window.partitionBy("gram")))
            .filter(frequency * MAX_RATIO >= col("greatest"))
        )
        # Leave-one-out estimate: subtract one from each count to score documents as if held out.
        leave_one_out_df = vocabulary_df.filter(
            (col("count") - 1) / language_total >= MIN_SHARE
        )
        trained_ids = [i for i, total in enumerate(totals) if total]
        languages = tuple(labels[i] for i in trained_ids)
        calibration_filters = LanguageFilters(
            languages, _build_bit_slices(leave_one_out_df, trained_ids)
        )
        baseline_scores = _compute_baseline_scores(
            sample, calibration_filters, trained_ids
        )
        return LanguageFilters(
            languages, _build_bit_slices(vocabulary_df, trained_ids), baseline_scores
        )


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) columns, computed only from each row's full `text`.

    Texts that are null or have no letters get "und" and 0, as do all texts if no language was
    trained. Ties go to the language that sorts first. All rows are preserved, including duplicates,
    and existing columns with the same names are replaced.
    """
    return with_struct_fields(
        docs, derive_struct_column(docs, "text", filters.predict, PREDICTIONS)
    )


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose score in some language is at least `min_score` times its baseline.

    Columns are unchanged, and texts without letters are always dropped. If no language was trained,
    there is no baseline to compare against, so all other rows are kept.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    result_col = derive_struct_column(
        docs, "text", lambda texts: [filters.identifies(texts, min_score)], VERDICTS
    )
    return docs.filter(result_col["is_identified"])


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram hashes per order. Invalid n-grams get the index `len(texts)`.

    Each run of non-letters collapses to one separator. N-grams may contain separators, but a
    separator alone is not an n-gram.
    """
    code_points, offsets = to_padded_code_points(texts)
    folded = folding_table(LETTERS).take(code_points)
    keep_mask = folded != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    end_offsets = np.cumsum(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32))
    folded = folded[keep_mask]
    # Hash long texts in overlapping chunks. Each chunk yields the n-grams that start in it.
    for start in range(0, len(folded), GRAMS_AT_ONCE):
        chunk = folded[start : start + GRAMS_AT_ONCE + max(ORDERS)].astype(np.uint64)
        lengths = np.diff((end_offsets - start).clip(0, len(chunk)), prepend=0)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        hashes = chunk + HASH_MULTIPLIER
        yield np.where(chunk, text_indices, len(texts))[:GRAMS_AT_ONCE], hashes[
            :GRAMS_AT_ONCE
        ]
        for order in range(2, max(ORDERS) + 1):
            hashes = hashes[:-1] * HASH_MULTIPLIER + chunk[order - 1 :]
            text_indices[np.maximum(np.cumsum(lengths)[lengths > 0] - order + 1, 0)] = (
                len(texts)
            )
            if order in ORDERS:
                yield text_indices[: min(len(hashes), GRAMS_AT_ONCE)], hashes[
                    :GRAMS_AT_ONCE
                ]


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (hashes * probe >> np.uint64(64 - SLOT_BITS)).view(np.int64) for probe in PROBES
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for language_id in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language_id))
            for batch_slice in slice_texts_by_bytes(texts, 2 << 20):
                for text_indices, hashes in _hash_ngrams(texts[batch_slice]):
                    valid_hashes = hashes[
                        text_indices < batch_slice.stop - batch_slice.start
                    ].view(np.int64)
                    unique_hashes, counts = np.unique(valid_hashes, return_counts=True)
                    yield [pa.repeat(language_id, len(counts)), unique_hashes, counts]


def _compute_baseline_scores(
    sample: DataFrame, filters: LanguageFilters, trained_ids: list[int]
) -> np.ndarray:
    """Return a quantile of the positive scores of each language's distinct texts, or 1 if none."""

    def score_against_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for batch_slice in slice_texts_by_bytes(batch["text"]):
                texts = batch["text"][batch_slice]
                language_ids = batch["language"][batch_slice]
                label_indices = np.searchsorted(trained_ids, language_ids.to_numpy())
                scores = filters.shares(texts)[
                    np.arange(len(texts)), label_indices
                ] * _has_letter(texts)
                yield [language_ids, batch["digest"][batch_slice], scores]

    sample = sample.filter(col("language").isin(trained_ids)).withColumn(
        "digest", xxhash64("text")
    )
    scores_df = map_batches(sample, score_against_labels, OWN_SCORES).filter(
        "score > 0"
    )
    deduplicated_df = scores_df.dropDuplicates(["language", "digest"])
    baselines = dict(
        deduplicated_df.groupBy("language")
        .agg(percentile("score", USUAL_QUANTILE))
        .collect()
    )
    return np.array([baselines.get(language_id, 1.0) for language_id in trained_ids])


def _build_bit_slices(vocabulary_df: DataFrame, trained_ids: list[int]) -> np.ndarray:
    """Build the filters on the executors, collecting at most one row per slot per 64 languages."""

    def compute_slot_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            word_index, bit_index = np.divmod(
                np.searchsorted(trained_ids, batch["language"].to_numpy()), 64
            )
            for slots in _slots(batch["gram"].to_numpy().view(np.uint64)):
                yield [slots, word_index, np.int64(1) << 63 - bit_index]

    schema = pa.schema(dict.fromkeys(["slot", "word", "bits"], pa.int64()))
    vocabulary_df = vocabulary_df.select("language", "gram")
    bitmasks_df = (
        map_batches(vocabulary_df, compute_slot_bits, schema)
        .groupBy("slot", "word")
        .agg(bit_or("bits"))
    )
    slots, word_indices, bitmasks = (
        column.to_numpy() for column in bitmasks_df.toArrow().columns
    )
    table = np.zeros((1 << SLOT_BITS, len(trained_ids) // 64 + 1), ">i8")
    table[slots, word_indices] = bitmasks
    return table.view(np.uint8)[:, : (len(trained_ids) + 7) // 8].T.copy()
