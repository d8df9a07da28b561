"""Tests that token files and packed sequences preserve the tokenizer's output exactly."""

import io
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from rowkeeper.errors import VerificationFailed
from rowkeeper.llm import (
    packing,
    packing_plan,
    queries,
    token_files,
    tokens,
    word_cache,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, sample
from tests.support import sample_dir, values

VOCABULARIES = [queries.TOKEN_FILE_VOCABULARY, queries.PACKING_VOCABULARY]
FRAGMENTS = [*" \n\t\r.,!;'<é\u0301\u00a0\u2003\u0085\x1c1Σ日İßǅЖʼ"]
FRAGMENTS += ["  ", "the", "'s", "<|endoftext|>"]


@cache
def load(kind, vocabulary):
    return kind(tokens.get_tokenizer_path(vocabulary))


def encode_texts(texts, vocabulary):
    tokenizer = load(Tokenizer.from_file, vocabulary)
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_token_block(ids):
    block = token_files.TokenBlock(
        pa.array([7]), np.asarray(ids, "<u4"), np.array([len(ids)])
    )
    return token_files.pack_block(block)


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_caching_encoder_matches_reference_tokenizer(vocabulary, texts):
    ids, counts = load(tokens.CachingEncoder, vocabulary).encode(pa.array(texts), 2)
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == encode_texts(texts, vocabulary)


def test_word_cache_handles_overflow_and_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_cache, "_hashes", lambda words: pc.binary_length(words).to_numpy()
    )
    small_cache = word_cache.WordCache(capacity=20)
    rng = np.random.default_rng(0)
    for _ in range(50):
        words = pa.array(
            {b"%d" % 7**n for n in rng.integers(0, 22, 8)}, pa.large_binary()
        )
        assert small_cache.get(words, pc.binary_reverse) == pc.binary_reverse(words)


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_adjacent_unicode_texts_are_encoded_independently(vocabulary):
    rng = random.Random(0)
    characters = [*map(chr, range(0x600)), *"ab  \n\n.,'sT" * 200]
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 30))) for _ in range(5000)
    ]
    ids, _ = load(tokens.CachingEncoder, vocabulary).encode(
        pa.array(["\n\n", "a", *texts]), 2
    )
    assert ids.tolist() == [
        n
        for token_ids in encode_texts(["\n\n", "a", *texts], vocabulary)
        for n in token_ids
    ]


def test_encoder_skips_word_splitting_when_tokens_span_words(tmp_path):
    model = models.BPE({"e": 0, " ": 1, "o": 2, "e ": 3}, [("e", " ")])
    Tokenizer(model).save(f"{tmp_path}/t.json")
    ids, _ = tokens.CachingEncoder(f"{tmp_path}/t.json").encode(pa.array(["e o"]), 9)
    assert ids.tolist() == [3, 2, 9]


@pytest.mark.parametrize("count", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("highest", [1, 3, 50_000, 2**32])
def test_token_block_round_trip(count, highest):
    rng = np.random.default_rng(count)
    ids = np.repeat(rng.integers(0, highest, count), rng.geometric(0.7, count))[:count]
    (block,) = token_files.unpack_blocks(io.BytesIO(make_token_block(ids)))
    assert block.ids.tolist() == ids.tolist()


def test_compression_exploits_each_context_order():
    rng, count = np.random.default_rng(0), 120_000
    order0_ids = rng.geometric(0.5, count)
    order1_ids = np.tile(rng.permutation(250), count // 250)
    # The previous two tokens predict the next one, while a single token has many successors.
    order2_ids = np.tile(rng.integers(0, 250, 3000), count // 3000)
    bits_per_token = [
        8 * len(make_token_block(ids)) / count
        for ids in (order0_ids, order1_ids, order2_ids)
    ]
    assert bits_per_token[0] < 2.4 and bits_per_token[1] < 0.5 and bits_per_token[2] < 2


def test_corrupt_block_is_rejected_and_next_block_still_decodes():
    first = make_token_block(range(900))
    second = make_token_block([5, 6, 7])
    for offset in (0, 5, 30, len(first) - 1):
        # Flip one bit to deliberately corrupt the first block.
        corrupted = bytearray(first + second)
        corrupted[offset] ^= 1
        with pytest.raises(VerificationFailed):
            list(token_files.unpack_blocks(io.BytesIO(corrupted)))
        assert (
            next(token_files.unpack_blocks(io.BytesIO(corrupted[len(first) :]))).ids[-1]
            == 7
        )


def test_token_files_round_trip_sample_documents(spark):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in sample("documents", "sf0.001")
    )
    ids = encode_texts([text for _, text in rows], queries.TOKEN_FILE_VOCABULARY)
    assert values(queries.token_round_trip(spark, sample_dir("sf0.001"))) == [
        (doc_id, start, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, ids), initial=0), ids
        )
    ]


def test_token_files_round_trip_edge_cases_and_detect_missing_block(spark, tmp_path):
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice")]
    rows += enumerate([*EDGE_CASE_TEXTS, prose(50_000, 1)])
    output_dir = f"{tmp_path}/token files"
    vocabulary = queries.TOKEN_FILE_VOCABULARY
    docs_df = documents(spark, rows[::-1], "ids", "start")
    tokenizer_path = tokens.get_tokenizer_path(vocabulary)
    token_files.write_token_files(
        docs_df, output_dir, tokenizer_path, 2, block_bytes=200
    )
    ids = encode_texts([text for _, text in rows], vocabulary)
    assert values(token_files.read_token_files(spark, output_dir)) == [
        (doc_id, start, len(token_ids), as_bytes(token_ids))
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, ids), initial=0), ids
        )
    ]
    next(tmp_path.glob("*/*.tokens")).write_bytes(make_token_block([2]))
    with pytest.raises(Exception, match="does not hold"):
        token_files.read_token_files(spark, output_dir).collect()


def test_token_files_round_trip_empty_table(spark, tmp_path):
    tokenizer_path = tokens.get_tokenizer_path(queries.TOKEN_FILE_VOCABULARY)
    token_files.write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path, 2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=40)
)
def test_packing_plan_matches_length_histogram(counts):
    histogram = np.array([0, *counts])
    planned_counts = Counter()
    for runs, repeats in packing_plan.plan_sequences(histogram):
        assert repeats > 0 and sum(
            length * num_pieces for length, num_pieces in runs
        ) <= len(counts)
        for length, num_pieces in runs:
            planned_counts[length] += num_pieces * repeats
    assert planned_counts == +Counter(dict(enumerate(histogram)))


def test_pattern_packing_beats_best_fit_decreasing():
    # Best fit pairs the 40s, leaving no room for a 30. Only 40 + 30 + 30 fills a sequence.
    histogram = np.bincount([40] * 6000 + [30] * 12_000, minlength=101)
    assert (
        sum(pattern.repeats for pattern in packing_plan.best_fit_decreasing(histogram))
        == 7000
    )
    assert (
        sum(pattern.repeats for pattern in packing_plan.plan_sequences(histogram))
        == 6000
    )


def split_into_chunks(rows, capacity):
    encoded = encode_texts([text for _, text in rows], queries.PACKING_VOCABULARY)
    for (doc_id, _), ids in zip(rows, encoded):
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, as_bytes(ids[start:end])


def gapless_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_packs_sample_documents_with_minimal_padding(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    packed_rows = queries.packed_documents(spark, sample_dir("sf0.01")).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in split_into_chunks(rows, 1024)
    ]
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    assert (
        len(gapless_sequences(packed_rows, 1024))
        < 1.01 * sum(row.length for row in packed_rows) / 1024
    )


def test_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(3000, 1), " a" * 15, " a" * 31]),
        (3, "one"),
        (None, "x"),
    ]
    tokenizer_path = tokens.get_tokenizer_path(queries.PACKING_VOCABULARY)
    pieces_df = packing.split_into_pieces(
        documents(spark, rows, "length", "piece"), tokenizer_path, 2, 16
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "0 AS offset", "0 AS salt", "0 AS rank"), 16
    )
    sequences = gapless_sequences(packed_rows := packed_df.collect(), 16)
    assert Counter(row[:5] for row in packed_rows) == Counter(
        split_into_chunks(rows, 16)
    )
    assert dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    ) == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack(pieces_df, 8)
