"""Batch tokenization with the `tokenizers` library."""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowkeeper.llm.batches import (
    to_binary_array,
    slice_texts_by_bytes,
    get_bytes_and_offsets,
)
from rowkeeper.llm.word_cache import WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")
BYTES_PER_BATCH = 1 << 20
LETTERS = string.ascii_letters.encode()
PUNCTUATION = b"!,.:;?"
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic letters, which never compose with each other under Unicode normalization.
PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
PROBE_TEXT = (
    "It's  one of the\n\ncafés , in 12 345 ΟΔΟΣ \t'll of\nNew York.\n \xa0x  ́y "
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word while matching full-text tokenization.

    Texts are split before a space or around a newline that precedes a word, and between a letter
    and a punctuation mark. Byte-level and word-level tokens never span these boundaries. Words of
    plain letters go directly to the tokenizer's model, using a translation table that reproduces
    normalization and pre-tokenization. If these optimizations change the ids of a probe text, the
    encoder falls back to full-text tokenization.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known = WordCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = ~_build_byte_mask(
            WHITESPACE_LEAD_BYTES + bytes(text.encode()[0] for text in added_tokens)
        )
        self._spelling = _spelling(self._tokenizer)
        letters = "".join(
            letter for letter in PLAIN_LETTERS if ord(letter) in self._spelling
        )
        self._is_plain = re.compile(f" ?[a{letters}]+").fullmatch

        probe = PROBE_TEXT + " ".join(added_tokens)
        self._by_word = True
        if self.encode(pa.array([probe]), end_id=0)[0].tolist() != [
            *self._whole_ids(probe),
            0,
        ]:
            self._by_word, self._known = False, WordCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and per-text counts."""
        encoded_chunks = (
            self._encode(texts[chunk], end_id)
            for chunk in slice_texts_by_bytes(texts, BYTES_PER_BATCH)
        )
        return tuple(map(np.concatenate, zip(*encoded_chunks)))

    def _encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            candidates = np.flatnonzero(data[1:-1] <= max(PUNCTUATION))
            prev_bytes, curr_bytes, next_bytes = (
                data[shift:].take(candidates) for shift in range(3)
            )
            is_separator = _build_byte_mask(b" \n").take(
                curr_bytes
            ) & self._opens_word.take(next_bytes)
            is_punctuation = _build_byte_mask(PUNCTUATION).take(
                curr_bytes
            ) & _build_byte_mask(LETTERS).take(prev_bytes)
            is_boundary[1:][candidates] = is_separator | is_punctuation
            is_boundary[2:][candidates[is_separator & (curr_bytes == ord("\n"))]] = True
        # The lookahead from a text's last byte reads into the next text, so ignore splits there.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_encodings = self._known.get(words.dictionary, self._encode_words)
        ids, id_offsets = get_bytes_and_offsets(distinct_encodings.take(words.indices))
        text_bounds = (
            id_offsets[np.searchsorted(word_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return (
            np.insert(ids.view(TOKEN_ID_DTYPE), text_bounds[1:], end_id),
            np.diff(text_bounds) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded_chunks = []
        for chunk in slice_texts_by_bytes(words):
            texts = words[chunk].cast(pa.large_string()).to_numpy(zero_copy_only=False)
            ids_per_word = list(
                map(self._word_ids if self._by_word else self._whole_ids, texts)
            )
            offsets = np.cumsum([0, *map(len, ids_per_word)]) * TOKEN_ID_DTYPE.itemsize
            encoded_chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids_per_word), TOKEN_ID_DTYPE),
                    offsets,
                )
            )
        return pa.concat_arrays(encoded_chunks)

    def _word_ids(self, word: str) -> list[int]:
        if self._is_plain(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._whole_ids(word)

    def _whole_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> CachingEncoder:
    """Return the encoder shared by all tasks in a worker process, so they reuse its word cache."""
    return CachingEncoder(path)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a `str.translate` table that reproduces normalization and pre-tokenization.

    It covers the leading space and every plain letter that does not cause a word to be split.
    """

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        if not tokenizer.pre_tokenizer:
            return [text]
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    pieces_by_codepoint = {
        ord(letter): pre_tokenize(f"a{letter}a") for letter in PLAIN_LETTERS
    }
    translation = {
        codepoint: pieces[0][1:-1]
        for codepoint, pieces in pieces_by_codepoint.items()
        if len(pieces) == 1
    }
    return translation | {ord(" "): "".join(pre_tokenize(" a"))[:-1]}
