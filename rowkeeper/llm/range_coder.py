"""Arithmetic coding of a block of symbols using an adaptive mix of order-0, 1 and 2 context models.

Range coding is sequential, so each block is split into *lanes* of consecutive symbols. Each lane
has its own coder, and all lanes advance in lockstep using NumPy. They share one model, which starts
untrained and is updated after every step. Integer-only arithmetic keeps the encoding portable
across machines.
"""

from __future__ import annotations

import math

import numpy as np

SYMBOLS_PER_LANE = 512
MAX_LANES = 4096
WORD_BITS = np.uint64(32)
WORD_MASK = np.uint64(0xFFFFFFFF)
FULL_RANGE = np.uint64(0xFFFFFFFFFFFFFFFF)

WEIGHT_BITS = 8
MAX_FREQUENCY_BITS = 24
ORDER_2_SLOTS = 1 << 18
ORDER_2_MULTIPLIER = 0x9E3779B1
# Prediction confidence ranges from 1 to 3, with 0 marking an unused slot. The first four entries
# give the next confidence after a miss, and the last four after a hit.
CONFIDENCE_TRANSITIONS = np.array([1, 1, 1, 2, 1, 2, 3, 3], np.int32)
# A mixer context combines the confidence of both predictions and whether they agree.
# Each context has its own mixing weights.
NUM_MIXER_CONTEXTS = 32
STEPS_PER_WEIGHT_UPDATE = 8
STEPS_PER_FREQUENCY_UPDATE = 64


def encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols in [0, `alphabet_size`), returning 32-bit words and per-lane word counts."""
    num_lanes = min(MAX_LANES, math.ceil(len(symbols) / SYMBOLS_PER_LANE))
    symbols_by_step = (
        np.pad(symbols, (0, -len(symbols) % num_lanes)).reshape(num_lanes, -1).T
    )
    model = ContextMixer(alphabet_size, num_lanes)
    encoder = RangeEncoder(num_lanes)
    for step_symbols in symbols_by_step.astype(np.int32, order="C"):
        encoder.narrow(*model.advance(step_symbols), model.precision)
    return encoder.finish()


def decode(
    words: np.ndarray, words_per_lane: np.ndarray, alphabet_size: int, num_symbols: int
) -> np.ndarray:
    """Decode `num_symbols` symbols from the output of `encode`."""
    num_lanes = len(words_per_lane)
    model = ContextMixer(alphabet_size, num_lanes)
    decoder = RangeDecoder(words, words_per_lane)
    symbols_by_step = np.empty(
        (math.ceil(num_symbols / num_lanes), num_lanes), np.int32
    )
    for step_symbols in symbols_by_step:
        step_symbols[:] = model.symbols_at(decoder.points(model.precision))
        decoder.narrow(*model.advance(step_symbols), model.precision)
    return symbols_by_step.T.ravel()[:num_symbols]


class ContextMixer:
    """Models each lane's next-symbol distribution as integer frequencies out of 2^precision.

    Order 0 distributes its weight by the observed symbol counts. Orders 1 and 2 each assign theirs
    to a single prediction: the symbol that recently followed the previous one or two symbols.
    Mixing weights are learned by online expectation maximization, tracking each order's share of
    the probability of the observed symbols.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        if alphabet_size >= 1 << MAX_FREQUENCY_BITS:
            raise ValueError("too many different symbols for one block")
        self._bits = min(MAX_FREQUENCY_BITS, max(12, alphabet_size.bit_length() + 4))
        self.precision = np.uint64(self._bits + WEIGHT_BITS)
        self._steps = 0
        self._counts = np.zeros(alphabet_size, np.int64)
        # Order-1 slots followed by order-2 slots. Each stores 4 * prediction + confidence.
        self._slots = np.zeros(alphabet_size + ORDER_2_SLOTS, np.int32)
        self._contexts = np.repeat([[0], [alphabet_size]], num_lanes, axis=1)
        self._credit = np.zeros((3, NUM_MIXER_CONTEXTS), np.int64)
        self._update_frequencies()
        self._update_weights()
        self._predict()

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain `targets`."""
        if self._symbol_of is None:
            symbols = np.arange(len(self._counts), dtype=np.int32)
            self._symbol_of = np.repeat(symbols, self._frequencies)
        # Subtract the mass added by the predictions to map each target to the order-0 distribution.
        starts = self._base * self._starts.take(self._guesses)
        is_swapped = self._guesses[1] < self._guesses[0]
        starts[0] += self._boosts[1] * is_swapped
        starts[1] += self._boosts[0] * ~is_swapped
        added_mass = np.minimum(np.maximum(targets - starts, 0), self._boosts)
        return self._symbol_of.take(
            (targets - added_mass[0] - added_mass[1]) // self._base, mode="clip"
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and size, and update the model with the symbols."""
        indices = symbols.astype(np.intp)
        hits = self._guesses == symbols
        hit_mass = self._boosts * hits
        preceding_mass = self._boosts * (self._guesses < symbols)
        base_mass = self._base * self._frequencies.take(indices)
        start = (
            self._base * self._starts.take(indices)
            + preceding_mass[0]
            + preceding_mass[1]
        )
        size = base_mass + hit_mass[0] + hit_mass[1]

        self._steps += 1
        is_early_update = self._steps.bit_count() == 1
        np.add.at(self._counts, indices, 1)
        if is_early_update or self._steps % STEPS_PER_FREQUENCY_UPDATE == 0:
            self._update_frequencies()
        if is_early_update or self._steps % STEPS_PER_WEIGHT_UPDATE == 0:
            self._credit -= self._credit >> 2
            for responsibilities, mass in zip(self._credit, (base_mass, *hit_mass)):
                np.add.at(responsibilities, self._situations, (mass << 12) // size)
            self._update_weights()
        self._update_guesses(symbols, hits)
        self._predict()
        return start.view(np.uint64), size.view(np.uint64)

    def _predict(self) -> None:
        slots = self._slots.take(self._contexts)
        self._guesses, self._trust = slots >> 2, slots & 3
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._situations = (
            self._trust[0] * 8 + self._trust[1] * 2 + predictions_agree
        ).astype(np.intp)
        weights = self._weights.take(self._situations, axis=1)
        self._base, self._boosts = weights[0], weights[1:]

    def _update_guesses(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        predictions = symbols + (self._guesses - symbols) * (self._trust > 1)
        confidence = CONFIDENCE_TRANSITIONS.take(self._trust + hits * np.int32(4))
        # When multiple lanes share a context, the last write wins.
        self._slots.put(self._contexts, predictions * 4 + confidence)
        bigram_hashes = (self._contexts[0] * ORDER_2_MULTIPLIER + symbols) & (
            ORDER_2_SLOTS - 1
        )
        self._contexts[0], self._contexts[1] = symbols, bigram_hashes + len(
            self._counts
        )

    def _update_frequencies(self) -> None:
        self._frequencies = _quantize_frequencies(4 * self._counts + 1, self._bits)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._symbol_of = None

    def _update_weights(self) -> None:
        self._weights = _quantize_frequencies(
            self._credit + [[1024], [256], [256]], WEIGHT_BITS
        )
        self._weights[1:] <<= self._bits


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale `counts` to positive integers that sum to at most 2^bits per column."""
    return 1 + counts * ((1 << bits) - len(counts)) // counts.sum(axis=0)


class RangeEncoder:
    """Runs one 64-bit range coder per lane, deferring carry propagation until `finish`."""

    def __init__(self, num_lanes: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._width = np.full(num_lanes, FULL_RANGE)
        self._carries = np.zeros(num_lanes, bool)
        self._emitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def narrow(self, start: np.ndarray, size: np.ndarray, precision: np.uint64) -> None:
        scale = self._width >> precision
        increment = scale * start
        self._low += increment
        self._carries |= self._low < increment
        self._width = scale * size
        self._emit(np.flatnonzero(self._width <= WORD_MASK))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(2):
            self._emit(np.arange(len(self._low)))
        lanes, words, carries = map(np.concatenate, zip(*self._emitted))
        order = np.argsort(lanes, kind="stable")
        words, carries = words[order], carries[order]
        while carries.any():
            words[:-1] += carries[1:]
            words, carries = words & WORD_MASK, words > WORD_MASK
        return words.astype("<u4"), np.bincount(lanes)

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        self._emitted.append(
            (lanes.astype(np.uint16), low >> WORD_BITS, self._carries[lanes])
        )
        self._low[lanes] = low << WORD_BITS
        self._width[lanes] <<= WORD_BITS
        self._carries[lanes] = False


class RangeDecoder:
    """Decodes `RangeEncoder` output, tracking each lane's offset from its range's lower bound."""

    def __init__(self, words: np.ndarray, words_per_lane: np.ndarray):
        self._words = words.astype(np.uint64)
        lane_starts = np.cumsum(words_per_lane, dtype=np.int64) - words_per_lane
        self._distance = (
            self._words[lane_starts] << WORD_BITS | self._words[lane_starts + 1]
        )
        self._width = np.full(len(lane_starts), FULL_RANGE)
        self._next = lane_starts + 2

    def points(self, precision: np.uint64) -> np.ndarray:
        return (self._distance // (self._width >> precision)).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray, precision: np.uint64) -> None:
        scale = self._width >> precision
        self._distance -= scale * start
        self._width = scale * size
        lanes = np.flatnonzero(self._width <= WORD_MASK)
        word_indices = self._next[lanes]
        self._distance[lanes] = (
            self._distance[lanes] << WORD_BITS | self._words[word_indices]
        )
        self._width[lanes] <<= WORD_BITS
        self._next[lanes] = word_indices + 1
