"""Logistic context mixing, based on Mahoney, "Adaptive weighing of context models for lossless data compression".

Text is predicted bit by bit, with one predictor per context order. An order-n predictor hashes the preceding n bytes
and the known bits of the current byte to a slot, which counts the zeros and ones seen in that context. A gate selects
a weight vector for the predictors' log odds, and an adaptive probability map (APM) corrects the weighted sum.

These steps depend only on a gram: a byte and the ``MAX_ORDER`` bytes before it, packed into one integer. Log odds
always refer to the observed bit. Every step is odd-symmetric, so the probabilities of a bit and its complement
sum to one.

During scoring, an additional match predictor learns repetitions within each text, and a gain per predictor adapts
to how well it has performed on that text so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from itemflow.llm.match_predictor import LOG_ODDS, match_states
from itemflow.llm.support.arrays import (
    GOLDEN_RATIO_64,
    eight_byte_view,
    mix64,
    slices_by_size,
    concat_ranges,
)
from itemflow.llm.support.words import NON_SPACE, text_bytes

ORDERS = np.array([0, 1, 2, 3, 4], np.uint64)
MAX_ORDER = int(ORDERS.max())
# Sentinel byte that never occurs in UTF-8. It terminates each text and pads the context before its start.
END = 0xFF
PRIOR_COUNT = 0.05
# A gate combines the bit's position in its byte with the binary magnitude of the highest-order context's count.
NUM_MAGNITUDES = 8
NUM_GATES = 8 * NUM_MAGNITUDES
MAP_STEPS = 12
TRAINING_STEPS, TRAINING_RATE = 400, 0.05
# During scoring, each text's predictor gains take a gradient step after every stride of bytes.
STRIDE = 128
READING_RATE = 0.001
MAX_READING_STEP = 0.1
# Strides per prediction batch. Grams are deduplicated within a batch, so each is predicted once.
STRIDES_AT_ONCE = 32768
# Batch sizes for grams and for texts (one stride each), chosen so that the arrays fit in the CPU cache.
GRAMS_AT_ONCE, TEXTS_AT_ONCE = 1024, 24

_BIT_POSITIONS = np.arange(8, dtype=np.uint64)
_NORMALIZATION_TABLE = bytes(
    byte if NON_SPACE[byte] else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class ByteStream:
    """Normalized model input: texts with ASCII letters lowercased, whitespace collapsed and an end byte appended."""

    view: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ByteStream:
        """Build a stream from a text column, treating nulls as empty strings."""
        data, offsets = text_bytes(pc.ascii_trim_whitespace(texts))
        data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        is_space = data == ord(" ")
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
        data = np.delete(data, extra_spaces)
        offsets = offsets - np.searchsorted(extra_spaces, offsets)
        view = eight_byte_view(np.insert(data, np.repeat(offsets, MAX_ORDER), END))
        return cls(
            view, offsets[:-1] + MAX_ORDER * np.arange(len(texts)), np.diff(offsets) + 1
        )

    @cached_property
    def data(self) -> np.ndarray:
        """The byte at each position."""
        return self.view[MAX_ORDER:].astype(np.uint8)

    def match_states(self) -> np.ndarray:
        """Return the match predictor state at each position, using only earlier bytes of the same text."""
        return match_states(self.view[MAX_ORDER:], self.starts)

    def grams(self, positions: np.ndarray) -> np.ndarray:
        """Return the grams at ``positions``. Byte ``i`` of text ``t`` is at position ``starts[t] + i``."""
        return self.view[positions] & np.uint64(256 ** (MAX_ORDER + 1) - 1)


def get_counter_indices(grams: np.ndarray, table_size: int) -> np.ndarray:
    """Return the observed bit's counter index per gram, bit and order. Its complement is counted at ``index ^ 1``."""
    byte = (grams >> 8 * MAX_ORDER)[:, None]
    contexts = (grams[:, None] & np.uint64(256**MAX_ORDER - 1)) >> 8 * (
        MAX_ORDER - ORDERS
    )
    prefix_bits = (byte | 256) >> (8 - _BIT_POSITIONS)
    bit = byte >> (7 - _BIT_POSITIONS) & 1
    hashes = (
        mix64(contexts + (ORDERS + 1) * GOLDEN_RATIO_64)[:, None, :]
        + mix64(prefix_bits)[:, :, None]
    )
    return ((hashes >> 32) * (table_size // 2) >> 32 << 1 | bit[:, :, None]).view(
        np.int64
    )


def short_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to bfloat16 (the upper half of a float32): exact up to 256 and within 1% above that."""
    return (counts.astype(np.float32).view(np.uint32) >> 16).astype(np.uint16)


def _lookup_counts(counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.left_shift(counts.take(indices), 16, dtype=np.uint32).view(np.float32)


def _predict(
    counts: np.ndarray, grams: np.ndarray, left_out: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds per bit and order, and the gate index of each bit."""
    indices = get_counter_indices(grams, len(counts))
    n_observed = np.maximum(_lookup_counts(counts, indices) - left_out, 0)
    n_opposite = _lookup_counts(counts, indices ^ 1)
    magnitude = np.minimum(
        np.frexp(n_observed[..., -1] + n_opposite[..., -1])[1], NUM_MAGNITUDES - 1
    )
    log_odds = np.log((n_observed + PRIOR_COUNT) / (n_opposite + PRIOR_COUNT))
    return (
        log_odds.reshape(-1, len(ORDERS)),
        (magnitude + NUM_MAGNITUDES * np.arange(8)).ravel(),
    )


def _odds_against(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.clip(log_odds, -30, 30))


def _prediction_error(log_odds: np.ndarray) -> np.ndarray:
    odds = _odds_against(log_odds)
    return odds / (1 + odds)


def _index_grams(
    stream: ByteStream, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct grams in the strides and the gram ID per stride and byte, padding short strides with -1."""
    gram_ids = np.full((len(starts), STRIDE), -1, np.int32)
    gram_ids[np.arange(STRIDE) < sizes[:, None]], grams = pd.factorize(
        stream.grams(concat_ranges(starts, sizes)), size_hint=1
    )
    return grams, gram_ids


def _score_strides(
    terms: np.ndarray, strides: np.ndarray, states: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return the log loss in nats for one stride of each text, and update ``gains`` in place after scoring."""
    inputs = terms.take(strides, axis=0).reshape(len(strides), 8 * STRIDE, -1)
    match_log_odds = LOG_ODDS.take(states, axis=0).reshape(len(strides), 8 * STRIDE, 1)
    odds = _odds_against(
        inputs @ gains[:, :-1, None] + match_log_odds * gains[:, -1:, None]
    ).reshape(len(strides), STRIDE, 8)
    odds[strides < 0] = 0
    odds = odds.reshape(len(strides), 1, -1)
    normalizer = 1 + odds
    errors = odds / normalizer
    gradients = np.concatenate([errors @ inputs, errors @ match_log_odds], axis=2)[:, 0]
    gains += (READING_RATE * gradients).clip(-MAX_READING_STEP, MAX_READING_STEP)
    return np.log(normalizer).sum(axis=(1, 2))


@dataclass(frozen=True)
class Mixer:
    """Per-gate mixer parameters: a weight for each order and an APM correction for each log-odds bucket."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        """Create a mixer with zero corrections and weights that double with each order and sum to one."""
        weights = 2 ** np.arange(len(ORDERS), dtype=np.float32)
        return cls(
            np.tile(weights / weights.sum(), (NUM_GATES, 1)),
            np.zeros(NUM_GATES * MAP_STEPS, np.float32),
        )

    def _mix(
        self, log_odds: np.ndarray, gates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weighted log odds, their sum, and the sum's APM index."""
        weighted = log_odds * self.weights.take(gates, axis=0)
        mixed = sum(weighted.T)
        return (
            weighted,
            mixed,
            gates * MAP_STEPS
            + np.minimum(np.abs(mixed), MAP_STEPS - 1).astype(np.int64),
        )

    def learn(
        self, counts: np.ndarray, grams: np.ndarray, occurrences: np.ndarray
    ) -> None:
        """Run one online AdaGrad pass over the training grams, which should be in random order.

        Counts are leave-one-out: including a bit's own occurrence would make the longest context always look perfect.
        """
        squared_grad_sums = [
            np.full_like(self.weights, 1),
            np.full_like(self.corrections, 1),
        ]
        for batch in np.array_split(
            np.arange(len(grams)), min(TRAINING_STEPS, len(grams))
        ):
            log_odds, gates = _predict(counts, grams[batch], left_out=1)
            _, mixed, apm_idx = self._mix(log_odds, gates)
            freqs = np.repeat(occurrences[batch], 8)
            sign = np.sign(mixed)
            errors, final_errors = freqs * _prediction_error(
                mixed
            ), freqs * _prediction_error(mixed + sign * self.corrections[apm_idx])
            gradients = [
                np.column_stack(
                    [
                        np.bincount(gates, errors * feature, NUM_GATES)
                        for feature in log_odds.T
                    ]
                ),
                np.bincount(apm_idx, final_errors * sign, len(self.corrections)),
            ]
            for param, squared_grad_sum, grad in zip(
                (self.weights, self.corrections), squared_grad_sums, gradients
            ):
                squared_grad_sum += grad**2
                param += TRAINING_RATE * grad / np.sqrt(squared_grad_sum)

    def _terms(self, counts: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Return the additive terms of the final log odds per gram and bit, plus an all-zero row for padding."""
        terms = np.zeros((8 * len(grams) + 8, len(ORDERS) + 1), np.float32)
        for start in range(0, len(grams), GRAMS_AT_ONCE):
            weighted, mixed, apm_idx = self._mix(
                *_predict(counts, grams[start : start + GRAMS_AT_ONCE])
            )
            rows = terms[8 * start : 8 * start + len(mixed)]
            rows[:, :-1], rows[:, -1] = weighted, np.sign(
                mixed
            ) * self.corrections.take(apm_idx)
        return terms.reshape(len(grams) + 1, -1)

    def code_lengths(
        self, counts: np.ndarray, stream: ByteStream, states: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's code length in bits, adapting online. ``states`` overrides the stream's match states.

        Each text starts from the trained weights and adapts only to its own earlier bytes, so its score is independent
        of other texts. Texts are processed together, stride by stride, sorted longest first so active ones come first.
        """
        sort_order = np.argsort(-stream.lengths)
        starts = stream.starts[sort_order]
        lengths = stream.lengths[sort_order]
        active_counts = np.searchsorted(-lengths, -np.arange(0, lengths[0], STRIDE))
        gains = np.ones((len(sort_order), len(ORDERS) + 2), np.float32)
        nats = np.zeros(len(sort_order))
        states = sliding_window_view(
            np.pad(stream.match_states() if states is None else states, (0, STRIDE)),
            STRIDE,
        )
        for steps in slices_by_size(active_counts, STRIDES_AT_ONCE):
            sizes = active_counts[steps]
            text_idx = concat_ranges(0, sizes)
            offsets = STRIDE * np.repeat(np.arange(steps.start, steps.stop), sizes)
            grams, gram_ids = _index_grams(
                stream,
                starts[text_idx] + offsets,
                np.minimum(lengths[text_idx] - offsets, STRIDE),
            )
            terms = self._terms(counts, grams)
            for step, strides in enumerate(
                np.split(gram_ids, np.cumsum(sizes)[:-1]), steps.start
            ):
                for batch_start in range(0, len(strides), TEXTS_AT_ONCE):
                    batch = slice(
                        batch_start, min(batch_start + TEXTS_AT_ONCE, len(strides))
                    )
                    nats[batch] += _score_strides(
                        terms,
                        strides[batch],
                        states[starts[batch] + STRIDE * step],
                        gains[batch],
                    )
        return nats[np.argsort(sort_order)] / np.log(2)
