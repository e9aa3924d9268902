"""Adaptive match model that predicts the next byte from what last followed the same context in the current text.

The model finds the most recent position in the same text preceded by the same ``CONTEXT_BYTES`` bytes, and tracks its
streak of consecutive correct predictions. The longer the streak, the higher its confidence in the next byte's bits, up
to the first mispredicted bit. Repeated lines and passages therefore cost almost nothing to encode.
"""

import numpy as np

from itemflow.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    run_offsets,
)

CONTEXT_BYTES = 12
# Maximum lookback distance. Texts are also processed in chunks of this size.
WINDOW_BYTES = 1 << 18
MAX_STREAK = 127

_POSITION_BITS = (2 * WINDOW_BYTES).bit_length()
_CONFIDENCE = np.log1p(np.arange(1, MAX_STREAK + 2) ** 2 / 8)
# Indexed by the number of correct leading bits. Each bit is 1 (correct), -1 (mispredicted) or 0 (no prediction).
_VOTES = np.tri(9, 8, -1) - np.eye(9, 8)
# Log odds of the observed bit, indexed by state and bit position. State 0 means no prediction.
LOG_ODDS = np.vstack([np.zeros(8), *(_CONFIDENCE[:, None, None] * _VOTES)]).astype(
    np.float32
)


def _find_repeated_contexts(
    view: np.ndarray, starts: np.ndarray, first: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions in ``[first, stop)`` with a repeated context, and the most recent match for each."""
    min_position = max(
        first - WINDOW_BYTES,
        starts[np.searchsorted(starts, first, "right") - 1] + CONTEXT_BYTES,
    )
    begins = np.maximum(starts + CONTEXT_BYTES, min_position)
    ends = np.minimum(np.append(starts[1:], stop), stop)
    sizes = np.maximum(ends - begins, 0)
    positions = concat_ranges(begins, sizes)
    text_ids = np.repeat(starts, sizes)
    prefix = view[positions - CONTEXT_BYTES]
    suffix = view[positions - 8]
    keys = (
        mix64(prefix + text_ids.view(np.uint64) * GOLDEN_RATIO_64) + suffix
    ) * GOLDEN_RATIO_64
    keys = np.sort(
        keys >> _POSITION_BITS << _POSITION_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    hash_matches = np.flatnonzero((keys[1:] ^ keys[:-1]) < 1 << _POSITION_BITS)
    prev, curr = (
        keys[hash_matches + offset].view(np.int64) & (1 << _POSITION_BITS) - 1
        for offset in (0, 1)
    )
    is_match = (
        (prefix[prev] == prefix[curr])
        & (suffix[prev] == suffix[curr])
        & (text_ids[prev] == text_ids[curr])
    )
    prev, curr = positions[prev], positions[curr]
    matches = np.flatnonzero(is_match & (curr >= first) & (curr - prev <= WINDOW_BYTES))
    matches = matches[np.argsort(curr[matches])]
    return curr[matches], prev[matches]


def match_states(view: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the ``LOG_ODDS`` row index for each byte, given an eight-byte view of texts that begin at ``starts``."""
    states = np.zeros(len(view), np.uint16)
    starts = np.unique(starts)
    carried_streak = 0
    for chunk_start in range(starts[0], len(view), WINDOW_BYTES):
        stop = min(chunk_start + WINDOW_BYTES, len(view))
        positions, match_positions = _find_repeated_contexts(
            view, starts, chunk_start, stop
        )
        correct_bits = 8 - np.frexp((view[positions] ^ view[match_positions]) & 0xFF)[1]
        prior_misses = np.cumsum(correct_bits < 8) - (correct_bits < 8)
        streaks = concat_ranges(
            0, np.diff(run_offsets(positions - np.arange(len(positions)), prior_misses))
        )
        streaks[positions - streaks == chunk_start] += carried_streak
        states[positions] = (
            1 + len(_VOTES) * np.minimum(streaks, MAX_STREAK) + correct_bits
        )
        carried_streak = (
            streaks[-1] + 1
            if len(positions) and positions[-1] == stop - 1 and correct_bits[-1] == 8
            else 0
        )
    return states


def merge_predictions(
    states: np.ndarray,
    positions: np.ndarray,
    streaks: np.ndarray,
    error_masks: np.ndarray,
) -> None:
    """Overwrite ``states`` with external predictions that have longer streaks, given as masks of mispredicted bits."""
    base_states = 1 + len(_VOTES) * np.minimum(streaks, MAX_STREAK)
    to_update = np.flatnonzero(base_states > states[positions])
    states[positions[to_update]] = (
        base_states[to_update]
        + 8
        - np.frexp(error_masks[to_update].astype(np.float32))[1]
    )
