"""Represent texts as multisets of word shingles and compute their BagMinHash signatures and exact overlaps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from itemflow.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    window_hashes,
)
from itemflow.llm.support.words import Words

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleBags:
    """A batch of shingle multisets (bags). Bag ``b`` is the sorted slice ``shingles[offsets[b]:offsets[b + 1]]``.

    Each shingle is stored once per occurrence, and ``runs`` holds the offsets of the runs of equal shingles.
    """

    shingles: np.ndarray
    offsets: np.ndarray
    runs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Hash every window of ``width`` words after lowercasing A-Z. A shorter text yields a single shingle."""
        words = Words.of(texts, lower=True)
        widths = np.minimum(words.counts, width)
        sizes = np.where(widths > 0, words.counts - widths + 1, 0)
        shingles = window_hashes(
            words.hashes(),
            concat_ranges(words.offsets[:-1], sizes),
            np.repeat(widths, sizes),
        )
        offsets = sizes_to_offsets(sizes)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            shingles[start:stop].sort()
        return cls(
            shingles, offsets, run_offsets(shingles, sizes_to_segment_ids(sizes))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each bag, including duplicates."""
        return np.diff(self.offsets)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit checksums that together identify each bag."""
        return segment_sums(self.shingles, self.offsets), segment_sums(
            mix64(self.shingles), self.offsets
        )

    def as_sets(self) -> np.ndarray:
        """Return a distinct hash for each shingle occurrence, so that set overlap equals multiset overlap."""
        return (
            self.shingles
            + concat_ranges(0, np.diff(self.runs)).astype(np.uint64) * GOLDEN_RATIO_64
        )

    def signatures(self, length: int) -> np.ndarray:
        """Compute BagMinHash signatures (Ertl, 2018); a component's match probability is the weighted Jaccard index.

        Each shingle has a rate-1 Poisson process per weight level 1, 2, 3, ... and uses the levels up to its
        count. Each point is assigned to a random component, which keeps the earliest arrival time. The levels form a
        hierarchy: node (2^(k-1), 2^k] runs one process at their combined rate, and k - 1 random bits select each
        point's level. A count of one million therefore needs only 21 processes. A process stops once its time exceeds
        the bag's maximum component, so most processes in a large bag draw a single point.
        """
        counts = np.diff(self.runs)
        bag = sizes_to_segment_ids(self.sizes)[self.runs[:-1]]
        node_counts = np.frexp(counts - 1)[1] + 1
        shingle_idx = sizes_to_segment_ids(node_counts)
        depth = concat_ranges(0, node_counts)
        seeds = self.shingles[self.runs[shingle_idx]] + mix64(depth.astype(np.uint64))
        levels_below = (1 << depth) >> 1
        rates = np.maximum(levels_below, 1)
        levels_used = counts[shingle_idx] - levels_below
        bag = bag[shingle_idx]

        signatures = np.full((len(self.sizes), length), np.inf)
        last_times = np.zeros(len(seeds))
        num_draws = 0
        while len(seeds):
            draw_ids = np.arange(
                num_draws, num_draws + max(1, num_draws // 2), dtype=np.uint64
            )
            bits = mix64(seeds + draw_ids[:, None] * GOLDEN_RATIO_64)
            times = -np.log(((bits >> 11).view(np.int64) + 1) / 2.0**53) / rates
            times[0] += last_times
            times = times.cumsum(axis=0)
            bits = (mix64(bits) >> 1).view(np.int64)
            component = (bits >> 32) * length >> 31
            level = bits & (rates - 1)
            valid_times = np.where(level < levels_used, times, np.inf)
            np.minimum.at(
                signatures.reshape(-1),
                (bag * length + component).ravel(),
                valid_times.ravel(),
            )
            active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag])
            seeds = seeds[active]
            rates = rates[active]
            levels_used = levels_used[active]
            bag = bag[active]
            last_times = times[-1][active]
            num_draws = num_draws + len(draw_ids)
        return signatures


def overlap_matrix(
    elements: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the ``left`` and ``right`` sets, stored contiguously in ``elements``.

    Elements that belong to exactly the same sets, such as the shingles of a shared passage, collapse into one weighted
    column of the incidence matrix, which keeps the matrix multiplication small.
    """
    order = np.argsort(elements)
    set_ids = sizes_to_segment_ids(sizes)[order]
    runs = run_offsets(elements[order])
    shared_runs = np.flatnonzero(np.diff(runs) > 1)
    set_hashes = mix64(np.arange(1, len(sizes) + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    membership_hashes = np.add.reduceat(set_hashes[set_ids], runs[:-1])[shared_runs]
    _, first_idx, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    # float32 represents integers exactly up to 2^24.
    dtype = np.float32 if sizes.max() < 1 << 24 else np.float64
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(first_idx), _MATRIX_COLUMNS):
        columns = shared_runs[first_idx[start : start + _MATRIX_COLUMNS]]
        run_lengths = runs[columns + 1] - runs[columns]
        incidence = np.zeros((len(sizes), len(columns)), dtype)
        incidence[
            set_ids[concat_ranges(runs[columns], run_lengths)],
            sizes_to_segment_ids(run_lengths),
        ] = 1
        overlaps += (
            incidence[left] * weights[start : start + _MATRIX_COLUMNS].astype(dtype)
        ) @ incidence[right].T
    return np.where(left[:, None] == right, sizes[right], overlaps)
