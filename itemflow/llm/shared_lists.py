"""Exact inner-product search using one shared candidate list per cluster of anchors.

Implements MAXIMUS, from Abuzaid et al., "To index or not to index" (2019). If every cluster member is within an angle
``r`` of the centroid, a candidate at an angle ``a`` from the centroid is at least ``a - r`` from every member.
This gives an upper bound on its score for all members, so candidates are sorted once per cluster. Each member scans the
list by descending bound and stops early once no remaining candidate can enter its results.
"""

from dataclasses import dataclass

import numpy as np

from itemflow.llm.support.arrays import sizes_to_offsets, concat_ranges, run_offsets

ANCHORS_PER_CLUSTER, CLUSTERING_PASSES = 32, 8
# Candidates are scanned in blocks whose size doubles between these limits; each block is one matrix multiplication.
FIRST_STEP, LONGEST_STEP = 64, 4096
MEMBERS_PER_BATCH = 256
# Exceeds the worst-case double-precision rounding error in an angle or a bound.
ROUNDING_TOLERANCE = 1e-6


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and the original L2 norms. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def cluster_anchors(vectors: np.ndarray) -> np.ndarray:
    """Assign each vector to a cluster using spherical k-means with farthest-first initialization."""
    directions, norms = _normalize_vectors(vectors)
    seeds = []
    max_similarity = np.where(norms > 0, -2.0, 2.0)
    for _ in range(-(-len(vectors) // ANCHORS_PER_CLUSTER)):
        seeds.append(directions[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, directions @ seeds[-1])
    centroids = np.array(seeds)
    for _ in range(CLUSTERING_PASSES):
        clusters = (directions @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, clusters, directions)
        centroids = _normalize_vectors(sums)[0]
    return clusters


@dataclass(frozen=True)
class Vectors:
    """Integer vectors, one per row, each with a unique key and a label id."""

    values: np.ndarray
    keys: np.ndarray
    labels: np.ndarray


class BandedTopKSearch:
    """Find the top ``limit`` candidates in each score band of each anchor, breaking ties by lowest candidate index.

    Anchor ``i`` owns the next ``band_counts[i]`` (at least one) inclusive bands from ``lows`` to ``highs``. It never
    matches itself, and ``same_label`` selects only equal or only different labels. ``scored`` counts inner products.
    """

    def __init__(
        self,
        anchors: Vectors,
        candidates: Vectors,
        bands: tuple[np.ndarray, np.ndarray, np.ndarray],
        limit: int,
        same_label: bool,
    ):
        self._anchors = anchors
        self._candidates = candidates
        self._limit = limit
        self._same_label = same_label
        self._band_counts, lows, self._highs = bands
        self._first_bands = sizes_to_offsets(self._band_counts)
        # Score threshold per band: its lower bound at first, then its k-th best result once it is full.
        self._floors = lows.copy()
        self._floor_holders = np.full(len(lows), len(candidates.keys))
        self._anchor_directions, self._anchor_norms = _normalize_vectors(anchors.values)
        self._norms = np.linalg.norm(candidates.values, axis=1)
        max_score = self._anchor_norms.max() * self._norms.max()
        if max_score >= 2**63 * (1 - ROUNDING_TOLERANCE):
            raise OverflowError(
                "the inner products of these vectors need more than 64 bits; lower the scale"
            )
        # Floating point is much faster, and is exact as long as every partial sum fits in the mantissa.
        self._exact = (
            np.float32
            if max_score < 2**23
            else np.float64 if max_score < 2**52 else np.int64
        )
        self._values = candidates.values.astype(self._exact)
        self._doubles = candidates.values.astype(np.float64)
        self.scored = 0

    def results(self, clusters: np.ndarray) -> np.ndarray:
        """Given each anchor's cluster, return the matches as three rows: band index, candidate index and score."""
        matches = []
        for cluster in np.unique(clusters):
            members = np.flatnonzero(clusters == cluster)
            order, bounds = self._shared_list(members)
            for start in range(0, len(members), MEMBERS_PER_BATCH):
                matches.append(
                    self._walk(
                        members[start : start + MEMBERS_PER_BATCH], order, bounds
                    )
                )
        return np.hstack(matches)

    def _shared_list(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate indices and their score upper bounds for a unit-norm member, sorted by descending bound."""
        directions = self._anchor_directions[members]
        centroid = _normalize_vectors(directions.sum(axis=0, keepdims=True))[0][0]
        radius = np.arccos(np.clip((directions @ centroid).min(), -1, 1))
        angles = np.arccos(
            np.clip(self._doubles @ centroid / np.maximum(self._norms, 1), -1, 1)
        )
        bounds = self._norms * (
            np.cos(np.maximum(angles - radius, 0)) + ROUNDING_TOLERANCE
        )
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order]

    def _walk(
        self, members: np.ndarray, order: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        top_k, start = np.zeros((3, 0), np.int64), 0
        while start < len(order):
            counts = self._band_counts[members]
            thresholds = self._floors[concat_ranges(self._first_bands[members], counts)]
            min_scores = np.minimum.reduceat(thresholds, sizes_to_offsets(counts)[:-1])
            is_active = self._anchor_norms[members] * bounds[start] >= min_scores
            if not is_active.any():
                break
            members = members[is_active]
            block = order[start : start + min(max(start, FIRST_STEP), LONGEST_STEP)]
            scores = (
                self._anchors.values[members].astype(self._exact)
                @ self._values[block].T
            )
            rows, cols = np.nonzero(
                scores >= min_scores[is_active, None].astype(self._exact)
            )
            top_k = self._admit(
                top_k, members[rows], block[cols], scores[rows, cols].astype(np.int64)
            )
            self.scored += scores.size
            start += len(block)
        return top_k

    def _admit(
        self,
        top_k: np.ndarray,
        anchor: np.ndarray,
        candidate: np.ndarray,
        score: np.ndarray,
    ) -> np.ndarray:
        """Merge scored pairs into the running top-k results and raise the score thresholds of full bands."""
        labels_match = (
            self._anchors.labels[anchor] == self._candidates.labels[candidate]
        )
        eligible = (labels_match == self._same_label) & (
            self._anchors.keys[anchor] != self._candidates.keys[candidate]
        )
        counts = self._band_counts[anchor] * eligible
        band, candidate, score = concat_ranges(
            self._first_bands[anchor], counts
        ), *np.repeat([candidate, score], counts, 1)
        threshold = self._floors[band]
        qualifies = (score > threshold) | (
            (score == threshold) & (candidate < self._floor_holders[band])
        )
        top_k = np.hstack(
            [
                top_k,
                np.array([band, candidate, score])[
                    :, qualifies & (score <= self._highs[band])
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = concat_ranges(1, np.diff(run_offsets(top_k[0])))
        full_bands, kth_candidates, kth_scores = top_k[:, ranks == self._limit]
        self._floors[full_bands], self._floor_holders[full_bands] = (
            kth_scores,
            kth_candidates,
        )
        return top_k[:, ranks <= self._limit]
