"""Locality-sensitive hashing on the E8 lattice, based on Jégou et al., "Query adaptive locality sensitive hashing".

E8 is the densest lattice in eight dimensions. Its Voronoi cells are rounder than cubes, so more close pairs share a
cell at the same selectivity. A lattice point's coordinates are all integers or all half-integers, with an even sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from itemflow.llm.support.arrays import mix64

SEED = 8
# Growth factors per extra block, measured on random directions at a cosine similarity of 0.93: the effective
# number of cells, and the number of tables needed to maintain the same recall.
CELLS_PER_BLOCK, TABLES_PER_BLOCK = 90, 2.2
# Above this occupancy, shuffling vectors for false-positive candidates costs more than another block's cell ids.
MAX_CELL_OCCUPANCY = 2
# The 240 shortest lattice vectors: the offsets from a cell to the cells that share a face with it.
NEIGHBOURS = np.array(
    [step for step in product((-1, 0, 1), repeat=8) if np.count_nonzero(step) == 2]
    + [step for step in product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        errors[np.arange(len(odd_rows)), max_error_dims] < 0, -1, 1
    )
    return rounded


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row of eight coordinates (Conway and Sloane, 1982)."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    use_integers = np.square(points - integers).sum(axis=1) <= np.square(
        points - half_integers
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH in which each table randomly projects a unit vector and quantizes it to ``blocks`` E8 points.

    A vector has one home cell per table and probes ``probes`` cells: its home cell and the neighbours with the
    closest faces. ``spread`` is the projected distance, per coordinate and in lattice units, between two vectors
    that are one search radius apart. With the defaults, recall for such pairs is 30% per table and 99.7% across all
    sixteen tables; it is higher for closer pairs.
    """

    tables: int = 16
    blocks: int = 3
    probes: int = 8
    spread: float = 0.15

    @classmethod
    def for_rows(cls, num_rows: int) -> LatticeHash:
        """Size the hash for ``num_rows`` vectors, keeping cell occupancy low and recall at 99% at the search radius.

        With fixed cells, the number of comparisons is quadratic. With this sizing, work grows as ``num_rows ** 1.18``.
        """
        blocks = max(
            cls.blocks,
            math.ceil(math.log(max(num_rows, 1) / MAX_CELL_OCCUPANCY, CELLS_PER_BLOCK)),
        )
        return cls(
            tables=math.ceil(cls.tables * TABLES_PER_BLOCK ** (blocks - cls.blocks)),
            blocks=blocks,
        )

    def cells(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return 64-bit cell ids indexed by vector, table and probe. Probe 0 is the vector's home cell."""
        return np.stack(
            [self._table_cells(vectors, radius, table) for table in range(self.tables)],
            axis=1,
        )

    def _table_cells(
        self, vectors: np.ndarray, radius: float, table: int
    ) -> np.ndarray:
        rng, (num_vectors, input_dim), output_dim = (
            np.random.default_rng([SEED, table]),
            vectors.shape,
            8 * self.blocks,
        )
        # Orthogonal directions distort distances less than independent ones.
        basis = np.linalg.qr(
            rng.normal(size=(max(input_dim, output_dim), min(input_dim, output_dim)))
        )[0]
        projection = (
            (basis if input_dim >= output_dim else basis.T)
            * np.sqrt(len(basis))
            * self.spread
            / radius
        )
        points = (vectors @ projection + rng.uniform(0, 2, output_dim)).reshape(-1, 8)
        centres = nearest_points(points)

        # Before mix64, cell ids are linear in the coordinates, so a neighbour's id takes a single addition.
        coefficients = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        home_ids = (2 * centres).astype(np.int64).reshape(
            num_vectors, output_dim
        ) @ coefficients.ravel()
        if self.probes == 1:
            return mix64(home_ids[:, None].view(np.uint64)).view(np.int64)
        offsets = (coefficients @ (2 * NEIGHBOURS).astype(np.int64).T).ravel()
        distances = ((centres - points) @ NEIGHBOURS.T).reshape(num_vectors, -1)
        closest = np.argpartition(distances, self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        return mix64(
            np.column_stack([home_ids, home_ids[:, None] + offsets[closest]]).view(
                np.uint64
            )
        ).view(np.int64)
