"""Locality-sensitive hashing (LSH) of unit vectors using E8 lattice cells as buckets (Jegou et al., 2008)."""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

from fieldclock.llm.hashing import mix64

# Standard deviation, in lattice units, of the projected difference between two vectors at the similarity threshold.
_SPREAD = 0.21
_PROBES_PER_BLOCK = 6
_TRIALS = 4_000


def _shortest_vectors() -> np.ndarray:
    """Return the 240 shortest nonzero lattice vectors, one per facet of the origin's Voronoi cell."""
    basis = np.eye(8)
    integer_roots = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        coords for coords in product((0.5, -0.5), repeat=8) if sum(coords) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


ROOTS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, even sum (Conway and Sloane, 1982)."""

    def round_to_even_sum(targets: np.ndarray) -> np.ndarray:
        rounded = np.rint(targets)
        odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
        max_error_cols = np.abs(targets - rounded)[odd_rows].argmax(axis=1)
        rounded[odd_rows, max_error_cols] += np.where(
            targets[odd_rows, max_error_cols] >= rounded[odd_rows, max_error_cols],
            1,
            -1,
        )
        return rounded

    int_points = round_to_even_sum(points)
    half_int_points = round_to_even_sum(points - 0.5) + 0.5
    is_int_closer = ((points - int_points) ** 2).sum(axis=1) <= (
        (points - half_int_points) ** 2
    ).sum(axis=1)
    return np.where(is_int_closer[:, None], int_points, half_int_points)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: each of ``tables`` hash tables quantises ``8 * blocks`` random projections to lattice points."""

    scale: float
    tables: int
    blocks: int
    probes: int
    seed: int = 0

    @classmethod
    def plan(
        cls,
        threshold: float,
        n_vectors: int,
        recall: float,
        cell_size: int,
        seed: int = 0,
    ) -> "LatticeHash":
        """Choose enough blocks for a cell to hold about ``cell_size`` of ``n_vectors`` unrelated vectors, and enough
        tables to achieve ``recall`` on simulated pairs whose cosine similarity equals ``threshold``.
        """
        scale = _SPREAD / max(math.sqrt(2 - 2 * threshold), 0.01)
        cells_per_block = max((4 * math.pi * scale**2) ** 4, 2)
        n_blocks = max(
            1, math.ceil(math.log(max(n_vectors, 1) / cell_size, cells_per_block))
        )
        single_table = cls(scale, 1, n_blocks, _PROBES_PER_BLOCK * n_blocks, seed)

        rng = np.random.default_rng(seed)
        points = rng.uniform(-8, 8, (_TRIALS, 8 * n_blocks))
        keys_a, keys_b = (
            single_table._probe(side) for side in (points, rng.normal(points, _SPREAD))
        )
        miss_rate = (
            1
            - ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1])).any(axis=1).mean()
        )
        if miss_rate == 1:
            raise ValueError(
                f"A threshold of {threshold} is too low for hashing {n_vectors} vectors."
            )
        return replace(
            single_table, tables=max(2, math.ceil(math.log(1 - recall, miss_rate)))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return cell keys per unit vector and table: the containing cell first, then the nearest adjacent cells."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        directions = rng.standard_normal(
            (self.tables, vectors.shape[1], 8 * self.blocks)
        )
        # Integer sums are exact in any order, so a vector gets the same cells in every batch and retry.
        vectors, directions = np.rint(vectors * 2**20), np.rint(directions * 2**12)
        return np.stack(
            [
                self._probe(vectors @ matrix * (self.scale / 2**32))
                for matrix in directions
            ],
            axis=1,
        )

    def _probe(self, projections: np.ndarray) -> np.ndarray:
        """Return probe keys. Before mixing, keys are linear in cell coordinates, so a neighbour costs one addition."""
        weights = np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, (self.blocks, 8)
        )
        points = np.rint(projections.reshape(-1, 8) * 2**30) / 2**30
        centres = nearest_points(points)
        facet_scores = ((points - centres) @ ROOTS.T).reshape(
            len(projections), self.blocks * len(ROOTS)
        )
        nearest_facets = np.argpartition(-facet_scores, self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        base_keys = (2 * centres).astype(np.int64).reshape(
            projections.shape
        ) @ weights.ravel()
        key_deltas = (weights @ (2 * ROOTS).astype(np.int64).T).ravel()
        return mix64(
            np.column_stack(
                [base_keys, base_keys[:, None] + key_deltas[nearest_facets]]
            ).view(np.uint64)
        ).astype(np.int32)
