"""Vectorized tree routines that :mod:`fieldclock.models.forest` tasks run on their partition of the binned data.

A *slot* is a global index over the bins and categories of all columns, and a *cell* is a binned row with one slot per
column. Nodes are stored in level order as the slot they split on, so child indices can be derived from the parent's.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = NO_FEATURE = -1
# A node key packs the tree index into the high bits and the path into the low bits: a 1, then one bit per branch.
PATH_BITS = 31


@dataclass(frozen=True)
class Slots:
    """Maps each slot to its ``column`` and ``feature``. A split at slot ``s`` sends ``first[s]`` through ``s`` left."""

    column: np.ndarray
    feature: np.ndarray
    first: np.ndarray

    def goes_right(self, split: np.ndarray, slot: np.ndarray) -> np.ndarray:
        return (slot > split) | (slot < self.first[split])

    def descend(
        self, splits: np.ndarray, node: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Traverse the tree from each cell's ``node`` and return the leaf it reaches."""
        is_split = splits != LEAF
        left_child = len(splits) - 2 * np.cumsum(is_split[::-1])[::-1]
        node, active, flat_cells = (
            node.copy(),
            np.flatnonzero(is_split[node]),
            cells.ravel(),
        )
        while len(active):
            split = splits[current := node[active]]
            current = left_child[current] + self.goes_right(
                split, flat_cells[active * cells.shape[1] + self.column[split]]
            )
            node[active] = current
            active = active[is_split[current]]
        return node

    def histogram(
        self, node: np.ndarray, cells: np.ndarray, *values: np.ndarray
    ) -> list[np.ndarray]:
        """Group cells by (node, slot) and return the nodes, slots and sums of each array in ``values``."""
        by_column = []
        for slot in cells.T:
            encoded = pa.array(node * len(self.column) + slot).dictionary_encode()
            (
                pairs,
                entry,
            ) = encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
                np.int64
            )
            by_column.append(
                [
                    *np.divmod(pairs, len(self.column)),
                    *(sum_by(entry, arr, len(pairs)) for arr in values),
                ]
            )
        return list(map(np.concatenate, zip(*by_column, strict=True)))


@dataclass(frozen=True)
class SplitRule:
    """Selects the split that most reduces squared error, sampling ``n_drawn`` of ``n_features`` features per node."""

    slots: Slots
    n_features: int
    n_drawn: int
    max_depth: int
    min_leaf: int
    seed: int

    def may_split(self, keys: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return (weight >= 2 * self.min_leaf) & (
            keys & (1 << PATH_BITS) - 1 < 1 << self.max_depth
        )

    def choose(
        self,
        keys: np.ndarray,
        n_rows: np.ndarray,
        totals: np.ndarray,
        histograms: Iterable[Sequence[np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split and its gain for each node in ``keys``, breaking ties by lowest slot.

        Expects one (node, slot, weight, total) histogram per column, with each node's slots contiguous and sorted.
        """
        gains = np.zeros(len(keys))
        splits = np.full(len(keys), LEAF)
        sampled_features = (
            self._drawn_features(keys) if self.n_drawn < self.n_features else None
        )
        for node, slot, n_left, left_total in histograms:
            if (self.slots.first[slot] != slot).any():
                n_left, left_total = _grouped_cumsum(node, n_left, left_total)
            n_right = n_rows[node] - n_left
            feature = self.slots.feature[slot]
            valid = np.flatnonzero(
                (np.minimum(n_left, n_right) >= self.min_leaf) & (feature != NO_FEATURE)
            )
            if sampled_features is not None:
                valid = valid[
                    (sampled_features[:, node[valid]] == feature[valid]).any(axis=0)
                ]
            node = node[valid]
            n_left = n_left[valid]
            n_right = n_right[valid]
            left_total = left_total[valid]
            squared_mean_diff = (
                left_total / n_left - (totals[node] - left_total) / n_right
            ) ** 2
            # Ignore mean differences of at most one unit, which may be due to label rounding alone.
            gain = (
                (squared_mean_diff > 1)
                * squared_mean_diff
                * n_left
                * n_right
                / (n_left + n_right)
            )
            previous_gains = gains.copy()
            np.maximum.at(gains, node, gain)
            best = np.flatnonzero(
                gain == np.where(gains > previous_gains, gains, -1)[node]
            )
            splits[node[best]] = len(self.slots.column)
            np.minimum.at(splits, node[best], slot[valid[best]])
        return splits, gains

    def grow(
        self,
        keys: np.ndarray,
        node: np.ndarray,
        cells: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Grow the subtrees rooted at ``keys``, yielding the keys, splits, gains and means of each level.

        Cells are sorted only once: each tracks its histogram entries, and a split just divides each entry in two.
        """
        n_slots = len(self.slots.column)
        flat_cells = cells.ravel()
        offset = np.arange(len(cells)) * cells.shape[1]
        pairs = (
            np.unique(node * n_slots + slot, return_inverse=True) for slot in cells.T
        )
        columns = [(*np.divmod(pair, n_slots), entry) for pair, entry in pairs]
        n_rows = sum_by(node, weight, len(keys))
        totals = sum_by(node, total, len(keys))
        active = np.flatnonzero(self.may_split(keys, n_rows)[node])
        while len(keys):
            node, offset, weight, total, histograms, entries = (
                node[active],
                offset[active],
                weight[active],
                total[active],
                [],
                [],
            )
            for entry_node, slot, entry in columns:
                weights = sum_by(entry := entry[active], weight, len(slot))
                used = np.flatnonzero(weights > 0)
                new_index = np.empty_like(weights)
                new_index[used] = np.arange(len(used))
                entries.append(new_index[entry])
                histograms.append(
                    (
                        entry_node[used],
                        slot[used],
                        weights[used],
                        sum_by(entries[-1], total, len(used)),
                    )
                )
            split, gain = self.choose(keys, n_rows, totals, histograms)
            yield keys, split, gain, np.rint(totals / np.maximum(n_rows, 1)).astype(
                np.int64
            )

            # Route cells in leaf nodes to two sentinel nodes after the children, excluding them from later levels.
            keys = child_keys(keys[is_split := split != LEAF])
            left_child = np.where(is_split, 2 * np.cumsum(is_split) - 2, len(keys))
            side = self.slots.goes_right(
                split[node], flat_cells[offset + self.slots.column[split][node]]
            ).astype(np.int64)
            node, columns = left_child[node] + side, []
            for (entry_node, slot, _, _), entry in zip(
                histograms, entries, strict=True
            ):
                columns.append(
                    (
                        (left_child[entry_node] + [[0], [1]]).ravel(),
                        np.tile(slot, 2),
                        entry + side * len(slot),
                    )
                )
            n_rows, totals = (
                sum_by(node, value, len(keys) + 2)[:-2] for value in (weight, total)
            )
            active = np.flatnonzero(
                np.append(self.may_split(keys, n_rows), [False, False])[node]
            )

    def _drawn_features(self, keys: np.ndarray) -> np.ndarray:
        """Sample features without replacement (Floyd's algorithm), deterministically from the seed and node key."""
        sampled = np.empty((self.n_drawn, len(keys)), np.int64)
        state = splitmix64(keys ^ self.seed)
        for i, upper_bound in enumerate(
            range(self.n_features - self.n_drawn, self.n_features)
        ):
            candidate = (splitmix64(state + i) % (upper_bound + 1)).astype(np.int64)
            sampled[i] = np.where(
                (sampled[:i] == candidate).any(axis=0), upper_bound, candidate
            )
        return sampled


def child_keys(keys: np.ndarray) -> np.ndarray:
    return ((keys + keys % 2**PATH_BITS)[:, None] + [0, 1]).ravel()


def sum_by(group: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum ``values`` by ``group``. Unlike ``bincount``, this keeps integer sums exact."""
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, group, values)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to 64 uniformly distributed bits with SplitMix64."""
    bits = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def _grouped_cumsum(group: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Compute cumulative sums that reset whenever ``group`` changes."""
    starts = np.flatnonzero(np.diff(group, prepend=-1) != 0)
    sizes = np.diff(starts, append=len(group))
    sums = [np.cumsum(value) for value in values]
    return [
        total - np.repeat(total[starts] - value[starts], sizes)
        for total, value in zip(sums, values, strict=True)
    ]
