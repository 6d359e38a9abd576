"""FM-index (Ferragina and Manzini, 2000): a compressed full-text index of one shard, with batched pattern search."""

import numpy as np

from fieldclock.llm.batches import lengths_to_offsets
from fieldclock.llm.suffix_array import prefix_doubling_suffix_array


class WaveletTree:
    """A symbol sequence that supports rank queries, which count a symbol's occurrences in a prefix.

    Each node splits its symbol range to balance occurrence counts, so frequent symbols are near the root and the
    tree's size in bits is close to the entropy of the sequence. A node's id is the first symbol of its right half,
    and id 0 marks a leaf. The bits of all nodes are stored in one packed bit vector.
    """

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        n_symbols = max(n_symbols, 2)
        self.smaller = lengths_to_offsets(np.bincount(sequence, minlength=n_symbols))
        self._offsets = np.zeros(n_symbols, np.int64)
        # Slots 2 * node and 2 * node + 1 hold a node's left and right children. Slot 0 holds the root.
        self._children = np.zeros(2 * n_symbols, np.int64)

        weights = self.smaller + np.arange(n_symbols + 1)
        low = np.array([0])
        high = np.array([n_symbols])
        slots = np.array([0])
        levels, n_bits = [], 0
        while len(slots):
            nodes = np.clip(
                np.searchsorted(weights, (weights[low] + weights[high]) // 2),
                low + 1,
                high - 1,
            )
            sizes = self.smaller[high] - self.smaller[low]
            self._children[slots], self._offsets[nodes] = (
                nodes,
                n_bits + lengths_to_offsets(sizes)[:-1],
            )
            levels.append(sequence >= np.repeat(nodes, sizes))
            n_bits += len(sequence)

            child_indices = np.repeat(2 * np.arange(len(nodes)), sizes) + levels[-1]
            low = np.column_stack([low, nodes]).ravel()
            high = np.column_stack([nodes, high]).ravel()
            is_internal = high - low > 1
            is_active = is_internal[child_indices]
            sequence = sequence[is_active][
                np.argsort(child_indices[is_active], kind="stable")
            ]
            low = low[is_internal]
            high = high[is_internal]
            slots = (2 * nodes[:, None] + [0, 1]).ravel()[is_internal]

        bits = np.concatenate([*levels, np.zeros(64 - n_bits % 64, bool)])
        self.bits = np.packbits(bits, bitorder="little").view("<u8")
        self._ones_before_block = lengths_to_offsets(np.bitwise_count(self.bits))
        self._ones_before_node = self._ones(self._offsets)

    def rank(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the occurrences of each ``symbols[i]`` in the prefixes with lengths ``lengths[:, i]``."""
        ranks, active = np.empty_like(lengths), np.arange(len(symbols))
        nodes = np.full(len(symbols), self._children[0])
        while len(active):
            is_right = symbols >= nodes
            ones = self._ones(
                self._offsets.take(nodes) + lengths
            ) - self._ones_before_node.take(nodes)
            lengths = ones + ~is_right * (lengths - 2 * ones)
            nodes = self._children.take(2 * nodes + is_right)
            if not nodes.all():
                done, pending = np.flatnonzero(nodes == 0), np.flatnonzero(nodes != 0)
                ranks[:, active[done]] = lengths.take(done, axis=1)
                active, symbols, nodes, lengths = (
                    x.take(pending, axis=-1) for x in (active, symbols, nodes, lengths)
                )
        return ranks

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        blocks = positions >> 6
        low_bit_masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before_block.take(blocks) + np.bitwise_count(
            self.bits.take(blocks) & low_bit_masks
        )


class FMIndex:
    """The Burrows-Wheeler transform of a set of texts in a wavelet tree. The texts and suffix array are not stored."""

    _PATTERNS_AT_ONCE = 2**14

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, n_symbols: int):
        """Index the texts ``symbols[offsets[t]:offsets[t + 1]]``. All symbols must be less than ``n_symbols``."""
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
        self._size = len(text)
        self.transform = WaveletTree(
            text[prefix_doubling_suffix_array(text) - 1], n_symbols + 1
        )

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        own: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match ending just before each of ``ends`` in ``query``, up to ``max_lengths``.

        ``own`` is 1 where that part of the query is itself indexed, so a match needs a second occurrence, else 0.
        Also returns the first row of each match's suffix array interval, which identifies it among matches of the
        same length.
        """
        lengths = np.zeros(len(ends), np.int64)
        first_rows = np.zeros(len(ends), np.int64)
        for start in range(0, len(ends), self._PATTERNS_AT_ONCE):
            active = np.arange(start, min(start + self._PATTERNS_AT_ONCE, len(ends)))
            intervals = np.repeat([[0], [self._size]], len(active), axis=1)
            while len(active):
                symbols = query[ends[active] - lengths[active] - 1].astype(np.int64) + 1
                intervals = self.transform.smaller[symbols] + self.transform.rank(
                    symbols, intervals
                )
                has_match = intervals[1] - intervals[0] > own[active]
                lengths[active] += has_match
                first_rows[active[has_match]] = intervals[0, has_match]
                can_extend = has_match & (lengths[active] < max_lengths[active])
                active = active[can_extend]
                intervals = intervals.compress(can_extend, axis=1)
        return lengths, first_rows
