"""Build a shard's suffix array by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

import numpy as np

from fieldclock.llm.batches import lengths_to_offsets, changes, ranges
from fieldclock.llm.hashing import uint64_windows


def two_stage_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of the byte array ``text`` in lexicographic order.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They go at the end of their first
    byte's bucket. L-type suffixes sort after their successor, so one scan over the buckets induces their order.
    """
    suffix_array = np.empty(len(text), np.int64)
    if not len(text):
        return suffix_array
    run_starts = np.flatnonzero(changes(text))
    run_lengths = np.diff(run_starts, append=len(text))
    run_bytes = text[run_starts]
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    s_suffixes = _sort_s_type_suffixes(text, np.flatnonzero(is_s_type))

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array[ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    run_start_by_pos = np.repeat(run_starts, run_lengths)
    bucket_heads = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        counts = np.bincount(text[suffixes], minlength=256)
        suffix_array[ranges(bucket_heads, counts)] = suffixes[
            np.argsort(text[suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    append_to_buckets(np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Each suffix induced so far starts at the end of a run of this byte. Add the rest of those runs in order of
        # distance from the run end, as a sequential scan would.
        run_ends = suffix_array[bucket_offsets[byte] : bucket_heads[byte]]
        lengths = run_ends - run_start_by_pos[run_ends]
        distances = ranges(np.ones_like(run_ends), lengths)
        run_suffixes = (np.repeat(run_ends, lengths) - distances)[
            np.argsort(distances, kind="stable")
        ]
        suffix_array[bucket_heads[byte] : bucket_heads[byte] + len(run_suffixes)] = (
            run_suffixes
        )

        predecessors = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        append_to_buckets(
            predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        )
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``suffix_array`` and the one before it.

    If a pair of adjacent suffixes continues a matching pair one byte earlier, its LCP is one less than that pair's.
    Only the remaining, irreducible pairs are compared (Karkkainen et al., 2009), eight bytes at a time.
    """
    size = len(text)
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        text[:-1] == text.take(prev_suffix[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)

    blocks = uint64_windows(text)
    lcp = np.zeros(len(irreducible), np.int64)
    pairs = np.arange(len(irreducible))
    left = irreducible
    right = prev_suffix[irreducible]
    while len(pairs):
        # Compare more bytes per iteration as fewer pairs remain.
        offsets = 8 * np.arange(1 + 2048 // len(pairs))[:, None]
        diff_bits = (
            blocks[np.minimum(left + offsets, size)]
            ^ blocks[np.minimum(right + offsets, size)]
        )
        stops = np.where(
            diff_bits,
            offsets + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3),
            8 * len(offsets),
        )
        n_matched = np.minimum(stops.min(axis=0), size - np.maximum(left, right))
        lcp[pairs] += n_matched
        pending = np.flatnonzero(n_matched == 8 * len(offsets))
        pairs = pairs[pending]
        left = (left + n_matched)[pending]
        right = (right + n_matched)[pending]
    return (
        np.repeat(lcp + irreducible, np.diff(irreducible, append=size))[suffix_array]
        - suffix_array
    )


def prefix_doubling_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small non-negative integers.

    Each pass sorts the suffixes by a key that packs as many ranks from the previous pass as fit in an int64.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    suffix_array = np.arange(size)
    while size:
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for slot in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys[: max(size - slot * prefix_length, 0)] |= ranks[slot * prefix_length :]
        prefix_length *= 63 // rank_bits
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = np.cumsum(changes(keys[suffix_array]))
        if ranks[suffix_array[-1]] == size:
            break
    return suffix_array


def _sort_s_type_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``starts`` as sequences of substrings, each from one start to the next, inclusive.

    A substring sorts after any longer one that it is a prefix of, because its last suffix is S-type. Padding with 0xFF
    gives this order. The last substring is not padded because it extends to the end of the text, which sorts first.
    """
    if not len(starts):
        return starts
    lengths = np.diff(starts, append=len(text) + 8) + 1
    padding = np.array([2 ** (64 - 8 * length) - 1 for length in range(9)], np.uint64)
    prefixes = uint64_windows(text)[starts].byteswap() | padding[np.minimum(lengths, 8)]
    unique_prefixes, prefix_ranks = np.unique(prefixes, return_inverse=True)

    # Break ties among the few substrings of eight or more bytes by comparing their full text.
    long_indices = np.flatnonzero(lengths >= 8)
    substrings = [
        text[starts[i] : starts[i] + lengths[i]].tobytes() + b"\xff"
        for i in long_indices[:-1]
    ]
    substrings.append(text[starts[-1] :].tobytes())
    rank_by_substring = {
        substring: rank for rank, substring in enumerate(sorted(set(substrings)))
    }
    substring_ranks = np.array(
        [rank_by_substring[substring] for substring in substrings]
    )
    rank_offsets = np.zeros(len(unique_prefixes) + 1, np.int64)
    np.maximum.at(rank_offsets, prefix_ranks[long_indices] + 1, substring_ranks)
    refined_ranks = prefix_ranks + np.maximum.accumulate(rank_offsets)[prefix_ranks]
    refined_ranks[long_indices] = prefix_ranks[long_indices] + substring_ranks
    return starts[prefix_doubling_suffix_array(refined_ranks)]
