"""The algorithms that run inside tasks, against their definitions."""

import re
from collections import Counter
from itertools import pairwise
from math import log2
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldclock.llm.batches import lengths_to_offsets, align_batches_to_groups
from fieldclock.llm.fm_index import FMIndex, WaveletTree
from fieldclock.llm.hashing import ngram_hashes, window_minima
from fieldclock.llm.lattice import ROOTS, LatticeHash, nearest_points
from fieldclock.llm.page_differencing import longest_common_subsequence
from fieldclock.llm.suffix_array import build_lcp_array, two_stage_suffix_array
from fieldclock.llm.units import split_words

hypothesis_settings = settings(max_examples=300, deadline=None, database=None)
byte_runs_strategy = st.lists(
    st.tuples(
        st.sampled_from([0, 1, 97, 254, 255]), st.sampled_from([1, 1, 1, 2, 7, 12])
    )
)


@hypothesis_settings
@given(
    st.binary()
    | byte_runs_strategy.map(
        lambda runs: b"".join(bytes([byte]) * n for byte, n in runs) * 2
    )
)
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = two_stage_suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *order])
    ]
    assert build_lcp_array(data, order).tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 20), min_size=1, max_size=200))
def test_wavelet_tree_counts_symbols_in_prefixes(sequence):
    tree = WaveletTree(np.array(sequence), 21)
    lengths = np.repeat(np.arange(len(sequence) + 1)[:, None], 21, axis=1)
    expected = [
        [sequence[:length].count(symbol) for symbol in range(21)]
        for length in range(len(sequence) + 1)
    ]
    assert tree.rank(np.arange(21), lengths).tolist() == expected


def test_wavelet_tree_takes_about_the_entropy():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.6, 50_000), 1023)
    entropy = -sum(
        n * log2(n / len(sequence)) for n in Counter(sequence.tolist()).values()
    )
    assert (
        8 * WaveletTree(sequence, 1024).bits.nbytes
        < entropy + 2 * len(sequence)
        < 10 * len(sequence)
    )


@hypothesis_settings
@given(
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=4),
    st.text("abcd", min_size=1, max_size=20),
)
def test_matching_statistics(texts, stream):
    def symbols(text):
        return np.array([ord(letter) - 97 for letter in text], np.int64)

    def longest(end):
        return max(
            n
            for n in range(min(end, 6) + 1)
            if any(stream[end - n : end] in text for text in texts)
        )

    index = FMIndex(
        symbols("".join(texts)), lengths_to_offsets([len(text) for text in texts]), 4
    )
    ends = np.arange(1, len(stream) + 1)
    lengths, _ = index.matching_statistics(
        symbols(stream), ends, np.minimum(ends, 6), own=np.zeros(len(ends), int)
    )
    assert lengths.tolist() == [longest(end) for end in ends]


@hypothesis_settings
@given(
    st.lists(
        st.none()
        | st.text("aB é\t\n\x00\x1f\xa0", max_size=30)
        | st.text("ab", min_size=28, max_size=40)
    )
)
def test_words_and_their_hashes(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=True)
    found = words.strings(np.arange(words.bounds[-1])).to_pylist()
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    assert [found[a:b] for a, b in pairwise(words.bounds)] == expected
    hashes = words.values().tolist()
    assert (
        len(set(zip(found, hashes, strict=True))) == len(set(found)) == len(set(hashes))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13), st.integers(1, 9))
def test_grams_and_window_minima(values, k, width):
    hashes = ngram_hashes(np.array(values, np.uint8), k)
    grams = [tuple(values[start : start + k]) for start in range(len(values) - k + 1)]
    assert (
        len(set(zip(grams, hashes.tolist(), strict=True)))
        == len(set(grams))
        == len(set(hashes.tolist()))
    )
    expected = [
        start + (hashes[start : start + width] >> 32).argmin()
        for start in range(len(grams) - width + 1)
    ]
    assert window_minima(hashes, width).tolist() == expected


@hypothesis_settings
@given(
    st.lists(st.integers(0, 4), max_size=40), st.lists(st.integers(1, 5), max_size=40)
)
def test_common_subsequence_is_longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(row[j], above[j + 1]))
    found = longest_common_subsequence(a, b)
    rest = iter(b)
    assert (
        len(found) == row[-1]
        and found == sorted(set(found))
        and all(a[place] in rest for place in found)
    )


def test_common_subsequence_of_very_long_pages():
    a = list(range(20_000))
    assert (
        longest_common_subsequence(a, a[-3:] + a[:9_000] + [5] + a[9_000:-3]) == a[:-3]
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_groups_are_never_divided(keys, size):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = align_batches_to_groups(
        (rows[start : start + size] for start in range(0, len(keys) + 1, size)), ["key"]
    )
    found = [batch["key"].to_pylist() for batch in batches]
    assert sum(found, []) == sorted(keys) and all(
        a[-1] < b[0] for a, b in pairwise(found)
    )


def test_decoded_points_lie_in_the_lattice_and_no_neighbour_is_nearer():
    points = np.random.default_rng(1).normal(0, 3, (2_000, 8))
    centres = nearest_points(points)
    assert (
        len(ROOTS) == 240
        and (centres.sum(axis=1) % 2 == 0).all()
        and (np.ptp(centres % 1, axis=1) == 0).all()
    )
    assert ((points - centres) @ ROOTS.T).max() <= 1 + 1e-9


def test_plans_keep_their_recall_while_cells_multiply():
    random = np.random.default_rng(2)
    a, noise = random.standard_normal((2, 2_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= a * (a * noise).sum(axis=1, keepdims=True)
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )
    occupied = []
    for n_vectors in (2_000, 2_000_000):
        hashing = LatticeHash.plan(0.93, n_vectors, 0.99, 256)
        x, y = hashing.cells(a), hashing.cells(b)
        assert ((x == y[..., :1]) | (y == x[..., :1])).any(axis=(1, 2)).mean() > 0.975
        assert (hashing.cells(a[7:8]) == x[7:8]).all()
        occupied.append(len(set(x[:, 0, 0])))
    assert occupied[1] > 1.5 * occupied[0] > 500
