"""Compute 64-bit hashes of words and k-grams, and select one k-gram per sliding window."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_MASK = np.uint64(2**32 - 1)
_SHORT_STRING_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MIX_A)
    values ^= values >> 27
    values *= np.uint64(_MIX_B)
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset from 0 through ``len(data)`` as a zero-padded little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def string_hashes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each ``data[start:stop]``. Short strings are hashed in vectorized passes, eight bytes at a time."""
    lengths = stops - starts
    blocks = uint64_windows(data)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64) * np.uint64(_STEP)
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_STRING_BYTES, 8):
        block = (
            blocks[starts[active] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ block)
        active = active[lengths[active] > offset + 8]
    hashes[active] = np.fromiter(
        (xxh3_64_intdigest(data[starts[i] : stops[i]]) for i in active), np.uint64
    )
    return mix64(hashes)


def ngram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """Compute a polynomial hash of every ``k`` consecutive values, doubling the hashed length on each pass."""
    if len(values) < k:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, length = values, 1
    for bit in f"{k:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_STEP, length, 2**64)) + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_STEP) + values[length:]
            length += 1
    return mix64(hashes)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits.

    The selection depends only on the window's contents, so identical windows select the same relative offset.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    length = 1
    while length < width:
        step = min(length, width - length)
        minima = np.minimum(minima[:-step], minima[step:])
        length += step
    return (minima & _LOW_32_MASK).view(np.int64)
