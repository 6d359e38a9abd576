"""Tokenize a batch of texts into one flat sequence of bytes or words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldclock.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    flatten_text_bytes,
)
from fieldclock.llm.hashing import string_hashes

# Lookup tables that mark which byte values are part of a word.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Units:
    """Concatenated texts with bytes as units. Text ``t`` spans units ``bounds[t]`` to ``bounds[t + 1]``, exclusive."""

    data: np.ndarray
    bounds: np.ndarray

    def values(self) -> np.ndarray:
        """Return one integer per unit. Equal units have equal values."""
        return self.data

    def excerpts(self, positions: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each span of ``lengths`` units starting at ``positions``."""
        return to_binary_array(
            self.data[ranges(positions, lengths)], lengths_to_offsets(lengths)
        )

    def window_starts(self, window: int) -> np.ndarray:
        """Return the start position of every window of ``window`` units that fits within a single text."""
        return ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - window + 1, 0)
        )

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each unit position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def outside(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the units not covered by any of their text's spans."""
        start, stop = (
            spans.flatten().field(name).to_numpy() for name in ("start", "stop")
        )
        text_offsets = np.repeat(
            self.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        is_outside = np.ones(self.bounds[-1], bool)
        is_outside[ranges(text_offsets + start, stop - start)] = False
        return is_outside


@dataclass(frozen=True)
class Words(Units):
    """Concatenated texts with words as units. Word ``w`` is ``data[starts[w]:stops[w]]``."""

    starts: np.ndarray
    stops: np.ndarray

    def values(self) -> np.ndarray:
        return string_hashes(self.data, self.starts, self.stops)

    def excerpts(self, positions: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        return Units.excerpts(
            self,
            self.starts[positions],
            self.stops[positions + lengths - 1] - self.starts[positions],
        )

    def strings(self, positions: np.ndarray) -> pa.BinaryArray:
        """Return the words at ``positions``."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.stops]), len(self.data)),
        )
        return words_and_gaps.take(2 * positions)


def split_bytes(texts: pa.Array) -> Units:
    return Units(*flatten_text_bytes(texts))


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE, fold_case: bool = False
) -> Words:
    """Split ``texts`` into maximal runs of ``word_bytes``. ``fold_case`` lowercases ASCII letters only."""
    data, bounds = flatten_text_bytes(texts)
    content = data.tobytes().lower() if fold_case else data.tobytes()
    in_word = np.frombuffer(content.translate(word_bytes), bool)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        np.frombuffer(content, np.uint8), np.searchsorted(starts, bounds), starts, stops
    )
