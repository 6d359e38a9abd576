"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fieldclock.llm.batches import (
    changes,
    to_list_array,
    offsets_to_segment_ids,
    iter_chunk_slices,
)
from fieldclock.llm.hashing import ngram_hashes
from fieldclock.llm.units import Words, split_bytes, split_words

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes": b"\"'`",
    "brackets": b"()[]{}<>",
    "dashes": b"-_=~",
    "separators": b"|/\\",
    "symbols": b"#$%&*+@^",
    "non_ascii": bytes(range(128, 256)),
}
_WORD_LENGTH_BINS = (1, 2, 3, 4, 6, 9, 13, 20)
_REPEATED_NGRAM_SIZES = (1, 2, 5, 10)
_SHORT_LINE_LENGTH = 30
_NON_NEWLINE = bytes(byte not in b"\r\n" for byte in range(256))

_FRACTION_FEATURES = (
    *_CHARACTER_CLASSES,
    *(f"words_from_{length}_bytes" for length in _WORD_LENGTH_BINS),
    *(f"repeated_{size}_grams" for size in _REPEATED_NGRAM_SIZES),
    "stuttered_words",
    "repeated_lines",
    "short_lines",
    "finished_lines",
)
# Square-root terms let a linear model's score rise steeply for fractions near zero and peak at a typical value.
FEATURE_NAMES = (
    *_FRACTION_FEATURES,
    *(f"root_{name}" for name in _FRACTION_FEATURES),
    "log_words",
    "log_lines",
    "brevity",
)


def text_features(text: Column) -> Column:
    """Return an array column of features in ``FEATURE_NAMES`` order. Null text is treated as empty."""

    @arrow_udf("array<float>")
    def quality_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                features = _compute_features(texts[chunk_slice])
                yield to_list_array(
                    features.astype(np.float32).ravel(),
                    np.arange(len(features) + 1) * features.shape[1],
                )

    return quality_features(text)


def _compute_features(texts: pa.Array) -> np.ndarray:
    text_bytes = split_bytes(texts)
    words = split_words(texts, fold_case=True)
    lines = split_words(texts, _NON_NEWLINE)
    word_values = words.values()
    word_text_ids = offsets_to_segment_ids(words.bounds)

    byte_classes = np.full(256, len(_CHARACTER_CLASSES))
    for class_id, members in enumerate(_CHARACTER_CLASSES.values()):
        byte_classes[list(members)] = class_id
    length_bins = (
        np.searchsorted(_WORD_LENGTH_BINS, words.stops - words.starts, "right") - 1
    )
    fractions = np.column_stack(
        [
            _category_fractions(
                byte_classes.take(text_bytes.data),
                len(_CHARACTER_CLASSES) + 1,
                text_bytes.bounds,
            )[:, :-1],
            _category_fractions(length_bins, len(_WORD_LENGTH_BINS), words.bounds),
            *(
                _repeated_ngram_fraction(words, word_values, size)
                for size in _REPEATED_NGRAM_SIZES
            ),
            _category_fractions(changes(word_values, word_text_ids), 2, words.bounds)[
                :, 0
            ],
            _repeated_ngram_fraction(lines, lines.values(), 1),
            _category_fractions(
                lines.stops - lines.starts < _SHORT_LINE_LENGTH, 2, lines.bounds
            )[:, 1],
            _category_fractions(
                np.isin(lines.data[lines.stops - 1], list(b'.!?"')), 2, lines.bounds
            )[:, 1],
        ]
    )
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    return np.column_stack(
        [
            fractions,
            np.sqrt(fractions),
            np.log1p(n_words),
            np.log1p(n_lines),
            1 / np.sqrt(1 + n_words),
        ]
    )


def _category_fractions(
    categories: np.ndarray, n_categories: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's units (bytes, words or lines) in each category."""
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_categories + categories,
        minlength=(len(offsets) - 1) * n_categories,
    )
    return counts.reshape(-1, n_categories) / np.maximum(np.diff(offsets), 1)[:, None]


def _repeated_ngram_fraction(units: Words, values: np.ndarray, size: int) -> np.ndarray:
    """Return the fraction of each text's n-grams of length ``size`` that occurred earlier in the same text."""
    ngram_counts = np.maximum(np.diff(units.bounds) - size + 1, 0)
    text_ids = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    hashes = ngram_hashes(values, size)[units.window_starts(size)]
    sorted_keys = np.sort(text_ids << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(
        text_ids[~changes(sorted_keys)], minlength=len(ngram_counts)
    ) / np.maximum(ngram_counts, 1)
