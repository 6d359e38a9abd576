"""Use suffix arrays to remove all occurrences of long byte or word sequences that are repeated in a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, when

from fieldclock.llm.batches import iter_chunk_slices
from fieldclock.llm.documents import ROW_KEY, join_results, spans_or_empty
from fieldclock.llm.repeats import RepeatSearch, find_repeated_spans
from fieldclock.llm.scratch import materialize
from fieldclock.llm.suffix_array import build_lcp_array, two_stage_suffix_array
from fieldclock.llm.units import Units, Words, split_bytes, split_words

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
MAX_GROUP_BYTES = 2**20

_SHARD_BYTES = 2**17
_MAX_CODE_BYTES = 4


def find_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_group_bytes: int = MAX_GROUP_BYTES,
    n_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` (maximal spans of repeated UTF-8 bytes) and ``kept_bytes`` (the remaining bytes).

    A byte is repeated if it is part of a ``window``-byte substring that also occurs elsewhere, in any document. All
    occurrences are removed, including overlapping ones, and matches never cross document boundaries. Null text is
    treated as empty. Ids are ignored, so duplicate rows count as repeats. ``max_group_bytes`` limits memory per task
    and does not affect the result.

    If ``n_words`` is set, also add ``passage_spans``: the maximal word spans covered by repeated passages of that many
    words, regardless of byte length. These are only reported; use :func:`remove_repeated_passages` to remove them.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        spans = spans_or_empty(result.spans)
        passage_cols = (
            {} if n_words is None else {"passage_spans": spans_or_empty(result.runs)}
        )
        return {
            "removed_spans": spans,
            "kept_bytes": _remove_spans(spans, whole_characters=False),
        } | passage_cols

    if n_words is None:
        return join_results(
            docs, _find_byte_spans(docs, window, max_group_bytes), build_columns
        )
    return join_results(
        docs,
        _find_byte_and_word_spans(docs, window, n_words, max_group_bytes),
        build_columns,
    )


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_bytes` from ``text``.

    Characters split by a span boundary are dropped, and nulls are preserved.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        deduped = _remove_spans(
            spans_or_empty(result.spans), whole_characters=True
        ).cast("string")
        return {"text": when(col("text").isNotNull(), deduped)}

    return join_results(
        docs, _find_byte_spans(docs, window, max_group_bytes), build_columns
    )


def remove_repeated_passages(
    docs: DataFrame,
    n_words: int = PASSAGE_WORDS,
    n_bytes: int = WINDOW_BYTES,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Remove the same spans as :func:`remove_repeated_bytes`, plus all copies of repeated ``n_words``-word sequences.

    Words are split on ASCII whitespace and compared exactly. Whitespace around a removed sequence is preserved. Both
    searches run on the original input, since removing one kind of repeat first could leave a remainder of the other
    that is too short to detect.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        deduped = _remove_spans(
            spans_or_empty(result.spans), whole_characters=True, word_spans=result.runs
        ).cast("string")
        return {"text": when(col("text").isNotNull(), deduped)}

    return join_results(
        docs,
        _find_byte_and_word_spans(docs, n_bytes, n_words, max_group_bytes),
        build_columns,
    )


def _find_byte_and_word_spans(
    docs: DataFrame, n_bytes: int, n_words: int, max_group_bytes: int
) -> DataFrame:
    word_search = RepeatSearch(
        split_words,
        _repeated_word_starts,
        n_words,
        _SHARD_BYTES,
        max_group_bytes // _MAX_CODE_BYTES,
    )
    word_spans = find_repeated_spans(docs, word_search).withColumnRenamed(
        "spans", "runs"
    )
    return materialize(
        _find_byte_spans(docs, n_bytes, max_group_bytes).join(
            word_spans, ROW_KEY, "full"
        )
    )


def _find_byte_spans(docs: DataFrame, window: int, max_group_bytes: int) -> DataFrame:
    return find_repeated_spans(
        docs,
        RepeatSearch(
            split_bytes, _repeated_starts, window, _SHARD_BYTES, max_group_bytes
        ),
    )


def _repeated_starts(_: pa.RecordBatch, shard: Units, window: int) -> np.ndarray:
    """Return the start positions of repeated byte windows, ignoring windows that cross a piece boundary."""
    starts = shard.window_starts(window)
    return starts[_is_repeated(shard.data, starts, window)]


def _repeated_word_starts(_: pa.RecordBatch, shard: Words, window: int) -> np.ndarray:
    """Return the start positions of repeated word windows.

    Words are dictionary-encoded as fixed-width codes so that word sequences can be compared as byte strings.
    """
    codes = (
        shard.strings(np.arange(shard.bounds[-1]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    codes = codes.astype(np.min_scalar_type(codes.max(initial=0)))
    starts = shard.window_starts(window)
    return starts[
        _is_repeated(
            codes.view(np.uint8), starts * codes.itemsize, window * codes.itemsize
        )
    ]


def _is_repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the ``starts`` whose ``length``-byte substring also occurs at another position in ``starts``.

    Relies on equal substrings being adjacent in the suffix array.
    """
    suffix_array = two_stage_suffix_array(data)
    group_ids = np.empty(len(suffix_array), np.int64)
    group_ids[suffix_array] = np.cumsum(build_lcp_array(data, suffix_array) < length)
    return np.bincount(group_ids[starts])[group_ids[starts]] > 1


def _remove_spans(
    spans: Column, whole_characters: bool, word_spans: Column | None = None
) -> Column:
    """Return the bytes of ``text`` outside ``spans`` and ``word_spans``. Only texts with spans are sent to the UDF."""

    def remove_from_text(
        text: bytes | None, byte_spans: list[dict], passage_spans: list[dict]
    ) -> bytes | None:
        if text is None:
            return None
        intervals = [(span["start"], span["stop"]) for span in byte_spans]
        if passage_spans:
            words = split_words(pa.array([text]))
            intervals += [
                (words.starts[passage["start"]], words.stops[passage["stop"] - 1])
                for passage in passage_spans
            ]
        # Overlapping intervals need no merging: the slice between them has stop < start and is empty.
        starts = [0, *sorted(stop for _, stop in intervals)]
        stops = [*sorted(start for start, _ in intervals), len(text)]
        parts = [text[start:stop] for start, stop in zip(starts, stops, strict=True)]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for chunk in iter_chunk_slices(columns[0]):
                yield pa.array(
                    list(
                        map(
                            remove_from_text,
                            *(column[chunk].to_pylist() for column in columns)
                        )
                    ),
                    pa.binary(),
                )

    text_bytes = col("text").cast("binary")
    passage_spans = spans_or_empty(lit(word_spans))
    return coalesce(
        remove_spans_udf(
            when(size(spans) + size(passage_spans) > 0, text_bytes),
            spans,
            passage_spans,
        ),
        text_bytes,
        lit(b""),
    )
