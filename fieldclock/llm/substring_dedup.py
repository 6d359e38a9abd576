"""Deduplicate long word sequences using FM-indexes, keeping the first occurrence of each."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fieldclock.llm.batches import (
    lengths_to_offsets,
    changes,
    to_list_array,
    iter_chunk_slices,
)
from fieldclock.llm.documents import join_results, spans_or_empty, with_derived_columns
from fieldclock.llm.fm_index import FMIndex
from fieldclock.llm.repeats import RepeatSearch, find_repeated_spans
from fieldclock.llm.units import Words, split_words

WINDOW_WORDS = 20
MAX_GROUP_WORDS = 2**19

_SHARD_BYTES = 2**19


def find_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, max_group_words: int = MAX_GROUP_WORDS
) -> DataFrame:
    """Add ``n_words``, ``removed_spans`` (word offsets) and ``kept_text`` (remaining words joined by single spaces).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``window`` consecutive
    words that also occur earlier, either under a smaller ``doc_id`` or at a smaller offset in the same document.
    Windows are matched against the original input, not the deduplicated text. Null text has no words, and null ids
    sort last. Identical rows tie, so neither counts as earlier; different texts with the same id are ordered by hash.
    ``max_group_words`` limits memory per task and does not affect the result.
    """
    spans = find_repeated_spans(
        docs,
        RepeatSearch(
            split_words, _find_duplicate_starts, window, _SHARD_BYTES, max_group_words
        ),
    )
    annotated = join_results(
        docs, spans, lambda result: {"removed_spans": spans_or_empty(result.spans)}
    )
    return with_derived_columns(
        annotated,
        _deduplicated_text(),
        lambda deduped: {"n_words": deduped.n_words, "kept_text": deduped.kept_text},
    )


def _find_duplicate_starts(
    pieces: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Index the distinct pieces and return the starts of repeated windows in all pieces, except first occurrences."""
    encoded = words.strings(np.arange(words.bounds[-1])).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    lengths = np.diff(words.bounds)
    is_indexed = pieces["is_first"].to_numpy(zero_copy_only=False)
    index = FMIndex(
        token_ids[np.repeat(is_indexed, lengths)],
        lengths_to_offsets(lengths[is_indexed]),
        len(encoded.dictionary),
    )

    ids = pieces["id"].to_numpy()
    tags = pieces["tag"].to_numpy()
    doc_order = np.lexsort((tags, ids))
    doc_ranks = np.empty(len(ids), np.int64)
    doc_ranks[doc_order] = np.cumsum(changes(ids[doc_order], tags[doc_order]))
    origins = (doc_ranks << 32) + pieces["origin"].to_numpy()

    # An unindexed piece is a later copy, so one backward search from its end finds all of its duplicate windows.
    duplicate_rows = np.flatnonzero(~np.isin(origins, origins[is_indexed]))
    n_matched = np.zeros(len(ids), np.int64)
    n_matched[duplicate_rows], _ = index.matching_statistics(
        token_ids,
        words.bounds[duplicate_rows + 1],
        lengths[duplicate_rows],
        is_indexed[duplicate_rows],
    )
    starts = words.window_starts(window)
    rows = words.owner(starts)
    is_duplicate = starts >= (words.bounds[1:] - n_matched)[rows]

    # Search every window of the indexed pieces, since each may have its earliest occurrence elsewhere.
    candidates = np.flatnonzero(is_indexed[rows])
    ones = np.ones_like(candidates)
    match_lengths, match_ids = index.matching_statistics(
        token_ids, starts[candidates] + window, window * ones, ones
    )
    candidates = candidates[match_lengths == window]
    match_ids = match_ids[match_lengths == window]
    positions = (origins - words.bounds[:-1])[rows[candidates]] + starts[candidates]
    first_positions = np.full(len(token_ids) + len(ids), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, match_ids, positions)
    is_duplicate[candidates] = positions > first_positions[match_ids]
    return starts[is_duplicate]


def _deduplicated_text() -> Column:
    @arrow_udf("n_words long, kept_text string")
    def remove_words(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, removed_spans in batches:
            for chunk in iter_chunk_slices(texts):
                words = split_words(texts[chunk])
                keep_indices = np.flatnonzero(words.outside(removed_spans[chunk]))
                joined = pc.binary_join(
                    to_list_array(
                        words.strings(keep_indices),
                        np.searchsorted(keep_indices, words.bounds),
                    ),
                    b" ",
                )
                columns = [np.diff(words.bounds), joined.view(pa.string())]
                yield pa.StructArray.from_arrays(columns, ["n_words", "kept_text"])

    return remove_words("text", "removed_spans")
