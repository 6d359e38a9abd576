"""Partition a corpus into bounded-size shards so that identical text windows always land in the same shard.

1. Each window is assigned an *anchor*, its minimum-hash k-gram (minimizer). Consecutive windows with the same anchor
   form a *piece*. Identical windows have the same anchor, so a piece with a unique anchor contains no duplicates.
   This step shuffles only hashes and positions.
2. Identical pieces are deduplicated to their first and last occurrences. The last represents all but the first.
3. The text of these representatives is repartitioned by anchor, and each shard is searched with a full-text index.
4. The boundaries of a passage shared by many documents cause skew: one anchor gets more distinct pieces than fit in
   a shard. These pieces are processed recursively with longer anchors, up to the window length, at which point the
   anchor almost uniquely determines the piece.

Pieces with the same anchor and length are treated as identical if their 64-bit digests match. No other hash affects
the result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from fieldclock.llm.batches import (
    CHUNK_BYTES,
    changes,
    iter_text_chunks,
    align_batches_to_groups,
)
from fieldclock.llm.documents import ROW_KEY, merge_spans, row_key
from fieldclock.llm.hashing import ngram_hashes, window_minima
from fieldclock.llm.scratch import Scratch, materialize
from fieldclock.llm.units import Units

# A fragment is a whole document or a piece of one; origin is its start offset in the document.
_FRAGMENT_KEY = [*ROW_KEY, "origin"]
_PIECE_KEY = ["anchor", "digest", "length"]
_OCCURRENCE_SCHEMA = "id long, tag long, origin int, start int, length int, anchor long, digest long, visits int"
_SPAN_SCHEMA = "id long, tag long, origin int, span_start int, span_stop int"


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for splitting text into windows and searching a shard for duplicates.

    ``find`` takes a shard's rows ``(id, tag, origin, is_first, text)``, their units and the window size, and returns
    the start positions of repeated windows in ascending order. ``shard_bytes`` is the target shard size. Anchor groups
    with more than ``max_group_units`` units are split further.
    """

    split: Callable[[pa.Array], Units]
    find: Callable[[pa.RecordBatch, Units, int], np.ndarray]
    window: int
    shard_bytes: int
    max_group_units: int


def find_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``(id, tag, spans)`` for each document with repeated windows, merged into maximal spans of units."""
    if search.window < 1:
        raise ValueError("The window must be at least 1.")
    anchor_lengths = sorted(
        {max(1, search.window * percent // 100) for percent in (32, 90, 100)}
    )
    fragments = docs.select(
        *row_key(), lit(0).alias("origin"), col("text").cast("binary").alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        spans = _search_fragments(
            fragments.filter(length("text") >= search.window),
            search,
            anchor_lengths,
            scratch,
        )
        span = struct(col("span_start").alias("start"), col("span_stop").alias("stop"))
        doc_spans = spans.groupBy(*ROW_KEY).agg(
            sort_array(collect_set(span)).alias("spans")
        )
        return materialize(doc_spans.withColumn("spans", merge_spans(col("spans"))))


def _search_fragments(
    fragments: DataFrame,
    search: RepeatSearch,
    anchor_lengths: Sequence[int],
    scratch: Scratch,
) -> DataFrame:
    """Return the spans of repeated windows in ``fragments``, relative to the start of each fragment."""
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences = _find_shared_anchor_occurrences(
        fragments, search, anchor_length, scratch
    )
    representatives = _representative_fragments(
        scratch.store(_deduplicate_pieces(fragments, occurrences, search))
    )

    group_sizes = representatives.groupBy("anchor").agg(F.sum("length").alias("units"))
    hot_anchors = (
        scratch.store(group_sizes.filter(col("units") > search.max_group_units))
        if remaining_lengths
        else None
    )
    if hot_anchors is None or hot_anchors.isEmpty():
        spans = _search_shards(representatives, search)
    else:
        skewed_fragments = scratch.store(
            representatives.join(hot_anchors, "anchor", "semi").select(
                *_FRAGMENT_KEY, "text"
            )
        )
        spans = _search_shards(
            representatives.join(hot_anchors, "anchor", "anti"), search
        )
        spans = spans.union(
            _search_fragments(skewed_fragments, search, remaining_lengths, scratch)
        )

    piece_spans = scratch.store(
        representatives.drop("text").join(spans, _FRAGMENT_KEY).drop(*_FRAGMENT_KEY)
    )
    matched = occurrences.join(piece_spans, _PIECE_KEY).filter(
        col("is_first") == (_corpus_position() == col("first"))
    )
    return matched.select(
        *_FRAGMENT_KEY,
        *(
            (col("start") + col(name)).alias(name)
            for name in ("span_start", "span_stop")
        ),
    )


def _find_shared_anchor_occurrences(
    fragments: DataFrame, search: RepeatSearch, anchor_length: int, scratch: Scratch
) -> DataFrame:
    """Return the occurrences of pieces whose anchor appears more than once."""
    occurrences = scratch.store(
        fragments.mapInArrow(
            partial(_split_fragments, search=search, anchor_length=anchor_length),
            _OCCURRENCE_SCHEMA,
        )
    )
    anchor_counts = occurrences.groupBy("anchor").agg(F.sum("visits").alias("visits"))
    shared_anchors = scratch.store(anchor_counts.filter("visits > 1").select("anchor"))
    shared_occurrences = scratch.store(
        occurrences.join(shared_anchors, "anchor", "semi").drop("visits")
    )
    scratch.discard(occurrences, shared_anchors)
    return shared_occurrences


def _corpus_position() -> Column:
    """Return a piece's position in the corpus as a struct that sorts by document, then offset."""
    return struct(*ROW_KEY, (col("origin") + col("start")).alias("position"), "origin")


def _deduplicate_pieces(
    fragments: DataFrame, occurrences: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Return each distinct piece with its text, its ``first`` position and, if duplicated, its ``last`` position."""
    pieces = occurrences.groupBy(*_PIECE_KEY).agg(
        F.min(_corpus_position()).alias("first"),
        when(count("*") > 1, F.max(_corpus_position())).alias("last"),
    )
    pieces_by_fragment = pieces.groupBy(
        *(col("first")[name].alias(name) for name in _FRAGMENT_KEY)
    )
    pieces_by_fragment = pieces_by_fragment.agg(
        collect_list(struct(*pieces.columns)).alias("pieces")
    )
    sources = (
        fragments.join(pieces_by_fragment, _FRAGMENT_KEY)
        .dropDuplicates(_FRAGMENT_KEY)
        .select("text", "pieces")
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*pieces.dtypes, ("text", "binary")]
    )
    return sources.mapInArrow(partial(_extract_piece_text, split=search.split), schema)


def _representative_fragments(pieces: DataFrame) -> DataFrame:
    """Return the first and last occurrence of each piece as document fragments."""
    exploded = pieces.select(
        "*", posexplode(array_compact(array("first", "last"))).alias("turn", "place")
    )
    fragment_cols = ["place.id", "place.tag", col("place.position").alias("origin")]
    return exploded.select(
        *_PIECE_KEY,
        "first",
        (col("turn") == 0).alias("is_first"),
        *fragment_cols,
        "text",
    )


def _search_shards(representatives: DataFrame, search: RepeatSearch) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in align_batches_to_groups(
            iter_text_chunks(batches, search.shard_bytes), ["anchor"]
        ):
            units = search.split(shard["text"])
            starts = search.find(shard, units, search.window)
            rows = units.owner(starts)
            is_span_start = changes(starts - np.arange(len(starts)), rows)
            offsets = (starts - units.bounds[rows]).astype(np.int32)
            spans = {
                "span_start": offsets[is_span_start],
                "span_stop": offsets[np.roll(is_span_start, -1)] + search.window,
            }
            yield pa.record_batch(
                {name: shard[name].take(rows[is_span_start]) for name in _FRAGMENT_KEY}
                | spans
            )

    partitioned = representatives.select(
        "anchor", *_FRAGMENT_KEY, "is_first", "text"
    ).repartition("anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        find_spans, _SPAN_SCHEMA
    )


def _split_fragments(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split each fragment into pieces. ``visits`` counts the occurrences of the anchor within a piece."""
    window = search.window
    for batch in iter_text_chunks(batches, search.shard_bytes):
        units = search.split(batch["text"])
        values = units.values()
        hashes = ngram_hashes(values, anchor_length)
        anchor_positions = window_minima(hashes, window - anchor_length + 1)
        row_starts = units.bounds[:-1]
        start_limits = units.bounds[1:] - window + 1

        is_boundary = changes(anchor_positions)
        is_boundary[row_starts[row_starts < start_limits]] = True
        starts = np.flatnonzero(is_boundary)
        starts = starts[starts < start_limits[units.owner(starts)]]
        if not len(starts):
            continue
        rows, anchors = units.owner(starts), hashes[anchor_positions[starts]]

        # Periodic text repeats the same anchor. Merge consecutive occurrences into one piece per window length.
        run_starts = np.maximum.accumulate(starts * changes(rows, anchors))
        first_indices = np.flatnonzero(
            changes(run_starts, (starts - run_starts) // window)
        )
        anchor_counts = np.diff(first_indices, append=len(starts))
        starts, rows, anchors = (
            starts[first_indices],
            rows[first_indices],
            anchors[first_indices],
        )
        stops = (
            np.minimum(np.append(starts[1:], len(values)), start_limits[rows])
            + window
            - 1
        )

        content = memoryview(values)
        digests = (
            xxh3_64_intdigest(content[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        )
        pieces = {
            "start": (starts - row_starts[rows]).astype(np.int32),
            "length": (stops - starts).astype(np.int32),
            "anchor": anchors.view(np.int64),
            "digest": np.fromiter(digests, np.uint64, len(starts)).view(np.int64),
            "visits": anchor_counts.astype(np.int32),
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _FRAGMENT_KEY} | pieces
        )


def _extract_piece_text(
    batches: Iterator[pa.RecordBatch], split: Callable[[pa.Array], Units]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches, CHUNK_BYTES // 2):
        units = split(batch["text"])
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        row_starts = np.repeat(
            units.bounds[:-1], pc.list_value_length(batch["pieces"]).to_numpy()
        )
        starts = (
            row_starts
            + pieces["first"].field("position").to_numpy()
            - pieces["first"].field("origin").to_numpy()
        )
        yield pieces.append_column(
            "text", units.excerpts(starts, pieces["length"].to_numpy())
        )
