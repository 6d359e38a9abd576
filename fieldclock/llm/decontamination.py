"""Detect benchmark contamination in training documents using winnowing fingerprints.

Within each window of words, only the k-gram with the minimum hash is kept as a fingerprint (Schleimer et al., 2003).
Identical windows select the same k-gram, so joining both sides on fingerprints finds every shared window. Each match
is then extended in both directions by comparing the actual words, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    equal_null,
    explode,
    expr,
    inline,
    sequence,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from fieldclock.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    changes,
    to_list_array,
    ranges,
    iter_text_chunks,
)
from fieldclock.llm.documents import (
    ROW_KEY,
    join_results,
    total_span_length,
    merge_spans,
    row_key,
    spans_or_empty,
    unique_column_name,
)
from fieldclock.llm.hashing import ngram_hashes, window_minima
from fieldclock.llm.scratch import Scratch, materialize
from fieldclock.llm.units import ALPHANUMERIC, Words, split_words

WINDOW_WORDS = 10
GRAM_WORDS = 7

# A bitmap of benchmark fingerprints filters out nearly all non-matching fingerprints before the join. It is capped at
# 32 MiB; a benchmark that saturates it only raises the false positive rate.
_MAX_SIEVE_BITS = 2**28
_SIEVE_BITS_PER_PRINT = 1024

_PRINTS = "array<struct<length:int,fingerprint:long,position:int,before:array<binary>,onward:array<binary>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word offsets), ``n_hit`` and the sorted ``item_ids`` of matching benchmark items.

    ``benchmark`` has columns ``(item_id, text)``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lowercased. A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Every word inside an occurrence of a window counts as a hit. ``gram`` affects performance only. Null texts have no
    words. Items that share an id count as one; an item with a null id produces hits but is omitted from ``item_ids``.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        spans = spans_or_empty(result.spans)
        item_ids = coalesce(result.item_ids, array())
        return {
            "n_words": result.n_words,
            "hit_spans": spans,
            "n_hit": total_span_length(spans),
            "item_ids": item_ids,
        }

    return join_results(
        docs, _find_benchmark_matches(docs, benchmark, window, gram), build_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no hits, unchanged."""
    is_clean_col = unique_column_name(docs, "clean")
    flagged = join_results(
        docs,
        _find_benchmark_matches(docs, benchmark, window, gram),
        lambda result: {is_clean_col: result.spans.isNull()},
    )
    return flagged.filter(col(is_clean_col)).drop(is_clean_col)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1.")
    with Scratch(docs.sparkSession) as scratch:
        item_fingerprints = scratch.store(
            _build_item_fingerprints(benchmark, window, gram)
        )
        counts_by_length = dict(item_fingerprints.groupBy("length").count().collect())
        bitmap = docs.sparkSession.sparkContext.broadcast(
            _build_fingerprint_filter(item_fingerprints, sum(counts_by_length.values()))
        )
        winnow = partial(
            _winnow_documents,
            lengths=sorted(counts_by_length) or [window],
            gram=gram,
            sieve=bitmap,
        )
        texts = docs.select(*row_key(), col("text").alias("text"))
        winnowed = scratch.store(
            texts.mapInArrow(
                winnow, f"id long, tag long, n_words long, prints {_PRINTS}"
            )
        )

        hits = _extend_hits(
            winnowed.select(*ROW_KEY, inline("prints")), item_fingerprints, scratch
        )
        hit_words = hits.select(
            *ROW_KEY,
            "item_id",
            explode(sequence("start", col("stop") - 1)).alias("start"),
        )
        hits_by_doc = hit_words.groupBy(*ROW_KEY).agg(
            sort_array(
                collect_set(struct("start", (col("start") + 1).alias("stop")))
            ).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        word_counts = winnowed.select(*ROW_KEY, "n_words").dropDuplicates(ROW_KEY)
        return materialize(
            word_counts.join(hits_by_doc, ROW_KEY, "left").withColumn(
                "spans", merge_spans(col("spans"))
            )
        )


def _build_item_fingerprints(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    items = benchmark.select("item_id", "text").toDF("item_id", "text")
    schema = (
        f"item_id {items.schema['item_id'].dataType.simpleString()}, prints {_PRINTS}"
    )
    winnowed = items.mapInArrow(
        partial(_winnow_items, window=window, gram=gram), schema
    )
    return winnowed.select("item_id", inline("prints")).drop("position").distinct()


def _build_fingerprint_filter(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    n_bits = min(
        1 << (_SIEVE_BITS_PER_PRINT * (n_fingerprints + 1)).bit_length(),
        _MAX_SIEVE_BITS,
    )
    bits = item_fingerprints.select(
        col("fingerprint").bitwiseAND(n_bits - 1).cast("int").alias("bit")
    )
    blocks = bits.groupBy(shiftright("bit", 6).alias("cell")).agg(
        expr("bit_or(shiftleft(1L, bit & 63)) AS bits")
    )
    nonzero_blocks = blocks.toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap


def _extend_hits(
    prints: DataFrame, item_fingerprints: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the span of matching words around each shared fingerprint, if it covers a full window.

    Each distinct context is compared once, regardless of how many documents contain it.
    """
    context_cols = ["length", "fingerprint", "before", "onward"]
    items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    candidates = (
        prints.select(*context_cols).distinct().join(items, ["length", "fingerprint"])
    )
    candidates = candidates.select(
        *context_cols,
        "item_id",
        _common_prefix_length("before", "item_before").alias("back"),
        _common_prefix_length("onward", "item_onward").alias("ahead"),
    )
    matches = scratch.store(candidates.filter("back + ahead >= length").distinct())
    start = col("position") - col("back")
    stop = col("position") + col("ahead")
    return prints.join(matches, context_cols).select(
        *ROW_KEY, "item_id", start.alias("start"), stop.alias("stop")
    )


def _common_prefix_length(a: str, b: str) -> Column:
    """Return the length of the longest common prefix of two array columns."""
    return (
        array_position(array_append(zip_with(a, b, equal_null), False), False) - 1
    ).cast("int")


def _winnow_items(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"], ALPHANUMERIC, fold_case=True)
        values = words.values()
        window_lengths = np.minimum(np.diff(words.bounds), window)
        fingerprints_by_length = {}
        for length in {window, *window_lengths[window_lengths > 0].tolist()}:
            positions, hashes = _winnow(words, values, length, gram)
            matches_length = window_lengths[words.owner(positions)] == length
            fingerprints_by_length[length] = (
                positions[matches_length],
                hashes[matches_length],
            )
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "prints": _attach_context_words(words, fingerprints_by_length, gram),
            }
        )


def _winnow_documents(
    batches: Iterator[pa.RecordBatch],
    lengths: Sequence[int],
    gram: int,
    sieve: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        words = split_words(chunk["text"], ALPHANUMERIC, fold_case=True)
        values = words.values()
        fingerprints_by_length = {}
        for length in lengths:
            positions, hashes = _winnow(words, values, length, gram)
            in_bitmap = (
                sieve.value[(hashes >> 6) & (len(sieve.value) - 1)] >> (hashes & 63) & 1
            ).astype(bool)
            fingerprints_by_length[length] = positions[in_bitmap], hashes[in_bitmap]
        columns = {
            "n_words": np.diff(words.bounds),
            "prints": _attach_context_words(words, fingerprints_by_length, gram),
        }
        yield pa.record_batch({"id": chunk["id"], "tag": chunk["tag"], **columns})


def _winnow(
    words: Words, values: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams selected by at least one window of ``length`` words."""
    gram = min(gram, length)
    hashes = ngram_hashes(values, gram)
    min_positions = window_minima(hashes, length - gram + 1)[
        words.window_starts(length)
    ]
    positions = min_positions[changes(min_positions)]
    return positions, hashes[positions].view(np.int64)


def _attach_context_words(
    words: Words,
    fingerprints_by_length: dict[int, tuple[np.ndarray, np.ndarray]],
    gram: int,
) -> pa.ListArray:
    """Return each text's fingerprints with the context words an enclosing window can cover, nearest word first."""
    lengths = np.repeat(
        list(fingerprints_by_length),
        [len(positions) for positions, _ in fingerprints_by_length.values()],
    )
    positions, hashes = map(
        np.concatenate, zip(*fingerprints_by_length.values(), strict=True)
    )
    order = np.argsort(positions, kind="stable")
    lengths, positions, hashes = lengths[order], positions[order], hashes[order]

    text_indices = words.owner(positions)
    n_before = np.minimum(
        np.maximum(lengths - gram, 0), positions - words.bounds[text_indices]
    )
    n_onward = np.minimum(lengths, words.bounds[text_indices + 1] - positions)
    fields = {
        "length": lengths.astype(np.int32),
        "fingerprint": hashes,
        "position": (positions - words.bounds[text_indices]).astype(np.int32),
        "before": to_list_array(
            words.strings(-ranges(1 - positions, n_before)),
            lengths_to_offsets(n_before),
        ),
        "onward": to_list_array(
            words.strings(ranges(positions, n_onward)), lengths_to_offsets(n_onward)
        ),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(positions, words.bounds),
    )
