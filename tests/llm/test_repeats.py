"""Tests for substring deduplication: byte-level with suffix arrays, word-level with FM-indexes."""

from collections import Counter

import numpy as np
import pytest

from fieldclock.llm import queries, suffix_dedup
from fieldclock.llm.substring_dedup import find_repeated_words
from fieldclock.llm.suffix_dedup import find_repeated_bytes, remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    outcome,
    generate_text,
    reference_repeated_spans,
    sha256,
    reference_word_dedup,
    reference_byte_dedup,
)


def total_span_length(spans: tuple) -> int:
    return sum(stop - start for start, stop in spans)


def test_find_repeated_bytes_splits_skewed_anchor_groups(
    spark, as_on_a_cluster, monkeypatch
):
    original_search = suffix_dedup._repeated_starts

    def search_with_size_limit(chunks, shard, window):
        _, anchor_ids = np.unique(chunks["anchor"].to_numpy(), return_inverse=True)
        if np.bincount(anchor_ids, np.diff(shard.bounds)).max() > 4_000:
            raise MemoryError("an anchor passed its limit")
        return original_search(chunks, shard, window)

    monkeypatch.setattr(suffix_dedup, "_repeated_starts", search_with_size_limit)
    at_threshold = generate_text(20, 200)[:400]
    below_threshold = generate_text(21, 200)[:399]
    boundary_texts = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
        at_threshold[:200],
        at_threshold[200:],
    ]
    rows = make_edge_case_documents() + list(enumerate(boundary_texts, 1_000))
    result_df = find_repeated_bytes(documents(spark, rows), max_group_bytes=4_000)
    expected = reference_byte_dedup(rows)
    assert outcome(result_df, "doc_id", "removed_spans", "kept_bytes") == Counter(
        expected
    )
    assert [spans for _, spans, _ in expected[-6:]] == [((1, 401),)] * 2 + [()] * 4


def test_remove_repeated_bytes_respects_utf8_boundaries(spark):
    rows = [
        (1, "keep ä1234567é one"),
        (2, "keep Ĥ1234567è two"),
        (3, None),
        (4, ""),
        (5, "zzzzzzzzz"),
    ]
    expected = [(1, "keep  one"), (2, "keep  two"), (3, None), (4, ""), (5, "")]
    assert outcome(
        remove_repeated_bytes(documents(spark, rows), window=8), "doc_id", "text"
    ) == Counter(expected)


def test_find_repeated_words_splits_skewed_anchor_groups(spark, as_on_a_cluster):
    at_threshold = generate_text(20, 20)
    below_threshold = generate_text(21, 19)
    boundary_texts = [
        f"< {at_threshold} >",
        f"( {at_threshold} )".replace(" ", "\n\t"),
        at_threshold.upper(),
        f"< {below_threshold} >",
        f"( {below_threshold} )",
    ]
    rows = make_edge_case_documents() + list(enumerate(boundary_texts, 1_000))
    result_df = find_repeated_words(documents(spark, rows), max_group_words=60)
    expected = reference_word_dedup(rows)
    assert outcome(
        result_df, "doc_id", "n_words", "removed_spans", "kept_text"
    ) == Counter(expected)
    assert [row[2] for row in expected if row[0] in range(1_000, 1_005)] == [
        (),
        ((1, 21),),
        (),
        (),
        (),
    ]


@pytest.mark.parametrize("operator", [find_repeated_bytes, find_repeated_words])
def test_empty_input_and_invalid_window(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        operator(documents(spark, []), window=0)


def test_suffix_array_dedup_matches_reference(spark, small_corpus, small_texts):
    reference_results = zip(
        reference_byte_dedup(small_texts),
        reference_repeated_spans(small_texts),
        strict=True,
    )
    expected = [
        (
            doc_id,
            total_span_length(spans) + len(kept_bytes),
            total_span_length(spans),
            len(spans),
            sha256(kept_bytes),
            total_span_length(word_spans),
        )
        for (doc_id, spans, kept_bytes), word_spans in reference_results
    ]
    assert sorted(queries.suffix_array_dedup(spark, small_corpus).collect()) == sorted(
        expected
    )


def test_repeated_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    passage = generate_text(30, 51)
    short_passage = generate_text(31, 50)
    texts = [
        f"< {passage} >",
        f"( {passage} )".replace(" ", "\n"),
        f"[ {short_passage} ]",
        f"- {short_passage} -",
        "",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (i, len(text or ""), 0, 0, sha256(text or ""), 51 * (i < 2))
        for i, text in enumerate(texts)
    ]
    assert (
        sorted(queries.suffix_array_dedup(spark, str(tmp_path)).collect()) == expected
    )


def test_fm_index_dedup_matches_reference(spark, small_corpus, small_texts):
    expected = [
        (doc_id, n_words, total_span_length(spans), sha256(kept_text))
        for doc_id, n_words, spans, kept_text in reference_word_dedup(small_texts)
    ]
    assert sorted(queries.fm_index_dedup(spark, small_corpus).collect()) == sorted(
        expected
    )
