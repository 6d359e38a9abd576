"""Tests for benchmark contamination detection against a brute-force n-gram search. Items defined here are synthetic."""

import random
from collections import Counter

import pytest

from fieldclock.llm import decontamination, queries
from fieldclock.llm.decontamination import find_contamination
from tests.llm.corpora import (
    reference_contamination,
    documents,
    make_edge_case_documents,
    outcome,
    generate_text,
    sha256,
)

COLUMNS = ("doc_id", "n_words", "hit_spans", "n_hit", "item_ids")
ITEM_SCHEMA = "item_id long, text string"


def test_edge_case_documents_and_items_match_reference(spark, as_on_a_cluster):
    question = generate_text(40, 30).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:20])),
        (3, "One, TWO!"),
        (3, "x"),
        (4, "ab " * 12),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, generate_text(4, 15)),
        (7, generate_text(1, 9)),
        (7, generate_text(1, 9)),
    ]
    excerpts = [
        "_".join(question[:10]).upper(),
        " ".join(question[:9]),
        " ".join(question[9:]),
        "É".join(question),
    ]
    rows = make_edge_case_documents() + list(enumerate(excerpts, 1_000))
    expected = reference_contamination(rows, items)
    result = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert outcome(result, *COLUMNS) == Counter(expected)
    assert [row[3:] for row in expected[-4:]] == [
        (10, (10,)),
        (0, ()),
        (21, (9, 10)),
        (0, ()),
    ]


@pytest.mark.parametrize("gram", [1, 4, 10])
def test_matches_are_independent_of_ngram_length_and_prefilter_saturation(
    spark, monkeypatch, gram
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", 64)
    rng = random.Random(gram)
    rows, items = (
        [(i, " ".join(rng.choices("ab", k=rng.randint(7, n)))) for i in range(n)]
        for n in (60, 16)
    )
    result = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), gram=gram
    )
    assert outcome(result, *COLUMNS) == Counter(reference_contamination(rows, items))


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert outcome(result, *COLUMNS) == Counter(reference_contamination(rows, items))


def test_corpus_contamination_matches_reference(spark, supplied):
    rows, items = (
        queries.read_corpus_table(spark, supplied, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, _, n_hit, ids in reference_contamination(
            [row[:2] for row in rows], items
        )
    ]
    assert sorted(queries.benchmark_contamination(spark, supplied).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)
