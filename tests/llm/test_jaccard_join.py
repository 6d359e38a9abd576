"""Tests for near-duplicate document grouping against all-pairs Jaccard similarity."""

import random
from collections import Counter

import pytest

from fieldclock.llm import queries
from fieldclock.llm.components import connected_components
from fieldclock.llm.jaccard_join import (
    JoinSettings,
    choose_size_boundary,
    group_near_duplicates,
)
from fieldclock.llm.scratch import Scratch
from fieldclock.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_documents,
    outcome,
    generate_text,
    reference_shingle_components,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def test_handles_edge_cases_transitive_matches_and_exact_threshold(
    spark, as_on_a_cluster
):
    chain = [generate_text(30, 120)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 2))
    # Sharing 8 of 10 shingles meets the 80% threshold; 7 of 9 does not.
    threshold_texts = [
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("p", 14), ("p", 12), ("q", 13), ("q", 11))
    ]
    rows = make_edge_case_documents() + list(enumerate(chain + threshold_texts, 1_000))
    expected = reference_shingle_components(rows)
    assert outcome(group_near_duplicates(documents(spark, rows)), *COLUMNS) == Counter(
        expected
    )
    assert [component_id for *_, component_id in expected[-5:]] == [
        1_000,
        1_013,
        1_013,
        1_015,
        1_016,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(1, 50, crowd=10**6, tile_size=7, boundary=4),
        JoinSettings(1, 70, crowd=5, tile_size=7, boundary=100),
        JoinSettings(1, 60, crowd=5, boundary=0),
    ],
    ids=["mixed without leaders", "all light", "all heavy"],
)
def test_all_join_strategies_match_reference(spark, settings):
    rng, token_lists = random.Random(4), []
    for _ in range(90):
        base_tokens = rng.sample(range(150), rng.randint(1, 12))
        token_lists += [
            base_tokens[rng.randrange(3) :] + rng.sample(range(150), rng.randrange(3))
            for _ in range(3)
        ]
    rows = [
        (doc_id, " ".join(map(str, tokens)))
        for doc_id, tokens in enumerate(token_lists)
    ]
    expected = reference_shingle_components(rows, 1, settings.min_percent)
    assert outcome(
        group_near_duplicates(documents(spark, rows), settings), *COLUMNS
    ) == Counter(expected)
    assert 90 < len({component_id for *_, component_id in expected}) < 240


def test_size_boundary_depends_on_estimated_cost(spark):
    def make_signature(n: int, list_length: int) -> tuple:
        return (
            [{"length": list_length, "outsiders": list_length - 1, "is_outsider": True}]
            * n,
        )

    schema = "signature array<struct<length:long,outsiders:long,is_outsider:boolean>>"
    for posting_list_length, boundary in ((2, 0), (8, 10), (500, 60)):
        signatures = create_local_dataframe(
            spark,
            [make_signature(n, posting_list_length) for n in (6, 10, 60, 4_000)],
            schema,
        )
        assert choose_size_boundary(signatures) == boundary


def test_connected_components_of_chain_and_star_across_tasks(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
        (200, 100),
    ]
    with Scratch(spark) as scratch:
        result = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"),
            scratch,
            links_per_task=40,
        )
        expected = [(node, 0) for node in range(1, 60)] + [
            (node, 100) for node in [*range(101, 140), 200]
        ]
        assert sorted(result.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_corpus_near_duplicates_match_reference(spark, small_corpus, small_texts):
    assert sorted(
        queries.shingle_near_duplicates(spark, small_corpus).collect()
    ) == sorted(reference_shingle_components(small_texts))
