"""Tests for embedding near-duplicate detection against all-pairs cosine similarity."""

import math
from collections import Counter

import numpy as np

from fieldclock.llm import queries
from fieldclock.llm.embedding_dedup import link_near_duplicates
from tests.llm.corpora import documents
from tests.support import index_by_key

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_with_similarity(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.standard_normal(vectors.shape)
    noise -= unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def test_recall_at_threshold_and_exact_counts_in_dense_cluster(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    near, far = rng.standard_normal((2, 300, 64))
    dense_cluster = make_vectors_with_similarity(
        np.repeat(rng.standard_normal((1, 64)), 60, axis=0), 0.997, rng
    )
    vectors = np.vstack(
        [
            near,
            make_vectors_with_similarity(near, 0.930001, rng),
            far,
            make_vectors_with_similarity(far, 0.929999, rng),
            dense_cluster,
            dense_cluster,
        ]
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    result = index_by_key(
        link_near_duplicates(documents(spark, rows, VECTOR_SCHEMA), tile_size=16),
        "vec_id",
    )

    linked_ids = [vec_id for vec_id in range(300) if result[vec_id].n_links]
    assert len(linked_ids) >= 0.97 * 300
    assert all(
        result[i][1:] == (1, i, True) and result[i + 300][1:] == (1, i, False)
        for i in linked_ids
    )
    assert all(result[vec_id][1:] == (0, vec_id, True) for vec_id in range(600, 1_200))
    assert all(
        result[vec_id][1:] == (119, 1_200, vec_id == 1_200)
        for vec_id in range(1_200, 1_320)
    )


def test_handles_edge_case_vectors_and_transitive_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    chain = [
        (40 - step, [math.cos(step / 5), math.sin(step / 5)], 1) for step in range(4)
    ]
    duplicates = [
        (50, [1e300, 1e300], 3),
        (51, [1e-300, 1e-300], 3),
        (None, [2.0, 2.0], 3),
        *[(60, [1.0, 2.0], 4)] * 2,
    ]
    result = link_near_duplicates(
        documents(spark, singletons + chain + duplicates, VECTOR_SCHEMA)
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [
            (40, 1, 37, False),
            (39, 2, 37, False),
            (38, 2, 37, False),
            (37, 1, 37, True),
        ]
        + [
            (50, 2, 50, True),
            (51, 2, 50, False),
            (None, 2, 50, False),
            (60, 1, 60, True),
            (60, 1, 60, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(documents(spark, [], VECTOR_SCHEMA)).collect() == []


def test_corpus_link_counts_match_brute_force(spark, small_corpus):
    rows = queries.read_corpus_table(spark, small_corpus, "embeddings").collect()
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    result = queries.embedding_near_duplicates(spark, small_corpus).select(
        "vec_id", "n_links"
    )
    assert dict(result.collect()) == dict(
        zip(ids.tolist(), n_links.tolist(), strict=True)
    )
