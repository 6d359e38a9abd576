"""Tests for language identification and quality scoring. The languages and noisy texts defined here are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pytest import approx

from fieldclock.llm import language_mixture, queries
from fieldclock.llm.language_mixture import (
    fit_languages,
    identify_languages,
    keep_identified,
    select_mixtures,
)
from fieldclock.llm.quality_ranking import classify_quality, rank_by_preferences
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from tests.support import assert_same_rows, index_by_key, to_pandas

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return fit_languages(
        documents(
            spark,
            [*rows, (7, None, "dd"), (8, "12 !", "dd"), (9, "qqq", None)],
            LABELLED_DOCUMENT_SCHEMA,
        )
    )


def test_identifies_languages_and_proportions(spark, model):
    texts = [
        generate_text(50, 100, "cc").upper(),
        f"{generate_text(51, 60, 'aa')}\n{generate_text(52, 140, 'bb')}",
        f"{generate_text(53, 2_000, 'aa')} {generate_text(54, 1, 'bb')}",
        f"{generate_text(55, 300, 'aa')} {generate_text(56, 50_000, 'cc')}",
        " ".join(generate_text(57, 100, lang) for lang in SYLLABLES),
        "漢字" * 50,
    ]
    docs = documents(spark, enumerate(texts))
    result = index_by_key(identify_languages(docs, model), "doc_id")
    assert model.languages == ("aa", "bb", "cc")
    assert [dict(result[doc_id].mixture) for doc_id in range(5)] == [
        {"cc": 1},
        approx({"bb": 0.7, "aa": 0.3}, abs=0.01),
        {"aa": 1},
        approx({"cc": 0.994, "aa": 0.006}, abs=0.001),
        approx(dict.fromkeys(SYLLABLES, 1 / 3), abs=0.01),
    ]
    assert (result[1].lang_pred, result[1].score, result[5].score) == (
        "bb",
        approx(0.7, abs=0.01),
        0,
    )
    assert outcome(keep_identified(docs, model), "doc_id") == Counter(
        [(0,), (1,), (2,), (3,)]
    )


def test_tie_selects_first_language():
    assert select_mixtures(
        np.ones((3, 4), np.float32), np.array([4]), 2.0
    ).T.tolist() == [[1, 0, 0]]


def test_assigns_language_only_to_text_with_letters(spark, model):
    rows = [*make_edge_case_documents(), (5, "12 ?! ² \U0001f600")]
    result = outcome(
        identify_languages(documents(spark, rows), model),
        "doc_id",
        "text",
        "lang_pred",
        "score",
    )
    assert Counter(row[:2] for row in result.elements()) == Counter(rows)
    for _, text, lang, score in result:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_fit_accepts_empty_input_and_rejects_too_many_languages(spark, monkeypatch):
    empty_model = fit_languages(documents(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert outcome(
        identify_languages(documents(spark, [(1, "abc")]), empty_model), "lang_pred"
    ) == {("und",): 1}
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    monkeypatch.setattr(language_mixture, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_languages(
            documents(spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_DOCUMENT_SCHEMA)
        )


def test_held_out_accuracy_without_label_leakage(spark, supplied, tmp_path):
    docs, labels = (
        queries.read_corpus_table(spark, supplied, name)
        for name in ("documents", "labels")
    )
    held_out = queries.is_held_out()
    docs.withColumn("lang", when(held_out, "xx").otherwise(docs.lang)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.withColumn(
        "quality", F.abs(held_out.cast("int") - labels.quality)
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")

    languages = queries.document_languages(spark, str(tmp_path))
    assert_same_rows(languages, queries.document_languages(spark, supplied))
    eval_df = to_pandas(languages.where("held_out").join(docs, "doc_id"))
    assert (
        250 < len(eval_df) < 400 and (eval_df.lang_pred == eval_df.lang).mean() > 0.98
    )

    eval_df = to_pandas(
        queries.document_quality(spark, str(tmp_path))
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert (
        (eval_df.predicted == eval_df.quality).groupby(eval_df.quality).mean() > 0.9
    ).all()
    assert (eval_df.predicted == (eval_df.score >= 0.5)).all()


def generate_noisy_text(seed: int, noise_fraction: float) -> str:
    return " ".join(
        word + "###" * (position < 100 * noise_fraction)
        for position, word in enumerate(generate_text(seed, 100).split())
    )


def test_threshold_depends_on_corpus_not_label_balance(spark):
    rows = [
        (doc_id, generate_noisy_text(doc_id, doc_id % 10 == 0))
        for doc_id in range(1_000, 1_200)
    ]
    labels = [(doc_id, doc_id % 10 // 5) for doc_id in range(1_000, 1_100, 5)]
    labels += [(1_001, None), (1_002, 0), (1_002, 1), (None, 0), (1_005, 1), (-77, 0)]
    scored = classify_quality(
        documents(spark, rows + make_edge_case_documents()),
        documents(spark, labels, LABEL_SCHEMA),
        max_examples=8,
    )
    result = outcome(scored, "doc_id", "text", "score", "predicted")
    assert Counter(row[:2] for row in result.elements()) == Counter(
        rows + make_edge_case_documents()
    )
    assert all(0 <= score <= 1 for _, _, score, _ in result)
    assert all(
        predicted == (i % 10 > 0)
        for i, _, _, predicted in result
        if i in range(1_000, 1_200)
    )
    assert len({score for _, text, score, _ in result if not text}) == 1


def test_learns_ranking_from_preferences_and_applies_quantile_cutoff(spark):
    docs = documents(
        spark,
        [(doc_id, generate_noisy_text(doc_id, doc_id / 100)) for doc_id in range(100)],
    )
    pairs = [
        (winner_id, loser_id)
        for winner_id in range(0, 100, 2)
        for loser_id in range(winner_id + 4, 100, 6)
    ]
    preferences = documents(
        spark, [*pairs, (None, 1), (5, 777), (4, 4)], "winner_id long, loser_id long"
    )
    scored = to_pandas(rank_by_preferences(docs, preferences, drop_share=0.3))
    held_out = scored[scored.doc_id % 2 == 1]
    assert held_out.strength.rank().corr(held_out.doc_id) < -0.97
    assert scored.predicted.sum() == 70


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a"), (2, None)], [(1, 1)])]
)
def test_scores_default_to_half_without_preference_pairs(spark, rows, labels):
    scored = classify_quality(
        documents(spark, rows), documents(spark, labels, LABEL_SCHEMA)
    )
    assert outcome(scored, "score", "predicted") == Counter({(0.5, 1): len(rows)})
