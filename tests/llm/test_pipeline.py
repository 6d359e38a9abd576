"""Tests for the pipeline from raw documents to token ids, using a synthetic corpus with known cases for each stage."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from fieldclock.llm.queries import load_vocabulary
from fieldclock.llm.scratch import Scratch, materialize
from fieldclock.sources.workspace import path_exists, shared_folder
from tests.llm.corpora import documents, edited, outcome, generate_text, sha256

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def write_corpus(spark, output_dir, rows: list[tuple], items: list[tuple]) -> str:
    docs = documents(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    documents(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    original = generate_text(1, 300)
    passage = generate_text(2, 100)
    question = generate_text(3, 12)
    duplicate_text = generate_text(4, 100)
    clean_rows = [
        (0, generate_text(5, 20_000), "aa"),
        (1, generate_text(6, 80, "bb"), "bb"),
        (None, generate_text(7, 3), None),
        (2, original, "aa"),
    ]
    unknown_language_rows = [
        (10, None, "aa"),
        (11, "", None),
        (12, "1234 ?!", "bb"),
        (13, generate_text(8, 50, "cc"), None),
    ]
    duplicate_rows = [
        (20, original.upper(), "aa"),
        (21, edited(original, 1, 3), "aa"),
        (22, duplicate_text, "aa"),
    ]
    shared_passage_rows = [
        (30, f"{generate_text(10, 40)} ({passage})", "aa"),
        (31, f"[{passage}] {generate_text(11, 40)}", "aa"),
    ]
    contaminated_rows = [(40, f"{generate_text(9, 40)} {question.title()}.", "aa")]
    rows = [
        *clean_rows,
        (22, duplicate_text, "aa"),
        *unknown_language_rows,
        *duplicate_rows,
        *shared_passage_rows,
        *contaminated_rows,
    ]
    sf_dir = write_corpus(spark, tmp_path, rows, [(1, question), (None, None)])

    trimmed_rows = [
        (doc_id, text.replace(passage, ""), lang)
        for doc_id, text, lang in shared_passage_rows
    ]
    expected_changes = [
        (unknown_language_rows, []),
        (duplicate_rows, []),
        (shared_passage_rows, trimmed_rows),
        (contaminated_rows, []),
    ]
    docs, expected = spark.read.parquet(f"{sf_dir}/documents.parquet"), Counter(rows)
    for (_, stage), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        expected = expected - Counter(removed) + Counter(added)
        assert (
            docs.dtypes == input_docs.dtypes
            and outcome(docs, "doc_id", "text", "lang") == expected
        )
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()
    vocabulary = load_vocabulary()
    assert {row.doc_id: row.decoded_sha256 for row in tokens} == {
        doc_id: sha256(text) for doc_id, text, _ in expected
    }
    decoded = vocabulary.decode(pa.array([row.token_ids for row in tokens])).to_pylist()
    assert list(map(sha256, decoded)) == [row.decoded_sha256 for row in tokens]


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(
    spark, as_on_a_cluster
):
    def make_numbered_words(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(n_words))

    (
        over_word_limit,
        at_word_limit,
        repeated_in_doc,
        over_byte_limit,
        over_both_limits,
    ) = map(
        make_numbered_words, ["é", "b", "c", "d" * 50, "e" * 9], [51, 50, 51, 10, 60]
    )
    assert len(over_word_limit.encode()) < 400
    cases = [
        (f"ж {over_word_limit} one", "ж  one"),
        ("two\t" + over_word_limit.replace(" ", "\n") + "\nthree", "two\t\nthree"),
        (over_word_limit, ""),
        (f"four {at_word_limit} five",) * 2,
        (f"six {at_word_limit} seven",) * 2,
        (f"{repeated_in_doc} and {repeated_in_doc}", " and "),
        (f"({over_byte_limit}) {over_word_limit} ({over_both_limits})", "()  ()"),
        (f"[{over_both_limits}] or [{over_byte_limit}]", "[] or []"),
        ("", ""),
        (None, None),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result = outcome(
        corpus_pipeline.cut_repeated_passages(spark, docs, ""), "doc_id", "text"
    )
    assert result == Counter(
        (doc_id, expected_text) for doc_id, (_, expected_text) in enumerate(cases)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_scratch_tables_use_shared_folder_and_are_cleaned_up_on_failure(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    with pytest.raises(OSError, match="simulated"), Scratch(spark) as scratch:
        (file,) = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        raise OSError("simulated crash")
    assert shared_folder(spark).removeprefix("file:") in file and not path_exists(
        spark, file
    )
    assert spark.conf.get(config_key) == original_value
