"""Queries that run each operator on a full corpus table, reporting texts as digests for easy comparison.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    map_from_entries,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
)

from fieldclock.llm.byte_bpe import Vocabulary, round_trip
from fieldclock.llm.decontamination import find_contamination
from fieldclock.llm.documents import total_span_length
from fieldclock.llm.embedding_dedup import link_near_duplicates
from fieldclock.llm.jaccard_join import group_near_duplicates
from fieldclock.llm.language_mixture import fit_languages, identify_languages
from fieldclock.llm.page_differencing import extract_main_text
from fieldclock.llm.quality_ranking import classify_quality
from fieldclock.llm.substring_dedup import find_repeated_words
from fieldclock.llm.suffix_dedup import PASSAGE_WORDS, find_repeated_bytes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as held out from classifier training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_lines", "n_shared", "partner_path"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (same label, cosine similarity >= 0.93) and its group."""
    return link_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of each document, using a model trained on the documents that aren't held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        _mixture_to_json(),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, using a model trained on the labels that aren't held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = classify_quality(_read_document_texts(spark, data_dir), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids and decode it again, returning the token count and digests."""
    return token_digests(
        round_trip(
            _read_document_texts(spark, data_dir), load_vocabulary(tokenizer_dir)
        )
    )


def token_digests(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the token count and digests of a :func:`~fieldclock.llm.byte_bpe.round_trip`, plus ``extra_cols``."""
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics after removing every 400-byte substring that occurs more than once.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, which may be shorter than 400 bytes.
    """
    return find_repeated_bytes(
        _read_document_texts(spark, data_dir), n_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        total_span_length(col("passage_spans")).alias("n_passage_words"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matching benchmark items, based on word 10-gram overlap."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def fm_index_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics after keeping only the first occurrence of each word 20-gram."""
    return find_repeated_words(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        total_span_length(col("removed_spans")).alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.8 on five-word shingles."""
    return group_near_duplicates(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _mixture_to_json() -> Column:
    return to_json(map_from_entries("mixture")).alias("mixture")
