"""Pipeline stages from raw documents to token ids. Each stage consumes the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fieldclock.llm.byte_bpe import round_trip
from fieldclock.llm.decontamination import drop_contaminated
from fieldclock.llm.jaccard_join import drop_near_duplicates
from fieldclock.llm.language_mixture import fit_languages, keep_identified
from fieldclock.llm.queries import load_vocabulary, read_corpus_table, token_digests
from fieldclock.llm.scratch import Scratch, materialize
from fieldclock.llm.suffix_dedup import remove_repeated_passages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages fitted on the ``lang`` column.

    A null ``lang`` alone doesn't exclude a document. If every ``lang`` is null, no document can be identified.
    """
    return keep_identified(docs, fit_languages(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near and exact duplicates, keeping the lowest id per cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages (over 50 words or at least 400 bytes) and recompute ``n_chars``.

    All rows are preserved, even if their text becomes empty.
    """
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, the token count, and digests of the ids and decoded bytes. Null text yields no tokens."""
    return token_digests(
        round_trip(docs.select("doc_id", "text"), load_vocabulary()), "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``. Each output is written to Parquet and read by the next stage."""
    *filter_stages, (_, final_stage) = STAGES
    source = docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            previous, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous is not source:
                scratch.discard(previous)
        return materialize(final_stage(spark, docs, sf_dir))
