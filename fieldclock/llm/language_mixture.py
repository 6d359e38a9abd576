"""Language identification for texts that may mix languages.

Each word is assumed to come from one language, with a likelihood computed from its letter n-grams. Expectation-
maximisation (EM) estimates a text's language proportions. Languages are then added in descending order of proportion
while each improves the log-likelihood by more than a penalty, so an isolated word doesn't make a text multilingual.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from fieldclock.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    to_list_array,
    iter_chunk_slices,
    to_python_strings,
    ranges,
    iter_text_chunks,
)
from fieldclock.llm.documents import with_derived_columns
from fieldclock.llm.shipping import broadcast_model

UNDETERMINED = "und"

# These two limits cap the model size, and so the data collected and broadcast, regardless of the corpus.
MAX_LANGUAGES = 256
BUCKET_BITS = 16

_ORDERS = 3
_MULTIPLIER = np.uint32(0x9E3779B1)
# Scripts without spaces are split into words of this many letters.
_LONGEST_WORD = 24
# The weight of the all-language average in each language's n-gram frequencies.
_SMOOTHING = 0.02
# Caps the log-likelihood a language can lose on a single word, relative to that word's most likely language.
_MAX_EVIDENCE = 12.0
_FIRST_STEPS, _REFIT_STEPS = 8, 4

_GUESS = (
    "lang_pred string, score double, mixture array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities for each n-gram hash bucket, and a mask of the buckets seen in training."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    seen: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model on the letter 1- to 3-grams of each ``text`` with a ``lang``. Texts without letters are ignored."""
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"), "text"
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    partial_counts = labelled.toDF("lang", "text").mapInArrow(
        _count_ngrams, "lang string, bucket int, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((2**BUCKET_BITS, len(languages)))
    lang_indices = pc.index_in(
        totals["lang"], value_set=pa.array(languages, totals["lang"].type)
    )
    counts[totals["bucket"].to_numpy(), lang_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()
    frequencies = counts / counts.sum(axis=0)
    average = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * average + 1e-12
    # All n-gram orders cover the same letters, so their log-probabilities are averaged rather than summed.
    return LanguageModel(
        tuple(languages),
        (np.log(smoothed) / _ORDERS).astype(np.float32),
        counts.any(axis=1),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``mixture``, the languages of the full ``text`` by descending share, and ``lang_pred``, the top language.

    ``score`` is the top language's share times the fraction of letters seen in training, so it is low for both mixed
    texts and unseen scripts. Each language incurs a log-likelihood penalty of ``penalty * log(1 + n_words)``. Ties go
    to the language that sorts first. A text that is null or has no letters is labelled ``und`` with score 0 and an
    empty mixture, as is every text if the model is empty.
    """
    prediction = _predict_languages(docs.sparkSession, model, penalty)
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {
            name: result[name] for name in ("lang_pred", "score", "mixture")
        },
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4, penalty: float = 2.0
) -> DataFrame:
    """Return the rows whose :func:`identify_languages` score exceeds ``min_score``, unchanged."""
    return docs.filter(
        _predict_languages(docs.sparkSession, model, penalty).score > min_score
    )


def select_mixtures(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate language shares (languages x texts) from word likelihoods (languages x words) by forward selection."""
    n_languages = len(likelihoods)
    uniform_shares = np.full((n_languages, len(n_words)), 1 / n_languages, np.float32)
    dense_shares, _ = _run_em(likelihoods, n_words, uniform_shares, _FIRST_STEPS)
    ranks = np.argsort(np.argsort(-dense_shares, axis=0, kind="stable"), axis=0)

    best_shares = np.zeros_like(dense_shares)
    best_scores = np.full(len(n_words), -np.inf)
    active_indices = np.arange(len(n_words))
    for n_selected in range(1, n_languages + 1):
        initial = np.where(
            ranks[:, active_indices] < n_selected, dense_shares[:, active_indices], 0
        )
        shares, scores = _run_em(
            likelihoods,
            n_words,
            initial / initial.sum(axis=0),
            _REFIT_STEPS if n_selected > 1 else 0,
        )
        scores -= n_selected * penalty * np.log1p(n_words)
        improved = scores > best_scores[active_indices]
        if not improved.any():
            break
        active_indices = active_indices[improved]
        best_shares[:, active_indices], best_scores[active_indices] = (
            shares[:, improved],
            scores[improved],
        )
        likelihoods = likelihoods.compress(np.repeat(improved, n_words), axis=1)
        n_words = n_words[improved]
    return best_shares


def _run_em(
    likelihoods: np.ndarray, n_words: np.ndarray, shares: np.ndarray, n_steps: int
) -> tuple[np.ndarray, ...]:
    """Refine ``shares`` by expectation-maximisation, and return them with each text's log-likelihood."""
    text_starts = lengths_to_offsets(n_words)[:-1]
    for _ in range(n_steps):
        responsibilities = np.repeat(shares, n_words, axis=1) * likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        totals = np.add.reduceat(responsibilities, text_starts, axis=1)
        # Flush tiny shares to zero to avoid slow arithmetic on subnormal floats.
        totals[totals < 1e-9] = 0
        shares = totals / totals.sum(axis=0)
    word_likelihoods = (np.repeat(shares, n_words, axis=1) * likelihoods).sum(axis=0)
    return shares, np.add.reduceat(
        np.log(word_likelihoods), text_starts, dtype=np.float64
    )


def _predict_languages(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    model_bc = broadcast_model(spark, model)

    @arrow_udf(_GUESS)
    def language_mixture(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        max_bytes = 4 * CHUNK_BYTES // max(len(model_bc.value.languages), 4)
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, max_bytes):
                yield _build_prediction_structs(
                    *_infer_mixtures(texts[chunk_slice], model_bc.value, penalty),
                    model_bc.value.languages,
                )

    return language_mixture("text")


def _infer_mixtures(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language shares (texts x languages) and the fraction of its letters seen in training."""
    shares = np.zeros((len(texts), len(model.languages)))
    coverage = np.zeros(len(texts))
    letters, offsets = _extract_letters(texts)
    starts = _word_starts(letters)
    if len(starts) and model.languages:
        buckets = _ngram_buckets(letters)
        letter_log_probs = sum(
            model.log_probabilities.take(bucket_ids, axis=0) for bucket_ids in buckets
        )
        word_log_probs = np.ascontiguousarray(
            np.add.reduceat(letter_log_probs, starts).T
        )
        likelihoods = np.exp(
            np.maximum(word_log_probs - word_log_probs.max(axis=0), -_MAX_EVIDENCE)
        )
        n_words = np.diff(np.searchsorted(starts, offsets))
        shares[n_words > 0] = select_mixtures(
            likelihoods, n_words[n_words > 0], penalty
        ).T

        is_letter = letters > 0
        n_unknown = np.diff(
            np.searchsorted(
                np.flatnonzero(is_letter & ~model.seen.take(buckets[0])), offsets
            )
        )
        n_letters = np.diff(offsets) - np.diff(
            np.searchsorted(np.flatnonzero(~is_letter), offsets)
        )
        coverage = 1 - n_unknown / np.maximum(n_letters, 1)
    return shares, coverage


def _build_prediction_structs(
    shares: np.ndarray, coverage: np.ndarray, languages: tuple[str, ...]
) -> pa.StructArray:
    labels = pa.array([UNDETERMINED, *languages])
    shares = np.column_stack([np.zeros(len(shares)), shares])
    order = np.argsort(-shares, axis=1, kind="stable")
    ranked = np.take_along_axis(shares, order, axis=1)
    entries = pa.StructArray.from_arrays(
        [labels.take(order[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
    )
    columns = [
        labels.take(order[:, 0]),
        ranked[:, 0] * coverage,
        to_list_array(entries, lengths_to_offsets((ranked > 0).sum(axis=1))),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "mixture"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        for lang in chunk["lang"].unique():
            letters, _ = _extract_letters(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            for buckets in _ngram_buckets(letters):
                counts_by_lang[lang.as_py()] += np.bincount(
                    buckets, minlength=2**BUCKET_BITS
                )
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of all words, each word terminated by one 0, and the offsets of the texts."""
    strings = to_python_strings(texts)
    code_points = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_lookup.take(code_points)
    is_separator = letters == 0
    is_redundant = is_separator & np.append(True, is_separator[:-1])
    offsets = lengths_to_offsets([len(text) + 1 for text in strings])
    return letters[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


def _word_starts(letters: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(letters == 0)
    starts = np.append(0, ends + 1)[:-1]
    n_parts = (ends - starts - 1) // _LONGEST_WORD + 1
    return np.repeat(starts, n_parts) + _LONGEST_WORD * ranges(
        np.zeros_like(starts), n_parts
    )


def _ngram_buckets(letters: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram ending at each position, per order. N-grams never span two words."""
    follows_letter = np.append(False, letters[:-1] > 0)[: len(letters)]
    buckets, hashes = [], np.zeros_like(letters)
    for order in range(_ORDERS):
        hashes = (
            np.roll(hashes, 1) * follows_letter + letters + np.uint32((order + 1) << 21)
        ) * _MULTIPLIER
        hashes ^= hashes >> 15
        buckets.append(((hashes * _MULTIPLIER) >> (32 - BUCKET_BITS)).astype(np.intp))
    return buckets
