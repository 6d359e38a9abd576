"""Quality scores learned from pairwise preferences between documents.

In the Bradley-Terry model, the probability that one document is preferred to another is the logistic function of the
difference in their strengths. Strength is linear in the text features, so the weights are fitted by logistic regression
on feature differences, with no intercept. Differences don't determine an absolute quality threshold, so the threshold
is set at a quantile of the corpus.
"""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    transform,
    xxhash64,
    zip_with,
)

from fieldclock.llm.documents import ROW_KEY, join_results, row_key
from fieldclock.llm.quality_features import FEATURE_NAMES, text_features
from fieldclock.llm.scratch import Scratch, materialize

MAX_EXAMPLES = 20_000
PAIRS_PER_DOCUMENT = 4

# Strengths are clipped to +/-_MAX_STRENGTH and put in bins of width 1/_STEPS, capping the histogram at 20,001 rows.
_MAX_STRENGTH, _STEPS = 100, 100
_PAIRS_PER_TASK = 25_000


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train on 0/1 ``labels`` ``(doc_id, quality)`` and add ``strength``, ``score`` and ``predicted`` to ``docs``.

    The weights are fitted on at most ``max_examples`` documents per class; all other steps use every row. ``score`` is
    the probability of being preferred to a document at the threshold, and ``predicted`` is 1 if ``score >= 0.5``. The
    threshold is the ``drop_share`` quantile of all strengths, which defaults to the fraction of low-quality documents
    in this corpus as estimated from the labels. Documents with equal strengths always get the same prediction.

    Null text is treated as empty. Null labels, labels without an id and conflicting labels are ignored, and repeated
    labels are deduplicated. If either class is missing, there are no preference pairs and every document scores 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        features = scratch.store(_extract_features(docs))
        valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
        valid_labels = valid_labels.agg(
            F.min("quality").alias("quality"), F.max("quality").alias("highest")
        )
        valid_labels = scratch.store(
            valid_labels.filter("quality = highest").drop("highest")
        )
        labelled = scratch.store(
            features.join(valid_labels, "doc_id").dropDuplicates(ROW_KEY)
        )
        weights = _fit_weights(
            scratch.store(_build_preference_pairs(labelled, max_examples, scratch))
        )
        return _score_documents(
            docs, features, weights, labelled if drop_share is None else drop_share
        )


def rank_by_preferences(
    docs: DataFrame, preferences: DataFrame, drop_share: float
) -> DataFrame:
    """Score ``docs`` like :func:`classify_quality`, but train on all ``preferences`` ``(winner_id, loser_id)``.

    Duplicate preferences each count, and those referencing an unknown document are ignored. If several rows share an
    id, one of them represents it in training.
    """
    with Scratch(docs.sparkSession) as scratch:
        features = scratch.store(_extract_features(docs))
        features_by_id = scratch.store(
            features.groupBy("doc_id").agg(min_by("features", "tag").alias("features"))
        )
        pairs = preferences.select("winner_id", "loser_id").join(
            features_by_id.toDF("winner_id", "winner"), "winner_id"
        )
        pairs = pairs.join(features_by_id.toDF("loser_id", "loser"), "loser_id")
        return _score_documents(
            docs,
            features,
            _fit_weights(scratch.store(_feature_differences(pairs))),
            drop_share,
        )


def _extract_features(docs: DataFrame) -> DataFrame:
    return docs.select(
        *row_key(), "doc_id", text_features(col("text")).alias("features")
    )


def _build_preference_pairs(
    labelled: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    """Pair each majority-class document with ``PAIRS_PER_DOCUMENT`` minority-class documents.

    Returns the feature differences of the pairs. Sampling is deterministic and depends only on the texts.
    """

    def sample_class(quality: int, output_col: str) -> DataFrame:
        sample = (
            labelled.filter(col("quality") == quality)
            .orderBy("tag")
            .limit(max_examples)
        )
        row_index = row_number().over(Window.orderBy("tag")) - 1
        return scratch.store(
            sample.select(row_index.alias("number"), col("features").alias(output_col))
        )

    class_samples = [sample_class(1, "winner"), sample_class(0, "loser")]
    (n_minority, minority), (_, majority) = sorted(
        ((df.count(), df) for df in class_samples), key=lambda item: item[0]
    )
    minority_indices = [
        pmod(xxhash64("number", lit(salt)), lit(max(n_minority, 1)))
        for salt in range(PAIRS_PER_DOCUMENT)
    ]
    return _feature_differences(
        majority.withColumn("number", explode(array(*minority_indices))).join(
            minority, "number"
        )
    )


def _feature_differences(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        zip_with("winner", "loser", lambda a, b: a - b).alias("difference")
    )


def _fit_weights(differences: DataFrame) -> list[float]:
    n_pairs = differences.count()
    if not n_pairs:
        return [0.0] * len(FEATURE_NAMES)
    # Include each pair in both orders. This leaves the loss unchanged and gives the solver two classes.
    symmetric_pairs = differences.repartition(
        math.ceil(n_pairs / _PAIRS_PER_TASK)
    ).select("difference", explode(lit([0.0, 1.0])).alias("label"))
    signed_difference = transform(
        "difference", lambda value: value * (2 * col("label") - 1)
    )
    examples = symmetric_pairs.select(
        "label", array_to_vector(signed_difference).alias("features")
    )
    model = LogisticRegression(
        family="binomial", fitIntercept=False, regParam=0.002, maxIter=60
    ).fit(examples)
    return model.coefficients.toArray().tolist()


def _score_documents(
    docs: DataFrame,
    features: DataFrame,
    weights: list[float],
    labels_or_fraction: DataFrame | float,
) -> DataFrame:
    """Score ``docs``. ``labels_or_fraction`` is the fraction to drop, or the labelled rows to estimate it from."""
    terms = zip_with("features", lit(weights), lambda value, weight: value * weight)
    strength = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    strengths = materialize(
        features.groupBy(*ROW_KEY).agg(
            F.max(strength).alias("strength"), count("*").alias("n_rows")
        )
    )
    threshold = 0.0
    if any(weights):
        bin_centres, counts = _strength_histogram(
            strengths, col("strength"), col("n_rows")
        )
        drop_fraction = (
            _estimate_drop_fraction(bin_centres, counts, labels_or_fraction, strength)
            if isinstance(labels_or_fraction, DataFrame)
            else labels_or_fraction
        )
        threshold = _histogram_quantile(bin_centres, counts, drop_fraction)

    def build_prediction_columns(result: Column) -> dict[str, Column]:
        score = 1 / (1 + exp(threshold - result.strength))
        return {
            "strength": result.strength,
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
        }

    return join_results(docs, strengths, build_prediction_columns)


def _estimate_drop_fraction(
    bin_centres: np.ndarray, counts: np.ndarray, labelled: DataFrame, strength: Column
) -> float:
    """Estimate the corpus's low-quality fraction from a cutoff on the labelled set, whose class balance may differ."""
    cutoff = _histogram_quantile(
        *_strength_histogram(labelled, strength, lit(1)),
        1 - labelled.agg(avg("quality")).first()[0],
    )
    return counts[bin_centres < cutoff].sum() / counts.sum()


def _strength_histogram(
    df: DataFrame, strength: Column, weight: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of the non-empty strength bins in ascending order, and the weighted row count of each."""
    bin_id = floor(
        greatest(least(strength, lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH)) * _STEPS
    )
    bin_ids, counts = np.array(
        sorted(df.groupBy(bin_id).agg(F.sum(weight)).collect())
    ).T
    return (bin_ids + 0.5) / _STEPS, counts


def _histogram_quantile(
    bin_centres: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the midpoint between adjacent bins where the cumulative fraction of rows is closest to ``quantile``."""
    edges = np.concatenate(
        [[-np.inf], (bin_centres[1:] + bin_centres[:-1]) / 2, [np.inf]]
    )
    cumulative_counts = np.append(0, np.cumsum(counts))
    return float(
        np.clip(
            edges[
                np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
            ],
            bin_centres[0] - 1,
            bin_centres[-1] + 1,
        )
    )
