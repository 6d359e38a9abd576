"""K-means segmentation with non-empty clusters, numbered in centroid order."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, avg, col, lit, struct

from fieldclock.domain import SEED
from fieldclock.session import map_concurrently
from fieldclock.sources.workspace import materialize

# K-means converges to a local optimum, so run several initializations and keep the best.
N_STARTS = 6
MAX_STARTS = 60


def with_segments(
    points: DataFrame, feature_cols: Sequence[str], n_segments: int
) -> DataFrame:
    """Add each point's ``segment_no`` (1-based, in ascending centroid order) and its centroid array, ``centre``.

    If there are at most ``n_segments`` distinct points, each gets its own segment.
    """
    distinct_points = points.select(*feature_cols).distinct().take(n_segments + 1)
    if len(distinct_points) <= n_segments:
        centroids = distinct_points or [(0.0,) * len(feature_cols)]
    elif n_segments == 1:
        centroids = points.agg(*map(avg, feature_cols)).collect()
    else:
        centroids = _fit_best_centroids(points, feature_cols, n_segments)
    candidates = [
        struct(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(feature_cols, centroid, strict=True)
            ).alias("distance"),
            lit(segment_no).alias("segment_no"),
            lit(centroid).alias("centre"),
        )
        for segment_no, centroid in enumerate(sorted(map(list, centroids)), start=1)
    ]
    nearest = array_min(array(*candidates))
    return points.withColumns(
        {"segment_no": nearest["segment_no"], "centre": nearest["centre"]}
    )


def _fit_best_centroids(
    points: DataFrame, feature_cols: Sequence[str], n_segments: int
) -> list[list[float]]:
    # Initial centroids are sampled by row position, so sort to make them independent of the storage layout.
    sorted_points = materialize(points.select(*feature_cols).orderBy(*feature_cols))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sorted_points)

    def fit_kmeans(seed: int) -> tuple[float, list] | None:
        model = KMeans(
            k=n_segments, seed=seed, initSteps=1, maxIter=1000, tol=1e-12
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            return model.summary.trainingCost, [
                centroid.tolist() for centroid in model.clusterCenters()
            ]
        return None

    for first_seed in range(SEED, SEED + MAX_STARTS, N_STARTS):
        results = map_concurrently(
            points.sparkSession, fit_kmeans, range(first_seed, first_seed + N_STARTS)
        )
        if any(results):
            _, centroids = min(filter(None, results))
            return centroids
    raise ArithmeticError(
        f"Each of {MAX_STARTS} starts left a segment empty; ask for fewer segments."
    )
