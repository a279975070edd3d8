"""Trip segmentation using k-means on log-transformed distance, duration and fare."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fareweather.frames import extend, create_local_dataframe, materialize, named
from fareweather.functions.literals import double
from fareweather.functions.trips import minutes
from fareweather.session import run_concurrently

FEATURES = {
    "centre_miles": "ln(trip_distance)",
    "centre_minutes": f"ln({minutes('duration_seconds')})",
    "centre_fare": "ln(fare_amount)",
}

_GRID_CELL_KEYS = {f"{feature}_cell": f"floor({feature} * 10)" for feature in FEATURES}
_RESTARTS = 3
_MAX_LLOYD_STEPS = 1000
# Squared distances up to this value are treated as floating-point rounding error.
_SQUARED_DISTANCE_TOLERANCE = 1e-24


def trip_segments(clean: DataFrame, segments: int = 6, seed: int = 0) -> DataFrame:
    """Fit ``segments`` centroids, numbered by ascending mileage, and count the trips per cluster.

    The first scan aggregates trips into a fine grid, and Spark's k-means is fitted on the weighted
    cell means. The second scan assigns each trip to its nearest centroid. A missing or empty
    cluster is reseeded at the trip farthest from the other centroids, unless every trip already
    coincides with a centroid.

    Raises ``RuntimeError`` if k-means does not converge.
    """
    points_df = clean.select(*named(**FEATURES))
    centroids = np.exp(_fit_kmeans(points_df, segments, seed)).tolist()
    counts = _count_cluster_members(points_df, centroids)
    while 0 < len(counts) < segments:
        farthest = (
            _with_distances(points_df, list(counts))
            .orderBy(desc("least"), *FEATURES)
            .first()
        )
        if farthest.least <= _SQUARED_DISTANCE_TOLERANCE:
            break
        counts = _count_cluster_members(
            points_df, [*counts, np.exp(farthest[: len(FEATURES)]).tolist()]
        )
    return create_local_dataframe(
        clean.sparkSession,
        [
            (segment, counts[centroid], *centroid)
            for segment, centroid in enumerate(counts, start=1)
        ],
        {"segment": "bigint", "trips": "bigint", **dict.fromkeys(FEATURES, "double")},
    )


def _fit_kmeans(points_df: DataFrame, k: int, seed: int) -> list[np.ndarray]:
    """Return up to ``k`` centroids from the lowest-cost restart of weighted k-means."""
    means = {feature: f"avg({feature})" for feature in FEATURES}
    grid_df = points_df.groupBy(*named(**_GRID_CELL_KEYS)).agg(
        *named(trips="count(*)", **means)
    )
    cells_df = materialize(grid_df.sortWithinPartitions(*_GRID_CELL_KEYS))
    if len(first_cells := cells_df.select(*FEATURES).take(k + 1)) <= k:
        # One centroid per cell is the exact optimum, which cannot be requested from KMeans.
        return [np.array(cell) for cell in first_cells]
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(cells_df)
    estimators = (
        KMeans(k=k, weightCol="trips", maxIter=_MAX_LLOYD_STEPS, seed=seed + restart)
        for restart in range(_RESTARTS)
    )
    models = run_concurrently(
        points_df.sparkSession, [partial(kmeans.fit, train_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_LLOYD_STEPS:
        raise RuntimeError(f"The segments did not converge in {_MAX_LLOYD_STEPS} steps")
    return best_model.clusterCenters()


def _count_cluster_members(points_df: DataFrame, centroids: list) -> dict[tuple, int]:
    """Count trips per non-empty cluster, breaking distance ties by centroid sort order."""
    if not centroids:
        return {}
    sorted_centroids = sorted(map(tuple, centroids))
    clusters = _with_distances(points_df, sorted_centroids).groupBy(
        expr("array_position(distances, least)")
    )
    return {
        sorted_centroids[pos - 1]: count
        for pos, count in sorted(clusters.count().collect())
    }


def _with_distances(points_df: DataFrame, centroids: list) -> DataFrame:
    """Add squared log-space ``distances`` to centroids given in miles, minutes and dollars."""
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - {double(coord)}, 2)"
            for feature, coord in zip(FEATURES, np.log(centroid))
        )
        for centroid in centroids
    )
    return extend(
        points_df, distances=f"array({distances})", least="array_min(distances)"
    )
