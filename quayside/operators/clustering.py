"""K-means clustering for 2D points.

A single scan pre-aggregates the points into a fixed grid, which makes MLlib's iterations cheap.
The resulting centroids are then refined on the full dataset, which takes only a few more scans.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from quayside.functions.sql import exprs
from quayside.plans.scratch import checkpoint
from quayside.sources.tables import create_literal_df

CLUSTER_COLUMNS = {
    "cluster": "int",
    "x": "double",
    "y": "double",
    "points": "bigint",
    "squared_error": "double",
}

_GRID_CELLS_PER_SIDE = 128
_GRID_STEPS = 60

Point = tuple[float, float]


def k_means(points: DataFrame, k: int, tolerance: float, seed: int = 0) -> DataFrame:
    """Group finite (`x`, `y`) points into `k` clusters, capped at the number of distinct points.

    Clusters are numbered from 1, ordered by x, then y. Each point is assigned to the nearest
    centroid, with ties going to the lower number. No cluster is empty, and each centroid is within
    `tolerance` of the mean of its points.
    """
    centroids = _initialize_centroids(points, k, tolerance / 4, seed)
    clusters: list[Row] = []
    while centroids:
        clusters = _summarize_clusters(points, centroids)
        means = [
            cluster.mean if cluster.varied else cluster.farthest for cluster in clusters
        ]
        by_error = sorted(
            clusters, key=lambda cluster: cluster.squared_error, reverse=True
        )
        extra_centroids = [cluster.farthest for cluster in by_error if cluster.varied][
            : k - len(clusters)
        ]
        has_all_clusters = not extra_centroids and len(clusters) == len(centroids)
        if (
            has_all_clusters
            and np.hypot(*np.subtract(means, centroids).T).max() <= tolerance
        ):
            break
        centroids = sorted({tuple(point) for point in means + extra_centroids})

    rows = [
        (cluster.number, *centroid, cluster.points, cluster.squared_error)
        for cluster, centroid in zip(clusters, centroids, strict=True)
    ]
    return create_literal_df(points.sparkSession, CLUSTER_COLUMNS, rows)


def _summarize_clusters(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Assign points to their nearest centroid and summarize the non-empty clusters in order."""
    distances = ", ".join(
        f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centroids
    )
    summaries = (
        points.selectExpr("x", "y", f"array({distances}) AS distances")
        .selectExpr("*", "array_min(distances) AS nearest")
        .groupBy(*exprs("array_position(distances, nearest) AS number"))
        .agg(
            *exprs(
                "count(*) AS points",
                "sum(nearest) AS squared_error",
                "array(avg(x), avg(y)) AS mean",
                "array(max_by(x, nearest), max_by(y, nearest)) AS farthest",
                "min(x) < max(x) OR min(y) < max(y) AS varied",
            )
        )
    )
    return sorted(summaries.collect())


def _initialize_centroids(
    points: DataFrame, k: int, tolerance: float, seed: int
) -> list[Point]:
    bounds = points.selectExpr(
        "min(x)", "min(y)", "greatest(max(x) - min(x), max(y) - min(y))"
    )
    min_x, min_y, extent = bounds.first()
    if extent is None:
        return []
    cell_size = extent / _GRID_CELLS_PER_SIDE or 1.0
    cell_keys = exprs(
        f"floor((x - {min_x!r}D) / {cell_size!r}D)",
        f"floor((y - {min_y!r}D) / {cell_size!r}D)",
    )
    cells = points.groupBy(*cell_keys).agg(
        array_to_vector(expr("array(avg(x), avg(y))")).alias("features"),
        expr("count(*) AS points"),
    )
    # Unlike the default solver, the row solver handles having fewer non-empty cells than clusters.
    estimator = KMeans(
        k=k,
        weightCol="points",
        solver="row",
        maxIter=_GRID_STEPS,
        tol=tolerance,
        seed=seed,
    )
    centroids = estimator.fit(
        checkpoint(cells.select("features", "points"))
    ).clusterCenters()
    return sorted({tuple(centroid.tolist()) for centroid in centroids})
