"""Market segmentation by k-means clustering of coin return vectors.

MLlib fits the initial centroids. It guarantees neither non-empty clusters nor convergence, so
further iterations run until both hold. Only the centroids are collected to the driver.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, desc, expr

from tickloom.errors import ConvergenceError
from tickloom.sources.scratch import materialize

Centres = list[list[float]]

_MAX_ITERATIONS = 100
_DISTANCE_TOLERANCE = 1e-7
_SEED = 7


def cluster_coins(
    vectors: DataFrame,
    n_clusters: int = 8,
    max_misassigned_fraction: float = 0.005,
    n_partitions: int = 32,
) -> DataFrame:
    """Return each coin's ``cluster_id`` and its ``distance`` from the cluster centroid.

    Produces ``n_clusters`` non-empty clusters, or one per distinct vector if there are fewer. At
    most ``max_misassigned_fraction`` of the coins are closer to another cluster's centroid. The fit
    runs on ``n_partitions`` tasks and is deterministic for a given partition count.
    """
    vectors = materialize(vectors, "vectors")
    centroids = sorted(
        row.vector for row in vectors.select("vector").distinct().take(n_clusters + 1)
    )
    if not centroids:
        return vectors.selectExpr("coin_id", "0 AS cluster_id", "0D AS distance")
    effective_k = min(n_clusters, len(centroids))
    if len(centroids) > effective_k > 1:
        centroids = _fit_kmeans(vectors, effective_k, n_partitions)
    centroids = centroids[:effective_k]

    for _ in range(_MAX_ITERATIONS):
        assignments = _with_distances(vectors, centroids).selectExpr(
            "coin_id",
            "vector",
            "int(array_position(distances, nearest)) - 1 AS cluster_id",
        )
        centroids = _compute_centroids(assignments, len(centroids[0]))
        with_distances = _with_distances(assignments, centroids)
        if len(centroids) < effective_k:
            centroids.append(
                with_distances.orderBy(desc("nearest"), "coin_id").first().vector
            )
            continue
        with_distances = with_distances.withColumn(
            "distance", expr("distances[cluster_id]")
        )
        misassigned_fraction = expr(
            f"avg(int(distance - nearest > {_DISTANCE_TOLERANCE}))"
        )
        if (
            with_distances.agg(misassigned_fraction).first()[0]
            <= max_misassigned_fraction
        ):
            return with_distances.select("coin_id", "cluster_id", "distance")
    raise ConvergenceError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _fit_kmeans(vectors: DataFrame, n_clusters: int, n_partitions: int) -> Centres:
    # MLlib samples initial centroids per partition, so partition and sort by id for determinism.
    partitioned = vectors.repartition(n_partitions, "coin_id").sortWithinPartitions(
        "coin_id"
    )
    points = partitioned.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=n_clusters, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=1e-3).fit(
        points
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _with_distances(df: DataFrame, centroids: Centres) -> DataFrame:
    literals = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs = "zip_with(vector, centre, (a, b) -> (a - b) * (a - b))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    distances = expr(f"transform(array({literals}), centre -> {distance})")
    return df.withColumn("distances", distances).withColumn(
        "nearest", array_min("distances")
    )


def _compute_centroids(assignments: DataFrame, n_dimensions: int) -> Centres:
    mean = expr(
        f"array({', '.join(f'avg(vector[{i}])' for i in range(n_dimensions))}) AS mean"
    )
    return [
        row.mean
        for row in sorted(assignments.groupBy("cluster_id").agg(mean).collect())
    ]
