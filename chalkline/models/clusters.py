"""K-means with deterministic initialization, so results do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.errors import DataQualityError
from chalkline.functions.numbers import integer_divide
from chalkline.operators.ordering import add_row_numbers

_Centroids = dict[int, list[float]]
# Distances to a centroid within this tolerance are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500


def k_means(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    along: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's ``cluster`` and its Euclidean ``distance`` to that cluster's centroid.

    Clusters are initialized as ``k`` equal-sized bins of the feature ``along``, which also orders
    the final cluster IDs. Each Lloyd iteration is one aggregation and never increases the cost.
    Iteration stops when the fraction of rows that would be reassigned is at most ``tolerance``.
    """
    ranked = add_row_numbers(df, [along, key], "_rank")
    n_rows = ranked.count()
    point = [F.col(name) for name in features]
    cluster = integer_divide(F.col("_rank") * k, max(n_rows, 1)).cast("int")
    if n_rows == 0:
        return ranked.select(
            *df.columns, cluster.alias("cluster"), F.lit(0.0).alias("distance")
        )

    centroids, _ = _means(ranked, point, cluster, cluster)
    for _ in range(_MAX_ITERATIONS):
        reseeded = _reseed_empty_cluster(ranked, key, point, centroids, k)
        nearest = _nearest_centroid(point, reseeded)
        new_centroids, n_reassigned = _means(ranked, point, nearest, cluster)
        if len(reseeded) == len(centroids) and n_reassigned <= tolerance * n_rows:
            break
        cluster, centroids = nearest, new_centroids
    else:
        raise DataQualityError(
            f"the clusters did not settle in {_MAX_ITERATIONS} passes"
        )

    sorted_labels = sorted(
        centroids, key=lambda label: (centroids[label][features.index(along)], label)
    )
    cluster_id = F.array_position(F.lit(sorted_labels), cluster).cast("int") - 1
    distance = F.get(
        F.array(
            *[_euclidean_distance(point, centroids[label]) for label in sorted_labels]
        ),
        "cluster",
    )
    clustered = ranked.select(*df.columns, cluster_id.alias("cluster"))
    return clustered.withColumn("distance", distance)


def _means(
    df: DataFrame, point: list[Column], cluster: Column, previous_cluster: Column
) -> tuple[_Centroids, int]:
    """Return the centroids and the number of rows reassigned from ``previous_cluster``."""
    clusters = (
        df.withColumns({"_cluster": cluster, "_earlier": previous_cluster})
        .groupBy("_cluster")
        .agg(
            F.array(*map(F.avg, point)),
            F.count_if(F.col("_cluster") != F.col("_earlier")),
        )
        .collect()
    )
    return {label: mean for label, mean, _ in sorted(clusters)}, sum(
        row[2] for row in clusters
    )


def _reseed_empty_cluster(
    df: DataFrame, key: str, point: list[Column], centroids: _Centroids, k: int
) -> _Centroids:
    """Reinitialize one empty cluster at the point farthest from its nearest centroid."""
    empty_labels = set(range(k)) - set(centroids)
    if not empty_labels:
        return centroids
    distance = F.array_min(
        F.array(
            *[_euclidean_distance(point, centroid) for centroid in centroids.values()]
        )
    )
    max_distance, _, farthest = df.agg(
        F.max(F.struct(distance, key, F.array(*point)))
    ).first()[0]
    scale = max(1.0, *map(abs, farthest))
    return (
        centroids | {min(empty_labels): farthest}
        if max_distance > _DISTANCE_TOLERANCE * scale
        else centroids
    )


def _nearest_centroid(point: list[Column], centroids: _Centroids) -> Column:
    candidates = [
        F.struct(
            _euclidean_distance(point, centroid).alias("distance"),
            F.lit(label).alias("label"),
        )
        for label, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["label"]


def _euclidean_distance(point: list[Column], centroid: list[float]) -> Column:
    diffs = [x - c for x, c in zip(point, centroid)]
    return F.sqrt(sum(diff * diff for diff in diffs))
