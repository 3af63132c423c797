"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

The space is recursively split at quantiles until every cell holds a bounded number of points. Each
point first searches its own cell. That gives an upper bound on the distance to its neighbours, so
it then searches only the other cells within that radius. The splits are stored in DataFrames and
traversed with joins, so no part of the search has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chalkline.batches import runs
from chalkline.operators.aggregates import top_k_per_key
from chalkline.operators.joins import enrich, look_up
from chalkline.operators.reshape import union_all
from chalkline.runtime import (
    materialize,
    materialize_and_broadcast_if_small,
    get_task_count,
)

CELL_SIZE = 512
_SLABS = 8
_QUERY_BATCH_SIZE = 256
# Prevents rounding errors from excluding a neighbour at exactly the search radius.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    df: DataFrame, key: str, features: Sequence[str], k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``place``, ``neighbour`` and ``distance``.

    ``key`` must be unique. The distance is Euclidean over ``features``, which must be finite.
    """
    # Adding zero normalizes -0.0 to 0.0, so that equal points are grouped together.
    point = F.array(*[F.col(name).cast("double") + 0.0 for name in features])
    points = df.select(F.col(key).alias("id"), point.alias("point"))
    # Duplicate points share one search, and no result needs more than k + 1 of them.
    candidates = top_k_per_key(points, ["point"], ["id"], k + 1, "copy")
    indexed_points, splits_by_level = _partition_space(
        candidates, len(features), max(cell_size, k + 1)
    )
    n_tasks = get_task_count(df.sparkSession, indexed_points.count() * _SLABS)

    own_cell_results = materialize(
        _search_cells(
            indexed_points, indexed_points.filter(F.col("copy") == 1), k + 1, n_tasks
        )
    )
    radius = F.coalesce(F.get("found", k)["distance"], F.col("radius"))
    cross_cell_queries = _replicate_to_overlapping_cells(
        own_cell_results.withColumn("radius", radius), splits_by_level
    )
    results = union_all(
        own_cell_results,
        _search_cells(indexed_points, cross_cell_queries, k + 1, n_tasks),
    )

    matches = results.select("point", F.inline("found"))
    nearest = top_k_per_key(matches, ["point"], ["distance", "id"], k + 1, "n")
    neighbour_lists = nearest.groupBy("point").agg(
        F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("found")
    )
    neighbours = F.slice(
        F.filter("found", lambda neighbour: neighbour["id"] != F.col("id")), 1, k
    )
    return (
        look_up(points, neighbour_lists, "point", hot_keys=True)
        .select("id", F.posexplode(neighbours).alias("index", "other"))
        .select(
            F.col("id").alias(key),
            (F.col("index") + 1).alias("place"),
            F.col("other.id").alias("neighbour"),
            "other.distance",
        )
    )


def _partition_space(
    points: DataFrame, n_axes: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point to a ``cell``, and return the points and the splits made at each level.

    ``radius`` is the bounding-box diagonal of the last oversized cell that contained the point.
    Enough neighbours lie within it even if the point is the only one in its leaf cell.
    """
    indexed_points = materialize(
        points.withColumns(
            {"cell": F.lit(0).cast("bigint"), "radius": F.lit(float("inf"))}
        )
    )
    splits_by_level = []
    while not (
        splits := materialize_and_broadcast_if_small(
            _compute_splits(indexed_points, n_axes, cell_size)
        )
    ).isEmpty():
        splits_by_level.append(splits)
        child_cell = _child_cell_id(_split_index(F.get("point", "axis")))
        indexed_points = materialize(
            enrich(indexed_points, splits, "cell", hot_keys=True)
            .withColumns(
                {"cell": child_cell, "radius": F.coalesce("diagonal", "radius")}
            )
            .select(*indexed_points.columns)
        )
    return indexed_points, splits_by_level


def _compute_splits(
    indexed_points: DataFrame, n_axes: int, cell_size: int
) -> DataFrame:
    """Return the widest ``axis`` of each oversized cell and the values at which to split it."""
    probabilities = [i / _SLABS for i in range(1, _SLABS)]
    axis_stats = []
    for axis in range(n_axes):
        x = F.col("point")[axis]
        axis_stats.append(
            F.struct(
                (F.max(x) - F.min(x)).alias("width"),
                F.lit(axis).alias("axis"),
                F.min(x).alias("low"),
                F.max(x).alias("high"),
                F.percentile_approx(x, probabilities, 100).alias("quantiles"),
            )
        )
    cells = indexed_points.groupBy("cell").agg(
        F.count("*").alias("n"), F.array(*axis_stats).alias("axes")
    )
    oversized_cells = cells.filter(F.col("n") > cell_size).withColumn(
        "widest", F.array_max("axes")
    )

    low = F.col("widest.low")
    high = F.col("widest.high")
    stride = (
        F.when(F.col("n") < 2 * cell_size, 4)
        .when(F.col("n") < 4 * cell_size, 2)
        .otherwise(1)
    )
    quantiles = F.filter("widest.quantiles", lambda _, index: (index + 1) % stride == 0)
    # Splitting at the maximum would put every point in the same child cell.
    midpoint = F.when(low / 2 + high / 2 < high, low / 2 + high / 2).otherwise(low)
    split_values = F.transform(
        quantiles, lambda q: F.when(q < high, q).otherwise(midpoint)
    )
    diagonal = F.aggregate(
        "axes", F.lit(0.0), lambda acc, axis: F.hypot(acc, axis["width"])
    )
    return oversized_cells.select(
        "cell",
        "widest.axis",
        F.array_distinct(split_values).alias("cuts"),
        diagonal.alias("diagonal"),
    )


def _split_index(x: Column) -> Column:
    return F.array_size(F.filter("cuts", lambda split_value: split_value < x))


def _child_cell_id(split_index: Column) -> Column:
    return F.when(F.col("cuts").isNull(), F.col("cell")).otherwise(
        F.xxhash64("cell", split_index)
    )


def _replicate_to_overlapping_cells(
    queries: DataFrame, splits_by_level: list[DataFrame]
) -> DataFrame:
    """Replicate each query to every other cell that overlaps its search radius."""
    replicated = queries.select("point", "radius", F.col("cell").alias("home"))
    replicated = replicated.withColumn("cell", F.lit(0).cast("bigint"))
    x = F.get("point", "axis")
    radius = F.col("radius") * _RADIUS_TOLERANCE_FACTOR
    for splits in splits_by_level:
        replicated = (
            enrich(replicated, splits, "cell", hot_keys=True)
            .withColumn(
                "slab",
                F.explode_outer(
                    F.sequence(_split_index(x - radius), _split_index(x + radius))
                ),
            )
            .select(
                "point", "radius", "home", _child_cell_id(F.col("slab")).alias("cell")
            )
        )
    return replicated.filter(F.col("cell") != F.col("home"))


def _search_cells(
    indexed_points: DataFrame, queries: DataFrame, k: int, n_tasks: int
) -> DataFrame:
    """For each query, find up to ``k`` nearest points in its cell that are within its radius."""
    query_points = queries.select("cell", "point", "radius")
    match_type = (
        StructType()
        .add("distance", "double")
        .add("id", indexed_points.schema["id"].dataType)
    )
    schema = query_points.schema.toNullable().add("found", ArrayType(match_type))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell_batches in runs(batches, "cell"):
            point_batches = []
            for batch in cell_batches:
                n_points = batch["radius"].null_count
                point_batches.append(batch.slice(0, n_points))
                cell_points = pa.concat_batches(point_batches)
                point_batches = [cell_points]
                for start in range(n_points, batch.num_rows, _QUERY_BATCH_SIZE):
                    query_batch = batch.slice(start, _QUERY_BATCH_SIZE).drop_columns(
                        "id"
                    )
                    yield query_batch.append_column(
                        "found", _find_nearest_in_cell(query_batch, cell_points, k)
                    )

    # A cell's points have a null radius and sort first, so its queries can be streamed after them.
    combined = union_all(query_points, indexed_points.select("cell", "point", "id"))
    partitioned = combined.repartition(n_tasks, "cell").sortWithinPartitions(
        "cell", "radius"
    )
    return partitioned.mapInArrow(search_partition, schema)


def _find_nearest_in_cell(
    queries: pa.RecordBatch, cell_points: pa.RecordBatch, k: int
) -> pa.ListArray:
    query_coords = queries["point"].flatten().to_numpy().reshape(queries.num_rows, -1)
    point_coords = (
        cell_points["point"]
        .flatten()
        .to_numpy()
        .reshape(cell_points.num_rows, query_coords.shape[1])
    )
    squared_distances = sum(
        np.subtract.outer(a, b) ** 2 for a, b in zip(query_coords.T, point_coords.T)
    )
    nearest_indices = np.argsort(squared_distances, axis=1)[:, :k]
    distances = np.sqrt(np.take_along_axis(squared_distances, nearest_indices, axis=1))
    in_radius = (
        distances <= queries["radius"].to_numpy()[:, None] * _RADIUS_TOLERANCE_FACTOR
    )
    matches = pa.StructArray.from_arrays(
        [
            pa.array(distances[in_radius]),
            cell_points["id"].take(nearest_indices[in_radius]),
        ],
        ["distance", "id"],
    )
    offsets = np.concatenate([[0], np.cumsum(in_radius.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matches)
