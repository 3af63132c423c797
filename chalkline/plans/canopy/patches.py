"""Find contiguous patches of dense tree cover.

Each tile is first reduced map-side to fragments: the parts of patches that lie within it. Fragments
that are adjacent across a tile border are then joined, and each connected component is a patch.
Individual cells are never shuffled, and no county or patch has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.jobs import job
from chalkline.operators.components import (
    connected_components,
    local_connected_components,
)
from chalkline.operators.joins import enrich
from chalkline.operators.reshape import union_all
from chalkline.plans.canopy.rasters import MAX_COVER, TILE_SIZE, load_latest_tiles
from chalkline.runtime import materialize

DENSE_COVER = 50
_TILE_BATCH_SIZE = 256
# top, bottom, left and right are bitmasks of the fragment's cells along each tile border.
_FRAGMENT_SCHEMA = (
    "county string, tile_row int, tile_col int, y bigint, x bigint, n_cells bigint, cover double, "
    "top bigint, bottom bigint, left bigint, right bigint"
)


def find_patches(tiles: DataFrame, min_cover: int = DENSE_COVER) -> DataFrame:
    """Return one row per patch of cells with at least ``min_cover``, given one row per tile."""

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TILE_BATCH_SIZE):
                yield _pieces(batch.slice(start, _TILE_BATCH_SIZE), min_cover)

    fragments = tiles.select("county", "tile_row", "tile_col", "cells").mapInArrow(
        extract_fragments, _FRAGMENT_SCHEMA
    )
    fragments = materialize(
        fragments.withColumn("node", F.monotonically_increasing_id())
    )
    vertical_edges = _find_adjacent_fragments(fragments, "bottom", "top", "tile_row")
    edges = union_all(
        vertical_edges, _find_adjacent_fragments(fragments, "right", "left", "tile_col")
    )
    first_cell = F.min(F.struct("y", "x"))
    return (
        enrich(fragments, connected_components(edges, "node", "other"), "node")
        .groupBy("county", F.coalesce("component", "node").alias("patch"))
        .agg(
            first_cell["y"].cast("int").alias("y"),
            first_cell["x"].cast("int").alias("x"),
            F.sum("n_cells").alias("n_cells"),
            F.count_distinct("tile_row", "tile_col").alias("n_tiles"),
            (F.sum("cover") / F.sum("n_cells")).alias("mean_cover"),
        )
        .drop("patch")
    )


@job
def canopy_patches(
    spark: SparkSession, data_dir: str, min_cover: int = DENSE_COVER
) -> DataFrame:
    """Find patches of dense cells that share edges, spanning any number of tiles.

    ``y`` and ``x`` are the coordinates of the patch's first cell in row-major order.
    """
    return find_patches(load_latest_tiles(spark, data_dir), min_cover)


def _find_adjacent_fragments(
    fragments: DataFrame, side: str, opposite_side: str, axis: str
) -> DataFrame:
    """Return fragment pairs adjacent along ``axis``. Each side of a border has at most 16 fragments."""
    tile_key = ["county", "tile_row", "tile_col"]
    sources = fragments.filter(F.col(side) != 0).select(*tile_key, side, "node")
    neighbours = fragments.filter(F.col(opposite_side) != 0).select(
        *tile_key, opposite_side, F.col("node").alias("other")
    )
    candidates = sources.withColumn(axis, F.col(axis) + 1).join(neighbours, tile_key)
    return candidates.filter(F.col(side).bitwiseAND(F.col(opposite_side)) != 0).select(
        "node", "other"
    )


def _pieces(tiles: pa.RecordBatch, min_cover: int) -> pa.RecordBatch:
    padded = pc.list_slice(
        tiles["cells"], 0, TILE_SIZE * TILE_SIZE, return_fixed_size_list=True
    )
    cover = padded.flatten().fill_null(-1).to_numpy().reshape(-1, TILE_SIZE, TILE_SIZE)
    is_dense = (cover >= min_cover) & (cover <= MAX_COVER)
    tile_idx, y, x = np.nonzero(is_dense)

    cell_ids = np.cumsum(is_dense).reshape(is_dense.shape) - 1
    vertical_mask = is_dense[:, :-1] & is_dense[:, 1:]
    horizontal_mask = is_dense[:, :, :-1] & is_dense[:, :, 1:]
    src = np.concatenate(
        [cell_ids[:, :-1][vertical_mask], cell_ids[:, :, :-1][horizontal_mask]]
    )
    dst = np.concatenate(
        [cell_ids[:, 1:][vertical_mask], cell_ids[:, :, 1:][horizontal_mask]]
    )
    first_cell_ids, fragment_ids = np.unique(
        local_connected_components(len(tile_idx), src, dst), return_inverse=True
    )

    def sum_by_fragment(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(fragment_ids, values).astype(np.int64)

    tile_keys = tiles.select(["county", "tile_row", "tile_col"]).take(
        tile_idx[first_cell_ids]
    )
    measures = {
        "y": tile_keys["tile_row"].to_numpy().astype(np.int64) * TILE_SIZE
        + y[first_cell_ids],
        "x": tile_keys["tile_col"].to_numpy().astype(np.int64) * TILE_SIZE
        + x[first_cell_ids],
        "n_cells": sum_by_fragment(),
        "cover": sum_by_fragment(cover[is_dense]).astype(float),
        "top": sum_by_fragment((y == 0) << x),
        "bottom": sum_by_fragment((y == TILE_SIZE - 1) << x),
        "left": sum_by_fragment((x == 0) << y),
        "right": sum_by_fragment((x == TILE_SIZE - 1) << y),
    }
    return pa.record_batch(
        dict(zip(tile_keys.column_names, tile_keys.columns)) | measures
    )
