"""Exact clustering of 64-bit fingerprints by Hamming distance.

Candidate pairs are pruned with a table of pivot distances (Micó, Oncina and Vidal, 1994): by the
triangle inequality, two fingerprints are at least as far apart as their distances to any pivot
differ. Only the pairs that pass every pivot are verified.

The search is partitioned into cells so that no task needs the whole table. The bits are split into
blocks, and a matching pair differs in at most ``max_distance`` of them. A cell holds the
fingerprints that agree on one combination of all but that many blocks, so every matching pair
shares a cell.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.components import (
    connected_components,
    local_connected_components,
)
from chalkline.operators.joins import enrich, look_up
from chalkline.runtime import materialize, materialize_and_broadcast_if_small

FINGERPRINT_BITS = 64
N_PIVOTS = 64
TILE_SIZE = 512

_PIVOT_BATCH_SIZE = 8
_TARGET_CELL_SIZE = 64
_INITIAL_TILE_RADIUS = 8
# Join sides within a work unit: _GUEST (probe) rows are compared with _HOST (build) rows, and
# _RESIDENT rows are self-joined.
_HOST, _RESIDENT, _GUEST = -1, 0, 1


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int = TILE_SIZE,
    n_blocks: int | None = None,
) -> DataFrame:
    """Return the ``group`` of each distinct ``fingerprint`` within ``max_distance`` of another.

    A hot cell is hash-partitioned into a ring of tiles of about ``tile_size`` rows, so no task
    holds a whole cluster of near-duplicates. The first pass compares each tile with itself and the
    eight tiles on either side. In larger rings, each later pass probes eight times as far, but only
    from fingerprints outside the cell's main group: its members are already connected, and any edge
    to them is found from the other side. ``tile_size`` and ``n_blocks`` affect only the execution
    plan. ``fingerprints`` is read several times, so materialize it first.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    masks = _cell_masks(
        n_blocks or _choose_block_count(fingerprints.count(), max_distance),
        max_distance,
    )
    fingerprint = F.col("fingerprint")
    cell_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks
    ]
    members = fingerprints.select(
        fingerprint, F.explode(F.array(*cell_keys)).alias("cell")
    )
    tile_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    hot_cells = materialize_and_broadcast_if_small(
        tile_counts.filter(F.col("n_tiles") > 1)
    )
    members = enrich(members, hot_cells, "cell", hot_keys=True).fillna({"n_tiles": 1})
    members = members.withColumn(
        "tile", F.pmod(F.xxhash64("cell", fingerprint), "n_tiles")
    )

    groups = _groups_from_links(
        _find_links(_build_neighbour_units(members), max_distance)
    )
    min_offset = _INITIAL_TILE_RADIUS + 1
    max_tiles = hot_cells.agg(F.max("n_tiles")).first()[0] or 1
    if max_tiles <= min_offset + _INITIAL_TILE_RADIUS:
        return groups

    hot_members = materialize(
        members.filter(F.col("n_tiles") > min_offset + _INITIAL_TILE_RADIUS)
    )
    group_sizes = _with_group(hot_members, groups).groupBy("cell", "group").count()
    largest_group = F.max(F.struct("count", "group"))["group"]
    representatives = materialize(
        group_sizes.groupBy("cell").agg(largest_group.alias("fingerprint"))
    )
    while min_offset < max_tiles:
        main_groups = _with_group(representatives, groups).select(
            "cell", F.col("group").alias("main")
        )
        labelled = look_up(
            _with_group(hot_members, groups), main_groups, "cell", hot_keys=True
        )
        needs_probe = (F.col("group") != F.col("main")) & (
            F.col("n_tiles") > min_offset
        )
        probe_units = _build_probe_units(
            materialize(labelled.filter(needs_probe)),
            hot_members,
            min_offset,
            8 * min_offset,
            tile_size,
        )
        groups = _groups_from_links(
            _find_links(probe_units, max_distance).union(groups)
        )
        min_offset *= 8
    return groups


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return Hamming distances from unsigned fingerprints to fixed pivots, one row per pivot."""
    pivots = np.random.default_rng(0).integers(
        2**FINGERPRINT_BITS, size=N_PIVOTS, dtype=np.uint64
    )
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]).view(
        np.int8
    )


def filter_candidate_pairs(
    pivot_distances: np.ndarray, a: np.ndarray, b: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the index pairs whose distances to every pivot differ by at most ``max_distance``."""
    for rows in np.split(pivot_distances, N_PIVOTS // _PIVOT_BATCH_SIZE):
        if not len(a):
            break
        is_candidate = (
            np.abs(rows.take(a, axis=1) - rows.take(b, axis=1)).max(axis=0)
            <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
    return a, b


def _choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count that keeps cells of unrelated fingerprints small."""
    for n_blocks in range(max_distance + 1, FINGERPRINT_BITS):
        if n_fingerprints <= _TARGET_CELL_SIZE * 2 ** (
            FINGERPRINT_BITS * (1 - max_distance / n_blocks)
        ):
            return n_blocks
    return FINGERPRINT_BITS


def _cell_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a signed bitmask for every combination of all but ``max_distance`` blocks."""
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [
        sum(subset)
        for subset in itertools.combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _groups_from_links(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges, "a", "b").toDF("fingerprint", "group")
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = enrich(df, groups, "fingerprint")
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def _build_neighbour_units(members: DataFrame) -> DataFrame:
    """Build a work unit for each tile and for each pair of tiles within the initial radius."""
    n_tiles, step = F.col("n_tiles"), F.col("step")
    radius = F.least(F.floor(n_tiles / 2), F.lit(_INITIAL_TILE_RADIUS))
    build_tile = (F.col("tile") + F.greatest(step, F.lit(0))) % n_tiles
    return members.withColumn("step", F.explode(F.sequence(-radius, radius))).select(
        F.xxhash64("cell", build_tile, F.abs(step)).alias("unit"),
        "fingerprint",
        F.when(step > 0, _GUEST)
        .when(step < 0, _HOST)
        .otherwise(_RESIDENT)
        .alias("side"),
    )


def _build_probe_units(
    probe_df: DataFrame,
    build_df: DataFrame,
    min_offset: int,
    stop_offset: int,
    tile_size: int,
) -> DataFrame:
    """Pair each tile with salted probe rows from ``[min_offset, stop_offset)`` tiles before it."""
    n_tiles = F.col("n_tiles")
    n_salts = F.col("n_parties")
    end = F.least(n_tiles, F.lit(stop_offset))
    probes_per_tile = F.col("count") * (end - min_offset) / n_tiles
    probe_counts = probe_df.groupBy("cell", "n_tiles").count()
    salt_counts = materialize_and_broadcast_if_small(
        probe_counts.select(
            "cell", F.ceil(probes_per_tile / tile_size).alias("n_parties")
        )
    )

    def explode_to_units(
        df: DataFrame, indices: Column, tile: Column, salt: Column, side: int
    ) -> DataFrame:
        replicated = look_up(df, salt_counts, "cell", hot_keys=True).withColumn(
            "i", F.explode(indices)
        )
        unit = F.xxhash64("cell", tile, salt).alias("unit")
        return replicated.select(unit, "fingerprint", F.lit(side).alias("side"))

    source_tile, i = F.col("tile"), F.col("i")
    salt = F.pmod(F.xxhash64("fingerprint"), n_salts)
    probe_side = explode_to_units(
        probe_df,
        F.sequence(F.lit(min_offset), end - 1),
        (source_tile + i) % n_tiles,
        salt,
        _GUEST,
    )
    return probe_side.union(
        explode_to_units(
            build_df, F.sequence(F.lit(0), n_salts - 1), source_tile, i, _HOST
        )
    )


def _find_links(units: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a, b`` connecting the matches in each work unit, at most one per input row."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_links(batch, max_distance) for batch in _rebatch_by_unit(batches)
        )

    sorted_units = units.repartition("unit").sortWithinPartitions("unit")
    return sorted_units.mapInArrow(search_partition, "a bigint, b bigint")


def _rebatch_by_unit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no work unit is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        units = batch["unit"].to_numpy()
        last_unit_start = np.searchsorted(units, units[-1])
        yield batch[:last_unit_start]
        pending = [batch[last_unit_start:]]
    yield from pending


def _spanning_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    units = batch["unit"].to_numpy()
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort([distances[0], units])
    fingerprints = fingerprints[order]
    units = units[order]
    distances = distances.take(order, axis=1)
    sides = batch["side"].to_numpy()[order]

    # Rows are sorted by distance to the first pivot, so a row's candidates directly follow it.
    root = active_rows = np.arange(len(fingerprints))
    for lag in itertools.count(1):
        a = active_rows[active_rows + lag < len(fingerprints)]
        in_range = distances[0, a + lag] - distances[0, a] <= max_distance
        a = active_rows = a[in_range & (units[a] == units[a + lag])]
        if not len(active_rows):
            break
        a = a[(sides[a] == -sides[a + lag]) & (root[a] != root[a + lag])]
        a, b = filter_candidate_pairs(distances, a, a + lag, max_distance)
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        if is_match.any():
            root = local_connected_components(
                len(root), root[a[is_match]], root[b[is_match]]
            )[root]
    signed = fingerprints.view(np.int64)
    has_edge = signed != signed[root]
    return pa.record_batch({"a": signed[has_edge], "b": signed[root][has_edge]})
