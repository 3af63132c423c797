"""Jobs that read raw raster tiles instead of exported histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.numbers import integer_divide
from chalkline.jobs import job
from chalkline.operators.joins import look_up
from chalkline.runtime import materialize_and_broadcast_if_small, repartition_small_scan
from chalkline.sources.inputs import read_input

# Tile width and height in cells. Cells are stored in row-major order.
TILE_SIZE = 32
# Valid range of percent cover; any other value is treated as NoData.
MIN_COVER, MAX_COVER = 0, 100


def load_latest_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each tile. Only the keys are shuffled to find superseded versions."""
    tiles = read_input(spark, data_dir, "canopy_tiles")
    keys = tiles.select(
        F.struct("county", "tile_row", "tile_col").alias("place"), "tile_id"
    )
    version_stats = keys.groupBy("place").agg(
        F.max("tile_id").alias("last"), F.count("*").alias("n")
    )
    duplicates = look_up(
        keys, version_stats.filter(F.col("n") > 1), "place", hot_keys=True
    )
    superseded = duplicates.filter(F.col("tile_id") < F.col("last")).select("tile_id")
    return repartition_small_scan(tiles).join(
        materialize_and_broadcast_if_small(superseded), "tile_id", "left_anti"
    )


def _explode_valid_cells(tiles: DataFrame) -> DataFrame:
    """Explode tiles to one row per valid cell, with its ``index`` in the tile and its ``value``."""
    cells = tiles.select("*", F.posexplode("cells").alias("index", "value")).drop(
        "cells"
    )
    return cells.filter(F.col("value").between(MIN_COVER, MAX_COVER))


def compute_block_means(tiles: DataFrame, block_size: Column) -> DataFrame:
    """Compute the valid cell count and mean cover per county and block of ``block_size`` cells per side."""
    index = F.col("index")
    y = F.col("tile_row").cast("bigint") * TILE_SIZE + integer_divide(index, TILE_SIZE)
    x = F.col("tile_col").cast("bigint") * TILE_SIZE + index % TILE_SIZE
    return (
        _explode_valid_cells(tiles)
        .filter(index < TILE_SIZE * TILE_SIZE)
        .groupBy(
            "county",
            F.floor(y / block_size).cast("int").alias("block_row"),
            F.floor(x / block_size).cast("int").alias("block_col"),
        )
        .agg(
            F.count("*").cast("int").alias("n_cells"),
            F.avg("value").alias("mean_cover"),
        )
    )


@job
def raster_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each county's cover histogram directly from its raster tiles."""
    cells = _explode_valid_cells(load_latest_tiles(spark, data_dir))
    bins = cells.groupBy("county", "value").agg(F.count("*").alias("n_cells"))
    county_total = F.sum("n_cells").over(Window.partitionBy("county"))
    return bins.withColumn("share", F.col("n_cells") / county_total)


@job
def raster_overview(spark: SparkSession, data_dir: str, block: int = 10) -> DataFrame:
    """Downsample each county's raster for mapping by averaging ``block`` by ``block`` cells."""
    return compute_block_means(load_latest_tiles(spark, data_dir), F.lit(block))
