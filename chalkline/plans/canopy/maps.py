"""Render tree cover maps as SVG images for use in assignments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import percent_encoded
from chalkline.jobs import job
from chalkline.operators.joins import look_up
from chalkline.operators.reshape import union_all
from chalkline.plans.canopy.rasters import (
    MAX_COVER,
    TILE_SIZE,
    compute_block_means,
    load_latest_tiles,
)
from chalkline.runtime import materialize_and_broadcast_if_small
from chalkline.sinks.handouts import require_written
from chalkline.sinks.named_files import write_files
from chalkline.sinks.output import JobOutput

# RGB colours for bare ground and closed canopy; intermediate cover is linearly interpolated.
BARE, CLOSED = (245, 250, 240), (10, 80, 30)

_SVG_HEADER = '<svg xmlns="http://www.w3.org/2000/svg" viewBox="%d %d %d %d" shape-rendering="crispEdges">\n'
_SVG_PIXEL = '<rect x="%d" y="%d" width="1" height="1" fill="#%02x%02x%02x"/>\n'
_SVG_FOOTER = "</svg>\n"


@job
def canopy_maps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pixels: int = 256
) -> DataFrame:
    """Render each county's tree cover in shades of green to ``maps/<county>.svg``.

    Large rasters are downsampled by averaging to about ``pixels`` on the longer side, so images
    stay small regardless of county size. Areas without data are transparent. Returns each image's
    dimensions and its ``scale``, the number of cells along one side of a pixel.
    """
    out = JobOutput(spark, out_dir, "canopy_maps")
    tiles = load_latest_tiles(spark, data_dir)
    viewports = materialize_and_broadcast_if_small(_compute_viewports(tiles, pixels))
    blocks = compute_block_means(
        look_up(tiles, viewports, "county", hot_keys=True), F.col("scale")
    )

    cover_fraction = F.col("mean_cover") / MAX_COVER
    rgb = [
        F.rint(start + (end - start) * cover_fraction).cast("int")
        for start, end in zip(BARE, CLOSED)
    ]
    file_name = F.concat(percent_encoded(F.col("county")), F.lit(".svg")).alias("file")
    sections = [
        (viewports, F.format_string(_SVG_HEADER, "left", "top", "width", "height")),
        (blocks, F.format_string(_SVG_PIXEL, "block_col", "block_row", *rgb)),
        (viewports, F.lit(_SVG_FOOTER)),
    ]
    line_dfs = [
        df.select(file_name, line.alias("line"), F.lit(section_index).alias("place"))
        for section_index, (df, line) in enumerate(sections)
    ]
    n_lines = viewports.agg(
        F.zeroifnull(F.sum(F.col("width") * F.col("height")))
    ).first()[0]
    written_files = require_written(
        out, write_files(union_all(*line_dfs), out.path("maps"), n_lines)
    )
    pixel_counts = written_files.select(
        "file", (F.col("n_lines") - 2).alias("n_pixels")
    )
    return look_up(
        viewports.select("county", file_name, "width", "height", "scale"),
        pixel_counts,
        "file",
    )


def _compute_viewports(tiles: DataFrame, pixels: int) -> DataFrame:
    """Compute each county's image ``scale`` and the bounding box of its tiles in pixels."""
    (top, bottom), (left, right) = (
        (
            F.min(axis).cast("bigint") * TILE_SIZE,
            (F.max(axis).cast("bigint") + 1) * TILE_SIZE,
        )
        for axis in ("tile_row", "tile_col")
    )
    scale = F.ceil(F.greatest(bottom - top, right - left) / pixels)

    def pixel_extent(start: Column, end: Column) -> Column:
        return F.ceil(end / scale) - F.floor(start / scale)

    return tiles.groupBy("county").agg(
        scale.alias("scale"),
        F.floor(left / scale).alias("left"),
        F.floor(top / scale).alias("top"),
        pixel_extent(left, right).alias("width"),
        pixel_extent(top, bottom).alias("height"),
    )
