"""Intermediate steps of the canopy job, for debugging unexpected values. No step writes files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import truncate_to_bigint
from chalkline.functions.text import label_from_path
from chalkline.operators.columns import cast_required_int, tag_source
from chalkline.operators.reshape import expand_counts
from chalkline.plans.canopy.deflation import deflation_check
from chalkline.plans.canopy.histograms import FILE_MARKER, load_population
from chalkline.plans.canopy.microdata import CELL_COLUMNS
from chalkline.runtime import materialize
from chalkline.sources.inputs import read_input


def file_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county parsed from each histogram file's path."""
    county = label_from_path(F.col("path"), FILE_MARKER)
    return read_input(spark, data_dir, "canopy_files").select(
        "path", county.alias("county")
    )


def earlier_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bins, tagged as the old edition for a union with the current bins."""
    return tag_source(read_input(spark, data_dir, "canopy_bins"), "edition", "old")


def integer_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bins that have a value and a count, with both cast to integers."""
    bins = read_input(spark, data_dir, "canopy_bins").dropna(subset="value")
    return cast_required_int(
        bins.filter(truncate_to_bigint(F.col("count")).isNotNull()), "value", "count"
    )


def excess_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much each stored histogram exceeds its county's area, in square kilometres."""
    metric_cols = ["total_cells", "area_km2", "excess_km2"]
    return deflation_check(spark, data_dir).select("county", *metric_cols)


def unshuffled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per corrected cell, before the row order is randomized."""
    population = materialize(load_population(spark, data_dir))
    return expand_counts(population, "n_cells").select(*CELL_COLUMNS)
