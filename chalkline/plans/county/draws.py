"""Alternative jobs for sampling states and counties for students and for ordering raw reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.randomness import DEFAULT_SEED
from chalkline.jobs import job
from chalkline.operators import ordering, sampling
from chalkline.plans.county.dataset import load_dataset, build_rollup
from chalkline.plans.county.extracts import MIN_COUNTIES, compute_state_counts
from chalkline.runtime import materialize
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input


@job
def draw_without_replacement(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample eligible states without replacement, so that no two students share one.

    ``n`` defaults to half of the eligible states. Raises if there are fewer than ``n``.
    """
    states = _load_eligible_states(spark, data_dir).select("state", "n_counties")
    n = math.ceil(states.count() / 2) if n is None else n
    return sampling.sample_without_replacement(states, ["state"], n, seed)


@job
def draw_weighted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample eligible states with replacement, weighted by case count."""
    output = JobOutput(spark, out_dir, "draw_weighted")
    states = _load_weighted_states(spark, data_dir, output)
    return sampling.draw_weighted(states, ["state"], n, seed, "weight")


@job
def draw_weighted_distinct(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample eligible states without replacement, weighted by case count (default: a quarter)."""
    output = JobOutput(spark, out_dir, "draw_weighted_distinct")
    states = _load_weighted_states(spark, data_dir, output)
    n = math.ceil(states.count() / 4) if n is None else n
    return sampling.sample_without_replacement(states, ["state"], n, seed, "weight")


@job
def stratified_county_sample(
    spark: SparkSession,
    data_dir: str,
    per_state: int = MIN_COUNTIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the same number of counties from every state to produce equally sized datasets."""
    counties = build_rollup(read_input(spark, data_dir, "county_daily"))
    sampled = sampling.sample_per_group(
        counties, ["state"], ["county"], per_state, seed
    )
    return sampled.select("state", "pick_no", "county", "cases", "deaths")


@job
def sort_and_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw report a ``position``, ordered by state, county, date and ``row_id``."""
    sort_columns = ["state", "county", "date", "row_id"]
    reports = read_input(spark, data_dir, "county_daily").select(*sort_columns)
    numbered = ordering.add_row_numbers(reports, sort_columns)
    return numbered.select("row_id", "position", "state", "county", "date")


@job
def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each raw report a random ``position``, so the first N rows are a uniform sample."""
    reports = read_input(spark, data_dir, "county_daily").select("row_id")
    return ordering.shuffle_rows(reports, ["row_id"], seed)


def _load_eligible_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        compute_state_counts(load_dataset(spark, data_dir)).filter("eligible")
    )


def _load_weighted_states(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> DataFrame:
    """Load eligible states with a positive case count as ``weight``; report negative totals."""
    states = _load_eligible_states(spark, data_dir).select(
        "state", F.col("cases").alias("weight")
    )
    output.report("negative_weights", states.filter(F.col("weight") < 0))
    return states.filter(F.col("weight") > 0)
