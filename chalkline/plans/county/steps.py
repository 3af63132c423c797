"""Individual steps of the county job, for debugging unexpected values. No step writes files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.guards import unreadable
from chalkline.functions.numbers import integer_code
from chalkline.functions.randomness import DEFAULT_SEED
from chalkline.operators.aggregates import cumulative_rollup, non_null_counts
from chalkline.operators.columns import (
    cast_nullable_int,
    column_range,
    lowercase_strings,
)
from chalkline.operators.joins import enrich
from chalkline.operators.ordering import add_row_numbers, sort_rows
from chalkline.operators.sampling import sample_with_replacement, join_sampled_groups
from chalkline.plans import CLASS_SIZE
from chalkline.plans.county.dataset import (
    MAX_AGG_COLUMNS,
    SHARES,
    build_dataset,
    load_dataset,
    prepare_mask_shares,
    build_rollup,
)
from chalkline.plans.county.extracts import MIN_COUNTIES, compute_state_counts
from chalkline.plans.county.reports import (
    COUNTY_KEY,
    REPORTED_COLUMNS,
    get_valid_reports,
    standardize_reports,
)
from chalkline.runtime import materialize
from chalkline.sources.inputs import read_input


def lowercased_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports with all string columns lowercased."""
    return lowercase_strings(_read_daily_reports(spark, data_dir))


def reported_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county and state of each report; unknown counties are null."""
    return standardize_reports(_read_daily_reports(spark, data_dir)).select(
        "row_id", *COUNTY_KEY
    )


def reported_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's FIPS code as a nullable integer, dropping rows with a malformed code."""
    fips = F.col("fips")
    parseable = _read_daily_reports(spark, data_dir).filter(
        ~unreadable(fips, integer_code(fips))
    )
    return cast_nullable_int(parseable.select("row_id", "fips"), "fips")


def county_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum cases, deaths and date for each county."""
    return cumulative_rollup(
        get_valid_reports(_read_daily_reports(spark, data_dir)),
        COUNTY_KEY,
        MAX_AGG_COLUMNS,
    )


def first_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FIPS code from each county's first report, which is the dataset's join key."""
    reports = get_valid_reports(_read_daily_reports(spark, data_dir))
    return cumulative_rollup(
        reports, COUNTY_KEY, maxima={}, firsts=["fips"], order_by="row_id"
    )


def prefixed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mask-use shares keyed by integer FIPS code, with the dataset's column names."""
    return prepare_mask_shares(read_input(spark, data_dir, "mask_survey"))


def reports_with_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid reports to mask use on their own FIPS code, which may not be the county's first."""
    reports = get_valid_reports(_read_daily_reports(spark, data_dir))
    return enrich(reports, prefixed_shares(spark, data_dir), "fips")


def essential_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's share columns, all of which are required in an extract."""
    dataset = load_dataset(spark, data_dir)
    return dataset.select(*COUNTY_KEY, *column_range(dataset, SHARES[0], SHARES[-1]))


def reporting_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states with at least one valid report."""
    return (
        get_valid_reports(_read_daily_reports(spark, data_dir))
        .select("state")
        .distinct()
    )


def filled_fields_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null ``fips``, ``cases`` and ``deaths`` in each state's valid reports."""
    return non_null_counts(
        get_valid_reports(_read_daily_reports(spark, data_dir)),
        ["state"],
        REPORTED_COLUMNS,
    )


def large_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states with enough counties to export, whether or not they have mask data."""
    county_counts = (
        build_rollup(_read_daily_reports(spark, data_dir))
        .groupBy("state")
        .agg(F.count("*").alias("n_counties"))
    )
    return county_counts.filter(F.col("n_counties") >= MIN_COUNTIES)


def eligible_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states eligible for sampling."""
    return _get_eligible_states(load_dataset(spark, data_dir))


def sorted_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county rollup sorted by state and county."""
    return sort_rows(
        build_rollup(_read_daily_reports(spark, data_dir)), ["state", "county"]
    )


def numbered_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each county a ``position``, ordered by state and county."""
    return add_row_numbers(
        build_rollup(_read_daily_reports(spark, data_dir)).select(*COUNTY_KEY),
        ["state", "county"],
    )


def counties_of_state(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return a student's extract for ``state``, by default the state with the most counties."""
    raw_reports = _read_daily_reports(spark, data_dir)
    if state is None:
        county_counts = build_rollup(raw_reports).groupBy("state").count()
        state = county_counts.agg(
            F.min_by("state", F.struct(-F.col("count"), "state"))
        ).first()[0]
    state_reports = raw_reports.filter(F.lower("state") == state)
    return build_dataset(state_reports, read_input(spark, data_dir, "mask_survey"))


def drawn_states(
    spark: SparkSession, data_dir: str, n: int = CLASS_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the state sampled for each student with the given seed."""
    return sample_with_replacement(eligible_states(spark, data_dir), ["state"], n, seed)


def drawn_counties(
    spark: SparkSession, data_dir: str, n: int = CLASS_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows of all extracts for the given seed, before they are validated and written."""
    dataset = materialize(load_dataset(spark, data_dir))
    samples = sample_with_replacement(_get_eligible_states(dataset), ["state"], n, seed)
    return join_sampled_groups(dataset, samples, ["state"], n)


def _get_eligible_states(dataset: DataFrame) -> DataFrame:
    return (
        compute_state_counts(dataset).filter("eligible").select("state", "n_counties")
    )


def _read_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "county_daily")
