"""Individual steps of the panel job, for debugging unexpected values. No step writes files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import (
    extract_pattern,
    split_to_columns,
    starts_with_pattern,
)
from chalkline.operators.columns import project_columns
from chalkline.operators.joins import (
    align_series,
    drop_matching,
    keep_matching,
    look_up,
)
from chalkline.operators.reshape import pivot_unique
from chalkline.plans.series import bundles
from chalkline.plans.series.archive import get_latest_values, parse_archive
from chalkline.plans.series.responses import parse_observations
from chalkline.runtime import repartition_small_scan
from chalkline.sources.inputs import read_input
from chalkline.sources.responses import parse_responses, explode_response_records

# The last clause of an employment title, and the delimiter between its gender and country.
LAST_CLAUSE_PATTERN = r":\s+([A-z\s]+)$"
COUNTRY_PREFIX_PATTERN = r"\sfor\s(the\s)?"


def raw_observation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of every valid observation response."""
    record_schema = (
        "realtime_start string, realtime_end string, date string, value string"
    )
    responses = repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    parsed = parse_responses(responses, "observations", record_schema)
    return explode_response_records(parsed, "response_id", "request")


def archive_without_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived records without the two vintage (download date) columns."""
    return project_columns(
        _read_archive(spark, data_dir), drop=["realtime_start", "realtime_end"]
    )


def archived_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived value in raw and parsed form."""
    parsed = parse_observations(_read_archive(spark, data_dir))
    return parsed.select("series_id", "raw_date", "raw_value", "value")


def clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid archived records with typed columns, including all vintages."""
    return parse_archive(_read_archive(spark, data_dir))


def single_series(
    spark: SparkSession, data_dir: str, series_id: str | None = None
) -> DataFrame:
    """Return one series (by default the longest), with the value column named after its id."""
    latest_values = get_latest_values(_read_archive(spark, data_dir))
    if series_id is None:
        longest_series_id = F.min_by(
            "series_id", F.struct(-F.col("count"), "series_id")
        )
        series_id = (
            latest_values.groupBy("series_id").count().agg(longest_series_id).first()[0]
        )
    series = latest_values.filter(F.col("series_id") == series_id)
    return project_columns(
        series, keep=["date", "value"], rename={"value": series_id or "value"}
    )


def employment_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active female and male employment series, matched by title regardless of tags."""
    is_employment = starts_with_pattern(
        F.col("title"),
        bundles.EMPLOYMENT_TITLE_PATTERN,
        bundles.EMPLOYMENT_EXCLUDED_TEXT,
    )
    return _read_catalog(spark, data_dir).filter(is_employment).select("id", "title")


def employment_title_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw gender and country from the last clause of each employment title."""
    clause = extract_pattern(F.col("title"), LAST_CLAUSE_PATTERN)
    parts = split_to_columns(clause, COUNTRY_PREFIX_PATTERN, ["gender", "country"])
    return employment_titles(spark, data_dir).select("id", *parts)


def title_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the GDP country extraction pattern to every title in the catalog."""
    country = extract_pattern(F.lower("title"), bundles.GDP_COUNTRY_PATTERN, 2)
    return _read_catalog(spark, data_dir).select("id", country.alias("country"))


def described_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundle candidates with their title and units from the catalog."""
    catalog = _read_catalog(spark, data_dir)
    return look_up(
        bundles.find_candidate_series(catalog),
        catalog.select("id", "title", "units"),
        "id",
    )


def gdp_with_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GDP series whose country has at least one employment series."""
    gdp, employment = _load_candidates(spark, data_dir)
    return keep_matching(gdp, employment, "country", hot_keys=True)


def employment_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot employment series ids by gender, for countries with at most one series per gender."""
    _, employment = _load_candidates(spark, data_dir)
    duplicates = (
        employment.groupBy("country", "role").count().filter(F.col("count") > 1)
    )
    unambiguous = drop_matching(employment, duplicates, "country", hot_keys=True)
    return pivot_unique(unambiguous, ["country"], "role", bundles.GENDERS, "id")


def partial_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bundles, including those normally dropped for missing one gender."""
    gdp, _ = _load_candidates(spark, data_dir)
    return look_up(gdp, employment_by_gender(spark, data_dir), "country", hot_keys=True)


def archived_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build panels from the archive, for comparison with those built from fresh responses."""
    matched_bundles = bundles.match_bundles(_read_catalog(spark, data_dir))
    return align_series(
        matched_bundles,
        get_latest_values(_read_archive(spark, data_dir)),
        bundles.ROLE_ID_COLUMNS,
    )


def _load_candidates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    candidates = bundles.find_candidate_series(_read_catalog(spark, data_dir)).dropna(
        subset="country"
    )
    is_gdp = F.col("role") == "gdp"
    gdp = candidates.filter(is_gdp).select("country", F.col("id").alias("gdp_id"))
    return gdp, candidates.filter(~is_gdp)


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "series_catalog")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "series_observations")
