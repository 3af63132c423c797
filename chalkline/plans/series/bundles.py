"""Match series on the country parsed from their titles.

A bundle is one GDP series with the female and the male employment series of its country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.guards import first_matching_rule
from chalkline.functions.tags import has_tags
from chalkline.functions.text import extract_pattern, starts_with_pattern
from chalkline.jobs import job
from chalkline.operators.joins import look_up
from chalkline.operators.reshape import pivot_with_counts, union_all
from chalkline.operators.spelling import find_similar_names
from chalkline.runtime import add_columns_with_pushdown_barrier, materialize
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input

# Tags that select the series used in panels, in addition to the frequency tag.
EMPLOYMENT_TAG = "employment-population ratio"
GDP_TAG = "gdp"
NOT_ADJUSTED_TAG = "nsa"

# Patterns for the title prefix, excluded text and country name. The employment patterns
# apply to the original title, the GDP patterns to the lowercased title.
EMPLOYMENT_TITLE_PATTERN = r"Employment to Population Rate: All Ages: (Females|Males)"
EMPLOYMENT_EXCLUDED_TEXT = r"DISCONTINUED"
EMPLOYMENT_COUNTRY_PATTERN = r"\sfor\s(the\s)?([A-z\s]+)"
GDP_TITLE_PATTERN = r"gross domestic product"
GDP_EXCLUDED_TEXT = r"euro/ecu series"
GDP_COUNTRY_PATTERN = r"for\s*(the)?\s*([A-z\s]+)$"

# Maps each role in a bundle to the column that holds its series ID.
ROLE_ID_COLUMNS = {"gdp": "gdp_id", "females": "females_id", "males": "males_id"}
GENDERS = ["females", "males"]


def find_candidate_series(
    catalog: DataFrame, frequency: str = "quarterly"
) -> DataFrame:
    """Return ``id``, ``role`` and ``country`` for series that match the tags and title patterns.

    ``country`` is null if the title does not end in a parseable country name.
    """
    tags = F.col("tags")
    title = F.col("title")
    lower_title = F.lower("title")
    gender = extract_pattern(title, EMPLOYMENT_TITLE_PATTERN)
    country = extract_pattern(
        title, rf"\A{EMPLOYMENT_TITLE_PATTERN}{EMPLOYMENT_COUNTRY_PATTERN}\z", 3
    )
    employment_parts = F.struct(
        F.lower(gender).alias("role"), F.lower(country).alias("country")
    )
    gdp_parts = F.struct(
        F.lit("gdp").alias("role"),
        extract_pattern(lower_title, GDP_COUNTRY_PATTERN, 2).alias("country"),
    )
    is_employment = has_tags(tags, [EMPLOYMENT_TAG]) & starts_with_pattern(
        title, EMPLOYMENT_TITLE_PATTERN, unless=EMPLOYMENT_EXCLUDED_TEXT
    )
    is_gdp = has_tags(tags, [GDP_TAG]) & starts_with_pattern(
        lower_title, GDP_TITLE_PATTERN, unless=GDP_EXCLUDED_TEXT
    )
    tagged = catalog.filter(has_tags(tags, [frequency, NOT_ADJUSTED_TAG]))
    parsed = add_columns_with_pushdown_barrier(
        tagged, parts=F.when(is_employment, employment_parts).when(is_gdp, gdp_parts)
    )
    return parsed.filter(F.col("parts").isNotNull()).select("id", "parts.*")


def pivot_series_by_country(candidates: DataFrame) -> DataFrame:
    """Pivot to one row per country, with one series ID and a count (``n_<role>``) for each role."""
    parsed = candidates.dropna(subset="country")
    return pivot_with_counts(parsed, ["country"], "role", list(ROLE_ID_COLUMNS), "id")


def match_bundles(
    catalog: DataFrame, frequency: str = "quarterly", out: JobOutput | None = None
) -> DataFrame:
    """Build a bundle for each GDP series whose country has exactly one series per gender.

    Countries with more than one series for either gender are reported to ``out``, if given.
    """
    candidates = materialize(find_candidate_series(catalog, frequency))
    countries = pivot_series_by_country(candidates)
    if out is not None:
        ambiguous = countries.filter(_is_ambiguous()).select(
            "country", "n_females", "n_males"
        )
        out.report("ambiguous_countries", ambiguous)
    complete = countries.filter(_is_complete())
    gdp_series = candidates.filter(F.col("role") == "gdp").select(
        "country", F.col("id").alias("gdp")
    )
    bundles = look_up(
        gdp_series, complete.select("country", *GENDERS), "country", hot_keys=True
    )
    return bundles.withColumnsRenamed(ROLE_ID_COLUMNS)


def get_bundled_countries(
    catalog: DataFrame, frequency: str = "quarterly"
) -> DataFrame:
    """Return the countries that have at least one bundle."""
    countries = pivot_series_by_country(find_candidate_series(catalog, frequency))
    return countries.filter(_is_complete()).select("country")


@job
def series_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each quarterly GDP series with its country's female and male employment series."""
    out = JobOutput(spark, out_dir, "series_bundles")
    return match_bundles(read_input(spark, data_dir, "series_catalog"), out=out)


@job
def bundle_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the GDP and employment series that are not in any bundle, with the reason for each."""
    candidates = materialize(
        find_candidate_series(read_input(spark, data_dir, "series_catalog"))
    )
    n_females = F.col("n_females")
    n_males = F.col("n_males")
    reason = first_matching_rule(
        {
            "ambiguous": _is_ambiguous(),
            "no_employment": n_females + n_males == 0,
            "one_gender": n_females != n_males,
            "no_gdp": F.col("n_gdp") == 0,
        }
    )
    countries = pivot_series_by_country(candidates).select(
        "country", reason.alias("reason")
    )
    unmatched = look_up(
        candidates, countries.dropna(subset="reason"), "country", hot_keys=True
    )
    unparsed = candidates.filter(F.col("country").isNull()).withColumn(
        "reason", F.lit("unparsed")
    )
    role = F.when(F.col("role") == "gdp", "gdp").otherwise("employment")
    return union_all(unmatched, unparsed).withColumn("role", role)


@job
def country_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match countries found only in GDP titles to those found only in employment titles.

    Suggests the closest name within an edit distance of two; ``n_candidates`` counts all names
    within that threshold.
    """
    candidates = find_candidate_series(read_input(spark, data_dir, "series_catalog"))
    countries = materialize(pivot_series_by_country(candidates))
    only_gdp = countries.filter(F.col("n_females") + F.col("n_males") == 0).select(
        "country"
    )
    only_employment = countries.filter(F.col("n_gdp") == 0).select("country")
    pairs = find_similar_names(
        only_gdp.toDF("gdp_country"), only_employment.toDF("employment_country")
    )
    best_match = F.min(F.struct("distance", "employment_country"))
    return pairs.groupBy("gdp_country").agg(
        best_match["employment_country"].alias("employment_country"),
        best_match["distance"].alias("distance"),
        F.count("*").alias("n_candidates"),
    )


def _is_complete() -> Column:
    return (F.col("n_gdp") > 0) & (F.col("n_females") == 1) & (F.col("n_males") == 1)


def _is_ambiguous() -> Column:
    return (F.col("n_females") > 1) | (F.col("n_males") > 1)
