"""Data quality audits for the raw reports and the FIPS codes used as the dataset's join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.guards import (
    all_matching_rules,
    first_matching_rule,
    unreadable,
)
from chalkline.functions.numbers import is_integer_code
from chalkline.jobs import job
from chalkline.operators.components import connected_components
from chalkline.operators.joins import enrich, look_up
from chalkline.operators.reshape import union_all
from chalkline.plans.county.dataset import prepare_mask_shares, build_rollup
from chalkline.plans.county.reports import (
    COUNTY_DAY_KEY,
    COUNTY_KEY,
    UNKNOWN_COUNTY,
    get_located_reports,
    standardize_reports,
)
from chalkline.runtime import get_in_memory_task_count, materialize
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input


def find_superseded_reports(daily: DataFrame) -> DataFrame:
    """Return raw reports with a later duplicate by county and state (case-insensitive) and date string."""
    dedup_key = [F.lower("county"), F.lower("state"), F.col("date")]
    # Put the hash first so the sort compares numbers; the full key resolves hash collisions.
    last_row_id = F.max("row_id").over(Window.partitionBy("_hash", *dedup_key))
    return (
        daily.dropna(subset=COUNTY_DAY_KEY)
        .repartition(
            get_in_memory_task_count(daily.sparkSession, daily.count()),
            F.xxhash64(*dedup_key),
        )
        .withColumn("_hash", F.xxhash64(*dedup_key))
        .withColumn("_last_row_id", last_row_id)
        .filter(F.col("row_id") < F.col("_last_row_id"))
        .drop("_hash", "_last_row_id")
    )


def find_rule_violations(daily: DataFrame) -> DataFrame:
    """Return one row for each raw report and validation ``rule`` it violates."""
    rules = {
        "no_place": F.col("raw.county").isNull() | F.col("raw.state").isNull(),
        "unknown_county": F.lower("raw.county") == UNKNOWN_COUNTY,
        "no_date": F.col("raw.date").isNull(),
        "bad_date": unreadable(F.col("raw.date"), F.col("date")),
        "bad_fips": ~is_integer_code(F.col("raw.fips")),
        "negative_count": (F.col("cases") < 0) | (F.col("deaths") < 0),
        "deaths_over_cases": F.col("deaths") > F.col("cases"),
    }
    invalid_reports = standardize_reports(daily).filter(
        first_matching_rule(rules).isNotNull()
    )
    return union_all(
        invalid_reports.select(
            "raw.*", F.explode(all_matching_rules(rules)).alias("rule")
        ),
        find_superseded_reports(daily).withColumn("rule", F.lit("superseded")),
    )


@job
def county_daily_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List all rule violations in the raw daily reports and quarantine the affected reports."""
    violations = find_rule_violations(read_input(spark, data_dir, "county_daily"))
    out = JobOutput(spark, out_dir, "county_daily_audit")
    return out.report("quarantine", violations).read().select("row_id", "rule")


@job
def survey_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the mask survey join for missing, unmatched, shared and unused FIPS codes."""
    counties = build_rollup(read_input(spark, data_dir, "county_daily")).select(
        *COUNTY_KEY, "fips"
    )
    counties = materialize(counties)
    survey_codes = prepare_mask_shares(
        read_input(spark, data_dir, "mask_survey")
    ).select("fips")
    with_fips = counties.dropna(subset="fips")
    code_stats = (
        union_all(with_fips, survey_codes)
        .groupBy("fips")
        .agg(
            F.count("county").alias("n_counties"),
            F.bool_or(F.isnull("county")).alias("polled"),
        )
    )
    rules = {
        "not_surveyed": ~F.col("polled"),
        "shared_code": F.col("n_counties") > 1,
        "unused_survey": F.col("n_counties") == 0,
    }
    code_findings = code_stats.select(
        "fips", F.explode(all_matching_rules(rules)).alias("finding")
    )
    missing_fips = counties.filter(F.isnull("fips")).withColumn(
        "finding", F.lit("no_code")
    )
    # Unlike an outer join, an inner join can split skewed partitions when many counties share a code.
    unused_codes = code_findings.filter(F.col("finding") == "unused_survey")
    findings = union_all(
        look_up(with_fips, code_findings, "fips", hot_keys=True),
        missing_fips,
        unused_codes,
    )
    return findings.select("finding", *COUNTY_KEY, "fips")


@job
def county_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed or recoded counties that are transitively linked by shared FIPS codes.

    Each group is named after its first member, ordered by state and then county.
    """
    reports = get_located_reports(read_input(spark, data_dir, "county_daily"))
    county_codes = materialize(reports.select(*COUNTY_KEY, "fips").distinct())
    counties = county_codes.groupBy(*COUNTY_KEY).agg(F.min("fips").alias("node"))
    # Graph nodes are FIPS codes, so only a county with multiple codes connects distinct nodes.
    edges = look_up(county_codes, counties, *COUNTY_KEY, hot_keys=True).select(
        "node", "fips"
    )
    components = connected_components(edges, "node", "fips")

    codes = (
        county_codes.dropna(subset="fips")
        .select(F.col("fips").alias("node"))
        .distinct()
    )
    members = enrich(
        union_all(counties.dropna(subset="node"), codes), components, "node"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    is_county = F.col("county").isNotNull()
    groups = members.groupBy("component").agg(
        F.min(F.when(is_county, F.struct("state", "county"))).alias("first"),
        F.count_if(is_county).alias("n_places"),
        F.count_if(~is_county).alias("n_codes"),
    )
    missing_fips = counties.filter(F.isnull("node"))
    grouped_counties = look_up(
        members.filter(is_county), groups, "component", hot_keys=True
    )
    return union_all(grouped_counties, missing_fips).select(
        *COUNTY_KEY,
        F.coalesce("first.county", "county").alias("group_county"),
        F.coalesce("first.state", "state").alias("group_state"),
        F.coalesce("n_places", F.lit(1)).alias("n_places"),
        F.coalesce("n_codes", F.lit(0)).alias("n_codes"),
    )
