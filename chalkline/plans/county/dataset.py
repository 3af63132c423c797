"""Build the county dataset: one row per county, with its maximum counts and mask use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import integer_code, plain_number
from chalkline.jobs import job
from chalkline.operators.aggregates import cumulative_rollup, latest_rows
from chalkline.operators.columns import normalize_names, prefix_columns, require_columns
from chalkline.operators.joins import enrich
from chalkline.plans.county.reports import (
    COUNTY_KEY,
    preaggregate_reports,
    extract_downloaded_reports,
    get_valid_reports,
    get_malformed_reports,
)
from chalkline.plans.downloads.staging import (
    read_downloads,
    read_staged,
    report_failed_downloads,
    stage_downloads,
)
from chalkline.runtime import materialize
from chalkline.sinks.output import JobOutput
from chalkline.sources.csv_files import explode_csv_records
from chalkline.sources.inputs import read_input

# Survey responses to "how often do you wear a mask?", and their share columns in the dataset.
ANSWERS = ["never", "rarely", "sometimes", "frequently", "always"]
SHARE_PREFIX = "masks_"
SHARES = [SHARE_PREFIX + answer for answer in ANSWERS]

# Maps each max-aggregated rollup column to its source column in the reports.
MAX_AGG_COLUMNS = {"cases": "cases", "deaths": "deaths", "last_record_on": "date"}
DATASET_COLUMNS = [*COUNTY_KEY, *MAX_AGG_COLUMNS, "fips", *SHARES]


def compute_county_totals(
    daily: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return each county's maximum cases, deaths and date, and the FIPS code from its first report.

    Reports are cumulative, so the maximum is the total; a sum would recount each case every day.
    This is a single aggregation, so it also works on streaming DataFrames.
    """
    return cumulative_rollup(
        get_valid_reports(daily),
        COUNTY_KEY,
        MAX_AGG_COLUMNS,
        ["fips"],
        "row_id",
        extra_aggs,
    )


def build_rollup(
    daily: DataFrame, out: JobOutput | None = None, report_name: str = "quarantine"
) -> DataFrame:
    """Run :func:`compute_county_totals` in one batch scan, writing malformed reports to ``out`` if given."""
    reports = preaggregate_reports(daily)
    if out is not None:
        reports = materialize(reports)
        out.report(report_name, get_malformed_reports(reports))
    return compute_county_totals(reports)


def prepare_mask_shares(masks: DataFrame) -> DataFrame:
    """Return prefixed shares per integer ``fips``, deduplicated by keeping the smallest raw code string."""
    masks = normalize_names(masks, {"countyfp": "fips"})
    require_columns(masks, ["fips", *ANSWERS], "the table of mask use")
    raw_fips = F.col("fips").cast("string")
    shares = (
        masks.select(integer_code(raw_fips).alias("code"), raw_fips, *ANSWERS)
        .dropna(subset="code")
        .groupBy("code")
        .agg(F.min_by(F.struct(*ANSWERS), "fips").alias("shares"))
        .select(F.col("code").alias("fips"), "shares.*")
    )
    return prefix_columns(shares, SHARE_PREFIX, except_for=["fips"])


def build_dataset(
    daily: DataFrame, masks: DataFrame, out: JobOutput | None = None
) -> DataFrame:
    """Left join the county rollup with mask shares, writing quarantined reports to ``out`` if given."""
    # Use a sort-merge join: the survey grows with the county count, and Spark greatly underestimates its in-memory size.
    shares = prepare_mask_shares(masks).hint("merge")
    return enrich(build_rollup(daily, out), shares, "fips")


def load_dataset(
    spark: SparkSession, data_dir: str, out: JobOutput | None = None
) -> DataFrame:
    """Read the inputs from ``data_dir`` and run :func:`build_dataset` on them."""
    daily = read_input(spark, data_dir, "county_daily", out)
    return build_dataset(daily, read_input(spark, data_dir, "mask_survey", out), out)


def merge_rollups(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge an incoming rollup into an existing one, flagging new or updated rows as ``changed``."""
    combined = existing.withColumn("run", F.lit(0)).unionByName(
        incoming.withColumn("run", F.lit(1))
    )
    is_existing = F.col("run") == 0
    changed = ~F.bool_or(is_existing)
    for name in MAX_AGG_COLUMNS:
        changed |= ~F.max(name).eqNullSafe(F.max(F.when(is_existing, F.col(name))))
    max_columns = {name: name for name in MAX_AGG_COLUMNS}
    return cumulative_rollup(
        combined, COUNTY_KEY, max_columns, ["fips"], "run", [changed.alias("changed")]
    )


@job
def county_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the cumulative daily reports to one row per county.

    Cases, deaths and date are independent maxima, and the FIPS code comes from the first report.
    Reports with a malformed date or FIPS code are quarantined.
    """
    out = JobOutput(spark, out_dir, "county_rollup")
    return build_rollup(read_input(spark, data_dir, "county_daily", out), out)


@job
def county_survey_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the county dataset: each county's peak cases and deaths, and its mask use if known."""
    out = JobOutput(spark, out_dir, "county_survey_dataset")
    return load_dataset(spark, data_dir, out)


def rebuild_dataset(downloads: DataFrame, out: JobOutput) -> DataFrame:
    """Stage the downloads and build the dataset from the staged files only."""
    stage_downloads(downloads, out)
    headers = {name: name for name in ["countyfp", *ANSWERS]}
    masks = explode_csv_records(
        read_staged(out, "mask_use"), ["file_id"], headers
    ).withColumns(
        {"countyfp": integer_code(F.col("countyfp"))}
        | {answer: plain_number(F.col(answer)) for answer in ANSWERS}
    )
    latest_masks = latest_rows(masks, ["countyfp"], ["file_id", "record_no"])
    return build_dataset(
        extract_downloaded_reports(read_staged(out, "county_counts")), latest_masks, out
    )


@job
def county_dataset_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the county dataset from new downloads, staged through the raw zone."""
    out = JobOutput(spark, out_dir, "county_dataset_refresh")
    return rebuild_dataset(read_input(spark, data_dir, "csv_downloads"), out)


@job
def county_rollup_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the county rollup from downloads, without rescanning the daily history.

    The history is read only to bootstrap the table. Max aggregation is idempotent, so reprocessing
    a file changes no values. ``changed`` flags counties that this run added or whose values rose.
    """
    out = JobOutput(spark, out_dir, "county_rollup_incremental")
    table = out.table("county_rollup")
    if not table.exists():
        table.replace(
            build_rollup(read_input(spark, data_dir, "county_daily", out), out)
        )
    files = materialize(read_downloads(spark, data_dir, "county_counts"))
    report_failed_downloads(files, out)
    incoming = build_rollup(
        extract_downloaded_reports(files), out, "quarantined_records"
    )
    merged = materialize(merge_rollups(table.read(), incoming))
    table.replace(merged.drop("changed"))
    return merged
