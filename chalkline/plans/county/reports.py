"""Cleaning rules for the raw daily reports, shared by batch and streaming jobs.

There are two views of the reports. County totals need a reliable FIPS code but no date; daily
metrics need a date but no FIPS code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_date
from chalkline.functions.guards import first_matching_rule, unreadable
from chalkline.functions.numbers import integer_code, is_integer_code, plain_integer
from chalkline.functions.text import nullify_sentinels
from chalkline.operators.aggregates import latest_rows
from chalkline.operators.columns import require_columns
from chalkline.runtime import get_in_memory_task_count, detect_skewed_keys
from chalkline.sources.csv_files import explode_csv_records

COUNTY_KEY = ["county", "state"]
COUNTY_DAY_KEY = [*COUNTY_KEY, "date"]
REPORTED_COLUMNS = ["fips", "cases", "deaths"]
# Sentinel county name for cases that a state cannot attribute to a county.
UNKNOWN_COUNTY = "unknown"
# This is centuries of daily reports, so a county with more rows must contain duplicates.
_SKEW_THRESHOLD = 100_000


def standardize_reports(raw_reports: DataFrame) -> DataFrame:
    """Lowercase county and state, parse date and FIPS code, and keep the original row in ``raw``.

    Unknown counties and unparseable dates or FIPS codes become null.
    """
    require_columns(
        raw_reports, [*COUNTY_DAY_KEY, *REPORTED_COLUMNS], "the table of daily reports"
    )
    return raw_reports.withColumns(
        {
            "raw": F.struct(*raw_reports.columns),
            "county": nullify_sentinels(F.lower("county"), UNKNOWN_COUNTY),
            "state": F.lower("state"),
            "date": iso_date(F.col("date").cast("string")),
            "fips": integer_code(F.col("fips").cast("string")),
        }
    )


def get_located_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the standardized reports that have both a known county and a state."""
    county = F.lower("raw.county")
    has_location = F.col("raw.state").isNotNull() & (county != UNKNOWN_COUNTY)
    return (
        standardize_reports(raw_reports)
        .filter(has_location)
        .withColumn("county", county)
    )


def preaggregate_reports(raw_reports: DataFrame) -> DataFrame:
    """Pre-aggregate the raw reports into far fewer rows with the same county totals.

    Reports with identical raw county, state and FIPS values are merged, keeping the minimum
    ``row_id`` and the maximum date and counts. Rows with a malformed date or FIPS code pass through
    unchanged. Names and codes are then parsed once per distinct value instead of once per day, and
    a single scan yields both the totals and the rows to quarantine.
    """
    require_columns(
        raw_reports,
        ["row_id", *COUNTY_DAY_KEY, *REPORTED_COLUMNS],
        "the table of daily reports",
    )
    raw_date = F.col("date").cast("string")
    parsed_date = F.col("_day")
    is_malformed = unreadable(raw_date, parsed_date) | ~is_integer_code(
        F.col("fips").cast("string")
    )
    return (
        raw_reports.withColumn("_day", iso_date(raw_date))
        .withColumn("_alone", F.when(is_malformed, F.col("row_id")))
        .withColumn("_written", F.when(F.col("_alone").isNotNull(), raw_date))
        .groupBy(*COUNTY_KEY, "fips", "_alone", "_written")
        .agg(
            F.min("row_id").alias("row_id"),
            F.coalesce("_written", F.max(parsed_date).cast("string")).alias("date"),
            F.max("cases").alias("cases"),
            F.max("deaths").alias("deaths"),
        )
        .select("row_id", "date", *COUNTY_KEY, *REPORTED_COLUMNS)
    )


def get_valid_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the reports used for county totals: those with a location and no parse errors."""
    return (
        get_located_reports(raw_reports)
        .filter(_parse_error_reason().isNull())
        .drop("raw")
    )


def get_malformed_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the raw rows whose non-null date or FIPS code fails to parse, with the ``reason``."""
    return _get_rejected_raw_rows(raw_reports, _parse_error_reason())


def get_dated_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the reports that have a location and a valid date."""
    return get_located_reports(raw_reports).dropna(subset="date").drop("raw")


def get_undated_reports(raw_reports: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`get_dated_reports` excludes, with the ``reason``."""
    reason = first_matching_rule(
        {
            "no_place": F.col("county").isNull() | F.col("state").isNull(),
            "no_date": F.col("raw.date").isNull(),
            "bad_date": F.col("date").isNull(),
        }
    )
    return _get_rejected_raw_rows(raw_reports, reason)


def get_latest_per_day(
    raw_reports: DataFrame,
    order_by: Sequence[str] = ("row_id",),
    by_county: bool = False,
) -> DataFrame:
    """Deduplicate to the latest report per county and day, since it supersedes earlier ones.

    Duplicates are rare, so map-side aggregation would hold a whole input split in memory without
    shrinking the shuffle. The reports are range-partitioned first, keeping each date together.

    With ``by_county`` each county stays in one partition, so a window over it needs no second
    shuffle. Skewed counties are then deduplicated beforehand, as they would overload one task.
    """
    spark = raw_reports.sparkSession
    reports = get_dated_reports(raw_reports).select(
        *COUNTY_DAY_KEY, *REPORTED_COLUMNS, *order_by
    )
    if by_county:
        n_reports, is_skewed = detect_skewed_keys(
            get_located_reports(raw_reports), COUNTY_KEY, limit=_SKEW_THRESHOLD
        )
        if is_skewed is not None:
            deduplicated = latest_rows(
                reports.filter(is_skewed), COUNTY_DAY_KEY, order_by
            )
            reports = reports.filter(~is_skewed).unionByName(deduplicated)
        # Each task holds its rows twice: in the hash aggregation here and in the window sort.
        n_partitions = 2 * get_in_memory_task_count(spark, n_reports)
        partition_columns = ["state", "county"]
    else:
        n_partitions = get_in_memory_task_count(spark, raw_reports.count())
        partition_columns = ["date", "state", "county"]
    return latest_rows(
        reports.repartitionByRange(n_partitions, *partition_columns),
        COUNTY_DAY_KEY,
        order_by,
    ).drop(*order_by)


def build_case_curves(raw_reports: DataFrame, by_county: bool = False) -> DataFrame:
    """Return cumulative ``cases`` per county and day, dropping days whose latest value is null."""
    return (
        get_latest_per_day(raw_reports, by_county=by_county)
        .dropna(subset="cases")
        .select(*COUNTY_DAY_KEY, "cases")
    )


def extract_downloaded_reports(
    files: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Convert the records of parsed CSV downloads to raw daily reports.

    ``row_id`` is a struct rather than a number, and sorts by ``file_key``, then by record number.
    """
    records = explode_csv_records(
        files,
        list(file_key),
        {name: name for name in [*COUNTY_DAY_KEY, *REPORTED_COLUMNS]},
    )
    return records.select(
        F.struct(*file_key, "record_no").alias("row_id"),
        *COUNTY_DAY_KEY,
        "fips",
        plain_integer(F.col("cases")).alias("cases"),
        plain_integer(F.col("deaths")).alias("deaths"),
    )


def _parse_error_reason() -> Column:
    return first_matching_rule(
        {
            "bad_date": unreadable(F.col("raw.date"), F.col("date")),
            "bad_fips": unreadable(F.col("raw.fips"), F.col("fips")),
        }
    )


def _get_rejected_raw_rows(raw_reports: DataFrame, reason: Column) -> DataFrame:
    rows = standardize_reports(raw_reports).select("raw.*", reason.alias("reason"))
    return rows.dropna(subset="reason")
