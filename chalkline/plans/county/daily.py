"""Load and upsert the daily table: one typed row per county and day, partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs import job
from chalkline.operators.joins import enrich
from chalkline.operators.merges import detect_changes
from chalkline.operators.reshape import union_all
from chalkline.plans.county.reports import (
    COUNTY_DAY_KEY,
    extract_downloaded_reports,
    get_latest_per_day,
    get_undated_reports,
)
from chalkline.plans.downloads.staging import read_downloads, report_failed_downloads
from chalkline.runtime import (
    materialize,
    materialize_and_broadcast_if_small,
    run_concurrently,
)
from chalkline.sinks.output import JobOutput
from chalkline.sinks.table import Table
from chalkline.sources.inputs import read_input


def get_daily_table(out: JobOutput) -> Table:
    """Return the daily table in the job's output directory."""
    return out.table("county_daily", partition_by="date")


def load_daily_table(daily: DataFrame, out: JobOutput) -> Table:
    """Overwrite the daily table from raw reports, quarantining those without a location or date."""
    table, _ = run_concurrently(
        out.spark,
        lambda: get_daily_table(out).replace_arranged(get_latest_per_day(daily)),
        lambda: out.report("quarantine", get_undated_reports(daily)),
    )
    return table


@job
def county_daily_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw daily reports into a table, keeping the latest report per county and day."""
    out = JobOutput(spark, out_dir, "county_daily_latest")
    return load_daily_table(
        read_input(spark, data_dir, "county_daily", out), out
    ).read()


@job
def county_daily_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated reports from downloaded county files into the daily table.

    Only date partitions with changes are rewritten, and they are committed atomically. Returns the
    merged table; ``action`` marks each row as inserted, updated or unchanged by this run.
    """
    out = JobOutput(spark, out_dir, "county_daily_upsert")
    table = get_daily_table(out)
    if not table.exists():
        table = load_daily_table(read_input(spark, data_dir, "county_daily"), out)

    files = materialize(read_downloads(spark, data_dir, "county_counts"))
    report_failed_downloads(files, out)
    records = extract_downloaded_reports(files, ["fetched_at", "file_id"])
    out.report("quarantined_records", get_undated_reports(records))

    latest_records = materialize(get_latest_per_day(records))
    changes = materialize_and_broadcast_if_small(
        detect_changes(
            table.read_partitions_of(latest_records), latest_records, COUNTY_DAY_KEY
        )
    )
    table.upsert(changes.select(*latest_records.columns), COUNTY_DAY_KEY)
    merged = table.read()
    in_changed_partition = table.in_partitions_of(changes)
    with_action = enrich(
        merged.filter(in_changed_partition),
        changes.select(*COUNTY_DAY_KEY, "action"),
        *COUNTY_DAY_KEY,
    )
    return union_all(with_action, merged.filter(~in_changed_partition)).fillna(
        {"action": "unchanged"}
    )
