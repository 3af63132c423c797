"""Streaming jobs for the daily county reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import week_start
from chalkline.functions.numbers import bit_mask, integer_divide
from chalkline.jobs import job
from chalkline.operators.aggregates import latest_rows
from chalkline.operators.joins import enrich, keep_matching, look_up
from chalkline.plans.county.dataset import compute_county_totals, prepare_mask_shares
from chalkline.plans.county.reports import (
    COUNTY_DAY_KEY,
    COUNTY_KEY,
    REPORTED_COLUMNS,
    get_dated_reports,
)
from chalkline.runtime import (
    get_in_memory_task_count,
    detect_skewed_keys,
    get_small_heap_task_count,
    materialize,
)
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input
from chalkline.streaming.feeds import DEFAULT_DELIVERIES, FILES_PER_BATCH, Feed
from chalkline.streaming.results import ResultTable, upsert_by

_STATE_WEEK_KEYS = ["state", "week_start"]
_COUNTY_WEEK_KEYS = [*_STATE_WEEK_KEYS, "county"]
_ROW_IDS_PER_BLOCK = 1_000_000
_MAX_ROW_ID = 2**63 - 1


@job
def stream_county_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the county rollup and per-county report counts as reports arrive."""
    out = JobOutput(spark, out_dir).of_stream("stream_county_rollup")
    feed = Feed(out, data_dir, "county_daily", F.col("row_id"), landing_dir, deliveries)
    rollup_table = ResultTable(out.table("county_rollup"), upsert_by(COUNTY_KEY))
    feed.run(
        compute_county_totals(feed.rows(max_files), [F.count("*").alias("n_reports")]),
        rollup_table.add,
    )
    return rollup_table.read()


@job
def stream_latest_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each county's latest report, enriched with the share who always wear a mask.

    A same-day correction replaces the report; a late-arriving report for an earlier date does not.
    """
    out = JobOutput(spark, out_dir).of_stream("stream_latest_report")
    feed = Feed(out, data_dir, "county_daily", F.col("row_id"), landing_dir, deliveries)
    latest_table = ResultTable(out.table("latest_reports"), upsert_by(COUNTY_KEY))
    shares_df = prepare_mask_shares(read_input(spark, data_dir, "mask_survey"))
    shares_df = materialize(shares_df.select("fips", "masks_always"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_table.add(
            enrich(
                batch_df.select(*COUNTY_DAY_KEY, *REPORTED_COLUMNS), shares_df, "fips"
            ),
            batch_id,
        )

    feed.run(
        latest_rows(
            get_dated_reports(feed.rows(max_files)), COUNTY_KEY, ["date", "row_id"]
        ),
        process_batch,
    )
    return latest_table.read()


@job
def stream_weekly_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count input rows, distinct reports and counties per state and week of the report date.

    The streaming state holds a 7-bit weekday mask per county and week, enough to detect duplicates
    however late they arrive. Each batch recomputes only the weeks it affects, regardless of age.
    """
    out = JobOutput(spark, out_dir).of_stream("stream_weekly_reports")
    feed = Feed(out, data_dir, "county_daily", F.col("row_id"), landing_dir, deliveries)
    county_table = ResultTable(out.table("county_weeks"), _get_latest_county_weeks)
    state_table = ResultTable(out.table("weekly_reports"), upsert_by(_STATE_WEEK_KEYS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        county_table.add(batch_df, batch_id)
        affected_weeks = batch_df.agg(F.collect_set("week_start")).first()[0]
        affected_df = county_table.read().filter(
            F.col("week_start").isin(affected_weeks)
        )
        # Aggregate before the join so that it sorts one row per state rather than per county.
        totals_df = affected_df.groupBy(*_STATE_WEEK_KEYS).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.bit_count("days")).alias("n_reports"),
            F.count("*").alias("n_counties"),
        )
        state_table.add(keep_matching(totals_df, batch_df, *_STATE_WEEK_KEYS), batch_id)

    county_weeks_df = (
        get_dated_reports(feed.rows(max_files))
        .groupBy("state", week_start(F.col("date")).alias("week_start"), "county")
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_or(bit_mask(F.weekday("date"))).alias("days"),
        )
    )
    feed.run(county_weeks_df, process_batch)
    return state_table.read()


@job
def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per decrease in a county's cumulative cases, as its peak then overstates them.

    Deliveries must arrive in row ID order; row order within a delivery does not matter.
    """
    out = JobOutput(spark, out_dir).of_stream("stream_revision_alerts")
    feed = Feed(out, data_dir, "county_daily", F.col("row_id"), landing_dir, deliveries)
    alerts_table = ResultTable(out.table("revision_alerts"))
    current_table = ResultTable(
        out.table("current_reports"), upsert_by(COUNTY_KEY, ["date", "row_id"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports_df = batch_df.select("row_id", *COUNTY_DAY_KEY, "cases").dropna(
            subset="cases"
        )
        alerts_df, latest_df = find_downward_revisions(
            reports_df, current_table.read() if batch_id else reports_df.limit(0)
        )
        # Write alerts first: if the run fails between the writes, a retry finds the same alerts.
        alerts_table.add(alerts_df, batch_id)
        current_table.add(latest_df, batch_id)

    feed.run(get_dated_reports(feed.rows(max_files)), process_batch)
    return alerts_table.read()


def find_downward_revisions(
    reports_df: DataFrame, current_df: DataFrame, block_size: int = _ROW_IDS_PER_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """Return reports that supersede a higher count, and candidates for each county's latest report.

    Each row is compared with the latest preceding report, by date and row ID. This running maximum
    is computed within blocks of row IDs and carried forward across blocks, so a skewed county is
    still spread over many tasks. Every other county forms a single block.
    """
    report = F.struct("date", "row_id", "cases")
    block_key = [*COUNTY_KEY, "block"]
    n_reports, is_skewed = detect_skewed_keys(
        reports_df, COUNTY_KEY, limit=block_size // 10
    )
    block_width = (
        _MAX_ROW_ID
        if is_skewed is None
        else F.when(is_skewed, block_size).otherwise(_MAX_ROW_ID)
    )
    # Each task sorts its reports plus at most as many carried-forward rows.
    n_tasks = 2 * get_in_memory_task_count(reports_df.sparkSession, n_reports)
    # The latest-per-block aggregation and the running maximum both reuse this shuffle.
    partitioned_df = (
        reports_df.withColumn("block", integer_divide(F.col("row_id"), block_width))
        .filter(F.isnotnull("county") & F.isnotnull("state") & F.isnotnull("block"))
        .repartition(n_tasks, *block_key)
    )
    block_latest_df = latest_rows(partitioned_df, block_key, ["date", "row_id"])

    def get_latest_preceding(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max(report).over(window.rowsBetween(Window.unboundedPreceding, -1))

    carry_forward_df = enrich(
        block_latest_df,
        current_df.select(*COUNTY_KEY, report.alias("held")),
        *COUNTY_KEY,
    ).select(
        *block_key,
        F.col("row_id").alias("leader_id"),
        F.greatest("held", get_latest_preceding(COUNTY_KEY, "block")).alias("carried"),
    )
    # Apply the window before the join so that the join can reuse its sort order.
    windowed_df = partitioned_df.withColumn(
        "earlier", get_latest_preceding(block_key, "row_id")
    )
    is_decrease = (F.col("date") >= F.col("previous.date")) & (
        F.col("cases") < F.col("previous.cases")
    )
    is_block_latest = F.col("row_id") == F.col("leader_id")
    candidates_df = materialize(
        look_up(windowed_df, carry_forward_df, *block_key)
        .select(
            *reports_df.columns,
            "leader_id",
            F.greatest("carried", "earlier").alias("previous"),
        )
        .filter(is_decrease | is_block_latest)
    )
    revisions_df = candidates_df.filter(is_decrease).select(
        *reports_df.columns,
        F.col("previous.date").alias("previous_date"),
        F.col("previous.cases").alias("previous_cases"),
    )
    return revisions_df, candidates_df.filter(is_block_latest).select(
        *reports_df.columns
    )


def _get_latest_county_weeks(stored: DataFrame) -> DataFrame:
    """Return the row for each county and week from the latest batch that updated it.

    Each batch writes a key only once, so map-side aggregation would hold a whole split in memory
    for little benefit. The rows are repartitioned first, into a task count based on the row count.
    """
    n_tasks = get_small_heap_task_count(stored.sparkSession, stored.count())
    return upsert_by(_COUNTY_WEEK_KEYS)(stored.repartition(n_tasks, *_COUNTY_WEEK_KEYS))
