"""Time series analysis of county cases and reporting activity.

Window functions run after the reports are reduced to one row per county and day or week, so window
partition size is bounded by the date range, regardless of how often a county has reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import week_start
from chalkline.functions.numbers import next_set_bit, bit_mask
from chalkline.jobs import job
from chalkline.operators.aggregates import latest_rows, top_k_per_key
from chalkline.operators.joins import enrich, look_up
from chalkline.plans.county.dataset import build_rollup
from chalkline.plans.county.reports import (
    COUNTY_DAY_KEY,
    COUNTY_KEY,
    build_case_curves,
    get_dated_reports,
)
from chalkline.runtime import (
    get_in_memory_task_count,
    materialize,
    repartition_small_scan,
)
from chalkline.sources.inputs import read_input

DAYS_PER_WEEK = 7
# An HLL sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


@job
def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per report and their seven-day average from cumulative county counts.

    A downward revision gives negative new cases. Days without a report are not filled in.
    """
    curves = build_case_curves(
        repartition_small_scan(read_input(spark, data_dir, "county_daily")),
        by_county=True,
    )
    day_window = Window.partitionBy(*COUNTY_KEY).orderBy("day")
    return (
        curves.withColumn("day", F.unix_date("date"))
        .withColumn("new_cases", F.col("cases") - F.lag("cases").over(day_window))
        .withColumn(
            "avg_7d",
            F.sum("new_cases").over(day_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
            / DAYS_PER_WEEK,
        )
        .drop("day")
    )


@job
def state_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cumulative cases per state and week, forward-filling counties that did not report.

    Each county contributes only its deltas, so a running sum over the weeks does the forward fill.
    """
    curves = build_case_curves(
        repartition_small_scan(read_input(spark, data_dir, "county_daily"))
    )
    curves = curves.withColumn("week_start", week_start(F.col("date")))
    weekly = latest_rows(curves, [*COUNTY_KEY, "week_start"], ["date"])
    previous_cases = F.lag("cases").over(
        Window.partitionBy(*COUNTY_KEY).orderBy("week_start")
    )
    deltas = materialize(
        weekly.withColumn("earlier", previous_cases)
        .groupBy("state", "week_start")
        .agg(
            F.sum(F.col("cases") - F.zeroifnull("earlier")).alias("change"),
            F.count_if(F.isnull("earlier")).alias("n_first"),
            F.count("*").alias("n_reporting"),
        )
    )

    weeks = deltas.agg(F.collect_set("week_start")).scalar()
    calendar = (
        deltas.groupBy("state")
        .agg(F.min("week_start").alias("first_week"))
        .withColumn("weeks", weeks)
        .select("state", "first_week", F.explode("weeks").alias("week_start"))
        .filter(F.col("week_start") >= F.col("first_week"))
    )
    cumulative_window = Window.partitionBy("state").orderBy("week_start")
    n_counties = F.sum("n_first").over(cumulative_window)
    return (
        enrich(calendar, deltas, "state", "week_start")
        .fillna(0)
        .select(
            "state",
            "week_start",
            F.sum("change").over(cumulative_window).alias("cases"),
            F.when(F.col("week_start") > F.col("first_week"), F.col("change")).alias(
                "new_cases"
            ),
            n_counties.alias("n_counties"),
            (n_counties - F.col("n_reporting")).alias("n_carried"),
        )
    )


@job
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no report for each county, starting from its first report.

    A gap is ``still_open`` if it extends to the latest report date across all counties.
    """
    daily = read_input(spark, data_dir, "county_daily")
    # Encode each month as a bitmask with one bit per day, leaving about 30x fewer rows to sort.
    monthly_masks = materialize(
        get_dated_reports(daily)
        .select(*COUNTY_DAY_KEY)
        .repartition(
            get_in_memory_task_count(spark, daily.count()),
            *COUNTY_KEY,
            F.trunc("date", "month"),
        )
        .withColumn("month", F.trunc("date", "month"))
        .groupBy(*COUNTY_KEY, "month")
        .agg(
            F.bit_or(bit_mask(F.dayofmonth("date") - 1)).alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    day_mask, offset = F.col("days"), F.col("offset")
    # A gap can only start after the last of a run of consecutive reported days within a month.
    run_end_mask = day_mask.bitwiseAND(F.bitwise_not(F.shiftright(day_mask, 1)))
    next_month_first_date = F.lead("first_date").over(
        Window.partitionBy(*COUNTY_KEY).orderBy("month")
    )
    next_report_date = F.coalesce(
        F.date_add("month", next_set_bit(day_mask, offset)), "next_month"
    )
    gaps = (
        monthly_masks.repartition(
            get_in_memory_task_count(spark, monthly_masks.count()), *COUNTY_KEY
        )
        .withColumn("next_month", next_month_first_date)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.bit_get(run_end_mask, offset) == 1)
        .withColumn("date", F.date_add("month", offset))
        .withColumn("horizon", monthly_masks.agg(F.max("last_date")).scalar())
        .withColumn("gap_end", F.coalesce(F.date_sub(next_report_date, 1), "horizon"))
    )
    return gaps.filter(F.col("gap_end") > F.col("date")).select(
        *COUNTY_KEY,
        F.date_add("date", 1).alias("gap_start"),
        "gap_end",
        F.datediff("gap_end", "date").alias("n_days"),
        (F.col("gap_end") == F.col("horizon")).alias("still_open"),
    )


@job
def approx_reporting_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reporting counties per day, over the trailing week, and to date.

    A single pass builds a small HyperLogLog sketch per day. The longer periods merge those sketches
    over a window that has only one row per calendar day.
    """
    reports = get_dated_reports(read_input(spark, data_dir, "county_daily"))
    daily_sketches = reports.groupBy("date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(*COUNTY_KEY), _SKETCH_BITS).alias("sketch"),
    )

    def estimate_county_count(start_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("date")).rangeBetween(start_offset, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("counties_day"),
        estimate_county_count(1 - DAYS_PER_WEEK).alias("counties_7d"),
        estimate_county_count(Window.unboundedPreceding).alias("counties_so_far"),
    )


@job
def top_counties(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each state's top ``k`` counties by cases, with their share of the state total."""
    counties = build_rollup(read_input(spark, data_dir, "county_daily"))
    counties = materialize(
        counties.filter(F.col("cases") > 0).select(*COUNTY_KEY, "cases")
    )
    state_totals = counties.groupBy("state").agg(F.sum("cases").alias("total"))
    top_k = top_k_per_key(counties, ["state"], [F.desc("cases"), "county"], k, "place")
    return look_up(top_k, state_totals, "state").select(
        "state",
        "place",
        "county",
        "cases",
        (F.col("cases") / F.col("total")).alias("share"),
    )
