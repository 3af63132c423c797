"""Descriptive salary statistics over appointments. No group is collected into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.guards import first_matching_rule
from chalkline.functions.numbers import is_finite
from chalkline.functions.randomness import DEFAULT_SEED
from chalkline.functions.statistics import clamp
from chalkline.jobs import job
from chalkline.models.bootstrap import bootstrap_means
from chalkline.operators.joins import look_up
from chalkline.operators.quantiles import exact_quantiles
from chalkline.plans.salary.roster import is_paid, load_roster
from chalkline.runtime import materialize, materialize_and_broadcast_if_small

CATEGORY_KEY = ["export_date", "job_category"]
PERCENTILES = [10, 25, 50, 75, 90, 99]
# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


@job
def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay per department, per institution and overall, with exact medians."""
    export_col = "export_date"
    rollup_cols = ["institution_name", "home_department"]
    salary, n = F.col("annual_salary"), F.col("n")
    paid_df = load_roster(spark, data_dir).filter(is_paid()).dropna(subset=rollup_cols)
    grouping_sets = [
        [export_col, *rollup_cols[:depth], "annual_salary"]
        for depth in range(len(rollup_cols) + 1)
    ]
    counts = paid_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        F.count("*").alias("n")
    )
    aggregations = [
        F.sum(n).alias("n_rows"),
        F.sum(n * salary).alias("total_salary"),
        F.max(salary).alias("max_salary"),
    ]
    summary = exact_quantiles(
        counts,
        [export_col, *rollup_cols],
        "annual_salary",
        "n",
        {"median_salary": 0.5},
        aggregations,
    )
    level = first_matching_rule(
        {
            "all": F.isnull("institution_name"),
            "institution": F.isnull("home_department"),
        },
        otherwise="department",
    )
    return summary.select(
        export_col,
        level.alias("level"),
        *rollup_cols,
        "n_rows",
        "total_salary",
        (F.col("total_salary") / F.col("n_rows")).alias("mean_salary"),
        "median_salary",
        "max_salary",
    )


@job
def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salaries outside Tukey's fences for their export and job category."""
    salary = F.col("annual_salary")
    q1 = F.col("q1")
    q3 = F.col("q3")
    roster = (
        load_roster(spark, data_dir)
        .dropna(subset="job_category")
        .filter(is_finite(salary))
    )
    quartiles = exact_quantiles(
        _count_by_salary(roster, CATEGORY_KEY),
        CATEGORY_KEY,
        "annual_salary",
        "n",
        {"q1": 0.25, "q3": 0.75},
    )
    clamped_salary = clamp(
        salary, q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        look_up(roster, materialize_and_broadcast_if_small(quartiles), *CATEGORY_KEY)
        .filter(salary != clamped_salary)
        .select(
            *CATEGORY_KEY,
            "institution_name",
            "last_name",
            "first_name",
            salary,
            F.when(salary < clamped_salary, "low").otherwise("high").alias("side"),
            clamped_salary.alias("fence"),
        )
    )


@job
def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six salary percentiles per export and job category, in one pass."""
    estimates = F.percentile_approx(
        "annual_salary", [p / 100 for p in PERCENTILES], _RANK_ACCURACY
    )
    group_stats = (
        _load_categorized_paid_rows(spark, data_dir)
        .groupBy(*CATEGORY_KEY)
        .agg(F.count("*").alias("n_rows"), estimates.alias("salary"))
        .withColumn("percent", F.lit(PERCENTILES))
    )
    exploded = group_stats.select(
        *CATEGORY_KEY, "n_rows", F.inline(F.arrays_zip("percent", "salary"))
    )
    return exploded.select(*CATEGORY_KEY, "percent", "n_rows", "salary")


@job
def frequent_titles(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Count the working titles that account for at least ``1 / one_in`` of all non-null titles."""
    titles = load_roster(spark, data_dir).dropna(subset="working_title")
    counts = titles.groupBy("working_title").agg(F.count("*").alias("n_rows"))
    return counts.filter(
        F.col("n_rows") * one_in >= counts.agg(F.sum("n_rows")).scalar()
    )


@job
def bootstrap_mean_salary(
    spark: SparkSession, data_dir: str, n_resamples: int = 400, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of mean pay per export and category."""
    salary, n = F.col("annual_salary"), F.col("n")
    counts = materialize(
        _count_by_salary(_load_categorized_paid_rows(spark, data_dir), CATEGORY_KEY)
    )
    group_stats = counts.groupBy(*CATEGORY_KEY).agg(
        F.sum(n).alias("n_rows"),
        (F.sum(n * salary) / F.sum(n)).alias("mean_salary"),
        F.min(salary).alias("lowest"),
        F.max(salary).alias("highest"),
    )
    bootstrap_stats = (
        bootstrap_means(counts, CATEGORY_KEY, "annual_salary", "n", n_resamples, seed)
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.stddev("mean").alias("std_error"),
            F.percentile("mean", [0.025, 0.975]).alias("ci"),
        )
    )
    ci_low, ci_high = (
        clamp(F.col("ci")[i], F.col("lowest"), F.col("highest")) for i in (0, 1)
    )
    return look_up(group_stats, bootstrap_stats, *CATEGORY_KEY, hot_keys=True).select(
        *CATEGORY_KEY,
        "n_rows",
        "mean_salary",
        "std_error",
        ci_low.alias("ci_low"),
        ci_high.alias("ci_high"),
    )


def _load_categorized_paid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_roster(spark, data_dir).dropna(subset="job_category").filter(is_paid())


def _count_by_salary(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_by, "annual_salary").agg(F.count("*").alias("n"))
