"""Fit curves to each county's cumulative cases.

Reports are reduced to one per day before they are collected into arrays, so array length is
bounded by the number of days in the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import serial_to_date
from chalkline.functions.guards import first_matching_rule
from chalkline.jobs import job
from chalkline.models.curves import fit_logistic_curve, fit_isotonic
from chalkline.plans.county.reports import COUNTY_KEY, build_case_curves
from chalkline.runtime import repartition_small_scan
from chalkline.sources.inputs import read_input

# A meaningful fit needs a few more observations than the model's three parameters.
MIN_REPORTS = 6
# A fitted asymptote above this multiple of the maximum observed cases indicates no slowdown.
MAX_EXTRAPOLATION = 100


@job
def monotone_case_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct downward revisions in each county's cumulative cases with isotonic regression."""
    curves = _load_curve_arrays(spark, data_dir).withColumn(
        "fitted", fit_isotonic(F.col("cases"))
    )
    return curves.select(*COUNTY_KEY, F.inline(F.arrays_zip("date", "cases", "fitted")))


@job
def county_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve to each county's cumulative cases to estimate peak date and final size.

    ``peak_date`` is the day with the most new cases on the fitted curve, ``final_size`` is its
    asymptote, and ``growth_rate`` is its initial daily growth rate. ``status`` indicates their
    reliability: ``peaked``; ``still_rising`` if the peak is after the last report, so peak and size
    are extrapolated; ``no_slowdown``, which has a rate but no peak or size; and ``too_few_reports``
    or ``no_growth``, which have no estimates.
    """
    first_date = F.get("date", 0)
    last_date = F.element_at("date", -1)
    day_offsets = F.transform("date", lambda date: F.datediff(date, first_date))
    curves = _load_curve_arrays(spark, data_dir).withColumn(
        "fit", fit_logistic_curve(day_offsets, F.col("cases"))
    )
    status = first_matching_rule(
        {
            "too_few_reports": F.array_size("cases") < MIN_REPORTS,
            "no_growth": F.element_at("cases", -1)
            <= F.greatest(F.get("cases", 0), F.lit(0)),
            "no_slowdown": F.col("fit.size") / MAX_EXTRAPOLATION > F.array_max("cases"),
            "still_rising": F.col("fit.midpoint") > F.datediff(last_date, first_date),
        },
        otherwise="peaked",
    )
    valid_fit = F.when(
        ~F.col("status").isin("too_few_reports", "no_growth"), F.col("fit")
    )
    saturating_fit = F.when(F.col("status") != "no_slowdown", valid_fit)
    return curves.withColumn("status", status).select(
        *COUNTY_KEY,
        "status",
        F.array_size("cases").alias("n_reports"),
        F.element_at("cases", -1).alias("last_cases"),
        serial_to_date(F.round(saturating_fit["midpoint"]), first_date).alias(
            "peak_date"
        ),
        saturating_fit["size"].alias("final_size"),
        valid_fit["rate"].alias("growth_rate"),
        valid_fit["rmse"].alias("rmse"),
    )


def _load_curve_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per county, with ``date`` and ``cases`` as arrays sorted by date."""
    points = F.sort_array(F.collect_list(F.struct("date", "cases")))
    return (
        build_case_curves(
            repartition_small_scan(read_input(spark, data_dir, "county_daily"))
        )
        .groupBy(*COUNTY_KEY)
        .agg(points.alias("points"))
        .select(*COUNTY_KEY, "points.date", "points.cases")
    )
