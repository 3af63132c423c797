"""Answer keys for grading student analyses of the county dataset."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.guards import first_matching_rule
from chalkline.functions.numbers import is_finite
from chalkline.functions.statistics import correlation, slope
from chalkline.jobs import job
from chalkline.models.logistic import fit_logistic
from chalkline.operators.aggregates import group_eligibility
from chalkline.plans.county.dataset import SHARES, load_dataset
from chalkline.plans.county.extracts import MIN_COUNTIES
from chalkline.plans.county.reports import COUNTY_KEY
from chalkline.runtime import materialize
from chalkline.sinks.output import JobOutput

# Exclusive upper bounds for the `masks_always` bands; all remaining values are `high`.
MASK_BANDS = {"low": 0.4, "middle": 0.6}
# The fatality band is `high` when there is at least one death per this many cases.
CASES_PER_DEATH = 50


@job
def state_answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each eligible state, regress deaths per case (y) on the share always masked (x)."""
    x = F.when(_has_fatality_and_masks(), F.col("masks_always"))
    y = F.when(_has_fatality_and_masks(), F.try_divide("deaths", "cases"))
    metrics = {
        "n_points": F.count(x),
        "mean_x": F.avg(x),
        "mean_y": F.avg(y),
        "slope": slope(x, y),
        "intercept": F.avg(y) - slope(x, y) * F.avg(x),
        "r": correlation(x, y),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    dataset = load_dataset(spark, data_dir)
    states = group_eligibility(dataset, ["state"], SHARES, MIN_COUNTIES, agg_exprs)
    return states.filter("eligible").select("state", *metrics)


@job
def mask_fatality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate counties by mask use and fatality, with each cell's chi-squared contribution."""
    band_rules = {
        band: F.col("masks_always") < limit for band, limit in MASK_BANDS.items()
    }
    is_high_fatality = F.col("deaths").cast("decimal(20,0)") * CASES_PER_DEATH >= F.col(
        "cases"
    )
    counts = F.create_map(
        F.lit("high"),
        F.count_if(is_high_fatality),
        F.lit("low"),
        F.count_if(~is_high_fatality),
    )
    observed = F.col("observed")
    expected = F.col("expected")
    # The contingency table has at most six cells, three per window partition.
    fatality_window = Window.partitionBy("fatality_band")
    marginal_share = F.sum(observed).over(fatality_window) / F.sum("in_band").over(
        fatality_window
    )
    return (
        load_dataset(spark, data_dir)
        .filter(_has_fatality_and_masks())
        .groupBy(first_matching_rule(band_rules, "high").alias("mask_band"))
        .agg(counts.alias("counts"), F.count("*").alias("in_band"))
        .select(
            "mask_band",
            "in_band",
            F.explode("counts").alias("fatality_band", "observed"),
        )
        .withColumn("expected", F.col("in_band") * marginal_share)
        .filter(expected > 0)
        .withColumn("contribution", (observed - expected) ** 2 / expected)
        .drop("in_band")
    )


@job
def fatality_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict deaths with a logistic regression of case fatality on mask use and outbreak size.

    ``expected_deaths`` is null if no maximum likelihood estimate exists. The fitted model is
    written to the ``coefficients`` report.
    """
    counties = load_dataset(spark, data_dir).filter(
        _has_fatality_and_masks() & F.col("deaths").between(0, F.col("cases"))
    )
    counties = materialize(
        counties.select(*COUNTY_KEY, "cases", "deaths", "masks_always")
    )
    features = {"masks_always": F.col("masks_always"), "ln_cases": F.log("cases")}
    model = fit_logistic(
        counties, list(features.values()), F.col("deaths"), F.col("cases")
    )

    terms = ["intercept", *features]
    converged = model.coefficients is not None
    estimates = pa.array(
        model.coefficients if converged else [None] * len(terms), pa.float64()
    )
    coefficients = spark.createDataFrame(
        pa.table({"term": terms, "estimate": estimates})
    )
    diagnostics = {"converged": F.lit(converged), "n_steps": F.lit(model.n_steps)}
    out = JobOutput(spark, out_dir, "fatality_model")
    out.report("coefficients", coefficients.withColumns(diagnostics))

    expected = F.col("cases") * model.probability()
    return counties.select(
        *COUNTY_KEY, "cases", "deaths", expected.alias("expected_deaths")
    )


def _has_fatality_and_masks() -> Column:
    return (
        is_finite(F.col("masks_always"))
        & F.col("deaths").isNotNull()
        & (F.col("cases") > 0)
    )
