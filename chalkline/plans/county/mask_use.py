"""Features derived from mask use: nearest neighbours, county clusters and imputed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import is_finite
from chalkline.functions.randomness import DEFAULT_SEED
from chalkline.functions.statistics import clamp
from chalkline.jobs import job
from chalkline.models.clusters import k_means
from chalkline.models.imputation import cross_fit_predict
from chalkline.operators.joins import look_up
from chalkline.operators.neighbours import find_nearest_neighbours
from chalkline.plans.county.dataset import ANSWERS, load_dataset
from chalkline.plans.county.reports import COUNTY_KEY
from chalkline.runtime import materialize
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input

# Smoothing term added to cases, so one death in a tiny outbreak does not give an extreme rate.
_DAMPING_CASES = 50


@job
def similar_counties(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each county's exact ``k`` nearest neighbours by its five mask-use shares."""
    return find_nearest_neighbours(
        _load_complete_profiles(spark, data_dir), "countyfp", ANSWERS, k
    )


@job
def mask_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Group counties into ``k`` clusters by mask use, numbered in order of the ``always`` share.

    Writes the mean shares of each cluster to the ``centres`` table.
    """
    profiles = _load_complete_profiles(spark, data_dir)
    clustered = k_means(profiles, "countyfp", ANSWERS, k, along="always")
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("n_counties"),
        *[F.avg(answer).alias(answer) for answer in ANSWERS],
    )
    output = JobOutput(spark, out_dir, "mask_profile_clusters")
    output.table("centres").replace(centroids)
    return clustered.select("countyfp", "cluster", "distance")


@job
def survey_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each county's ``masks_always`` share from its state, cases and deaths.

    Predictions are out-of-fold: a county's own shares never leak in, even through another county
    with the same FIPS code. The ``held_out_error`` report compares the model's RMSE with a
    baseline that predicts the mean over the state's other FIPS codes.
    """
    columns = [*COUNTY_KEY, "fips", "cases", "deaths", "masks_always"]
    dataset = materialize(load_dataset(spark, data_dir).select(*columns))
    cases, deaths = (
        F.greatest(F.col(name).cast("double"), F.lit(0.0))
        for name in ("cases", "deaths")
    )
    features = [F.log1p(cases), F.least(deaths, cases) / (cases + _DAMPING_CASES)]
    label = F.when(F.col("masks_always").between(0, 1), F.col("masks_always"))
    fitted = cross_fit_predict(
        dataset, label, features, "state", "fips", seed, fallback=0.5
    )
    predicted_share = clamp(F.col("predicted"), F.lit(0.0), F.lit(1.0))
    # Round off floating-point noise, which depends on the order in which partial sums are added.
    predictions = materialize(
        fitted.select(
            *COUNTY_KEY,
            "fips",
            "masks_always",
            F.round(predicted_share, 9).alias("predicted"),
        )
    )
    labelled = predictions.filter(label.isNotNull())
    output = JobOutput(spark, out_dir, "survey_imputation")
    output.report("held_out_error", _compute_error_metrics(labelled))
    return predictions.drop("fips")


def _compute_error_metrics(labelled: DataFrame) -> DataFrame:
    label = F.col("masks_always")
    total_count, total_sum = labelled.agg(
        F.count(label), F.zeroifnull(F.sum(label))
    ).first()
    enriched = labelled
    for suffix, keys in {
        "state": ["state"],
        "code": ["fips"],
        "both": ["state", "fips"],
    }.items():
        agg_exprs = F.count(label).alias(f"n_{suffix}"), F.sum(label).alias(
            f"sum_{suffix}"
        )
        enriched = look_up(
            enriched, labelled.groupBy(*keys).agg(*agg_exprs), *keys, hot_keys=True
        )
    baseline = F.coalesce(
        F.try_divide(
            F.col("sum_state") - F.col("sum_both"), F.col("n_state") - F.col("n_both")
        ),
        F.try_divide(total_sum - F.col("sum_code"), total_count - F.col("n_code")),
    )
    return enriched.agg(
        F.count("*").alias("n_labelled"),
        F.sqrt(F.avg((F.col("predicted") - label) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((baseline - label) ** 2)).alias("baseline_rmse"),
    )


def _load_complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_input(spark, data_dir, "mask_survey")
    for answer in ANSWERS:
        profiles = profiles.filter(is_finite(F.col(answer)))
    return profiles
