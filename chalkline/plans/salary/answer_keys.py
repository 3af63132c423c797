"""Salary regression and job category classification models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import is_finite
from chalkline.jobs import job
from chalkline.models.categories import predict_category
from chalkline.models.two_way import fit_two_way
from chalkline.operators.reshape import union_all
from chalkline.plans.salary.roster import HIRE_DATE, is_paid, load_roster
from chalkline.runtime import materialize
from chalkline.sinks.output import JobOutput

_PAY_BANDS_PER_DOUBLING = 3


@job
def pay_two_way_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log salary as an institution effect plus a job category effect.

    The fitted values control for differences in staff mix when comparing institutions.
    """
    factors = ("institution_name", "job_category")
    group_stats = (
        load_roster(spark, data_dir)
        .dropna(subset=factors)
        .filter(is_paid())
        .groupBy(*factors)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.log("annual_salary")).alias("mean_log_salary"),
        )
    )
    fit = fit_two_way(materialize(group_stats), factors, "n_rows", "mean_log_salary")
    return fit.withColumnRenamed("fitted", "fitted_log_salary")


@job
def salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log salary on years of service, with one intercept per job category.

    Estimates and standard errors are computed from per-category moments, so no matrix inversion is
    needed, regardless of the number of categories. If years of service do not vary within any
    category, the model is not identifiable and the result is empty.
    """
    x = (F.year("export_date") - F.col("hire_year")).cast("double")
    y = F.log("annual_salary")
    count = F.count("*")
    category_moments = materialize(
        load_roster(spark, data_dir)
        .dropna(subset=[HIRE_DATE, "job_category"])
        .filter(is_paid())
        .groupBy("job_category")
        .agg(
            count.alias("n"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            (F.var_pop(x) * count).alias("sxx"),
            (F.covar_pop(x, y) * count).alias("sxy"),
            (F.var_pop(y) * count).alias("syy"),
        )
    )
    sums = [F.zeroifnull(F.sum(name)) for name in ("n", "sxx", "sxy", "syy")]
    n_categories, n_rows, sxx, sxy, syy = category_moments.agg(count, *sums).first()
    if not sxx > 0:
        return spark.createDataFrame(
            [], "term string, estimate double, std_error double, n_rows bigint"
        )

    slope = sxy / sxx
    residual_dof = n_rows - n_categories - 1
    variance = F.lit(
        max(syy - slope * sxy, 0.0) / residual_dof if residual_dof > 0 else None
    ).cast("double")
    mean_x = F.col("mean_x")
    intercepts = category_moments.select(
        F.concat(F.lit("category="), "job_category").alias("term"),
        (F.col("mean_y") - slope * mean_x).alias("estimate"),
        F.sqrt(variance * (1 / F.col("n") + mean_x * mean_x / sxx)).alias("std_error"),
    )
    slope_term = spark.range(1).select(
        F.lit("years").alias("term"),
        F.lit(slope).alias("estimate"),
        F.sqrt(variance / sxx).alias("std_error"),
    )
    return union_all(slope_term, intercepts).withColumn(
        "n_rows", F.lit(n_rows).cast("bigint")
    )


@job
def job_category_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the job categories of the latest export from titles, departments and salaries.

    The model is trained only on earlier exports, so its predictions can both impute missing
    categories and validate existing ones. The ``accuracy`` report compares it with a title-only
    baseline.
    """
    roster = load_roster(spark, data_dir)
    latest_export_date = roster.agg(F.max("export_date")).first()[0]
    columns = ["working_title", "home_department", "annual_salary", "job_category"]
    salary = F.col("annual_salary")
    pay_band = F.when(
        is_finite(salary), F.floor(F.log2(salary) * _PAY_BANDS_PER_DOUBLING)
    )
    title_tokens = F.regexp_extract_all(
        F.coalesce("working_title", F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    categorical_features = F.array(
        F.concat(F.lit("department "), "home_department"),
        F.concat(F.lit("pay "), pay_band.cast("string")),
    )
    predictions = materialize(
        predict_category(
            training=roster.filter(F.col("export_date") < latest_export_date),
            rows=roster.filter(F.col("export_date") == latest_export_date).select(
                *columns
            ),
            category="job_category",
            name=F.col("working_title"),
            clues=F.concat(title_tokens, categorical_features),
        )
    )
    accuracy = predictions.dropna(subset="job_category").agg(
        F.count("*").alias("n_rows"),
        F.avg((F.col("predicted") == F.col("job_category")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("baseline") == F.col("job_category")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    out = JobOutput(spark, out_dir, "job_category_prediction")
    out.report("accuracy", accuracy)
    return predictions.drop("baseline")
