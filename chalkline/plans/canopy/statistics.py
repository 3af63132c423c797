"""Cover statistics computed from histograms. Each county window has one row per percent value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.numbers import truncate_to_bigint, integer_divide
from chalkline.jobs import job
from chalkline.operators.columns import tag_source
from chalkline.operators.quantiles import value_at_rank
from chalkline.operators.reshape import union_all
from chalkline.plans.canopy.histograms import (
    BIN,
    histogram_records,
    load_population,
    parse_histograms,
)
from chalkline.runtime import (
    get_small_heap_task_count,
    materialize,
    repartition_small_scan,
)
from chalkline.sources.inputs import read_input

EDITIONS = ("old", "new")


@job
def canopy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's population cover statistics, the ground truth for sample estimates."""
    county_window = Window.partitionBy("county")
    n_cells = F.col("n_cells")
    total = F.col("total")
    cover = F.col("value").cast("double")
    population = materialize(load_population(spark, data_dir))
    num_partitions = get_small_heap_task_count(spark, population.count())
    bins = population.repartition(num_partitions, "county").withColumns(
        {
            "before": F.sum(n_cells).over(county_window.orderBy("value")) - n_cells,
            "total": F.sum(n_cells).over(county_window),
            "mean": F.sum(n_cells * cover).over(county_window)
            / F.sum(n_cells).over(county_window),
        }
    )

    def quartile(k: int) -> Column:
        return value_at_rank(integer_divide(k * total - 1, 4), "value", "n_cells")

    return bins.groupBy("county").agg(
        F.sum(n_cells).alias("n_cells"),
        F.max("mean").alias("mean_cover"),
        F.sqrt(F.sum(n_cells * (cover - F.col("mean")) ** 2) / F.sum(n_cells)).alias(
            "sd_cover"
        ),
        quartile(1).alias("q1"),
        quartile(2).alias("median"),
        quartile(3).alias("q3"),
        (F.sum(F.when(cover == 0, n_cells).otherwise(0)) / F.sum(n_cells)).alias(
            "bare_share"
        ),
    )


def load_both_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the previous and current histogram bins, tagged with their ``edition``."""
    old_bins = read_input(spark, data_dir, "canopy_bins")
    new_bins = histogram_records(
        parse_histograms(
            repartition_small_scan(read_input(spark, data_dir, "canopy_files"))
        )
    )
    return union_all(
        tag_source(old_bins, "edition", "old"), tag_source(new_bins, "edition", "new")
    )


@job
def canopy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's uncorrected cover between the previous and current editions.

    ``max_gap`` is the Kolmogorov-Smirnov distance between the two distributions.
    """
    count, value = F.col("count"), F.col("value")
    cell_counts = {
        e: F.when(F.col("edition") == e, truncate_to_bigint(count)) for e in EDITIONS
    }
    bins = (
        load_both_editions(spark, data_dir)
        .filter(value.isNotNull() & (count >= 1))
        .groupBy(*BIN)
        .agg(
            *[
                F.zeroifnull(F.sum(cell_counts[edition])).alias(edition)
                for edition in EDITIONS
            ]
        )
    )

    def empirical_cdf(edition: str) -> Column:
        county_window = Window.partitionBy("county")
        return F.try_divide(
            F.sum(edition).over(county_window.orderBy(value)),
            F.sum(edition).over(county_window),
        )

    return (
        bins.withColumn("gap", F.abs(empirical_cdf("old") - empirical_cdf("new")))
        .dropna(subset="gap")
        .groupBy("county")
        .agg(
            *[F.sum(e).alias(f"{e}_cells") for e in EDITIONS],
            *[
                (F.sum(F.col(e) * value) / F.sum(e)).alias(f"{e}_mean")
                for e in EDITIONS
            ],
            F.max("gap").alias("max_gap"),
        )
    )
