"""Streaming job for county canopy histogram files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.jobs import job
from chalkline.plans.canopy.histograms import correct_histograms
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input
from chalkline.streaming.feeds import DEFAULT_DELIVERIES, FILES_PER_BATCH, Feed
from chalkline.streaming.results import ResultTable


@job
def stream_canopy_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate and correct incoming histogram files, and maintain one histogram of all counties.

    Files are deduplicated by path. Invalid files are reported without failing the stream.
    """
    out = JobOutput(spark, out_dir).of_stream("stream_canopy_files")
    feed = Feed(
        out, data_dir, "canopy_files", F.xxhash64("path"), landing_dir, deliveries
    )
    histogram_table = ResultTable(out.table("canopy_histogram"), _sum_bins)
    rejected_table = ResultTable(out.report_table("rejected_files"))
    areas_df = read_input(spark, data_dir, "county_areas")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bins_df, rejected_df = correct_histograms(batch_df, areas_df)
        rejected_table.add(rejected_df, batch_id)
        histogram_table.add(
            _sum_bins(bins_df.withColumn("n_files", F.lit(1))), batch_id
        )

    feed.run(feed.rows(max_files).dropDuplicates(["path"]), process_batch)
    return histogram_table.read()


def _sum_bins(bins: DataFrame) -> DataFrame:
    return bins.groupBy("value").agg(
        *[F.sum(name).alias(name) for name in ("n_cells", "n_files")]
    )
