"""Stage valid downloads in the raw zone as ``raw/source=<source>/<file_id>.csv``."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import percent_encoded
from chalkline.jobs import job
from chalkline.runtime import (
    materialize,
    materialize_and_broadcast_if_small,
    repartition_small_scan,
)
from chalkline.sinks.handouts import require_written
from chalkline.sinks.named_files import copy_files
from chalkline.sinks.output import JobOutput
from chalkline.sources.csv_files import parse_csv_files, strip_byte_order_mark
from chalkline.sources.inputs import read_input
from chalkline.storage import Location

RAW_ZONE = "raw"


def read_downloads(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return each download's status, header and records, optionally filtered by ``source``."""
    downloads = read_input(spark, data_dir, "csv_downloads")
    if source is not None:
        downloads = downloads.filter(F.col("source") == source)
    return parse_csv_files(repartition_small_scan(downloads)).drop("content")


def report_failed_downloads(parsed_files: DataFrame, out: JobOutput) -> None:
    """Record which downloads were skipped, and why."""
    failed = parsed_files.filter(F.col("status") != "ok")
    out.report("failed_downloads", failed.select("file_id", "source", "status"))


def stage_downloads(downloads: DataFrame, out: JobOutput) -> DataFrame:
    """Copy valid downloads to the raw zone, and return the status and size of every download."""
    is_valid = F.col("status") == "ok"
    statuses = parse_csv_files(repartition_small_scan(downloads)).select(
        "file_id",
        "source",
        "status",
        F.when(is_valid, F.array_size("header")).alias("n_columns"),
        F.when(is_valid, F.array_size("records")).cast("bigint").alias("n_rows"),
    )
    statuses = materialize(statuses)
    report_failed_downloads(statuses, out)

    file_path = F.format_string(
        "source=%s/%d.csv", percent_encoded(F.col("source")), "file_id"
    )
    valid_files = downloads.join(
        materialize_and_broadcast_if_small(statuses.filter(~is_valid)),
        "file_id",
        "left_anti",
    ).select(
        file_path.alias("file"),
        strip_byte_order_mark(F.col("content")).alias("content"),
    )
    require_written(out, copy_files(valid_files, out.path(RAW_ZONE)))
    return out.table("staged_files").replace(statuses).read()


def read_staged(out: JobOutput, source: str) -> DataFrame:
    """Parse the files of ``source`` accepted by the last completed :func:`stage_downloads` run."""
    folder = Location(
        out.spark, out.path(f"{RAW_ZONE}/source={quote(source, safe='')}")
    )
    folder.make_folder()
    files = out.spark.read.text(
        folder.uri, wholetext=True, pathGlobFilter="*.csv"
    ).select(
        F.substring_index("_metadata.file_name", ".", 1)
        .try_cast("bigint")
        .alias("file_id"),
        F.col("value").alias("content"),
    )
    manifest = out.table("staged_files").read()
    accepted = manifest.filter((F.col("source") == source) & (F.col("status") == "ok"))
    return parse_csv_files(files.join(accepted, "file_id", "left_semi"))


@job
def stage_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy valid CSV downloads to the raw zone, and return the status and size of every download.

    Empty or malformed downloads are reported without blocking the others. The job is idempotent:
    paths are derived from the source and file id, so a rerun overwrites the existing copies.
    """
    out = JobOutput(spark, out_dir, "stage_sources")
    return stage_downloads(read_input(spark, data_dir, "csv_downloads"), out)
