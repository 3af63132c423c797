"""Process the archive of historical downloads, where an observation may have several vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_date
from chalkline.jobs import job
from chalkline.operators.joins import enrich
from chalkline.operators.merges import detect_changes
from chalkline.plans.series.responses import (
    OBSERVATION_KEY,
    get_latest_observations,
    get_observation_responses,
    parse_observations,
    get_malformed_observations,
)
from chalkline.runtime import materialize_and_broadcast_if_small
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input


def parse_archive(archive: DataFrame, out: JobOutput | None = None) -> DataFrame:
    """Parse the archive and return the valid rows, with the download date as ``vintage``.

    Malformed rows are quarantined if ``out`` is given.
    """
    with_vintage = archive.withColumn("vintage", iso_date(F.col("realtime_start")))
    reason = F.coalesce("reason", F.when(F.col("vintage").isNull(), "bad_vintage"))
    parsed = parse_observations(with_vintage).withColumn("reason", reason)
    if out is not None:
        out.report("quarantine", get_malformed_observations(parsed).drop("vintage"))
    return parsed.filter(F.col("reason").isNull()).select(
        *OBSERVATION_KEY, "value", "vintage"
    )


def get_latest_values(archive: DataFrame, out: JobOutput | None = None) -> DataFrame:
    """Return the latest vintage's value per series and date, even if null; ties take the maximum."""
    latest = F.max(F.struct("vintage", "value")).alias("latest")
    deduplicated = parse_archive(archive, out).groupBy(*OBSERVATION_KEY).agg(latest)
    return deduplicated.select(*OBSERVATION_KEY, "latest.value", "latest.vintage")


@job
def observations_current(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the download archive to the current value for each series and date."""
    archive = read_input(spark, data_dir, "series_observations")
    out = JobOutput(spark, out_dir, "observations_current")
    return get_latest_values(archive, out)


@job
def observation_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every revision of each observation with its validity period (SCD Type 2)."""
    vintages = (
        parse_archive(read_input(spark, data_dir, "series_observations"))
        .groupBy(*OBSERVATION_KEY, "vintage")
        .agg(F.max("value").alias("value"))
    )
    vintage_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("vintage")
    value = F.struct("value")
    revisions = vintages.withColumn(
        "repeat", value.eqNullSafe(F.lag(value).over(vintage_window))
    )
    return revisions.filter(~F.col("repeat")).select(
        *OBSERVATION_KEY,
        (F.row_number().over(vintage_window) - 1).alias("revision"),
        "value",
        F.col("vintage").alias("valid_from"),
        F.lead("vintage").over(vintage_window).alias("valid_to"),
    )


@job
def observations_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched series into the observations table and show which values were revised.

    The table is partitioned by year, and only partitions with revised or new values are rewritten.
    Rows are never deleted, so a failed request does not remove a series.
    """
    out = JobOutput(spark, out_dir, "observations_upsert")
    table = out.table("observations", partition_by="year")
    merge_key = [*OBSERVATION_KEY, "year"]
    if not table.exists():
        current = get_latest_values(
            read_input(spark, data_dir, "series_observations"), out
        )
        table.replace(current.drop("vintage").withColumn("year", F.year("date")))

    valid_responses = get_observation_responses(
        read_input(spark, data_dir, "api_responses"), out
    )
    fetched = get_latest_observations(valid_responses, out).withColumn(
        "year", F.year("date")
    )
    changes = materialize_and_broadcast_if_small(
        detect_changes(table.read(), fetched, merge_key, updated="revised")
    )
    table.upsert(changes.select(*fetched.columns), merge_key)

    action = F.col("action")
    return enrich(
        table.read(),
        changes.select(*OBSERVATION_KEY, "old", "action"),
        *OBSERVATION_KEY,
    ).select(
        *OBSERVATION_KEY,
        "value",
        F.when(action.isNull(), F.col("value"))
        .otherwise(F.col("old.value"))
        .alias("old_value"),
        F.coalesce(action, F.lit("unchanged")).alias("action"),
    )
