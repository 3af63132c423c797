"""Streaming jobs for the economic time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_date
from chalkline.jobs import job
from chalkline.operators.joins import explode_bundle_members, salted_lookup
from chalkline.plans.series.archive import parse_archive
from chalkline.plans.series.bundles import ROLE_ID_COLUMNS, match_bundles
from chalkline.plans.series.panels import BUNDLE_KEY
from chalkline.plans.series.responses import (
    ARRIVAL_ORDER,
    OBSERVATION_KEY,
    RECORD_SCHEMAS,
    parse_observations,
    get_malformed_observations,
)
from chalkline.runtime import materialize, repartition_small_scan
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input
from chalkline.sources.responses import (
    parse_responses,
    rejected_responses,
    explode_response_records,
)
from chalkline.streaming.feeds import DEFAULT_DELIVERIES, FILES_PER_BATCH, Feed
from chalkline.streaming.results import ResultTable, upsert_by


@job
def stream_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest API responses as they arrive and upsert the latest value of each observation.

    Values are ordered by fetch time, so a late-arriving response never overwrites newer data.
    Failed responses and malformed records are quarantined.
    """
    out = JobOutput(spark, out_dir).of_stream("stream_observations")
    feed = Feed(
        out, data_dir, "api_responses", F.col("response_id"), landing_dir, deliveries
    )
    order_by = [*ARRIVAL_ORDER, "record_no"]
    observations_table = ResultTable(
        out.table("observations"), upsert_by(OBSERVATION_KEY, order_by)
    )
    rejected_table = ResultTable(out.report_table("rejected_responses"))
    quarantine_table = ResultTable(out.report_table("quarantined_records"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_responses(
            repartition_small_scan(batch_df),
            "observations",
            RECORD_SCHEMAS["observations"],
        )
        parsed_df = materialize(parsed_df.withColumnRenamed("request", "series_id"))
        typed_df = parse_observations(
            explode_response_records(parsed_df, "series_id", *ARRIVAL_ORDER)
        )
        rejected_table.add(rejected_responses(parsed_df), batch_id)
        quarantine_table.add(get_malformed_observations(typed_df), batch_id)
        valid_df = typed_df.filter(F.col("reason").isNull())
        observations_table.add(
            valid_df.select(*OBSERVATION_KEY, "value", *order_by), batch_id
        )

    feed.run(feed.rows(max_files).dropna(subset="request"), process_batch)
    return observations_table.read().select(*OBSERVATION_KEY, "value", "response_id")


@job
def stream_panel_align(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit a panel row once all three of its series have arrived, and again on each revision.

    The streaming state is the panel itself: the latest vintage of each role per bundle and date.
    """
    out = JobOutput(spark, out_dir).of_stream("stream_panel_align")
    download_day = F.unix_date(iso_date(F.col("realtime_start")))
    feed = Feed(
        out, data_dir, "series_observations", download_day, landing_dir, deliveries
    )
    panels_table = ResultTable(out.table("panels"), upsert_by([*BUNDLE_KEY, "date"]))
    bundles_df = match_bundles(read_input(spark, data_dir, "series_catalog"))
    members_df = materialize(explode_bundle_members(bundles_df, ROLE_ID_COLUMNS))

    values_df = salted_lookup(
        parse_archive(feed.rows(max_files)), members_df, "series_id"
    )
    versioned_value = F.struct("vintage", "value")
    aligned_df = values_df.groupBy(*BUNDLE_KEY, "date").agg(
        *[
            F.max(F.when(F.col("role") == role, versioned_value)).alias(role)
            for role in ROLE_ID_COLUMNS
        ]
    )
    complete_df = aligned_df.dropna(subset=list(ROLE_ID_COLUMNS))
    feed.run(
        complete_df.withColumns(
            {role: F.col(role)["value"] for role in ROLE_ID_COLUMNS}
        ),
        panels_table.add,
    )
    return panels_table.read()
