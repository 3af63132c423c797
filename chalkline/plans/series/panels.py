"""Build panels: the three series of a bundle, inner-joined on date with one column each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.randomness import DEFAULT_SEED
from chalkline.jobs import job
from chalkline.operators.joins import (
    align_series,
    explode_bundle_members,
    drop_matching,
    enrich,
)
from chalkline.operators.sampling import sample_with_replacement
from chalkline.plans import CLASS_SIZE
from chalkline.plans.series.bundles import (
    EMPLOYMENT_TAG,
    GDP_TAG,
    NOT_ADJUSTED_TAG,
    ROLE_ID_COLUMNS,
    get_bundled_countries,
    match_bundles,
)
from chalkline.plans.series.catalog import build_catalog_from_searches, unsearched_tags
from chalkline.plans.series.responses import (
    ARRIVAL_ORDER,
    RECORD_SCHEMAS,
    get_latest_observations,
    get_observation_responses,
)
from chalkline.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    repartition_small_scan,
)
from chalkline.sinks.handouts import ExtractFiles
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input
from chalkline.sources.responses import check_responses, rejected_responses

BUNDLE_KEY = ["country", *ROLE_ID_COLUMNS.values()]


def build_panels(
    catalog: DataFrame,
    responses: DataFrame,
    frequency: str = "quarterly",
    out: JobOutput | None = None,
) -> DataFrame:
    """Return one row per bundle and date, reporting all excluded data to ``out``.

    Only responses for series that belong to a bundle are parsed.
    """
    bundles = materialize(match_bundles(catalog, frequency, out))
    required_series = explode_bundle_members(bundles, ROLE_ID_COLUMNS).select(
        F.col("series_id").alias("request")
    )
    required_series = broadcast_if_small(
        required_series, len(ROLE_ID_COLUMNS) * bundles.count()
    )
    valid_responses = get_observation_responses(responses, out, required_series)
    if out is not None:
        missing_series = drop_matching(
            explode_bundle_members(bundles, ROLE_ID_COLUMNS),
            valid_responses,
            "series_id",
        )
        out.report("bundles_without_data", missing_series)
    return align_series(
        bundles, get_latest_observations(valid_responses, out), ROLE_ID_COLUMNS
    )


def load_panels(
    spark: SparkSession,
    data_dir: str,
    frequency: str = "quarterly",
    out: JobOutput | None = None,
) -> DataFrame:
    """Run :func:`build_panels` on the inputs in ``data_dir``."""
    catalog = read_input(spark, data_dir, "series_catalog")
    return build_panels(
        catalog, read_input(spark, data_dir, "api_responses"), frequency, out
    )


def export_panels(panels: DataFrame, out: JobOutput, n: int, seed: int) -> DataFrame:
    """Sample ``n`` bundles, write a CSV and a workbook per sample, and read the CSV files back."""
    samples = sample_with_replacement(
        panels.select(*BUNDLE_KEY).distinct(), ["gdp_id"], n, seed
    )
    samples = materialize(
        samples.withColumn("sample_id", F.col("sample_id").cast("int"))
    )
    files = ExtractFiles(
        out, "panel", "gdp_id", ["date", *ROLE_ID_COLUMNS], order_by=["date"]
    )
    files.claim(n, seed=seed)
    files.write(
        panels, samples, header=[F.lit("date"), *map(F.col, ROLE_ID_COLUMNS.values())]
    )
    exported = files.read(range(n), panels.schema).join(
        broadcast_if_small(samples, n), "sample_id"
    )
    return exported.select("sample_id", *panels.columns)


@job
def series_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align quarterly GDP, female and male employment on date, for every bundle."""
    out = JobOutput(spark, out_dir, "series_panels")
    return load_panels(spark, data_dir, out=out)


@job
def annual_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build annual panels; ``has_quarterly`` is false for countries with no quarterly bundle."""
    quarterly_countries = get_bundled_countries(
        read_input(spark, data_dir, "series_catalog")
    )
    quarterly_flags = quarterly_countries.withColumn("has_quarterly", F.lit(True))
    panels = load_panels(spark, data_dir, "annual")
    return enrich(panels, quarterly_flags, "country", hot_keys=True).fillna(
        {"has_quarterly": False}
    )


@job
def series_panel_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = CLASS_SIZE,
    seed: int = DEFAULT_SEED,
    frequency: str = "quarterly",
) -> DataFrame:
    """Sample a panel for each of ``n`` students and write it as CSV and as a workbook.

    Series ids are used as column headers so that students can look up their documentation.
    Sampling is by bundle, not by country. Nothing is written if there are no panels. The
    ``all_rejected_responses`` report also includes responses that no panel uses. Returns the
    extracts as read back from the written files.
    """
    out = JobOutput(spark, out_dir, "series_panel_extracts")
    responses = repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    rejected = rejected_responses(check_responses(responses, list(RECORD_SCHEMAS)))
    panels, _ = run_concurrently(
        spark,
        lambda: materialize(load_panels(spark, data_dir, frequency, out)),
        lambda: out.report("all_rejected_responses", rejected),
    )
    return export_panels(panels, out, n, seed)


@job
def search_page_panels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    frequency: str = "quarterly",
) -> DataFrame:
    """Build panels from saved responses only, deriving the catalog from the search result pages.

    Each series inherits the tags of the searches that list it. A tag that appears in no search,
    even a failed one, cannot distinguish series, so it is not required and is listed in the
    ``unsearched_tags`` report.
    """
    out = JobOutput(spark, out_dir, "search_page_panels")
    responses = read_input(spark, data_dir, "api_responses")
    required_tags = [EMPLOYMENT_TAG, GDP_TAG, NOT_ADJUSTED_TAG, frequency]
    assumed_tags = F.lit(unsearched_tags(responses, required_tags)).cast(
        "array<string>"
    )
    out.report(
        "unsearched_tags", spark.range(1).select(F.explode(assumed_tags).alias("tag"))
    )
    catalog = build_catalog_from_searches(responses, out).withColumn(
        "tags", F.concat("tags", assumed_tags)
    )
    return build_panels(catalog, responses, frequency, out)


@job
def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bundled series that have no valid response, with their fetch attempt counts."""
    bundles = match_bundles(read_input(spark, data_dir, "series_catalog"))
    required_series = (
        explode_bundle_members(bundles, ROLE_ID_COLUMNS)
        .groupBy("series_id", "country")
        .agg(F.count("*").alias("n_bundles"))
    )
    responses = read_input(spark, data_dir, "api_responses").filter(
        F.col("kind") == "observations"
    )
    attempts = (
        check_responses(repartition_small_scan(responses), ["observations"])
        .groupBy(F.col("request").alias("series_id"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.max_by("status", F.struct(*ARRIVAL_ORDER)).alias("last_status"),
            F.bool_or(F.col("verdict") == "ok").alias("delivered"),
        )
    )
    fetch_status = enrich(required_series, attempts, "series_id").fillna(
        {"n_attempts": 0, "delivered": False}
    )
    return fetch_status.filter(~F.col("delivered")).drop("delivered")
