"""Load, search and upsert the series catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_timestamp
from chalkline.functions.guards import all_matching_rules, first_matching_rule
from chalkline.functions.tags import TAG_SEPARATOR, Tags, has_tags
from chalkline.jobs import job
from chalkline.operators.aggregates import latest_rows
from chalkline.plans.series.responses import ARRIVAL_ORDER, validate_responses
from chalkline.runtime import materialize
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input
from chalkline.sources.responses import explode_response_records

# Default searches, as name -> (required tags, excluded tags).
SEARCHES = {
    "employment": (["employment-population ratio", "quarterly", "nsa"], []),
    "gdp": (["gdp", "quarterly", "nsa"], []),
    "live_gdp": (["gdp"], ["sa", "discontinued"]),
}
FETCHED_FIELDS = ["title", "frequency", "units", "last_updated"]


def search_catalog(
    catalog: DataFrame, searches: Mapping[str, tuple[Tags, Tags]]
) -> DataFrame:
    """Run named searches by required and excluded tags in a single pass over the catalog."""
    conditions = {
        name: has_tags(F.col("tags"), *tags) for name, tags in searches.items()
    }
    return catalog.select(
        F.explode(all_matching_rules(conditions)).alias("search_name"), "id", "title"
    )


def extract_latest_metadata(responses: DataFrame, out: JobOutput) -> DataFrame:
    """Return the latest metadata record for each series in the saved search result pages."""
    records = explode_response_records(
        validate_responses(responses, "seriess", out), *ARRIVAL_ORDER
    ).dropna(subset="id")
    latest = latest_rows(records, ["id"], [*ARRIVAL_ORDER, "record_no"])
    parsed = latest.withColumn("last_updated", iso_timestamp(F.col("last_updated")))
    return parsed.select("id", *FETCHED_FIELDS, "response_id")


def build_catalog_from_searches(
    responses: DataFrame, out: JobOutput | None = None
) -> DataFrame:
    """Return each series' ``id``, latest ``title`` and the ``tags`` of valid searches listing it."""
    pages = validate_responses(responses, "seriess", out, "rejected_searches")
    records = explode_response_records(pages, *ARRIVAL_ORDER, "request").dropna(
        subset="id"
    )
    tags = F.array_distinct(F.flatten(F.collect_set(_parse_request_tags()))).alias(
        "tags"
    )
    latest = latest_rows(records, ["id"], [*ARRIVAL_ORDER, "record_no"], [tags])
    return latest.select("id", "title", "tags")


def unsearched_tags(responses: DataFrame, tags: Sequence[str]) -> list[str]:
    """Return the ``tags`` that appear in no saved search request, successful or failed."""
    searches = responses.filter(F.col("kind") == "seriess")
    searched_tags = searches.select(
        F.explode(F.array_intersect(_parse_request_tags(), F.lit(list(tags))))
    )
    return sorted(set(tags) - {tag for (tag,) in searched_tags.distinct().collect()})


def upsert_metadata(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert new and more recent entries into the catalog, recording each row's ``action``."""
    joined = stored.withColumn("known", F.lit(True)).join(
        fetched.select("id", F.struct(*FETCHED_FIELDS).alias("new")), "id", "full"
    )
    stored_ts = F.col("last_updated")
    fetched_ts = F.col("new.last_updated")
    action = first_matching_rule(
        {
            "inserted": F.col("known").isNull(),
            "untouched": F.col("new").isNull(),
            "updated": (fetched_ts > stored_ts)
            | (fetched_ts.isNotNull() & stored_ts.isNull()),
        },
        otherwise="stale",
    )
    use_fetched = F.col("action").isin("inserted", "updated")
    fields = {
        f: F.when(use_fetched, F.col("new")[f]).otherwise(F.col(f))
        for f in FETCHED_FIELDS
    }
    return (
        joined.withColumn("action", action)
        .withColumns(fields)
        .select(*stored.columns, "action")
    )


@job
def tag_list_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tag list from overlapping pages, keeping the latest record per tag."""
    out = JobOutput(spark, out_dir, "tag_list_load")
    pages = validate_responses(
        read_input(spark, data_dir, "api_responses"), "tags", out
    )
    records = explode_response_records(pages, *ARRIVAL_ORDER).dropna(subset="name")
    aggregations = [F.count("*").alias("n_records")]
    latest = latest_rows(records, ["name"], [*ARRIVAL_ORDER, "record_no"], aggregations)
    return latest.select("name", "group_id", "popularity", "n_records")


@job
def series_meta_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load series metadata from overlapping pages, keeping the latest record per series."""
    out = JobOutput(spark, out_dir, "series_meta_load")
    return extract_latest_metadata(read_input(spark, data_dir, "api_responses"), out)


@job
def series_tag_search(
    spark: SparkSession, data_dir: str, wanted: str | None = None, excluded: str = ""
) -> DataFrame:
    """Find the series with all ``wanted`` and no ``excluded`` tags (both ``;``-separated lists).

    If neither is given, run the default searches for employment and GDP series.
    """
    searches = {"search": (wanted or "", excluded)} if wanted or excluded else SEARCHES
    return search_catalog(read_input(spark, data_dir, "series_catalog"), searches)


@job
def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched metadata into the stored catalog, ignoring stale records.

    Stored tags and notes are always preserved, since the fetched pages contain neither.
    """
    out = JobOutput(spark, out_dir, "catalog_upsert")
    table = out.table("series_catalog")
    if not table.exists():
        table.replace(read_input(spark, data_dir, "series_catalog"))
    fetched = extract_latest_metadata(read_input(spark, data_dir, "api_responses"), out)
    merged = materialize(upsert_metadata(table.read(), fetched))
    table.replace(merged.drop("action"))
    return merged.withColumn("tags", F.array_join("tags", TAG_SEPARATOR)).drop("notes")


def _parse_request_tags() -> Column:
    return F.split("request", TAG_SEPARATOR)
