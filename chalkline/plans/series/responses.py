"""Load and validate saved responses from the series API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_date
from chalkline.functions.guards import first_matching_rule, unreadable
from chalkline.functions.numbers import plain_number
from chalkline.functions.text import nullify_sentinels
from chalkline.jobs import job
from chalkline.operators.aggregates import latest_rows
from chalkline.runtime import (
    add_columns_with_pushdown_barrier,
    materialize,
    repartition_small_scan,
)
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input
from chalkline.sources.responses import (
    check_responses,
    parse_responses,
    rejected_responses,
    explode_response_records,
)

# Schema of the fields to read, by the JSON key holding the records ("seriess" is the API's spelling).
RECORD_SCHEMAS = {
    "observations": "date string, value string",
    "seriess": "id string, title string, frequency string, units string, last_updated string",
    "tags": "name string, group_id string, popularity bigint",
}
# Sentinel the API returns for a missing value.
MISSING_VALUE = "."
ARRIVAL_ORDER = ["fetched_at", "response_id"]
OBSERVATION_KEY = ["series_id", "date"]


def validate_responses(
    responses: DataFrame,
    kind: str,
    out: JobOutput | None = None,
    report: str = "rejected_responses",
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return valid responses of one kind with their ``records``, reporting rejects to ``out``.

    If ``requests`` is given, responses to any other ``request`` are filtered out before parsing.
    """
    filtered = repartition_small_scan(responses.filter(F.col("kind") == kind))
    if requests is not None:
        filtered = filtered.join(requests, "request", "left_semi").select(
            *responses.columns
        )
    parsed = parse_responses(filtered, kind, RECORD_SCHEMAS[kind])
    if out is not None:
        parsed = materialize(parsed)
        out.report(report, rejected_responses(parsed))
    return parsed.filter(F.col("verdict") == "ok")


def parse_observations(records: DataFrame) -> DataFrame:
    """Parse the ``date`` and ``value`` strings, setting ``reason`` if either is malformed.

    A missing value becomes null and is not an error. The original strings are kept in
    ``raw_date`` and ``raw_value``.
    """
    raw = records.withColumnsRenamed({"date": "raw_date", "value": "raw_value"})
    value_text = nullify_sentinels(F.col("raw_value"), MISSING_VALUE)
    parsed = add_columns_with_pushdown_barrier(
        raw, date=iso_date(F.col("raw_date")), value=plain_number(value_text)
    )
    error_rules = {
        "bad_date": F.col("date").isNull(),
        "bad_value": unreadable(value_text, F.col("value")),
    }
    return parsed.withColumn("reason", first_matching_rule(error_rules))


def get_malformed_observations(parsed: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_observations` that should be quarantined."""
    return parsed.filter(F.col("reason").isNotNull()).drop("date", "value")


def get_observation_responses(
    responses: DataFrame,
    out: JobOutput | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return valid observation responses by ``series_id``, optionally limited to ``requests``."""
    request = F.col("request")
    valid_responses = validate_responses(
        responses.filter(request.isNotNull()), "observations", out, requests=requests
    )
    return valid_responses.select(request.alias("series_id"), *ARRIVAL_ORDER, "records")


def get_latest_observations(
    valid_responses: DataFrame, out: JobOutput | None = None
) -> DataFrame:
    """Return ``series_id``, ``date`` and ``value`` from each series' latest valid response."""
    latest_responses = latest_rows(valid_responses, ["series_id"], ARRIVAL_ORDER)
    parsed = parse_observations(
        explode_response_records(latest_responses, "series_id", "response_id")
    )
    if out is not None:
        parsed = materialize(parsed)
        out.report("quarantined_records", get_malformed_observations(parsed))
    valid_records = parsed.filter(F.col("reason").isNull()).select(
        *OBSERVATION_KEY, "value", "record_no"
    )
    return latest_rows(valid_records, OBSERVATION_KEY, ["record_no"]).drop("record_no")


@job
def response_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each saved response a ``verdict`` so failures are not mistaken for empty results."""
    responses = repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    checked = check_responses(responses, list(RECORD_SCHEMAS))
    n_records = F.array_size("records").cast("bigint")
    validation_results = materialize(
        checked.withColumn("n_records", n_records).drop("records")
    )
    out = JobOutput(spark, out_dir, "response_check")
    out.report("rejected_responses", rejected_responses(validation_results))
    return validation_results.select("response_id", "kind", "verdict", "n_records")


@job
def observations_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    series_ids: list[str] | None = None,
) -> DataFrame:
    """Parse saved responses into typed observations, for all series or for ``series_ids``.

    Each series uses its latest valid response, so a failed retry does not mask earlier data.
    """
    out = JobOutput(spark, out_dir, "observations_load")
    responses = read_input(spark, data_dir, "api_responses")
    if series_ids is not None:
        responses = responses.filter(F.col("request").isin(series_ids))
    return get_latest_observations(get_observation_responses(responses, out), out)
