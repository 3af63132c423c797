"""Schemas of the raw job inputs, and readers that load them from a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from chalkline.errors import SchemaError
from chalkline.functions.dates import iso_date
from chalkline.functions.guards import first_matching_rule, unreadable
from chalkline.functions.numbers import to_exact_bigint
from chalkline.functions.text import extract_pattern, label_from_path
from chalkline.operators.columns import normalize_names, require_columns
from chalkline.operators.ordering import add_row_numbers
from chalkline.runtime import broadcast_if_small, materialize
from chalkline.sinks.output import JobOutput
from chalkline.sources.csv_files import read_csv
from chalkline.sources.files import read_files
from chalkline.sources.responses import HTTP_OK
from chalkline.storage import Location

log = logging.getLogger(__name__)

SCHEMAS = {
    "county_daily": (
        "row_id bigint, date string, county string, state string, fips string, "
        "cases bigint, deaths bigint"
    ),
    "mask_survey": (
        "countyfp string, never double, rarely double, sometimes double, frequently double, "
        "always double"
    ),
    "csv_downloads": "file_id bigint, source string, fetched_at timestamp_ntz, content string",
    "series_catalog": (
        "id string, title string, tags array<string>, frequency string, units string, "
        "last_updated timestamp_ntz, notes string"
    ),
    "series_observations": (
        "series_id string, realtime_start string, realtime_end string, date string, value string"
    ),
    "api_responses": (
        "response_id bigint, kind string, request string, fetched_at timestamp_ntz, status int, "
        "body string"
    ),
    "canopy_files": "path string, content binary",
    "canopy_bins": "county string, value bigint, count double",
    "county_areas": "county string, area_km2 bigint",
    "canopy_tiles": "tile_id bigint, county string, tile_row int, tile_col int, cells array<int>",
    "salary_roster": (
        "export_date date, institution_name string, last_name string, first_name string, "
        "age bigint, initial_hire_date string, job_category string, "
        "employee_annual_salary double, employee_home_department string, working_title string"
    ),
    "salary_workbooks": "path string, export_date date, content binary",
}

# Config key listing the inputs whose CSV files may contain newlines in quoted fields. Multiline
# files are not splittable, so by default only inputs with free-text columns are read that way.
LINE_BREAKS_SETTING = "spark.chalkline.csv.lineBreaksIn"
_FREE_TEXT_INPUTS = "api_responses,csv_downloads,salary_roster"


def read_input(
    spark: SparkSession, data_dir: str, name: str, out: JobOutput | None = None
) -> DataFrame:
    """Load an input with its declared schema, raising if a column is missing.

    Reads the first of these found in ``data_dir``: ``<name>.parquet``, ``<name>.csv`` (each a file
    or directory), or, for inputs with one row per file, a ``<name>`` directory of raw files. CSV
    rows with the wrong field count or a value that cannot be cast are quarantined in the
    ``unreadable_<name>`` report of ``out``.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    base_path = f"{data_dir}/{name}"
    if Location(spark, f"{base_path}.parquet").exists():
        df = spark.read.parquet(f"{base_path}.parquet")
    elif Location(spark, f"{base_path}.csv").exists():
        line_breaks = name in spark.conf.get(
            LINE_BREAKS_SETTING, _FREE_TEXT_INPUTS
        ).split(",")
        df, rejected_df = _read_csv_input(
            spark, f"{base_path}.csv", schema, line_breaks
        )
        if n_rejected := (out or JobOutput(spark)).report_rare(
            f"unreadable_{name}", rejected_df
        ):
            log.warning(
                "%d lines of %s.csv are unreadable and were set aside",
                n_rejected,
                base_path,
            )
    elif name in _FOLDER_READERS and Location(spark, base_path).exists():
        df = _FOLDER_READERS[name](spark, base_path)
    else:
        raise SchemaError(f"{data_dir} holds no input named {name}")
    require_columns(df, schema.names, name)
    return df.to(schema)


def _read_csv_input(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows cast to ``schema``, and the rejected rows with a ``reason``.

    Columns are matched by header. If ``row_id`` is required but missing, it is assigned in file
    order.
    """
    header_schema = read_csv(spark, path, None, line_breaks, inferSchema=False).schema
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_uneven",
        "enforceSchema": False,
    }
    read_schema = StructType([*header_schema, StructField("_uneven", StringType())])
    df = normalize_names(read_csv(spark, path, read_schema, line_breaks, **options))
    if "row_id" in schema.names and "row_id" not in df.columns:
        order_cols = {
            f"_{key}": F.col("_metadata")[key]
            for key in ("file_path", "file_block_start")
        }
        order_cols["_line"] = F.monotonically_increasing_id()
        df = add_row_numbers(df.withColumns(order_cols), list(order_cols), "row_id")
    else:
        df = materialize(df)
    require_columns(df, schema.names, path)

    def cast_field(field: StructField) -> Column:
        text = F.col(field.name)
        is_integral = isinstance(field.dataType, IntegralType)
        return (to_exact_bigint(text) if is_integral else text).try_cast(field.dataType)

    cast_errors = {
        f"bad_{field.name}": unreadable(F.col(field.name), cast_field(field))
        for field in schema
    }
    reason = first_matching_rule(
        {"wrong_field_count": F.col("_uneven").isNotNull()} | cast_errors
    )
    valid_df = df.filter(reason.isNull()).select(
        *[cast_field(f).alias(f.name) for f in schema]
    )
    return valid_df, df.select(*schema.names, reason.alias("reason")).dropna(
        subset="reason"
    )


def _read_saved_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read downloads saved as ``<source>/*.csv``."""
    files_df = _read_fetched_files(spark, folder, "csv")
    return files_df.withColumnsRenamed(
        {"position": "file_id", "parent": "source", "text": "content"}
    )


def _read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved as ``<kind>/<request>.json``. Body validation catches error pages."""
    files_df = _read_fetched_files(spark, folder, "json").withColumns(
        {"request": label_from_path(F.col("path")), "status": F.lit(HTTP_OK)}
    )
    return files_df.withColumnsRenamed(
        {"position": "response_id", "parent": "kind", "text": "body"}
    )


def _read_saved_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return read_files(spark, folder, "dbf")


def _read_saved_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read workbooks. ``export_date`` is the last date in the path, else the modification date."""
    path_date = iso_date(extract_pattern(F.col("path"), r"\A.*(\d{4}-\d\d-\d\d)"))
    export_date = F.coalesce(path_date, F.to_date("modified_at"))
    return read_files(spark, folder, "xlsx").withColumn("export_date", export_date)


def _read_fetched_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read text files and number them by modification time, then path."""
    files_df = read_files(spark, folder, extension)
    order_df = add_row_numbers(
        files_df.select("path", "modified_at"), ["modified_at", "path"]
    )
    return files_df.join(
        broadcast_if_small(order_df.drop("modified_at"), order_df.count()), "path"
    ).select(
        "path",
        "position",
        F.element_at(F.split("path", "/"), -2).alias("parent"),
        F.col("modified_at").cast("timestamp_ntz").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )


_FOLDER_READERS = {
    "csv_downloads": _read_saved_downloads,
    "api_responses": _read_saved_responses,
    "canopy_files": _read_saved_histograms,
    "salary_workbooks": _read_saved_workbooks,
}
