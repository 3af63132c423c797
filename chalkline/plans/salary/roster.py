"""Load and standardize the roster, the archive of historical HR exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import parse_date
from chalkline.functions.guards import unreadable
from chalkline.functions.numbers import is_finite
from chalkline.jobs import job
from chalkline.operators.columns import (
    lowercase_strings,
    normalize_names,
    require_columns,
)
from chalkline.sinks.csv_files import read_back, write_csv
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input

# Strip the prefix that the HR system adds to some headers. Applied after lowercasing.
HEADER_REPLACEMENTS = {"employee_": ""}
HIRE_DATE = "initial_hire_date"


def standardize_roster(roster: DataFrame) -> DataFrame:
    """Normalize column names, lowercase strings, parse the hire date and add ``hire_year``.

    ``raw_hire_date`` keeps the original value, to distinguish malformed dates from missing ones.
    """
    renamed = require_columns(
        normalize_names(roster, HEADER_REPLACEMENTS), [HIRE_DATE], "the roster"
    )
    raw_hire_date = F.col(HIRE_DATE).cast("string")
    return (
        lowercase_strings(renamed, except_for=[HIRE_DATE])
        .withColumns(
            {HIRE_DATE: parse_date(raw_hire_date), "raw_hire_date": raw_hire_date}
        )
        .withColumn("hire_year", F.year(HIRE_DATE))
    )


def drop_malformed_hire_dates(df: DataFrame, out: JobOutput | None = None) -> DataFrame:
    """Drop standardized rows with a malformed hire date, quarantining them if ``out`` is given."""
    is_malformed = unreadable(F.col("raw_hire_date"), F.col(HIRE_DATE))
    if out is not None:
        out.report("quarantine", df.filter(is_malformed).drop(HIRE_DATE, "hire_year"))
    return df.filter(~is_malformed).drop("raw_hire_date")


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize the full roster."""
    return standardize_roster(read_input(spark, data_dir, "salary_roster"))


def is_paid() -> Column:
    """Return a predicate for a positive, finite salary; unpaid appointments are listed as zero."""
    salary = F.col("annual_salary")
    return (salary > 0) & is_finite(salary)


@job
def roster_standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the HR exports into a table partitioned by export date.

    Reloading an export overwrites only its own partition.
    """
    out = JobOutput(spark, out_dir, "roster_standardize")
    valid_df = drop_malformed_hire_dates(load_roster(spark, data_dir), out)
    return (
        out.table("roster", partition_by="export_date")
        .replace_partitions(valid_df)
        .read()
    )


@job
def roster_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw roster to CSV and read it back with empty strings as null, as spreadsheets do."""
    roster = read_input(spark, data_dir, "salary_roster")
    out = JobOutput(spark, out_dir, "roster_csv_round_trip")
    csv_dir = out.new_path("salary_roster.csv")
    write_csv(roster, csv_dir)
    return read_back(spark, csv_dir, roster.schema, keep_empty_text=False)
