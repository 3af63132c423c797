"""Intermediate steps of the salary job, for debugging unexpected values. None writes any files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.columns import normalize_names
from chalkline.plans.salary.roster import HEADER_REPLACEMENTS, HIRE_DATE, load_roster
from chalkline.sources.inputs import read_input


def renamed_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with normalized column names and unchanged values."""
    return normalize_names(
        read_input(spark, data_dir, "salary_roster"), HEADER_REPLACEMENTS
    )


def hire_date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw hire date with its parsed value and row count."""
    grouped = load_roster(spark, data_dir).groupBy("raw_hire_date", HIRE_DATE)
    return grouped.agg(F.count("*").alias("n_rows"))


def hire_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per export and hire year."""
    grouped = load_roster(spark, data_dir).groupBy("export_date", "hire_year")
    return grouped.agg(F.count("*").alias("n_rows"))
