"""Profile the raw tables to help choose suitable ones for a course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.jobs import job
from chalkline.operators.profiles import profile_columns
from chalkline.operators.reshape import union_all
from chalkline.sources.inputs import read_input

ROW_TABLES = [
    "county_daily",
    "mask_survey",
    "series_observations",
    "canopy_bins",
    "salary_roster",
]


@job
def column_profile(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None
) -> DataFrame:
    """Count the nulls, distinct values and placeholders in every column of the raw row tables."""

    def profile_table(name: str) -> DataFrame:
        column_stats = profile_columns(read_input(spark, data_dir, name))
        return column_stats.select(F.lit(name).alias("table_name"), "*")

    return union_all(*map(profile_table, tables or ROW_TABLES))
