"""Standardize workbooks and mask use files with arbitrary columns.

Each row is represented as an array of ``cells``, so files need not share a schema. Only the
distinct column names are collected to the driver, when the rows are written as CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_date, serial_to_date
from chalkline.functions.numbers import plain_number, to_exact_bigint
from chalkline.jobs import job
from chalkline.operators.reshape import union_all
from chalkline.plans.county.dataset import SHARE_PREFIX
from chalkline.plans.downloads.staging import read_downloads, report_failed_downloads
from chalkline.plans.salary.roster import HIRE_DATE, drop_malformed_hire_dates
from chalkline.plans.salary.workbooks import parse_hire_date_cell, extract_valid_rows
from chalkline.runtime import add_columns_with_pushdown_barrier, materialize
from chalkline.sinks.csv_files import write_csv
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input

_HIRE_YEAR = "hire_year"


def extract_workbook_cells(
    workbooks: DataFrame, out: JobOutput | None = None
) -> DataFrame:
    """Return ``source``, ``row_no`` and ``cells``: one cell per header, plus the hire year."""

    def parse_cell(name: Column, index: Column) -> Column:
        text = F.get("texts", index)
        number = F.get("numbers", index)
        parsed_date = F.coalesce(
            serial_to_date(number, F.col("day_zero")), iso_date(text)
        )
        date = F.when(name == HIRE_DATE, parse_hire_date_cell())
        return _build_cell(
            name,
            text,
            number,
            date.when(F.array_contains("date_cells", index), parsed_date),
        )

    source_cells = F.filter(
        F.transform("names", parse_cell), lambda cell: cell["column_name"] != _HIRE_YEAR
    )
    rows = extract_valid_rows(
        workbooks,
        [parse_hire_date_cell().alias(HIRE_DATE), source_cells.alias("cells")],
        out,
    )
    hire_year_cell = _build_cell(
        F.lit(_HIRE_YEAR), F.lit(None), F.year(HIRE_DATE).cast("double")
    )
    return drop_malformed_hire_dates(rows, out).select(
        F.col("path").alias("source"),
        F.col("sheet_row").alias("row_no"),
        F.concat("cells", F.array(hire_year_cell)).alias("cells"),
    )


def extract_mask_use_cells(files: DataFrame, out: JobOutput) -> DataFrame:
    """Return ``source``, ``row_no`` and ``cells`` for parsed mask use CSV downloads.

    Files with duplicate column names after header normalization are rejected.
    """

    def normalize_header(header: Column) -> Column:
        name = F.lower(header)
        prefixed = F.concat(F.lit(SHARE_PREFIX), name)
        return F.when(name.isin("countyfp", "fips"), "fips").otherwise(prefixed)

    def parse_cell(name: Column, index: Column) -> Column:
        field = F.get("fields", index)
        return _build_cell(name, F.when(field != "", field), plain_number(field))

    files = add_columns_with_pushdown_barrier(
        files, names=F.transform("header", normalize_header)
    )
    is_valid = F.col("status") == "ok"
    has_duplicate_columns = F.array_size(F.array_distinct("names")) < F.array_size(
        "names"
    )
    status = F.when(is_valid & has_duplicate_columns, "duplicate_column").otherwise(
        F.col("status")
    )
    files = materialize(files.withColumn("status", status))
    report_failed_downloads(files, out)
    source = F.col("file_id").cast("string").alias("source")
    records = F.posexplode("records").alias("row_no", "fields")
    rows = files.filter(is_valid).select(source, "names", records)
    return rows.select(
        "source", "row_no", F.transform("names", parse_cell).alias("cells")
    )


def write_cells(rows: DataFrame, folder: str) -> None:
    """Write the rows as CSV with one column per distinct name. Empty input writes nothing."""
    names = rows.select(F.explode("cells.column_name")).distinct().collect()
    names = sorted(name for (name,) in names)

    def format_cell(cell: Column) -> Column:
        number = cell["number_value"]
        values = cell["text_value"], cell["date_value"], to_exact_bigint(number), number
        return F.coalesce(*[value.cast("string") for value in values])

    values_by_name = F.map_from_arrays(
        "cells.column_name", F.transform("cells", format_cell)
    )
    if names:
        wide_df = add_columns_with_pushdown_barrier(
            rows, by_name=values_by_name
        ).select(*[F.col("by_name")[n] for n in names])
        write_csv(wide_df.toDF(*names), folder)


@job
def standardize_all_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the HR workbooks and the mask use files, preserving undeclared columns.

    Each dataset is exported to ``all_columns/<dataset>.csv``. Returns one row per non-null cell,
    with its value as lowercase text, a number or a date.
    """
    out = JobOutput(spark, out_dir, "standardize_all_columns")
    datasets = {
        "salaries": extract_workbook_cells(
            read_input(spark, data_dir, "salary_workbooks"), out
        ),
        "survey": extract_mask_use_cells(
            read_downloads(spark, data_dir, "mask_use"), out
        ),
    }
    cell_dfs = []
    for name, rows in datasets.items():
        write_cells(rows, out.new_path(f"all_columns/{name}.csv"))
        dataset_name = F.lit(name).alias("dataset")
        cell_dfs.append(
            rows.select(dataset_name, "source", "row_no", F.inline("cells"))
        )
    return union_all(*cell_dfs).dropna(
        "all", subset=["text_value", "number_value", "date_value"]
    )


def _build_cell(
    name: Column, text: Column, number: Column, date: Column | None = None
) -> Column:
    """Build a cell struct holding the first non-null value of date, number and text."""
    date = F.lit(date).cast("date")
    return F.struct(
        name.alias("column_name"),
        F.when(date.isNull() & number.isNull(), F.lower(text)).alias("text_value"),
        F.when(date.isNull(), number).alias("number_value"),
        date.alias("date_value"),
    )
