"""Ingest the latest HR export, which institutions submit as workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import parse_date, serial_to_date
from chalkline.functions.guards import first_matching_rule
from chalkline.functions.numbers import truncate_to_bigint
from chalkline.jobs import job
from chalkline.operators.columns import normalize_name
from chalkline.operators.ordering import add_row_numbers
from chalkline.plans.salary.roster import (
    HEADER_REPLACEMENTS,
    HIRE_DATE,
    drop_malformed_hire_dates,
)
from chalkline.runtime import materialize, repartition_small_scan
from chalkline.sinks.csv_files import write_csv
from chalkline.sinks.handouts import write_workbooks
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input
from chalkline.sources.workbooks import HEADER_ROW, number_cell, sheet_rows, text_cell


def read_sheets(workbooks: DataFrame) -> DataFrame:
    """Read the rows of each workbook's first sheet, with normalized header names."""
    return sheet_rows(
        repartition_small_scan(workbooks),
        lambda header: normalize_name(header, HEADER_REPLACEMENTS),
    )


def parse_workbook_rows(
    workbooks: DataFrame, out: JobOutput | None = None
) -> DataFrame:
    """Parse the rows of all valid workbooks and standardize them like the roster.

    Rejected workbooks are reported to ``out``, if given.
    """

    def lowercase_cell(name: str) -> Column:
        return F.lower(text_cell(name)).alias(name)

    columns = [
        lowercase_cell("institution_name"),
        lowercase_cell("last_name"),
        lowercase_cell("first_name"),
        truncate_to_bigint(number_cell("age")).alias("age"),
        parse_hire_date_cell().alias(HIRE_DATE),
        lowercase_cell("job_category"),
        number_cell("annual_salary").alias("annual_salary"),
        lowercase_cell("home_department"),
        lowercase_cell("working_title"),
        number_cell("fte").alias("fte"),
        "export_date",
    ]
    return extract_valid_rows(workbooks, columns, out).withColumn(
        "hire_year", F.year(HIRE_DATE)
    )


def parse_hire_date_cell() -> Column:
    """Parse the hire date cell as an Excel serial date, falling back to a date string."""
    serial_date = serial_to_date(number_cell(HIRE_DATE), F.col("day_zero"))
    return F.coalesce(serial_date, parse_date(text_cell(HIRE_DATE)))


def extract_valid_rows(
    workbooks: DataFrame, columns: list[Column | str], out: JobOutput | None = None
) -> DataFrame:
    """Select ``path``, ``sheet_row``, ``columns`` and ``raw_hire_date`` from valid workbooks."""
    header_names = F.array_compact("names")
    rejection_rules = {
        "duplicate_column": F.array_size(F.array_distinct(header_names))
        < F.array_size(header_names),
        "no_hire_date": ~F.array_contains(header_names, HIRE_DATE),
    }
    rows = read_sheets(workbooks).select(
        "path",
        "sheet_row",
        *columns,
        text_cell(HIRE_DATE).alias("raw_hire_date"),
        F.coalesce("problem", first_matching_rule(rejection_rules)).alias("reason"),
    )
    is_header = F.col("sheet_row") == HEADER_ROW
    is_rejected = F.col("reason").isNotNull()
    if out is not None:
        rows = materialize(rows)
        out.report(
            "rejected_workbooks",
            rows.filter(is_header & is_rejected).select("path", "reason"),
        )
    return rows.filter(~is_header & ~is_rejected).drop("reason")


def standardize_workbooks(
    workbooks: DataFrame, out: JobOutput | None = None
) -> DataFrame:
    """Apply :func:`parse_workbook_rows` and drop rows with a malformed hire date."""
    return drop_malformed_hire_dates(parse_workbook_rows(workbooks, out), out)


@job
def salary_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the HR workbooks, add the hire year, and export all rows as CSV and workbooks.

    A workbook is rejected if it is unreadable, has no hire date column, or has duplicate headers
    after normalization. Rows with a malformed hire date are quarantined. Returns the exported rows.
    """
    out = JobOutput(spark, out_dir, "salary_export")
    rows = standardize_workbooks(read_input(spark, data_dir, "salary_workbooks"), out)
    numbered = add_row_numbers(rows.drop("export_date"), ["path", "sheet_row"])
    exported = numbered.drop("position")
    write_csv(exported, out.new_path("salaries.csv"))
    write_workbooks(out, numbered, rows.count(), "salaries", exported.columns)
    return exported


@job
def workbook_header_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each workbook's normalized headers, name collisions and non-null counts per column."""
    is_header = F.col("sheet_row") == HEADER_ROW
    column_name = F.get("names", "position")
    name_count = F.array_size(F.filter("names", lambda name: name == column_name))
    header_info = F.struct(
        F.col("text").alias("header"),
        column_name.alias("column_name"),
        (name_count > 1).alias("collides"),
    )
    column_stats = materialize(
        read_sheets(
            read_input(spark, data_dir, "salary_workbooks").select("path", "content")
        )
        .select("*", F.posexplode_outer("texts").alias("position", "text"))
        .groupBy("path", "problem", "position")
        .agg(
            F.max(F.when(is_header, header_info)).alias("heading"),
            F.count_if(~is_header & F.col("text").isNotNull()).alias("n_filled"),
        )
    )
    rejected = column_stats.select("path", F.col("problem").alias("reason")).dropna()
    out = JobOutput(spark, out_dir, "workbook_header_audit")
    out.report("rejected_workbooks", rejected)
    return column_stats.select("path", "position", "heading.*", "n_filled").dropna(
        subset="header"
    )
