"""CSV readers: Spark's built-in reader for large tables, and a per-file parser for downloads.

Spark's reader treats a directory as one table with one column order. Downloaded files have varying
headers, may be malformed, and must preserve record order. :func:`parse_csv_files` therefore parses
a column of whole-file contents, using non-backtracking regular expressions that run in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.functions.guards import first_matching_rule
from chalkline.runtime import add_columns_with_pushdown_barrier

# Spreadsheet dialect: comma-delimited, double-quoted, quotes escaped by doubling, no trimming.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_LINE_END = r"(?:\r?\n|\r\z)"
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'
# Captures one record. On an unterminated quote, consumes the remaining input and captures nothing.
_RECORD = (
    rf"\G{_LINE_END}*+(?!\z)(?:({_FIELD}(?:,{_FIELD})*+)(?:{_LINE_END}|\z)|(?s:.++))"
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = False,
    **options,
) -> DataFrame:
    """Read CSV with a header, inferring types from all rows unless a ``schema`` is given.

    Large files are split across tasks. Set ``line_breaks`` if quoted fields may contain newlines;
    each file is then read by a single task.
    """
    defaults = {
        "multiLine": line_breaks,
        "mode": "FAILFAST",
        "inferSchema": schema is None,
    }
    return spark.read.csv(path, schema=schema, **(CSV_OPTIONS | defaults | options))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some tools prepend to UTF-8 files."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def parse_csv_files(files_df: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse one CSV file per row, adding ``status``, ``header`` and ``records`` (arrays of fields).

    ``status`` is ``no_content`` if there is no header, ``malformed`` if a quote is unterminated or
    a record has more fields than the header, and ``ok`` otherwise. A BOM and empty lines are
    ignored. Lines may end in LF or CRLF.
    """
    text = strip_byte_order_mark(F.col(content_col))
    lines_df = add_columns_with_pushdown_barrier(
        files_df, _lines=F.regexp_extract_all(text, F.lit(_RECORD), 1)
    )
    lines = F.col("_lines")
    parsed_df = add_columns_with_pushdown_barrier(
        lines_df,
        header=_split_fields(F.get(lines, 0)),
        records=F.transform(F.slice(lines, 2, F.array_size(lines)), _split_fields),
    )
    max_field_count = F.array_max(F.transform("records", F.array_size))
    status = first_matching_rule(
        {
            "no_content": F.col("header").isNull(),
            "malformed": F.array_contains(lines, "")
            | (max_field_count > F.array_size("header")),
        },
        otherwise="ok",
    )
    return parsed_df.select(
        *files_df.columns, status.alias("status"), "header", "records"
    )


def explode_csv_records(
    parsed_df: DataFrame, file_key: list[str], columns: Mapping[str, str]
) -> DataFrame:
    """Explode ``ok`` files into one row per record, with string columns and 0-based ``record_no``.

    ``columns`` maps output names to headers, which are matched case-insensitively at any position.
    Empty fields and columns missing from a file or a short record are null.
    """
    headers = F.transform("header", F.lower)
    positions = F.array(
        *[F.array_position(headers, header.lower()) for header in columns.values()]
    )
    valid_df = parsed_df.filter(F.col("status") == "ok").withColumn(
        "_places", positions.cast("array<int>")
    )
    records_df = valid_df.select(
        *file_key, "_places", F.posexplode("records").alias("record_no", "_all")
    )
    fields = [
        F.nullif(F.get("_all", F.col("_places")[index] - 1), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select(*file_key, "record_no", *fields)


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT})"(.*)', n) for n in (1, 2)
        )
        text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), text).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
