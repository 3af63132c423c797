"""DuckDB SQL equivalent of the column profile."""

from chalkline.plans.profiling import ROW_TABLES
from chalkline.sources.inputs import SCHEMAS


def _build_profile_sql(table: str, column: str, kind: str) -> str:
    placeholder_count_expr = "NULL"
    max_length_expr = "NULL"
    if kind == "string":
        placeholder_count_expr = (
            f"count(*) FILTER (lower({column}) IN ('', '.', 'unknown', 'n/a'))"
        )
        max_length_expr = f"max(length({column}))"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
       ({placeholder_count_expr})::BIGINT AS n_placeholder, {max_length_expr}::INT AS max_length
FROM {table}
"""


COLUMN_PROFILE = "UNION ALL".join(
    _build_profile_sql(table, *field.split())
    for table in ROW_TABLES
    for field in SCHEMAS[table].split(", ")
)
