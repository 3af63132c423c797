"""DuckDB SQL equivalents of this package's parsers, for the reference queries used to test jobs."""


def iso_date(expr: str) -> str:
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def integer_code(expr: str) -> str:
    format_check = rf"regexp_full_match({expr}, '\d{{1,18}}(\.0)?')"
    return f"CASE WHEN {format_check} THEN try_cast(split_part({expr}, '.', 1) AS BIGINT) END"


def plain_number(expr: str) -> str:
    format_check = rf"regexp_full_match({expr}, '-?\d+(\.\d+)?')"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DOUBLE) END"


def parse_date(expr: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}|[A-Za-z]{3} \d\d?, \d{4}"
    )
    format_check = (
        f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '%0000%'"
    )
    formats = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%b %d, %Y']"
    return f"CASE WHEN {format_check} THEN try_strptime({expr}, {formats})::DATE END"
