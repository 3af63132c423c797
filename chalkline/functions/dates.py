"""Date parsing and calendar helpers. Parsers return null for malformed or invalid dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import is_full_match

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DAY} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Maps each supported Spark datetime format to a regex matching strings in that format.
DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": _ISO_DAY,
    "yyyy-MM-dd HH:mm:ss": _ISO_TIME,
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "MMM d, yyyy": rf"[A-Za-z]{{3}} \d\d?, {_YEAR}",
}

# Epoch for spreadsheet serial dates, unless the workbook uses the 1904 date system.
SERIAL_DATE_EPOCH = dt.date(1899, 12, 30)

_EPOCH = dt.date(1970, 1, 1)


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format.

    Spark's cast also accepts signs, whitespace, single-digit fields and trailing text. Checking the
    dashes and both ends of the string rejects those at a fraction of the per-row cost of a regex.
    """
    has_dashes = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    valid_ends = text.between("0001-01-01", "9999-12-31") & F.substring(
        text, 10, 1
    ).between("0", "9")
    return F.when(
        (F.octet_length(text) == 10) & has_dashes & valid_ends, text.try_cast("date")
    )


def iso_timestamp(text: Column) -> Column:
    """Parse a string in strict ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return F.when(is_full_match(text, _ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_date(
    text: Column, spellings: Mapping[str, str] = DATE_FORMAT_PATTERNS
) -> Column:
    """Parse a date in any of the given formats, ignoring case and dropping the time component.

    A regex selects the format to try, because a failed parse costs far more than a regex match.
    """
    candidates = [
        F.when(is_full_match(text, regex), F.try_to_date(text, date_format))
        for date_format, regex in spellings.items()
    ]
    return F.coalesce(*candidates)


def serial_to_date(serial: Column, epoch: Column) -> Column:
    """Convert a spreadsheet serial number to a date, or null outside the years 1 to 9999."""
    days = serial + F.unix_date(epoch)
    in_range = (days >= (dt.date.min - _EPOCH).days) & (
        days < (dt.date.max - _EPOCH).days + 1
    )
    return F.when(in_range, F.date_from_unix_date(F.floor(days).try_cast("int")))


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def quarter_number(date: Column) -> Column:
    """Return the quarter index since year 0, so that subtracting two gives quarters elapsed."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_start(number: Column) -> Column:
    """Return the first day of the quarter with the given :func:`quarter_number`."""
    return F.make_date(F.floor(number / 4).cast("int"), number % 4 * 3 + 1, F.lit(1))
