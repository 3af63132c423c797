"""Regex matching, sentinel handling and normalization for string columns."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each lowercase accented Latin letter to its base letter.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks in raw headers."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def starts_with_pattern(
    text: Column, pattern: str, unless: str | None = None
) -> Column:
    """Return whether ``text`` starts with ``pattern`` and contains no match for ``unless``."""
    has_prefix = text.rlike(rf"\A(?:{pattern})")
    return has_prefix if unless is None else has_prefix & ~text.rlike(unless)


def extract_pattern(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null if none. Only LF is a line terminator."""
    pattern = f"(?d){pattern}"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def split_to_columns(
    text: Column, separator: str, names: Sequence[str]
) -> list[Column]:
    """Split on a regex into named columns. The last gets the remainder; missing parts are null."""
    parts = F.split(text, separator, len(names))
    return [F.get(parts, index).alias(name) for index, name in enumerate(names)]


def nullify_sentinels(text: Column, *sentinels: str) -> Column:
    """Replace the given sentinel values with null."""
    return F.when(~text.isin(*sentinels), text)


def folded(text: Column) -> Column:
    """Normalize text for matching: lowercase, strip accents and join words with single spaces."""
    lower = F.lower(text)
    unaccented = F.translate(
        lower, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    normalized = F.when(is_ascii, lower).otherwise(
        F.regexp_replace(unaccented, r"\p{M}", "")
    )
    return F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", " "))


def label_from_path(path: Column, marker: str = "") -> Column:
    """Return the file name with its directory, extension and ``marker`` removed."""
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")
    return F.replace(stem, F.lit(marker), F.lit(""))


def percent_encoded(text: Column) -> Column:
    """Percent-encode text as a single path segment, matching :func:`urllib.parse.quote`."""
    encoded = F.url_encode(text)
    for form_encoding, path_encoding in {"+": "%20", "*": "%2A", "%7E": "~"}.items():
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(path_encoding))
    return encoded
