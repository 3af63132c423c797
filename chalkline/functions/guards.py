"""Validation helpers that distinguish parse failures from nulls and label rows by matching rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def unreadable(raw: Column, parsed: Column) -> Column:
    """Return whether a non-null raw value failed to parse."""
    return raw.isNotNull() & parsed.isNull()


def parsed_or_raise(raw: Column, parsed: Column, expected: str) -> Column:
    """Return ``parsed``, failing the query on the first non-null value that did not parse."""
    message = F.concat(F.lit(f"expected {expected}, found: "), raw.cast("string"))
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)))


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true, falling back to ``otherwise``."""
    return F.coalesce(*_rule_match_columns(rules), F.lit(otherwise))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of all rules whose condition is true."""
    return F.array_compact(F.array(*_rule_match_columns(rules)))


def _rule_match_columns(rules: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in rules.items()]
