"""Numeric parsers, and arithmetic not covered by Spark's operators.

Parsers return null for malformed input so that jobs can quarantine those rows. Wrap a parser in
:func:`chalkline.functions.guards.parsed_or_raise` to fail the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import is_full_match


def plain_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as ``bigint``."""
    return F.when(is_full_match(text, r"-?\d+"), text.try_cast("bigint"))


def to_exact_bigint(value: Column) -> Column:
    """Cast an integral number or string, such as ``7`` or ``7.0``, to ``bigint``; otherwise null."""
    decimal_value = value.try_cast("decimal(38,18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast("bigint")
    )


def plain_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as ``double``."""
    return F.when(is_full_match(text, r"-?\d+(?:\.\d+)?"), text.try_cast("double"))


def scientific_number(text: Column) -> Column:
    """Parse a decimal with an optional sign and exponent, such as ``1.5e+03``, as ``double``."""
    pattern = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    return F.when(is_full_match(text, pattern), text.try_cast("double"))


def money(text: Column) -> Column:
    """Parse an amount with an optional leading dollar sign and commas, such as ``$12,500``."""
    return plain_number(F.regexp_replace(text, r"\A\$|,", ""))


def is_integer_code(text: Column) -> Column:
    """Return whether a code is formatted like ``01001``, or ``1001.0`` after a float conversion."""
    return is_full_match(text, r"\d{1,18}(?:\.0)?")


def integer_code(text: Column) -> Column:
    """Parse a code accepted by :func:`is_integer_code` as ``bigint``."""
    return F.when(
        is_integer_code(text), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def truncate_to_bigint(number: Column) -> Column:
    """Truncate a ``double`` to ``bigint``, or return null if it is not representable."""
    return number.try_cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rescale_count(count: Column, numerator: int, denominator: int) -> Column:
    """Return ``count * numerator / denominator`` truncated, exact even for very large products."""
    return integer_divide(count.cast("decimal(20,0)") * numerator, denominator)


def bit_mask(position: Column) -> Column:
    """Return an ``int`` with only this bit set. Aggregate with ``bit_or`` to build a bitset."""
    return F.call_function("shiftleft", F.lit(1), position)


def next_set_bit(bits: Column, position: Column) -> Column:
    """Return the index of the next set bit above ``position`` in a non-negative int, or null."""
    higher_bits = F.call_function("shiftright", F.shiftright(bits, 1), position)
    return F.when(
        higher_bits > 0, position + F.bit_count(higher_bits.bitwiseXOR(higher_bits - 1))
    )
